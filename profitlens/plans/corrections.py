"""What order corrections change: the stored orders, and the reports made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens import DEFAULT_WORD
from profitlens.operators.changes import apply_changes, latest_changes, orders_stated
from profitlens.operators.facts import with_profit
from profitlens.operators.reports import NATION_YEAR, profit_by_nation_year, report_changes, with_order_year
from profitlens.operators.strategy import choose_broadcast
from profitlens.plans.chain import ChainOptions, matched_lines, profit_lines
from profitlens.plans.publish import in_one_file, new_table_folder, scratch_table, table_folder, turn_table, write_table
from profitlens.sources.tables import SourceFrames, SourceLocation, load_sources

#: What a refreshed report remembers of each order change that it has counted.
_COUNTED = ("ch_changekey", "ch_orderkey", "ch_removed", "ch_orderdate")


def orders_after_changes(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """The orders brought up to date with the order changes, as a stored table.

    The changes are applied to the delivered orders and then, as a repeated delivery
    would, to the stored table, which keeps its rows.
    """
    src = load_sources(spark, source)
    table, path = scratch_table(spark, "orders")
    write_table(apply_changes(src.orders, src.changes), table, path)
    write_table(apply_changes(spark.table(table), src.changes), table, path)
    return spark.table(table)


def store_run(report: DataFrame, table: str, run: str, path: str) -> None:
    """Keep ``report`` in ``table`` as the version ``run``, beside all other versions.

    ``table`` has a column ``run`` and one partition for each version. Storing a
    version again replaces that version only.
    """
    spark = report.sparkSession
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in report.dtypes)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}, run STRING) USING parquet PARTITIONED BY (run) LOCATION '{location}'")
    version = run.replace("'", "\\'")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (run = '{version}') SELECT * FROM {{report}}", report=in_one_file(report))


def changes_between_runs(spark: SparkSession, table: str, before: str, after: str) -> DataFrame:
    """Report rows added, removed or changed from one stored version to another."""
    versions = [spark.table(table).where(F.col("run") == run).drop("run") for run in (before, after)]
    changed = report_changes(*versions)
    totals = [F.col(f"{side}_total_profit").alias(f"total_{side}") for side in ("before", "after")]
    return changed.select(*NATION_YEAR, F.col("status").alias("change"), *totals)


def report_change_between_runs(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """What the order changes do to the report: both runs are stored, then compared."""
    src = load_sources(spark, source)
    corrected = src.replace(orders=apply_changes(src.orders.select("o_orderkey", "o_orderdate"), src.changes))
    table, path = scratch_table(spark, "report_runs")
    for run, sources in (("delivered", src), ("corrected", corrected)):
        store_run(profit_by_nation_year(profit_lines(sources, ChainOptions(word=word, part_name=False))), table, run, path)
    return changes_between_runs(spark, table, "delivered", "corrected")


def _shares(lines: DataFrame, sign: str) -> DataFrame:
    """Profit, lines and priced lines per nation-year; a line counts as often as its column ``sign`` says."""
    profit = F.when(F.col(sign) < 0, -F.col("profit_margin")).otherwise(F.col("profit_margin"))
    return with_order_year(lines).groupBy(*NATION_YEAR).agg(
        F.sum(profit).alias("total_profit"),
        F.sum(sign).alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("profit_margin").isNotNull(), F.col(sign))), F.lit(0)).alias("priced_count"),
    )


def _write_state(totals: DataFrame, counted: DataFrame, table: str, path: str | None) -> None:
    """Store totals and counted changes in one new folder, then turn the table to the totals: both count from then on."""
    folder = new_table_folder(totals.sparkSession, table, path)
    counted.write.parquet(f"{folder}/counted")
    in_one_file(totals).write.parquet(f"{folder}/totals")
    turn_table(totals.sparkSession, table, f"{folder}/totals", totals.dtypes, "parquet")


def start_report(sources: SourceFrames, table: str, path: str | None = None, word: str = DEFAULT_WORD) -> None:
    """Store the report in ``table`` in a form that ``refresh_report`` can bring up to date.

    Beside the report's columns it holds each row's number of lines and of lines with a known profit.
    """
    lines = profit_lines(sources, ChainOptions(word=word, part_name=False)).withColumn("sign", F.lit(1))
    _write_state(_shares(lines, "sign"), sources.changes.select(*_COUNTED).limit(0), table, path)


def refresh_report(sources: SourceFrames, table: str, path: str | None = None, word: str = DEFAULT_WORD) -> bool:
    """Bring a report stored by ``start_report`` up to date with ``sources.changes``; whether there was anything to do.

    Only lines of orders with a change that has not been counted yet are priced:
    their old share is taken out and their new one added. ``sources.orders`` are
    the orders as first delivered; what earlier changes made of them is known from the
    counted changes, which are stored with the report. So a run that stopped
    on the way, or the same changes again, count nothing twice.
    """
    spark = sources.orders.sparkSession
    counted = spark.read.parquet(table_folder(spark, table).removesuffix("/totals") + "/counted")
    seen = counted.select(F.col("ch_orderkey").alias("_order"), F.col("ch_changekey").alias("_seen"))
    latest = latest_changes(sources.changes.select(*_COUNTED))
    fresh = latest.join(seen, F.col("ch_orderkey") == F.col("_order"), "left")
    fresh = fresh.where(F.col("_seen").isNull() | (F.col("_seen") < F.col("ch_changekey"))).select(*_COUNTED)
    if fresh.isEmpty():
        return False

    keys, _ = choose_broadcast(fresh.select(F.col("ch_orderkey").alias("_order")))
    touched = {
        "orders": sources.orders.select("o_orderkey", "o_orderdate").join(keys, F.col("o_orderkey") == F.col("_order"), "left_semi"),
        "lineitem": sources.lineitem.join(keys, F.col("l_orderkey") == F.col("_order"), "left_semi"),
    }
    before = apply_changes(touched["orders"], counted.join(keys, F.col("ch_orderkey") == F.col("_order"), "left_semi"))
    after = orders_stated(fresh, before.columns)
    dates = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    lines = matched_lines(sources.replace(**touched), ChainOptions(word=word, part_name=False))
    signed = lines.join(dates, F.col("l_orderkey") == F.col("o_orderkey"))
    moved = _shares(with_profit(signed), "sign")

    totals = spark.table(table)
    counts = [F.sum(c).alias(c) for c in ("line_count", "priced_count")]
    summed = totals.unionByName(moved).groupBy(*NATION_YEAR).agg(F.sum("total_profit").alias("total_profit"), *counts)
    known = F.when(F.col("priced_count") > 0, F.col("total_profit")).alias("total_profit")
    _write_state(
        summed.where("line_count > 0").select(*NATION_YEAR, known, "line_count", "priced_count"),
        latest_changes(counted.unionByName(fresh)),
        table,
        path,
    )
    return True


def profit_report_refresh(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The stored report after the order changes, priced anew only where they reach.

    The changes are delivered twice; the second delivery finds nothing to do.
    """
    src = load_sources(spark, source)
    table, path = scratch_table(spark, "refreshed_report")
    start_report(src, table, path, word)
    refresh_report(src, table, path, word)
    refresh_report(src, table, path, word)
    return spark.table(table).select(*NATION_YEAR, "total_profit")
