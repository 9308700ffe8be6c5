"""Profit totals over enriched lines, grouped in the ways the business asks.

Every total is a hash aggregate with a partial (map-side) step, so each task
ships at most one row per group: a group holding a third of all lines costs
no more than any other. ``total_profit`` sums the non-NULL line profits and is
NULL for a group whose lines all have a NULL profit; groups without lines do
not appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.measures import calendar_month, calendar_year, revenue, supply_cost, whole_days_between

NATION_YEAR = ("s_nationkey", "n_name", "order_year")


def _total(with_line_count: bool) -> list[Column]:
    aggs = [F.sum("profit_margin").alias("total_profit")]
    if with_line_count:
        aggs.append(F.count(F.lit(1)).alias("line_count"))
    return aggs


def with_order_year(lines: DataFrame) -> DataFrame:
    """Add order_year, the calendar year of o_orderdate (NULL for a NULL date)."""
    return lines.withColumn("order_year", calendar_year("o_orderdate"))


def total_profit_by(lines: DataFrame, keys: Sequence[str], with_line_count: bool = False) -> DataFrame:
    """Sum of line profit per group of ``keys``, optionally with the number of lines."""
    return lines.groupBy(*keys).agg(*_total(with_line_count))


def profit_by_nation_year(lines: DataFrame) -> DataFrame:
    """The report: total_profit per (s_nationkey, n_name, order_year)."""
    return total_profit_by(with_order_year(lines), NATION_YEAR)


def profit_by_nation_month(lines: DataFrame) -> DataFrame:
    """total_profit per supplier nation, order year and order month."""
    dated = with_order_year(lines).withColumn("order_month", calendar_month("o_orderdate"))
    return total_profit_by(dated, (*NATION_YEAR, "order_month"))


def profit_by_ship_year(lines: DataFrame) -> DataFrame:
    """total_profit per supplier nation and the year the line shipped."""
    return total_profit_by(lines.withColumn("ship_year", calendar_year("l_shipdate")), ("s_nationkey", "n_name", "ship_year"))


def profit_by_part_type(lines: DataFrame) -> DataFrame:
    """total_profit and line_count per part type and order year."""
    return total_profit_by(with_order_year(lines), ("p_type", "order_year"), with_line_count=True)


def profit_by_supplier_year(lines: DataFrame) -> DataFrame:
    """total_profit and line_count per supplier and order year, with the supplier's nation."""
    grouped = total_profit_by(with_order_year(lines), ("ps_suppkey", "s_nationkey", "n_name", "order_year"), True)
    return grouped.select("ps_suppkey", "s_nationkey", "n_name", "order_year", "total_profit", "line_count")


def profit_by_nation_total(lines: DataFrame) -> DataFrame:
    """total_profit and line_count per supplier nation over all years."""
    return total_profit_by(lines, ("s_nationkey", "n_name"), with_line_count=True)


def profit_by_year_total(lines: DataFrame) -> DataFrame:
    """total_profit per order year, all nations together."""
    return total_profit_by(with_order_year(lines), ("order_year",))


def profit_per_order(lines: DataFrame) -> DataFrame:
    """total_profit and line_count per order, with its date."""
    return total_profit_by(lines, ("o_orderkey", "o_orderdate"), with_line_count=True)


def profit_by_region_year(lines: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """total_profit per region of the supplier nation and order year.

    Lines are first summed per (nation key, year), so the region lookup runs on
    a few hundred rows instead of on lines; an unknown region drops its rows.
    Summing partial sums keeps the NULL rule: a group is NULL only when all of
    its lines are.
    """
    per_nation = total_profit_by(with_order_year(lines), ("s_nationkey", "order_year")).withColumnRenamed("total_profit", "partial")
    nations = nation.select("n_nationkey", "n_regionkey")
    regions = region.select("r_regionkey", "r_name")
    return (
        per_nation.join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "inner")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "inner")
        .groupBy("r_regionkey", "r_name", "order_year")
        .agg(F.sum("partial").alias("total_profit"))
    )


def profit_by_word(lines: DataFrame) -> DataFrame:
    """The report per filter word, for lines tagged with ``word``."""
    return total_profit_by(with_order_year(lines), ("word", *NATION_YEAR))


def profit_rollup(lines: DataFrame) -> DataFrame:
    """Nation-year totals, nation subtotals (order_year NULL) and a grand total.

    ``level`` is 0, 1 or 2 and tells a subtotal from a NULL order year. One
    aggregation with grouping sets; the partial step runs before the shuffle.
    """
    dated = with_order_year(lines)
    grouped = dated.groupingSets(
        [["s_nationkey", "n_name", "order_year"], ["s_nationkey", "n_name"], []],
        "s_nationkey",
        "n_name",
        "order_year",
    ).agg(F.sum("profit_margin").alias("total_profit"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return grouped.select(level.alias("level"), *NATION_YEAR, "total_profit")


def parts_and_orders_by_nation_year(lines: DataFrame) -> DataFrame:
    """Exact distinct parts, distinct orders and lines per nation-year."""
    return with_order_year(lines).groupBy(*NATION_YEAR).agg(
        F.countDistinct("p_partkey").alias("distinct_parts"),
        F.countDistinct("l_orderkey").alias("distinct_orders"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_parts_by_nation_year(lines: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct parts per nation-year; copies never raise it."""
    return with_order_year(lines).groupBy(*NATION_YEAR).agg(
        F.approx_count_distinct("p_partkey", rsd=relative_sd).alias("approx_distinct_parts")
    )


def approx_profit_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line profit per supplier nation.

    Each value is one of the group's profits, ranked within n/accuracy of the
    exact position. Lines with a NULL profit are left out.
    """
    q = F.percentile_approx("profit_margin", [0.5, 0.9], accuracy)
    return (
        lines.where(F.col("profit_margin").isNotNull())
        .groupBy("s_nationkey", "n_name")
        .agg(q.alias("_q"))
        .select("s_nationkey", "n_name", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))
    )


def margin_ratio_by_nation_year(lines: DataFrame) -> DataFrame:
    """Profit beside discounted revenue per nation-year, and their ratio as a double.

    Only lines with a known profit count on both sides, so the ratio compares
    like with like; it is NULL when that revenue is zero or absent.
    """
    known = F.col("profit_margin").isNotNull()
    grouped = with_order_year(lines).groupBy(*NATION_YEAR).agg(
        F.sum("profit_margin").alias("total_profit"),
        F.sum(F.when(known, revenue())).alias("total_revenue"),
    )
    ratio = F.when(F.col("total_revenue") != 0, F.col("total_profit").cast("double") / F.col("total_revenue").cast("double"))
    return grouped.select(*NATION_YEAR, "total_profit", F.col("total_revenue").cast("decimal(38,4)").alias("total_revenue"), ratio.alias("margin_ratio"))


def late_line_report_changes(lines: DataFrame, days: int = 7) -> DataFrame:
    """Nation-years whose report total differs once late-arriving lines count.

    A line is late when it reached the platform more than ``days`` whole days
    after midnight UTC of its ship date; a line with an unknown ship or arrival
    time is not late. The report over on-time lines only is compared with the
    full report. One aggregate computes both totals per nation-year, so lines
    are read and shuffled once and a partial step runs before the shuffle.

    Returns the nation-year, ``on_time_total`` (NULL when the group has no
    on-time line, or only NULL profits), ``total_profit``, ``late_profit`` (the
    late lines' sum), ``late_lines`` and ``status``: ``added`` for a group
    made only of late lines, ``changed`` for a group whose total differs.
    """
    late = F.coalesce(whole_days_between("l_shipdate", "l_ingested_at") > F.lit(days), F.lit(False))
    grouped = with_order_year(lines).groupBy(*NATION_YEAR).agg(
        F.sum(F.when(~late, F.col("profit_margin"))).alias("on_time_total"),
        F.sum("profit_margin").alias("total_profit"),
        F.sum(F.when(late, F.col("profit_margin"))).alias("late_profit"),
        F.count_if(late).alias("late_lines"),
        F.count_if(~late).alias("_on_time_lines"),
    )
    status = F.when(F.col("_on_time_lines") == 0, F.lit("added")).when(
        ~F.col("on_time_total").eqNullSafe(F.col("total_profit")), F.lit("changed")
    )
    return (
        grouped.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*NATION_YEAR, "on_time_total", "total_profit", "late_profit", F.col("late_lines").cast("long"), "status")
    )


def report_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = NATION_YEAR, value: str = "total_profit"
) -> DataFrame:
    """Rows added, removed or changed in ``value`` between two versions of a report.

    Keys match NULL to NULL, so a NULL-year group compares with itself. Each
    version must hold one row per key. One full outer join on the keys, so
    large reports are shuffled rather than gathered; unchanged rows are left out.
    Returns the keys, ``before_<value>``, ``after_<value>`` and ``status``
    (``added``, ``removed`` or ``changed``).
    """
    old = before.select(*keys, F.col(value).alias(f"before_{value}"), F.lit(True).alias("_in_before"))
    new = after.select(
        *[F.col(k).alias(f"_after_{k}") for k in keys], F.col(value).alias(f"after_{value}"), F.lit(True).alias("_in_after")
    )
    on = [F.col(k).eqNullSafe(F.col(f"_after_{k}")) for k in keys]
    joined = old.join(new, on, "full_outer")
    status = (
        F.when(F.col("_in_before").isNull(), F.lit("added"))
        .when(F.col("_in_after").isNull(), F.lit("removed"))
        .when(~F.col(f"before_{value}").eqNullSafe(F.col(f"after_{value}")), F.lit("changed"))
    )
    key_cols = [F.when(F.col("_in_before").isNull(), F.col(f"_after_{k}")).otherwise(F.col(k)).alias(k) for k in keys]
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*key_cols, f"before_{value}", f"after_{value}", "status")
    )


def profit_at_lowest_cost(lines: DataFrame) -> DataFrame:
    """The report beside what it would be had every line been bought at ``lowest_cost``, and the gain.

    Lines with an unknown profit count on neither side.
    """
    known = with_order_year(lines.where(F.col("profit_margin").isNotNull()))
    at_lowest = revenue() - supply_cost("lowest_cost", "l_quantity")
    totals = known.groupBy(*NATION_YEAR).agg(F.sum("profit_margin").alias("total_profit"), F.sum(at_lowest).alias("profit_at_lowest_cost"))
    gain = (F.col("profit_at_lowest_cost") - F.col("total_profit")).cast("decimal(38,4)")
    return totals.withColumn("gain", gain)


def copy_inflation(lines: DataFrame) -> DataFrame:
    """Nation-years whose total changes when each line counts as often as ``copies`` says instead of once.

    ``before_total_profit`` counts each line once, ``after_total_profit`` every copy. Both come
    from one aggregate and have the same groups, so ``status`` is always ``changed``.
    """
    totals = with_order_year(lines).groupBy(*NATION_YEAR).agg(
        F.sum("profit_margin").alias("before_total_profit"),
        F.sum(F.col("profit_margin") * F.col("copies")).alias("after_total_profit"),
    )
    differs = ~F.col("before_total_profit").eqNullSafe(F.col("after_total_profit"))
    return totals.where(differs).withColumn("status", F.lit("changed"))


def reconciliation(lines: DataFrame) -> DataFrame:
    """One row that sets the sum over all line profits beside the sum of the report's totals.

    Grouping sets compute both from one pass over the lines: the report's groups,
    and the whole as a group of its own. ``balanced`` also holds when both sums are NULL.
    """
    sums = with_order_year(lines).groupingSets([list(NATION_YEAR), []], *NATION_YEAR).agg(
        F.sum("profit_margin").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("profit_margin").isNull()).alias("unknown"),
        (F.grouping_id() > 0).alias("whole"),
    )
    whole = F.col("whole")
    both = sums.agg(
        F.coalesce(F.sum(F.when(whole, F.col("lines"))), F.lit(0)).alias("line_count"),
        F.coalesce(F.sum(F.when(whole, F.col("unknown"))), F.lit(0)).alias("null_profit_lines"),
        F.sum(F.when(whole, F.col("profit"))).cast("decimal(38,4)").alias("line_profit_sum"),
        F.sum(F.when(~whole, F.col("profit"))).cast("decimal(38,4)").alias("report_total"),
        F.count_if(~whole).alias("report_rows"),
    )
    return both.withColumn("balanced", F.col("line_profit_sum").eqNullSafe(F.col("report_total")))
