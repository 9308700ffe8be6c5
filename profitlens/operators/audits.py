"""Data-quality audits: where rows are lost, multiplied or malformed.

The report joins dirty data with inner joins, so it silently drops lines
without an offer or order and multiplies repeated offers and orders. These
audits make each effect visible. Each one is a single aggregate or anti-join;
none gathers a table on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.measures import name_contains, whole_days_between
from profitlens.operators.facts import counted_copies

LINE_IDENTITY = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")


def duplicate_rows(df: DataFrame, report_columns: Sequence[str]) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one member.

    Returns ``report_columns`` of each group and ``copies``, its size. Copies are
    counted within each task first, so many copies of one row cost no more than one.
    Tasks keep only these columns and a fingerprint of the others.
    """
    return counted_copies(df, report_columns, "copies").where(F.col("copies") > 1)


def duplicate_lines(lineitem: DataFrame) -> DataFrame:
    """Order lines stored more than once as exact copies."""
    return duplicate_rows(lineitem, [*LINE_IDENTITY, "l_ingested_at"])


def duplicate_offer_pairs(partsupp: DataFrame) -> DataFrame:
    """Part-supplier pairs with two or more offer rows and how many distinct costs they carry."""
    return (
        partsupp.groupBy("ps_partkey", "ps_suppkey")
        .agg(F.count(F.lit(1)).alias("offer_rows"), F.countDistinct("ps_supplycost").alias("distinct_costs"))
        .where(F.col("offer_rows") >= 2)
    )


def lines_without_offer(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Lines whose (part, supplier) pair has no offer row; NULL keys never match."""
    offers = partsupp.select("ps_partkey", "ps_suppkey")
    on = (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    return lineitem.join(offers, on, "left_anti").select(*LINE_IDENTITY, "l_ingested_at")


def lines_without_order(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order key is NULL or names no stored order, with the reason.

    Lines without a key take no part in the join, which would bring them all to one task.
    """
    heads = orders.select("o_orderkey")
    keyed = lineitem.where(F.col("l_orderkey").isNotNull())
    unknown = keyed.join(heads, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti")
    without_key = lineitem.where(F.col("l_orderkey").isNull())
    return without_key.select(*LINE_IDENTITY, F.lit("null_key").alias("reason")).unionAll(
        unknown.select(*LINE_IDENTITY, F.lit("unknown_order").alias("reason"))
    )


def line_and_order_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``stage, row_count``: how many ``lines`` there are, and how many rows their join with the orders has (``orders``).

    Both sides are counted by order key first. So the lines are read once, and a key
    that many of them share, or lack, is one row of the join.
    """
    per_key = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n"))
    heads = orders.groupBy("o_orderkey").agg(F.count(F.lit(1)).alias("heads"))
    joined = per_key.join(heads, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    return _stage_rows(joined, lines=F.sum("n"), orders=F.sum(F.col("n") * F.col("heads")))


def offer_counts(offers: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """``stage, row_count`` of the ``offers``, of their join with the suppliers, and of that with the nations.

    One pass over the offers tells all three: they are counted by supplier first, and
    each supplier brings how many rows either join makes of one of its offers.
    """
    named = nation.groupBy("n_nationkey").agg(F.count(F.lit(1)).alias("named"))
    suppliers = supplier.join(named, F.col("s_nationkey") == F.col("n_nationkey"), "left")
    suppliers = suppliers.groupBy("s_suppkey").agg(F.count(F.lit(1)).alias("found"), F.sum("named").alias("named"))
    joined = offers.groupBy("ps_suppkey").agg(F.count(F.lit(1)).alias("n"))
    joined = joined.join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"), "left")
    n = F.col("n")
    return _stage_rows(joined, offers=F.sum(n), suppliers=F.sum(n * F.col("found")), nations=F.sum(n * F.col("named")))


def _stage_rows(joined: DataFrame, **totals: Column) -> DataFrame:
    """A row ``(stage, row_count)`` for each of the totals; 0 where nothing was added up."""
    found = joined.agg(*[F.coalesce(total, F.lit(0)).alias(stage) for stage, total in totals.items()])
    return found.select(F.inline(F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).alias("row_count")) for c in totals])))


def null_measure_lines(profit_lines: DataFrame) -> DataFrame:
    """Matched lines with a NULL profit and which operands are NULL."""
    return profit_lines.where(F.col("profit_margin").isNull()).select(
        "l_orderkey",
        "p_partkey",
        "ps_suppkey",
        F.col("l_quantity").isNull().alias("null_quantity"),
        F.col("l_discount").isNull().alias("null_discount"),
        F.col("l_extendedprice").isNull().alias("null_price"),
        F.col("ps_supplycost").isNull().alias("null_cost"),
    )


def loss_making_lines(profit_lines: DataFrame) -> DataFrame:
    """Matched lines with a negative profit; NULL profits are not losses."""
    return profit_lines.where(F.col("profit_margin") < 0).select(
        "l_orderkey", "p_partkey", "ps_suppkey", "s_nationkey", "o_orderdate", "profit_margin"
    )


def nation_name_collisions(nation: DataFrame) -> DataFrame:
    """Names (trimmed, upper-cased) that two or more nation keys share."""
    folded = F.upper(F.regexp_replace(F.col("n_name"), r"^\s+|\s+$", ""))
    return (
        nation.groupBy(folded.alias("folded_name"))
        .agg(
            F.countDistinct("n_nationkey").alias("_keys"),
            F.array_sort(F.collect_set("n_nationkey")).alias("nation_keys"),
            F.array_sort(F.collect_set("n_name")).alias("exact_names"),
        )
        .where(F.col("_keys") >= 2)
        .select("folded_name", "nation_keys", "exact_names")
    )


def late_line_arrivals(lineitem: DataFrame, days: int = 7) -> DataFrame:
    """Lines that reached the platform more than ``days`` whole days after midnight UTC of their ship date."""
    delay = whole_days_between("l_shipdate", "l_ingested_at")
    return (
        lineitem.select(*LINE_IDENTITY, "l_shipdate", "l_ingested_at", delay.alias("delay_days"))
        .where(F.col("delay_days") > days)
    )


def offer_cost_spread(partsupp: DataFrame) -> DataFrame:
    """Per part: offer rows, distinct suppliers and min, max and mean unit cost."""
    return partsupp.groupBy("ps_partkey").agg(
        F.count(F.lit(1)).alias("offer_rows"),
        F.countDistinct("ps_suppkey").alias("suppliers"),
        F.min("ps_supplycost").alias("min_cost"),
        F.max("ps_supplycost").alias("max_cost"),
        F.avg("ps_supplycost").cast("decimal(19,6)").alias("avg_cost"),
    )


def cheapest_offers(partsupp: DataFrame) -> DataFrame:
    """For each part, every supplier offering it at the part's lowest non-NULL cost, once.

    The minimum is a partial aggregate; the join back matches on (part, cost),
    so even a part with a huge number of offers spreads over many tasks.
    """
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    lowest = offers.groupBy(F.col("ps_partkey").alias("_part")).agg(F.min("ps_supplycost").alias("min_cost")).where(
        F.col("min_cost").isNotNull()
    )
    on = (F.col("ps_partkey") == F.col("_part")) & (F.col("ps_supplycost") == F.col("min_cost"))
    return offers.join(lowest, on, "inner").select("ps_partkey", "ps_suppkey", "min_cost").distinct()


def word_match_counts(part: DataFrame, words: Sequence[str]) -> DataFrame:
    """How many parts each distinct word selects, in one scan of the parts.

    Each word is a conditional count in a single global aggregate, so the
    parts are read once whatever the number of words; no cross join.
    """
    unique = list(dict.fromkeys(words))
    counts = part.agg(
        *[F.count_if(name_contains("p_name", w)).alias(f"_w{i}") for i, w in enumerate(unique)]
    )
    pairs = F.array(*[F.struct(F.lit(w).alias("word"), F.col(f"_w{i}").alias("matching_parts")) for i, w in enumerate(unique)])
    return counts.select(F.inline(pairs))
