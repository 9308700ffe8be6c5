"""Analytics over the nation-year report and over per-entity totals.

Report-level windows partition by nation or year. The report has one row per
(nation, year) and nation codes never grow, so those windows stay small at
any data size. Rankings over suppliers or parts, which do grow, use bounded
top-k plans instead of one window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.measures import revenue, supply_cost
from profitlens.operators.strategy import top_k_per_group

NATION = ("s_nationkey", "n_name")


def dated_rows(report: DataFrame) -> DataFrame:
    """Report rows with a known order year."""
    return report.where(F.col("order_year").isNotNull())


def year_over_year(report: DataFrame) -> DataFrame:
    """Each nation-year beside the previous calendar year's total and the change.

    The frame holds exactly the row of order_year - 1, so a missing year gives
    NULL rather than the previous row present.
    """
    prior = Window.partitionBy(*NATION).orderBy("order_year").rangeBetween(-1, -1)
    rows = dated_rows(report).withColumn("prev_total_profit", F.max("total_profit").over(prior))
    return rows.select(
        *NATION,
        "order_year",
        "total_profit",
        "prev_total_profit",
        (F.col("total_profit") - F.col("prev_total_profit")).cast("decimal(38,4)").alias("change"),
    )


def share_within_year(report: DataFrame) -> DataFrame:
    """Each nation's share of its year's total profit, as a double."""
    year = Window.partitionBy("order_year")
    rows = dated_rows(report).withColumn("_year_total", F.sum("total_profit").over(year))
    share = F.when(F.col("_year_total") != 0, F.col("total_profit").cast("double") / F.col("_year_total").cast("double"))
    return rows.select(*NATION, "order_year", "total_profit", share.alias("share"))


def cumulative_by_nation(report: DataFrame) -> DataFrame:
    """Running total of each nation's profit over its order years."""
    upto = Window.partitionBy(*NATION).orderBy("order_year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = dated_rows(report)
    return rows.select(*NATION, "order_year", "total_profit", F.sum("total_profit").over(upto).alias("cumulative_profit"))


def profit_trend(report: DataFrame) -> DataFrame:
    """Least-squares line of yearly profit per nation and next year's forecast.

    slope = cov(x, y) / var(x), intercept = mean(y) - slope * mean(x); NULL
    with fewer than two distinct years. One aggregate per nation.
    """
    points = dated_rows(report).where(F.col("total_profit").isNotNull()).select(
        *NATION, F.col("order_year").cast("double").alias("x"), F.col("total_profit").cast("double").alias("y"), "order_year"
    )
    fitted = points.groupBy(*NATION).agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_var"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        (F.max("order_year") + 1).alias("next_year"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    with_slope = fitted.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    return with_slope.select(
        *NATION,
        "points",
        "slope",
        "intercept",
        F.col("next_year").cast("int").alias("next_year"),
        (F.col("intercept") + F.col("slope") * F.col("next_year")).alias("forecast"),
    )


def top_suppliers_per_nation(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k most profitable suppliers in each supplier nation, ranked without gaps.

    Ties go to the smaller supplier key; suppliers whose total is NULL are left out.
    """
    totals = (
        lines.groupBy("s_nationkey", "n_name", "ps_suppkey")
        .agg(F.sum("profit_margin").alias("total_profit"))
        .where(F.col("total_profit").isNotNull())
    )
    ranked = top_k_per_group(
        totals,
        ["s_nationkey"],
        [F.col("total_profit").desc(), F.col("ps_suppkey").asc()],
        k,
        "profit_rank",
        salt_cols=["ps_suppkey"],
    )
    return ranked.select("s_nationkey", "n_name", F.col("profit_rank").cast("int").alias("profit_rank"), "ps_suppkey", "total_profit")


def top_parts_by_profit(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k parts with the largest total profit, ties to the smaller part key.

    ``orderBy().limit()`` plans a top-k: each task keeps k rows and one task
    merges them, so the ranking never holds more than k rows per task.
    """
    totals = lines.groupBy("p_partkey", "p_name").agg(F.sum("profit_margin").alias("total_profit"))
    top = totals.where(F.col("total_profit").isNotNull()).orderBy(F.col("total_profit").desc(), F.col("p_partkey").asc()).limit(k)
    rank = Window.orderBy(F.col("total_profit").desc(), F.col("p_partkey").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("profit_rank"), "p_partkey", "p_name", "total_profit")


def presentation_order(report: DataFrame) -> DataFrame:
    """The report sorted by nation name, newest year first (NULL year last), then nation key."""
    return report.orderBy(F.col("n_name").asc(), F.col("order_year").desc_nulls_last(), F.col("s_nationkey").asc())


def losing_nation_years(report: DataFrame) -> DataFrame:
    """Report rows whose total profit is negative."""
    return report.where(F.col("total_profit") < 0)


def change_causes(lines: DataFrame, smallest: float = 0.005) -> DataFrame:
    """Each nation's change in profit since the year before, split by cause.

    For a part sold in both years, the quantity sold now is priced as the year
    before to tell the effects of selling prices, unit costs and quantities
    apart; the whole change of any other part is the range's. Lines with an
    unknown profit are left out, as are years without lines in the year before.
    Effects smaller than ``smallest`` are rounding and become 0.

    Each year's totals per part are also counted as the next year's past, so one
    aggregate brings both years of a part together, without a join.
    """
    known = lines.where(F.col("profit_margin").isNotNull())
    totals = known.groupBy(*NATION, F.year("o_orderdate").alias("order_year"), "l_partkey").agg(
        F.sum("l_quantity").cast("decimal(38,4)").alias("quantity"), F.sum(revenue()).alias("revenue"), F.sum(supply_cost()).alias("cost")
    )
    measures = ("quantity", "revenue", "cost")
    when = F.explode(F.array(F.lit(0), F.lit(1))).alias("past")
    both = totals.select(*NATION, "l_partkey", "order_year", *measures, when).withColumn("order_year", F.col("order_year") + F.col("past"))
    sides = [
        F.coalesce(F.sum(F.when(F.col("past") == past, F.col(m))), F.lit(0)).cast("decimal(38,4)").alias(f"{m}_{past}")
        for past in (0, 1)
        for m in measures
    ]
    parts = both.groupBy(*NATION, "order_year", "l_partkey").agg(*sides, F.min("past").alias("first"), F.max("past").alias("last"))
    change = (F.col("revenue_0") - F.col("cost_0")) - (F.col("revenue_1") - F.col("cost_1"))
    sold_twice = (F.col("quantity_0") != 0) & (F.col("quantity_1") != 0)
    r0, c0, r1, c1 = (F.col(c).cast("double") for c in ("revenue_1", "cost_1", "revenue_0", "cost_0"))
    growth = F.when(sold_twice, F.col("quantity_0").cast("double") / F.col("quantity_1").cast("double"))
    effects = {"price_effect": r1 - r0 * growth, "cost_effect": c0 * growth - c1, "quantity_effect": (r0 - c0) * (growth - 1)}

    def total(effect: Column) -> Column:
        summed = F.coalesce(F.sum(effect), F.lit(0.0))
        return F.when(F.abs(summed) < smallest, 0.0).otherwise(summed)

    nations = parts.groupBy(*NATION, "order_year").agg(
        F.sum(change).cast("decimal(38,4)").alias("profit_change"),
        *[total(effect).alias(name) for name, effect in effects.items()],
        F.sum(F.when(sold_twice, F.lit(0)).otherwise(change)).cast("decimal(38,4)").alias("range_effect"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return nations.where("first = 0 and last = 1").drop("first", "last")
