"""Unit costs with the days on which they were in force.

Recorded periods overlap, leave gaps and are corrected later. They are first
cut into runs of days that do not overlap, in which the record made last
counts. A line then finds at most one cost for its order's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.operators.facts import join_lines, with_order_date, with_profit
from profitlens.operators.supply import matching_parts, with_nation, with_supplier

#: A day number after any date; ends the periods that have no end.
_NEVER = (1 << 31) - 1

#: What the lines need of a part, its supplier and its nation, beside the costs.
_DIMENSION = ("p_partkey", "ps_suppkey", "s_nationkey", "n_name")


def _pieces(periods: Column) -> Column:
    """The days on which one offer's ``(costkey, first, after, cost)`` periods begin or end, in order, each with the ``latest`` that covers it."""
    begun, ended = F.transform(periods, lambda p: p["first"]), F.transform(periods, lambda p: p["after"])
    days = F.array_sort(F.array_distinct(F.concat(begun, ended)))

    def piece(day: Column) -> Column:
        on_day = F.array_max(F.filter(periods, lambda p: (p["first"] <= day) & (day < p["after"])))
        return F.struct(day.alias("first"), on_day.alias("latest"))

    return F.transform(days, piece)


def cost_runs(costs: DataFrame) -> DataFrame:
    """``oc_partkey, oc_suppkey, runs`` for each offer; ``runs`` holds ``(valid_from, valid_to, supply_cost)`` in order.

    Records with equal days are reduced to the latest before an offer's records
    are brought together, so what meets in one row is bounded by the calendar and not by
    the number of records. A record that ends before it begins covers no day.
    """
    first = F.unix_date("oc_validfrom")
    after = F.coalesce(F.unix_date("oc_validto") + 1, F.lit(_NEVER))
    periods = costs.select("oc_partkey", "oc_suppkey", "oc_costkey", "oc_supplycost", first.alias("first"), after.alias("after"))
    distinct = (
        periods.where("first < after")
        .groupBy("oc_partkey", "oc_suppkey", "first", "after")
        .agg(F.max(F.struct(F.col("oc_costkey").alias("costkey"), F.col("oc_supplycost").alias("cost"))).alias("latest"))
    )
    period = F.struct("latest.costkey", "first", "after", "latest.cost")
    offers = distinct.groupBy("oc_partkey", "oc_suppkey").agg(F.collect_list(period).alias("periods"))
    pieces = offers.select("oc_partkey", "oc_suppkey", _pieces(F.col("periods")).alias("pieces"))

    def begins(piece: Column, i: Column) -> Column:
        latest, before = piece["latest"], F.get("pieces", i - 1)["latest"]
        return (i == 0) | (latest.isNull() != before.isNull()) | ~latest["cost"].eqNullSafe(before["cost"])

    heads = pieces.withColumn("heads", F.filter("pieces", begins))

    def run(head: Column, i: Column) -> Column:
        # it lasts until the next one begins; the last head covers no day
        after = F.get("heads", i + 1)["first"]
        return F.struct(
            F.date_from_unix_date(head["first"]).alias("valid_from"),
            F.when(after < _NEVER, F.date_from_unix_date(after - 1)).alias("valid_to"),
            head["latest"]["cost"].alias("supply_cost"),
            head["latest"].isNotNull().alias("covered"),
        )

    runs = heads.withColumn("runs", F.filter(F.transform("heads", run), lambda r: r["covered"]))
    return runs.select("oc_partkey", "oc_suppkey", F.transform("runs", lambda r: r.dropFields("covered")).alias("runs"))


def cost_history(costs: DataFrame) -> DataFrame:
    """One row per offer and longest run of days with one cost; ``valid_to`` is NULL for a run without an end."""
    # every offer here has a run; a plain inline would first compute all runs once more, to test that
    return cost_runs(costs).select("oc_partkey", "oc_suppkey", F.inline_outer("runs"))


def lines_at_cost_in_force(
    part: DataFrame,
    costs: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    lineitem: DataFrame,
    orders: DataFrame,
    word: str | None,
    strategy: str = "auto",
) -> DataFrame:
    """Lines of matching parts with the unit cost in force on their order's date, and the profit at that cost.

    A line without a cost on that day, or without a date, is left out. Each offer
    meets the lines in one row that holds all its costs, so no line is
    multiplied by them.
    """
    parts = matching_parts(part, word).select("p_partkey")
    offered = parts.join(costs, F.col("p_partkey") == F.col("oc_partkey")).select(*costs.columns)
    offers = cost_runs(offered).select(F.col("oc_partkey").alias("p_partkey"), F.col("oc_suppkey").alias("ps_suppkey"), "runs")
    dimension = with_nation(with_supplier(offers, supplier), nation).select(*_DIMENSION, "runs")
    dated = with_order_date(join_lines(dimension, lineitem, strategy), orders)
    day = F.col("o_orderdate")
    in_force = F.filter("runs", lambda run: (run["valid_from"] <= day) & (run["valid_to"].isNull() | (day <= run["valid_to"])))
    priced = dated.withColumn("in_force", F.get(in_force, F.lit(0))).where(F.col("in_force").isNotNull())
    return with_profit(priced.withColumn("ps_supplycost", F.col("in_force.supply_cost")).drop("runs", "in_force"))
