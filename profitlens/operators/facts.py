"""Sales lines enriched with their supplier's cost, nation and order date.

The fact join is where scale is decided. Lines are the largest table; the
dimension of matching offers is usually small. When the measured dimension
fits the broadcast threshold it is broadcast and the lines are only streamed
through a hash lookup: no shuffle of the largest table. Otherwise both sides
are shuffled on (part, supplier) and adaptive execution splits any hot key. The
keys of the matching parts are far smaller than their offers; they are broadcast
first, as a table of marked bits when they don't fit as they are, so few lines of
other parts reach that shuffle.
The order join then sees only the matched lines; order headers are never
broadcast by us, since they grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.measures import profit_margin, revenue, supply_cost
from profitlens.operators.strategy import choose_broadcast, with_likely_keys

LINE_MEASURES = ("l_orderkey", "l_partkey", "l_extendedprice", "l_discount", "l_quantity")


def join_lines(
    dimension: DataFrame,
    lineitem: DataFrame,
    strategy: str = "auto",
    line_columns: Sequence[str] = (),
    broadcast_limit: int | None = None,
    part_keys: DataFrame | None = None,
) -> DataFrame:
    """Each line joined to the dimension rows of its own (part, supplier) pair.

    A line whose pair has no dimension row is dropped; a pair offered twice
    doubles the line. Columns: the dimension's, then l_orderkey, l_partkey,
    l_extendedprice, l_discount, l_quantity and any requested line columns.
    ``part_keys`` may hold the keys of the matching parts (one column). It is used
    to reduce the lines when the dimension is too large to broadcast.
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount", "l_quantity", *line_columns)
    dim, taken = choose_broadcast(dimension, strategy, broadcast_limit)
    if taken == "planner" and part_keys is not None:
        lines = lines_of_parts(lines, part_keys, broadcast_limit)
    on = (F.col("l_partkey") == F.col("p_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey"))
    return lines.join(dim, on, "inner").select(*dimension.columns, *LINE_MEASURES, *line_columns)


def lines_of_parts(lines: DataFrame, part_keys: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """The lines of the parts in ``part_keys`` (one column), to be joined to these parts later.

    When the keys are too many to broadcast, some lines of other parts stay; when
    broadcasting is off, all do.
    """
    keys, taken = choose_broadcast(part_keys.toDF("_matching"), "auto", broadcast_limit)
    if taken == "broadcast":
        return lines.join(keys, F.col("l_partkey") == F.col("_matching"), "left_semi")
    return with_likely_keys(lines, "l_partkey", keys, broadcast_limit)


def with_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each row, and in ``_rest`` a 64-bit fingerprint of all its other columns."""
    rest = [F.col(f"`{c}`") for c in rows.columns if c not in columns]
    fingerprint = F.xxhash64(*rest, *[c.isNull() for c in rest]) if rest else F.lit(0).cast("long")
    return rows.select(*columns, fingerprint.alias("_rest"))


def count_equal(told: DataFrame, copies: str) -> DataFrame:
    """Each different row of ``with_fingerprint`` once, without its fingerprint, and in ``copies`` how often it is there."""
    return told.groupBy(*told.columns).agg(F.count(F.lit(1)).alias(copies)).drop("_rest")


def counted_copies(rows: DataFrame, columns: Sequence[str], copies: str) -> DataFrame:
    """``columns`` of each different row, and in ``copies`` how often that row is stored.

    Rows are copies when they are equal in every column, NULL equal to NULL. The columns
    that are not asked for are compared by a 64-bit fingerprint, so whole rows are never
    shuffled or kept in memory, and copies are counted within each task first.
    """
    return count_equal(with_fingerprint(rows, columns), copies)


def with_order_date(
    lines: DataFrame, orders: DataFrame, line_columns: Sequence[str] = (), order_columns: Sequence[str] = ()
) -> DataFrame:
    """Attach o_orderkey, o_orderdate and any requested order columns (join on o_orderkey = l_orderkey).

    NULL or unknown order keys drop the line; an order stored twice doubles it.
    Requested extra line columns move to the end.
    """
    heads = orders.select("o_orderkey", "o_orderdate", *order_columns)
    joined = lines.join(heads, F.col("l_orderkey") == F.col("o_orderkey"), "inner")
    front = [c for c in lines.columns if c not in line_columns]
    return joined.select(*front, "o_orderkey", "o_orderdate", *order_columns, *line_columns)


def with_profit(enriched: DataFrame) -> DataFrame:
    """Append profit_margin = l_extendedprice*(1-l_discount) - ps_supplycost*l_quantity."""
    return enriched.withColumn("profit_margin", profit_margin())


def profit_components(enriched: DataFrame) -> DataFrame:
    """Order, part and supplier keys of each line with revenue and supply_cost."""
    return enriched.select("l_orderkey", "p_partkey", "ps_suppkey", revenue().alias("revenue"), supply_cost().alias("supply_cost"))
