"""The profit chain over a bundle of sources, stage by stage.

matching parts -> offers -> suppliers -> nations (the supply dimension)
-> sales lines -> orders -> line profit. Each stage is a lazy DataFrame; the
reports aggregate the last one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.facts import (
    LINE_MEASURES,
    count_equal,
    counted_copies,
    join_lines,
    lines_of_parts,
    with_fingerprint,
    with_order_date,
    with_profit,
)
from profitlens.operators.strategy import choose_broadcast
from profitlens.operators.supply import matching_parts, supply_dimension, word_supply_dimension
from profitlens.sources.tables import SourceFrames


@dataclass(frozen=True)
class ChainOptions:
    """How to build the chain: the word, the fact-join strategy and the columns to carry.

    Without ``part_name`` the lines come without p_name, which makes the dimension smaller.
    """

    word: str | None = "green"
    strategy: str = "auto"
    part_name: bool = True
    part_columns: Sequence[str] = ()
    line_columns: Sequence[str] = ()
    nation_columns: Sequence[str] = ()


def dimension_of(src: SourceFrames, opts: ChainOptions) -> DataFrame:
    dim = supply_dimension(src.part, src.partsupp, src.supplier, src.nation, opts.word, opts.part_columns, opts.nation_columns)
    return dim if opts.part_name else dim.drop("p_name")


def _part_keys(src: SourceFrames, opts: ChainOptions) -> DataFrame | None:
    return None if opts.word is None else matching_parts(src.part, opts.word).select("p_partkey")


def matched_lines(src: SourceFrames, opts: ChainOptions) -> DataFrame:
    """Lines joined to the supply dimension (no order date yet)."""
    return join_lines(dimension_of(src, opts), src.lineitem, opts.strategy, opts.line_columns, part_keys=_part_keys(src, opts))


def enriched_lines(src: SourceFrames, opts: ChainOptions) -> DataFrame:
    """Matched lines with the order key and date."""
    return with_order_date(matched_lines(src, opts), src.orders, opts.line_columns)


def profit_lines(src: SourceFrames, opts: ChainOptions) -> DataFrame:
    """Enriched lines with profit_margin."""
    return with_profit(enriched_lines(src, opts))


def lines_with_lowest_cost(src: SourceFrames, opts: ChainOptions) -> DataFrame:
    """Profit lines with ``lowest_cost``, the least known unit cost in any offer of the line's part."""
    keys = matching_parts(src.part, opts.word).select(F.col("p_partkey").alias("_part"))
    offers = keys.join(src.partsupp, F.col("_part") == F.col("ps_partkey"))
    lowest = offers.groupBy("_part").agg(F.min("ps_supplycost").alias("lowest_cost"))
    dim = dimension_of(src, opts)
    dim = dim.join(lowest, F.col("p_partkey") == F.col("_part")).select(*dim.columns, "lowest_cost")
    return with_profit(with_order_date(join_lines(dim, src.lineitem, opts.strategy, part_keys=_part_keys(src, opts)), src.orders))


def distinct_copy_profit_lines(src: SourceFrames, opts: ChainOptions) -> DataFrame:
    """Profit lines in which exact copies of order lines and of order headers stand once.

    ``copies`` tells how often the plain report counts the line. Only lines whose
    (part, supplier) pair is in the dimension are compared. When the measured pairs
    fit, they are broadcast and no line is shuffled for it. Otherwise the lines are
    reduced to those of matching parts and few others, and shuffled with the needed
    columns and a fingerprint of the rest. Offers keep their copies, as in the report.
    """
    dim = dimension_of(src, opts)
    pairs = dim.select(F.col("p_partkey").alias("_pk"), F.col("ps_suppkey").alias("_sk")).distinct()
    pairs_side, taken = choose_broadcast(pairs, opts.strategy)
    on = (F.col("l_partkey") == F.col("_pk")) & (F.col("l_suppkey") == F.col("_sk"))
    needed = list(dict.fromkeys([*LINE_MEASURES, "l_suppkey", *opts.line_columns]))
    part_keys = _part_keys(src, opts)
    lines = src.lineitem if taken != "planner" or part_keys is None else lines_of_parts(src.lineitem, part_keys)
    # each pair is there once, so the inner join keeps lines as a semi-join would; Spark would run that before the fingerprint
    found = with_fingerprint(lines, needed).join(pairs_side, on, "left_semi" if taken == "broadcast" else "inner")
    lines = count_equal(found.drop("_pk", "_sk"), "_line_copies")
    orders = counted_copies(src.orders, ["o_orderkey", "o_orderdate"], "_order_copies")
    limit = 0 if taken == "planner" else None  # the dimension is never smaller than its pairs, so it needs no measuring
    matched = join_lines(dim, lines, opts.strategy, (*opts.line_columns, "_line_copies"), limit)
    dated = with_profit(with_order_date(matched, orders, opts.line_columns, ["_order_copies"]))
    return dated.withColumn("copies", F.col("_line_copies") * F.col("_order_copies")).drop("_line_copies", "_order_copies")


def word_profit_lines(src: SourceFrames, words: Sequence[str], strategy: str = "auto") -> DataFrame:
    """Profit lines for several words in one plan, tagged with ``word``."""
    dim = word_supply_dimension(src.part, src.partsupp, src.supplier, src.nation, words)
    return with_profit(with_order_date(join_lines(dim, src.lineitem, strategy), src.orders))
