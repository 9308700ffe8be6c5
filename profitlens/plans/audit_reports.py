"""Data-quality audits over a source location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens import DEFAULT_WORD
from profitlens.operators import audits, reports
from profitlens.operators.supply import matching_parts, offers_of_parts
from profitlens.plans.chain import ChainOptions, matched_lines, profit_lines
from profitlens.sources.tables import SourceLocation, load_sources


def offer_cost_spread(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Per part: offers, suppliers and min, max and mean unit cost."""
    return audits.offer_cost_spread(load_sources(spark, source).partsupp)


def cheapest_offer_per_part(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Per part, the supplier or suppliers with the lowest unit cost."""
    return audits.cheapest_offers(load_sources(spark, source).partsupp)


CANDIDATE_WORDS = ("green", "Green", "GREEN", "een", "rose", "gr_en", "%green%", "")


def part_word_match_counts(spark: SparkSession, source: SourceLocation | str, words: Sequence[str] = CANDIDATE_WORDS) -> DataFrame:
    """How many parts each candidate word selects."""
    return audits.word_match_counts(load_sources(spark, source).part, words)


def lines_without_offer(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Lines the report drops because their part-supplier pair has no offer."""
    src = load_sources(spark, source)
    return audits.lines_without_offer(src.lineitem, src.partsupp)


def lines_without_order(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Lines whose order key is NULL or unknown."""
    src = load_sources(spark, source)
    return audits.lines_without_order(src.lineitem, src.orders)


def duplicate_offer_pairs(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Part-supplier pairs offered by more than one offer row."""
    return audits.duplicate_offer_pairs(load_sources(spark, source).partsupp)


def duplicate_lines(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Order lines stored more than once as exact copies."""
    return audits.duplicate_lines(load_sources(spark, source).lineitem)


def null_measure_lines(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Matched lines with a NULL profit and the operands that caused it."""
    return audits.null_measure_lines(profit_lines(load_sources(spark, source), ChainOptions(word=word)))


def nation_name_collisions(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Nation names shared by several nation keys."""
    return audits.nation_name_collisions(load_sources(spark, source).nation)


def late_line_arrivals(spark: SparkSession, source: SourceLocation | str, days: int = 7) -> DataFrame:
    """Lines that arrived more than ``days`` days after they shipped."""
    return audits.late_line_arrivals(load_sources(spark, source).lineitem, days)


#: The steps of the profit chain whose rows are counted, in their order.
CHAIN_STAGES = ("matching_parts", "offers", "suppliers", "nations", "lines", "orders")


def join_drop_audit(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Row count after each stage of the chain, from the matching parts to the lines with an order."""
    src = load_sources(spark, source)
    parts = matching_parts(src.part, word)
    lines = matched_lines(src, ChainOptions(word=word, part_name=False))
    counts = parts.agg(F.lit("matching_parts").alias("stage"), F.count(F.lit(1)).alias("row_count"))
    counts = counts.unionByName(audits.offer_counts(offers_of_parts(parts, src.partsupp), src.supplier, src.nation))
    counts = counts.unionByName(audits.line_and_order_counts(lines, src.orders))
    order = F.array_position(F.array(*[F.lit(stage) for stage in CHAIN_STAGES]), F.col("stage"))
    return counts.select(order.cast("int").alias("stage_order"), "stage", "row_count")


def report_reconciliation(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """One row checking that the report's totals add up to the line profits behind it."""
    return reports.reconciliation(profit_lines(load_sources(spark, source), ChainOptions(word=word, part_name=False)))
