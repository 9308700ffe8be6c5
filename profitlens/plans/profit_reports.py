"""Profit reports over a source location.

Each function reads the sources lazily, builds the chain and returns the
report as a lazy DataFrame. ``word`` defaults to the job's word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitlens import DEFAULT_WORD
from profitlens.functions.measures import name_contains
from profitlens.functions.spelling import with_plain_form
from profitlens.operators import analytics, audits, reports, sampling
from profitlens.plans.chain import ChainOptions, distinct_copy_profit_lines, profit_lines, word_profit_lines
from profitlens.sources.tables import SourceLocation, load_sources


def _lines(spark: SparkSession, source: SourceLocation | str, word: str | None, **extra) -> DataFrame:
    return profit_lines(load_sources(spark, source), ChainOptions(word=word, **{"part_name": False, **extra}))


def profit_by_nation_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, strategy: str = "auto") -> DataFrame:
    """The report: total line profit of matching parts by supplier nation and order year."""
    return reports.profit_by_nation_year(_lines(spark, source, word, strategy=strategy))


def profit_by_nation_year_deduplicated(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The report with exact re-delivered copies of order lines and order headers counted once."""
    lines = distinct_copy_profit_lines(load_sources(spark, source), ChainOptions(word=word, part_name=False))
    return reports.profit_by_nation_year(lines)


def profit_margin_ratio_by_nation_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Profit, discounted revenue and their ratio per supplier nation and order year."""
    return reports.margin_ratio_by_nation_year(_lines(spark, source, word))


def profit_by_nation_year_sorted(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The report in presentation order: nation name, newest year first, nation key."""
    return analytics.presentation_order(profit_by_nation_year(spark, source, word))


def profit_all_parts(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """The report over every part, with no name filter."""
    return reports.profit_by_nation_year(_lines(spark, source, None))


WORD_LIST = ("green", "rose", "steel", "een")


def profit_by_word_list(spark: SparkSession, source: SourceLocation | str, words: Sequence[str] = WORD_LIST) -> DataFrame:
    """The report for several words in one plan, one block of rows per word."""
    return reports.profit_by_word(word_profit_lines(load_sources(spark, source), words))


def profit_by_region_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit by the supplier nation's region and order year."""
    src = load_sources(spark, source)
    lines = profit_lines(src, ChainOptions(word=word))
    return reports.profit_by_region_year(lines, src.nation, src.region)


def profit_by_nation_total(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit and line count per supplier nation over all years."""
    return reports.profit_by_nation_total(_lines(spark, source, word))


def profit_by_year_total(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit per order year, all nations together."""
    return reports.profit_by_year_total(_lines(spark, source, word))


def profit_rollup_nation_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Nation-year totals with nation subtotals and a grand total, tagged by level."""
    return reports.profit_rollup(_lines(spark, source, word))


def profit_by_supplier_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit and line count per supplier and order year."""
    return reports.profit_by_supplier_year(_lines(spark, source, word))


def profit_by_nation_month(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit per supplier nation and order month."""
    return reports.profit_by_nation_month(_lines(spark, source, word))


def profit_by_ship_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit per supplier nation and ship year of the line."""
    return reports.profit_by_ship_year(_lines(spark, source, word, line_columns=("l_shipdate",)))


def profit_by_part_type(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit and line count per part type and order year."""
    return reports.profit_by_part_type(_lines(spark, source, word, part_columns=("p_type",)))


def profit_per_order(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Total profit and line count per order."""
    return reports.profit_per_order(_lines(spark, source, word))


def loss_making_lines(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Matched lines that lose money."""
    return audits.loss_making_lines(_lines(spark, source, word))


def loss_nation_years(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Nation-years with a negative total."""
    return analytics.losing_nation_years(profit_by_nation_year(spark, source, word))


def distinct_parts_by_nation_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Exact distinct parts and orders and the line count per nation-year."""
    return reports.parts_and_orders_by_nation_year(_lines(spark, source, word))


def approx_distinct_parts_by_nation_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Approximate distinct parts per nation-year (HyperLogLog++)."""
    return reports.approx_parts_by_nation_year(_lines(spark, source, word))


def approx_line_profit_quantiles(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Approximate median and 90th percentile of line profit per supplier nation."""
    return reports.approx_profit_quantiles(_lines(spark, source, word))


def sampled_profit_estimate(
    spark: SparkSession,
    source: SourceLocation | str,
    word: str = DEFAULT_WORD,
    fraction: float = 0.1,
    seed: int = 17,
) -> DataFrame:
    """The report estimated from a Bernoulli sample of the lines, scaled up, with standard errors."""
    src = load_sources(spark, source)
    sampled = src.replace(lineitem=sampling.sample_lines(src.lineitem, fraction, seed))
    return sampling.estimate_profit_by_nation_year(profit_lines(sampled, ChainOptions(word=word)), fraction)


def profit_year_over_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Each nation-year beside the previous calendar year, with the change."""
    return analytics.year_over_year(profit_by_nation_year(spark, source, word))


def profit_share_within_year(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Each nation's share of the year's total profit."""
    return analytics.share_within_year(profit_by_nation_year(spark, source, word))


def cumulative_profit_by_nation(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Running total of each nation's profit over order years."""
    return analytics.cumulative_by_nation(profit_by_nation_year(spark, source, word))


def profit_trend_by_nation(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Least-squares yearly trend per nation and a forecast for the next year."""
    return analytics.profit_trend(profit_by_nation_year(spark, source, word))


def top_suppliers_per_nation(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, k: int = 5) -> DataFrame:
    """The k most profitable suppliers in each supplier nation."""
    return analytics.top_suppliers_per_nation(_lines(spark, source, word), k)


def top_parts_by_profit(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, k: int = 10) -> DataFrame:
    """The k matching parts that earned the most profit."""
    return analytics.top_parts_by_profit(_lines(spark, source, word, part_name=True), k)


def report_preview(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, rows: int = 20) -> DataFrame:
    """Print and return up to ``rows`` report rows.

    The rows are taken in presentation order, a total order, so the rows
    printed are the rows returned; Spark plans it as a top-k.
    """
    preview = analytics.presentation_order(profit_by_nation_year(spark, source, word)).limit(rows)
    preview.show(rows, truncate=False)
    return preview


def profit_late_arrival_changes(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, days: int = 7) -> DataFrame:
    """Nation-years whose total changes when lines that arrived more than ``days`` days late count."""
    lines = _lines(spark, source, word, line_columns=("l_shipdate", "l_ingested_at"))
    return reports.late_line_report_changes(lines, days)


def profit_copy_inflation(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Nation-years whose total differs once exact re-delivered copies of lines and orders count once."""
    lines = distinct_copy_profit_lines(load_sources(spark, source), ChainOptions(word=word, part_name=False))
    return reports.copy_inflation(lines)


def parts_missed_by_spelling(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Parts that the name filter misses only by their spelling, with their profit (NULL without a priced line).

    Their plain name contains ``word``, their stored name does not.
    """
    src = load_sources(spark, source)
    unmatched = src.part.select("p_partkey", "p_name").where(~name_contains("p_name", word))
    missed = with_plain_form(unmatched, "p_name", "plain_name").where(name_contains("plain_name", word)).drop("plain_name")
    lines = profit_lines(src.replace(part=missed.dropDuplicates(["p_partkey"])), ChainOptions(word=None, part_name=False))
    profits = reports.total_profit_by(lines, ["p_partkey"])
    return missed.join(profits, "p_partkey", "left")
