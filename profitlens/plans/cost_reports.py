"""Reports on what parts cost: over time, at best, and as a cause of changing profits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens import DEFAULT_WORD
from profitlens.operators import analytics, cost_history, reports
from profitlens.plans.chain import ChainOptions, lines_with_lowest_cost
from profitlens.sources.tables import SourceLocation, load_sources


def offer_cost_history(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """The cost history of every offer: runs of days with one cost that never overlap."""
    return cost_history.cost_history(load_sources(spark, source).costs)


def _lines_at_cost_in_force(spark: SparkSession, source: SourceLocation | str, word: str) -> DataFrame:
    src = load_sources(spark, source)
    return cost_history.lines_at_cost_in_force(src.part, src.costs, src.supplier, src.nation, src.lineitem, src.orders, word)


def profit_at_cost_in_force(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The report with each line priced at the unit cost in force on its order's date."""
    return reports.profit_by_nation_year(_lines_at_cost_in_force(spark, source, word))


def profit_change_causes(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Each nation's change in profit since the year before, split into prices, costs, quantities and range."""
    return analytics.change_causes(_lines_at_cost_in_force(spark, source, word))


def profit_at_lowest_cost(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The report beside what it would be at each part's lowest offered cost, and the gain."""
    return reports.profit_at_lowest_cost(lines_with_lowest_cost(load_sources(spark, source), ChainOptions(word=word, part_name=False)))
