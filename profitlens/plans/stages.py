"""Each stage of the profit chain as a result of its own, over a source location.

Useful to inspect what the report is built from. ``source`` is a Parquet
folder path or a :class:`SourceLocation`; ``word`` selects parts by a literal,
case-sensitive substring of their name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens import DEFAULT_WORD
from profitlens.functions.measures import calendar_year
from profitlens.operators.facts import profit_components as components_of
from profitlens.operators.supply import matching_parts, offers_of_parts, with_supplier
from profitlens.plans.chain import ChainOptions, dimension_of, enriched_lines as enriched_of, matched_lines, profit_lines
from profitlens.sources.tables import SourceLocation, load_sources


def filter_part_name(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Parts whose name contains ``word``: p_partkey, p_name."""
    return matching_parts(load_sources(spark, source).part, word)


def filter_part_substring(spark: SparkSession, source: SourceLocation | str, word: str = "een") -> DataFrame:
    """The same test with a fragment of a word; it matches inside longer words."""
    return matching_parts(load_sources(spark, source).part, word)


def join_part_partsupp(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Each matching part with each of its offer rows."""
    src = load_sources(spark, source)
    return offers_of_parts(matching_parts(src.part, word), src.partsupp)


def join_supplier(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Offers of matching parts with the supplier's nation key."""
    src = load_sources(spark, source)
    return with_supplier(offers_of_parts(matching_parts(src.part, word), src.partsupp), src.supplier)


def supply_dimension(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Offers of matching parts with cost, nation key and nation name."""
    return dimension_of(load_sources(spark, source), ChainOptions(word=word))


def join_lineitem(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, strategy: str = "auto") -> DataFrame:
    """Lines of matching parts with their own supplier's cost and nation."""
    return matched_lines(load_sources(spark, source), ChainOptions(word=word, strategy=strategy))


def enriched_lines(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, strategy: str = "auto") -> DataFrame:
    """Matched lines with cost, nation and order date."""
    return enriched_of(load_sources(spark, source), ChainOptions(word=word, strategy=strategy))


def line_profit(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, strategy: str = "auto") -> DataFrame:
    """Matched lines with their profit amount."""
    return profit_lines(load_sources(spark, source), ChainOptions(word=word, strategy=strategy))


def profit_components(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Revenue and supply cost of each matched line."""
    return components_of(enriched_of(load_sources(spark, source), ChainOptions(word=word)))


def order_year(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Calendar year of each stored order header."""
    orders = load_sources(spark, source).orders
    return orders.select("o_orderkey", calendar_year("o_orderdate").alias("order_year"))
