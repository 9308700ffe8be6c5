"""The filtered supply dimension: matching parts with their offers, suppliers and nations.

Parts are filtered first, before any join, so the name test reaches the Parquet
scan and only matching parts meet the offers. The three dimension joins are
inner equality joins: NULL or unknown keys drop a row and repeated keys
multiply it. Their strategy is left to Catalyst and adaptive execution, which
broadcast a side only when its estimated or measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.measures import name_contains

DIMENSION_COLUMNS = ("p_partkey", "p_name", "ps_suppkey", "ps_supplycost", "s_nationkey", "n_name")


def matching_parts(part: DataFrame, word: str | None, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parts whose name contains ``word`` (every part when ``word`` is None), key and name first."""
    parts = part if word is None else part.where(name_contains("p_name", word))
    return parts.select("p_partkey", "p_name", *extra_columns)


def parts_by_words(part: DataFrame, words: Sequence[str], extra_columns: Sequence[str] = ()) -> DataFrame:
    """One row per (word, part) for each listed word the part name contains.

    A single scan of the parts serves every word: the OR of the substring tests
    is pushed to the scan, then each part is tagged with the words it contains.
    Repeated words count once.
    """
    unique = list(dict.fromkeys(words))
    if not unique:
        raise ValueError("give at least one word")
    any_word = reduce(lambda a, b: a | b, [name_contains("p_name", w) for w in unique])
    candidates = F.array(*[F.lit(w) for w in unique])
    return (
        part.where(any_word)
        .select(
            F.explode(F.filter(candidates, lambda w: F.col("p_name").contains(w))).alias("word"),
            "p_partkey",
            "p_name",
            *extra_columns,
        )
    )


def offers_of_parts(parts: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Each part with each of its offer rows (join on ps_partkey = p_partkey)."""
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    return parts.join(offers, F.col("p_partkey") == F.col("ps_partkey"), "inner").select(
        *parts.columns, "ps_partkey", "ps_suppkey", "ps_supplycost"
    )


def with_supplier(offers: DataFrame, supplier: DataFrame) -> DataFrame:
    """Attach the supplier's stored nation key (join on s_suppkey = ps_suppkey)."""
    suppliers = supplier.select("s_suppkey", "s_nationkey")
    return offers.join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"), "inner").select(
        *offers.columns, "s_suppkey", "s_nationkey"
    )


def with_nation(offers: DataFrame, nation: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Attach the nation name (join on n_nationkey = s_nationkey)."""
    nations = nation.select("n_nationkey", "n_name", *extra_columns)
    return offers.join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "inner").select(
        *offers.columns, "n_name", *extra_columns
    )


def supply_dimension(
    part: DataFrame,
    partsupp: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    word: str | None,
    part_columns: Sequence[str] = (),
    nation_columns: Sequence[str] = (),
) -> DataFrame:
    """Offers of matching parts with cost, supplier nation key and nation name.

    Columns: p_partkey, p_name, ps_suppkey, ps_supplycost, s_nationkey, n_name,
    then any requested extra part and nation columns.
    """
    parts = matching_parts(part, word, part_columns)
    joined = with_nation(with_supplier(offers_of_parts(parts, partsupp), supplier), nation, nation_columns)
    return joined.select(*DIMENSION_COLUMNS, *part_columns, *nation_columns)


def word_supply_dimension(
    part: DataFrame,
    partsupp: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    words: Sequence[str],
) -> DataFrame:
    """The supply dimension for several words at once, tagged with ``word``."""
    parts = parts_by_words(part, words)
    joined = with_nation(with_supplier(offers_of_parts(parts, partsupp), supplier), nation)
    return joined.select("word", *DIMENSION_COLUMNS)
