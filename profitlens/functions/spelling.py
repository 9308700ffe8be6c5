"""The plain form of names, in which other case, accents, width and invisible characters make no difference."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.arrow_udf(T.StringType())
def _decomposed(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFKD")


def is_ascii(name: str) -> Column:
    """Whether a text holds ASCII characters only."""
    return F.octet_length(name) == F.char_length(name)


def with_plain_form(frame: DataFrame, name: str, plain: str) -> DataFrame:
    """``frame`` with ``plain``, the plain form of the column ``name``; a NULL name has none.

    It is the compatibility decomposition without marks and format characters, in
    lower case. An ASCII name only changes case, so just the others, usually few,
    pass through Python.
    """
    ascii_names = frame.where(is_ascii(name)).withColumn(plain, F.lower(name))
    bare = F.regexp_replace(_decomposed(name), r"[\p{M}\p{Cf}]", "")
    other = frame.where(~F.coalesce(is_ascii(name), F.lit(False))).withColumn(plain, F.lower(bare))
    return ascii_names.unionByName(other)
