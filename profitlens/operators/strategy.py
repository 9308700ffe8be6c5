"""Physical choices that Catalyst cannot make well on its own.

Broadcasting a side of a join avoids shuffling the other, large side, but only
pays when the broadcast side is small. Spark's static estimate is useless for
a side that is itself the result of joins (it multiplies the inputs' sizes),
so before broadcasting such a side we measure an upper bound of its rows'
in-memory size. The check reads the side's partitions a few at a time and
stops as soon as the bound passes the threshold, so a side far too large to
broadcast costs a handful of tasks rather than a full pass. Only a side whose
size is within the session's broadcast threshold is broadcast; any other is
joined by a shuffle, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_JOIN_STRATEGIES = ("auto", "broadcast", "shuffle")

_GROUP_WORDS = 16  # 64-bit words in a row of the table of bits
_GROUP_BYTES = 56 + 8 * _GROUP_WORDS  # in-memory bytes of such a row: key, array header and hash entry besides the words
_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def parse_bytes(text: str) -> int:
    """Parse a Spark size setting such as ``10485760b`` or ``10MB``."""
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"not a size: {text!r}")
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; negative when broadcasting is off."""
    return parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))


@dataclass(frozen=True)
class FrameSize:
    """Exact row count and an upper bound of the rows' in-memory bytes."""

    rows: int
    bytes: int


def _variable_bytes(field: T.StructField) -> Column | None:
    dt = field.dataType
    c = F.col(f"`{field.name}`")
    if isinstance(dt, (T.StringType, T.BinaryType)):
        # variable-length data is word aligned in an UnsafeRow
        return F.coalesce(F.ceil(F.octet_length(c) / F.lit(8)) * F.lit(8), F.lit(0))
    if isinstance(dt, T.DecimalType) and dt.precision > 18:
        return F.lit(16)
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
        inner = dt.elementType.fields
        if not any(isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)) for f in inner):
            # an offset, null bits and at most two words for each field
            return F.coalesce(F.size(c) * F.lit(16 + 16 * len(inner)), F.lit(0)) + F.lit(16)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        raise TypeError(f"cannot bound the size of nested column {field.name}")
    return None


def _row_bytes(df: DataFrame) -> tuple[int, Column]:
    """Fixed bytes per row and an expression for each row's variable-length bytes."""
    fields = df.schema.fields
    fixed = 8 * (len(fields) + (len(fields) + 63) // 64) + 16  # field slots, null bits, hash entry
    variable = [v for v in (_variable_bytes(f) for f in fields) if v is not None]
    return fixed, reduce(lambda a, b: a + b, variable) if variable else F.lit(0)


def measure_frame(df: DataFrame) -> FrameSize:
    """Measure a whole DataFrame with one aggregate job (partial sums per task, one merge)."""
    fixed, variable = _row_bytes(df)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(variable).alias("v")).first()
    rows = int(row["n"])
    return FrameSize(rows=rows, bytes=rows * fixed + int(row["v"] or 0))


def fits_within(df: DataFrame, limit: int) -> bool:
    """Whether the upper bound of the frame's in-memory bytes is at most ``limit``.

    Every row takes at least the fixed bytes, so a frame within the limit has
    at most ``limit // fixed`` rows. Spark's incremental ``take`` reads one
    partition, then four times as many, and so on, until it has that many rows
    plus one or has read every partition. Only one number per row reaches the
    driver, and never more rows than a broadcast of the frame would hold. A
    frame too large to broadcast is rejected after its first few partitions.
    """
    if limit <= 0:
        return False
    fixed, variable = _row_bytes(df)
    max_rows = limit // fixed
    rows = df.select(variable.cast("long").alias("v")).take(max_rows + 1)
    if len(rows) > max_rows:
        return False
    return len(rows) * fixed + sum(r["v"] or 0 for r in rows) <= limit


def choose_broadcast(
    small: DataFrame, strategy: str = "auto", limit: int | None = None
) -> tuple[DataFrame, str]:
    """Return the side to join with and the strategy taken.

    ``broadcast`` trusts the caller; ``shuffle`` forbids broadcasting; ``auto``
    broadcasts only after checking the side's size is within ``limit`` (default: the
    session's broadcast threshold) and otherwise leaves the join to the planner.
    """
    if strategy not in FACT_JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {FACT_JOIN_STRATEGIES}, not {strategy!r}")
    if strategy == "broadcast":
        return F.broadcast(small), "broadcast"
    if strategy == "shuffle":
        return small.hint("merge"), "shuffle"
    cap = broadcast_limit(small.sparkSession) if limit is None else limit
    if fits_within(small, cap):
        return F.broadcast(small), "broadcast"
    return small, "planner"


def with_likely_keys(rows: DataFrame, column: str, keys: DataFrame, limit: int | None = None) -> DataFrame:
    """The rows whose ``column`` is in ``keys`` (one column) and some others, for an exact join to follow.

    For keys that are too many to broadcast. Each key marks one bit, chosen by its hash,
    in a table of bits that takes at most ``limit`` bytes (default: the session's
    broadcast threshold). The table is broadcast, and rows whose bit is not marked are
    dropped. The more keys, the more other rows stay; a row with a listed key always does.
    """
    cap = broadcast_limit(rows.sparkSession) if limit is None else limit
    groups = cap // _GROUP_BYTES
    if groups <= 0:
        return rows

    def place(key: Column) -> tuple[Column, Column, Column]:
        hashed = F.xxhash64(key.try_cast("long"))  # equal keys of different integer types get the same bit
        bit = F.shiftrightunsigned(hashed, 54).cast("int")  # 0 to 1023
        return F.pmod(hashed, F.lit(groups)), F.shiftright(bit, 6), bit.bitwiseAND(63)

    group, word, bit = place(F.col(f"`{keys.columns[0]}`"))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = keys.select(group.alias("_group"), word.alias("_word"), mark.alias("_mark")).repartition("_group")
    words = [F.bit_or(F.when(F.col("_word") == i, F.col("_mark"))) for i in range(_GROUP_WORDS)]
    marked = marks.groupBy("_group").agg(F.array(*words).alias("_words"))
    group, word, bit = place(F.col(f"`{column}`"))
    on = (group == F.col("_group")) & (F.getbit(F.get("_words", word), bit) == 1)
    return rows.join(F.broadcast(marked), on, "left_semi")


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str,
    salt_cols: list[str],
    salt_buckets: int = 64,
) -> DataFrame:
    """Exact top-k rows per group, ranked 1..k without gaps, in two bounded steps.

    ``order_cols`` must order each group totally. The first step ranks inside
    (group, hash(salt_cols) mod salt_buckets) buckets and keeps k rows each, so
    one huge group is spread over many tasks; the second ranks the at most
    k x salt_buckets survivors of each group. The global top k of a group is
    always among the top k of its buckets, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_bucket_rank", F.row_number().over(first))
        .where(F.col("_bucket_rank") <= k)
        .drop("_bucket", "_bucket_rank")
    )
    second = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(second)).where(F.col(rank_col) <= k)
