"""Orders and lines stored by order key, so that they meet without moving.

Dating the lines is the join that every report repeats, and both of its sides grow with the
data. Stored in equal buckets of the order key, each bucket of lines meets its
orders in one task and neither table is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens import DEFAULT_WORD
from profitlens.operators.reports import profit_by_nation_year
from profitlens.plans.chain import ChainOptions, profit_lines
from profitlens.plans.publish import scratch_table
from profitlens.sources.tables import SourceFrames, SourceLocation, load_sources


def store_in_buckets(frame: DataFrame, key: str, table: str, path: str, buckets: int) -> DataFrame:
    """Store ``frame`` as the new ``table`` in ``buckets`` sorted files by ``key``; return the table."""
    placed = frame.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    placed.option("path", path).format("parquet").saveAsTable(table)
    return frame.sparkSession.table(table)


def store_by_order(sources: SourceFrames, buckets: int | None = None) -> SourceFrames:
    """The same sources with lines and orders stored by order key, in new tables under the shared work folder.

    Without ``buckets`` there are as many as the session has shuffle partitions. A bucket is read by one task, so
    its lines should fit one executor's share of memory.
    """
    spark = sources.orders.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines, orders = (
        store_in_buckets(frame, key, *scratch_table(spark, f"{label}_by_order"), buckets)
        for frame, key, label in ((sources.lineitem, "l_orderkey", "lines"), (sources.orders, "o_orderkey", "orders"))
    )
    return sources.replace(lineitem=lines, orders=orders)


def profit_from_tables_by_order(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The report from lines and orders that are stored by order key first."""
    sources = store_by_order(load_sources(spark, source))
    return profit_by_nation_year(profit_lines(sources, ChainOptions(word=word, part_name=False)))
