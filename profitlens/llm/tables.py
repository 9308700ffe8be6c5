"""Reading the text tables and keeping intermediate results where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens.sources.scratch import fresh_work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

#: Most tasks that rows naming work are dealt to.
MOST_TASKS = 10_000


def spread(work: DataFrame, *keys: str) -> DataFrame:
    """Stored rows that each name work of a task's size, such as a file range, dealt to about a task each.

    Such rows are tiny, so adaptive execution would bring them all to one task if
    their number of partitions were left open.
    """
    return work.repartition(min(max(work.count(), 1), MOST_TASKS), *keys)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a new table in the shared work folder and read back.

    Later steps start from the stored rows, so neither a lost executor nor a
    second use computes them again.
    """
    path = fresh_work_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
