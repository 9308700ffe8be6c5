"""Pricing order lines as soon as both the line and its order are there, whichever comes first.

Lines and orders are both streams. Each side waits in the join's state under
the checkpoint folder until the other arrives. Lines of other parts are dropped
before that, so only lines that can be priced wait. State is kept in RocksDB, on
the executors' disks, as an order may still come, or come again, at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitlens import DEFAULT_WORD
from profitlens.sources.scratch import fresh_work_path
from profitlens.sources.tables import SourceFrames, load_sources
from profitlens.streaming.lines import read_line_stream, stored_lines, stream_profit_lines

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_waiting_line_sink(
    line_stream: DataFrame,
    order_stream: DataFrame,
    sources: SourceFrames,
    output_path: str,
    checkpoint_path: str,
    word: str = DEFAULT_WORD,
) -> StreamingQuery:
    """Start appending each line of a matching part to ``output_path`` once its order is known, with its profit.

    Every copy of a line meets every copy of its order. Lines without an order key wait for nothing.
    """
    keyed = line_stream.where("l_orderkey is not null")
    lines = stream_profit_lines(keyed, sources.replace(orders=order_stream), word)
    spark = line_stream.sparkSession
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the store that it is started with
    try:
        return (
            lines.writeStream.format("parquet")
            .outputMode("append")
            .option("path", output_path)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)


def streaming_lines_before_orders(
    spark: SparkSession, folder: str, word: str = DEFAULT_WORD, work_path: str | None = None
) -> DataFrame:
    """Stream the folder's order lines and orders into a profit-line folder; return what it holds.

    Running again with the same ``work_path`` goes on where the last run stopped.
    """
    work = work_path or fresh_work_path(spark, "stream-arrivals")
    lines, orders = (read_line_stream(spark, stored_lines(folder, t), table=t) for t in ("order_lines", "order_headers"))
    query = start_waiting_line_sink(lines, orders, load_sources(spark, folder), f"{work}/lines", f"{work}/checkpoint", word)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/lines")
