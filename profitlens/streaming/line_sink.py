"""Appending each arriving line of a matching part, with its profit, to a Parquet folder.

The file sink commits every micro-batch in a metadata log next to the data;
readers see only committed files and a replayed batch is never committed
twice, so the folder holds each line exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitlens import DEFAULT_WORD
from profitlens.sources.scratch import fresh_work_path
from profitlens.sources.tables import SourceFrames, load_sources
from profitlens.streaming.lines import read_line_stream, stored_lines, stream_profit_lines


def start_line_profit_sink(
    line_stream: DataFrame,
    sources: SourceFrames,
    output_path: str,
    checkpoint_path: str,
    word: str = DEFAULT_WORD,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending profit lines to ``output_path``."""
    lines = stream_profit_lines(line_stream, sources, word)
    return (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=available_now)
        .start()
    )


def streaming_enriched_lines_sink(
    spark: SparkSession,
    folder: str,
    word: str = DEFAULT_WORD,
    work_path: str | None = None,
) -> DataFrame:
    """Stream the folder's order lines into a profit-line folder; return what it holds."""
    work = work_path or fresh_work_path(spark, "stream-lines")
    stream = read_line_stream(spark, stored_lines(folder))
    query = start_line_profit_sink(stream, load_sources(spark, folder), f"{work}/lines", f"{work}/checkpoint", word)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/lines")
