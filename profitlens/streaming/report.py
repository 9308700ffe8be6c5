"""Keeping the nation-year report current while lines stream in.

The report is a streaming aggregation whose running sums live in the state
store under the checkpoint folder. After each micro-batch the complete report
(one row per nation and year, a few kilobytes) is written to a new folder, and
the target table is turned to it, so readers always find a whole report.
Replaying a batch after a failure writes the same report again, and restarts
resume from the recorded offsets and state, so every stored line counts
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitlens import DEFAULT_WORD
from profitlens.operators.reports import profit_by_nation_year
from profitlens.plans.publish import remove_folder, scratch_table, turn_table, write_report_files
from profitlens.sources.tables import SourceFrames, load_sources
from profitlens.streaming.lines import read_line_stream, stored_lines, stream_profit_lines


#: Reports that a running query leaves behind the current one, for readers that have begun with them.
KEPT_REPORTS = 2


def start_profit_report(
    line_stream: DataFrame,
    sources: SourceFrames,
    table: str,
    checkpoint_path: str,
    word: str = DEFAULT_WORD,
    available_now: bool = True,
    processing_time: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start the streaming report; ``table`` always shows the latest complete report.

    Its files lie under ``path``, or else beside the tables of its database. Of the reports
    that this query wrote itself, all but the latest and ``KEPT_REPORTS`` before it are removed.
    """
    report = profit_by_nation_year(stream_profit_lines(line_stream, sources, word))

    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        written.append(write_report_files(batch, table, path, "parquet"))
        turn_table(batch.sparkSession, table, written[-1], batch.dtypes, "parquet")
        while len(written) > KEPT_REPORTS + 1:
            remove_folder(batch.sparkSession, written.pop(0))

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"profit_report_{abs(hash(table)) % 10**8}")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def streaming_profit_by_nation_year(spark: SparkSession, folder: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Stream the folder's order lines through the report until all are processed; return the stored report.

    Progress, and the files of a new table for the report, lie in the shared work folder.
    """
    table, work = scratch_table(spark, "stream-report")
    stream = read_line_stream(spark, stored_lines(folder))
    query = start_profit_report(stream, load_sources(spark, folder), table, f"{work}/checkpoint", word, path=f"{work}/report")
    query.awaitTermination()
    return spark.table(table)
