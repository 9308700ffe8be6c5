"""Daily profit per supplier nation and ship day, closed after a lateness allowance.

Event time is midnight UTC of the ship date. The watermark trails the latest
ship day seen by ``lateness``; a day's row is emitted once the watermark
passes the day's end. A line that reached the platform later than ``lateness``
after its day's end does not count, however the lines are split into files.
State holds only the open days, so it stays bounded however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from profitlens import DEFAULT_WORD
from profitlens.functions.measures import utc_day_start
from profitlens.sources.scratch import fresh_work_path
from profitlens.sources.tables import SourceFrames, load_sources
from profitlens.streaming.lines import read_line_stream, stored_lines, stream_profit_lines

DEFAULT_LATENESS = "7 days"

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("ship_day", T.DateType()),
        T.StructField("s_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("total_profit", T.DecimalType(38, 4)),
        T.StructField("line_count", T.LongType()),
    ]
)


def daily_profit(line_stream: DataFrame, sources: SourceFrames, word: str = DEFAULT_WORD, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming daily profit: ship_day, s_nationkey, n_name, total_profit, line_count."""
    ship_time = utc_day_start("l_shipdate")
    closes = ship_time + F.expr(f"INTERVAL 1 DAY + INTERVAL {lateness}")
    in_time = line_stream.where(F.col("l_ingested_at").isNull() | (F.col("l_ingested_at") < closes))
    events = in_time.withColumn("ship_time", ship_time).withWatermark("ship_time", lateness)
    lines = stream_profit_lines(events, sources, word, line_columns=("ship_time",))
    days = lines.groupBy(F.window("ship_time", "1 day").alias("day"), "s_nationkey", "n_name").agg(
        F.sum("profit_margin").alias("total_profit"), F.count(F.lit(1)).alias("line_count")
    )
    ship_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / F.lit(86400)).cast("int"))
    return days.select(ship_day.alias("ship_day"), "s_nationkey", "n_name", "total_profit", "line_count")


def start_daily_profit(
    spark: SparkSession,
    landing_folder: str,
    sources: SourceFrames,
    output_path: str,
    checkpoint_path: str,
    word: str = DEFAULT_WORD,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Append each closed day to ``output_path`` as the landing folder's files arrive."""
    stream = read_line_stream(spark, landing_folder, max_files_per_trigger=max_files_per_trigger)
    return (
        daily_profit(stream, sources, word, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def streaming_daily_profit_watermark(
    spark: SparkSession,
    folder: str,
    word: str = DEFAULT_WORD,
    lateness: str = DEFAULT_LATENESS,
    work_path: str | None = None,
) -> DataFrame:
    """Stream the folder's order lines through the daily aggregate; return the closed days.

    Days still open when the input ends (within ``lateness`` of the newest
    ship day) are not yet emitted; later runs with the same ``work_path``
    close them as newer lines arrive.
    """
    work = work_path or fresh_work_path(spark, "stream-daily")
    query = start_daily_profit(
        spark, stored_lines(folder), load_sources(spark, folder), f"{work}/days", f"{work}/checkpoint", word, lateness,
        max_files_per_trigger=None,
    )
    query.awaitTermination()
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{work}/days")
