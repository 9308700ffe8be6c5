"""Order lines as a stream, and the static side they are enriched with.

Lines are read from a folder of Parquet files with a declared schema (a
stream cannot infer one). Parts, offers, suppliers, nations and orders stay
static: each micro-batch joins its new lines to them, with the same plan as
the batch report. Progress is kept in a checkpoint folder, so a restarted
query reads each file exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitlens.operators.facts import join_lines, with_order_date, with_profit
from profitlens.operators.supply import supply_dimension
from profitlens.sources.tables import DECLARED_SCHEMAS, SourceFrames


def stored_lines(folder: str, table: str = "order_lines") -> str:
    """A pattern for the order lines (or another table) of a source folder, be they one file or a folder of files.

    A stream lists the files that its path names; a pattern matches either layout.
    """
    return f"{folder.rstrip('/')}/{{{table}.parquet}}"


def read_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    table: str = "order_lines",
) -> DataFrame:
    """A stream of order lines from the Parquet files arriving in ``folder``, a path or a pattern of paths.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch. ``table`` names another table whose rows arrive there.
    """
    reader = spark.readStream.schema(DECLARED_SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_profit_lines(
    line_stream: DataFrame,
    sources: SourceFrames,
    word: str | None,
    strategy: str = "auto",
    line_columns: Sequence[str] = (),
) -> DataFrame:
    """Streamed lines of matching parts with cost, nation, order date and profit.

    The supply dimension is static; it is measured once when the query starts
    and broadcast when it fits, so micro-batches never shuffle lines for it.
    """
    dim = supply_dimension(sources.part, sources.partsupp, sources.supplier, sources.nation, word)
    matched = join_lines(dim, line_stream, strategy, line_columns)
    return with_profit(with_order_date(matched, sources.orders, line_columns))
