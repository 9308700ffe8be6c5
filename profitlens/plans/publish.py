"""Storing reports: a compact, unpartitioned table replaced wholly on each write.

Reports hold one row per nation and year, a few kilobytes. Partitioning them
would only create tiny files, so they are written as one data file. Scans, joins
and the whole aggregation run in parallel; only the finished rows meet in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.sources.scratch import fresh_work_path

#: Formats that keep plain files. Others have a log of their own, and replace a table in one step.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def new_table_folder(spark: SparkSession, table: str, path: str | None = None) -> str:
    """An unused folder for the next files of ``table``, under ``path`` or else beside the tables of its database."""
    if path is None:
        database = table.rpartition(".")[0] or spark.catalog.currentDatabase()
        path = f"{spark.catalog.getDatabase(database).locationUri}/{table.rpartition('.')[2]}-files"
    return f"{path.rstrip('/')}/report-{uuid.uuid4().hex}"


def in_one_file(report: DataFrame) -> DataFrame:
    """``report`` in one partition, which is written as one file.

    Its rows are shuffled once more, so each partition is still computed by a task of its
    own. ``coalesce(1)`` would compute all of them in one task, with the memory of all.
    """
    return report.repartition(1)


def write_report_files(report: DataFrame, table: str, path: str | None = None, output_format: str | None = None) -> str:
    """Write ``report`` as one file to a new folder for ``table``; return the folder. The table is left as it is."""
    folder = new_table_folder(report.sparkSession, table, path)
    writer = in_one_file(report).write
    (writer.format(output_format) if output_format else writer).save(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a report folder that ``write_report_files`` returned earlier in the same run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def turn_table(spark: SparkSession, table: str, folder: str, columns: list[tuple[str, str]], kind: str) -> None:
    """Point ``table`` at the complete files in ``folder``; create it when absent, or anew when its columns or format differ."""
    folder = folder.replace("'", "\\'")
    if spark.catalog.tableExists(table):
        if spark.table(table).dtypes == columns and table_format(spark, table) == kind:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.sql(f"REFRESH TABLE {table}")
            return
        spark.sql(f"DROP TABLE {table}")
    declared = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
    spark.sql(f"CREATE TABLE {table} ({declared}) USING {kind} LOCATION '{folder}'")


def write_table(frame: DataFrame, table: str, path: str | None = None) -> None:
    """Create ``table`` or replace it wholly with ``frame``, as Parquet files written in parallel.

    ``frame`` may be computed from the table itself: its files stay until the new ones are complete.
    """
    folder = new_table_folder(frame.sparkSession, table, path)
    frame.write.parquet(folder)
    turn_table(frame.sparkSession, table, folder, frame.dtypes, "parquet")


def write_report(report: DataFrame, table: str, path: str | None = None, output_format: str | None = None) -> None:
    """Create ``table`` or replace it wholly (rows and schema) with ``report`` as one file.

    Without ``output_format`` the session's default format is used. Plain files go to
    a new folder first, and the table is pointed at it once they are complete. So a
    run that stops on the way leaves the old report in place, the next run is
    not hindered by what it left, and readers find one report or the other.
    Folders of earlier reports stay until their owner removes them. Only a
    report with other columns or another format has the table made anew.
    """
    if not isinstance(table, str) or not table.strip():
        raise ValueError("the target table must be a non-empty string")
    spark = report.sparkSession
    kind = (output_format or spark.conf.get("spark.sql.sources.default")).lower()
    if kind not in FILE_FORMATS:
        writer = in_one_file(report).write.mode("overwrite").format(kind)
        (writer.option("path", path) if path else writer).saveAsTable(table)
        return
    folder = write_report_files(report, table, path, kind)
    turn_table(spark, table, folder, report.dtypes, kind)


def table_format(spark: SparkSession, table: str) -> str:
    """The format in which a table is stored, in lower case."""
    return _described(spark, table, "Provider").lower()


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    return _described(spark, table, "Location")


def _described(spark: SparkSession, table: str, what: str) -> str:
    # the details of the table come after its columns, one of which may have the same name
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == what).collect()[-1]["data_type"]


def stored_layout(spark: SparkSession, table: str) -> DataFrame:
    """One row: stored rows, data files behind the table and partition columns.

    File and partition counts come from catalog metadata; the row count is a
    distributed count.
    """
    stored = spark.table(table)
    files = len(stored.inputFiles())
    partition_columns = sum(1 for c in spark.catalog.listColumns(table) if c.isPartition)
    return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(files).cast("long").alias("data_files"), F.lit(partition_columns).cast("int").alias("partition_columns")
    )


def scratch_table(spark: SparkSession, label: str) -> tuple[str, str]:
    """The name of a new table, and a path for its files in the shared work folder."""
    path = fresh_work_path(spark, label)
    return "default." + path.rsplit("/", 1)[-1].replace("-", "_"), path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Cuts the lineage: the result no longer depends on the inputs' caches or on
    recomputation, and survives the loss of executors.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
