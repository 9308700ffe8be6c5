"""Checks on the sources before and around the job: schemas and row counts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.sources.tables import JOB_COLUMNS, JOB_TABLES, SourceFrames, SourceLocation

SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("data_type", T.StringType(), True),
    ]
)


#: Spark's conditions for a table, schema or path that does not exist.
_ABSENT = ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND", "PATH_NOT_FOUND")


class MissingSourceColumns(ValueError):
    """A source table or a column the job needs is missing."""


def _table_schema(spark: SparkSession, location: SourceLocation, table: str) -> T.StructType | None:
    try:
        return location.read(spark, table).schema
    except AnalysisException as err:
        if err.getCondition() in _ABSENT:
            return None
        raise


def source_schema_rows(
    spark: SparkSession, where: SourceLocation | str, table_names: dict[str, str] | None = None
) -> list[tuple[str, str, bool, str | None]]:
    """For each required (table, column): whether it exists and its short type name.

    Only schemas are read (catalog metadata or one Parquet footer), no rows.
    """
    location = SourceLocation.of(where)
    names = {**JOB_TABLES, **(table_names or {})}
    rows = []
    for role, columns in JOB_COLUMNS.items():
        table = names[role]
        schema = _table_schema(spark, location, table)
        types = {f.name: f.dataType.simpleString() for f in schema.fields} if schema is not None else {}
        for column in columns:
            rows.append((table, column, column in types, types.get(column)))
    return rows


def source_schema_check(
    spark: SparkSession, where: SourceLocation | str, table_names: dict[str, str] | None = None
) -> DataFrame:
    """One row per required (table_name, column_name) with present and data_type."""
    return spark.createDataFrame(source_schema_rows(spark, where, table_names), SCHEMA_CHECK_SCHEMA)


def require_source_columns(
    spark: SparkSession, where: SourceLocation | str, table_names: dict[str, str] | None = None
) -> None:
    """Stop before any row is read when a required table or column is missing."""
    missing = [f"{t}.{c}" for t, c, present, _ in source_schema_rows(spark, where, table_names) if not present]
    if missing:
        raise MissingSourceColumns("missing source columns: " + ", ".join(missing))


def source_row_counts(sources: SourceFrames) -> DataFrame:
    """Row count of each of the six sources as (table_name, row_count), copies included.

    One Spark job: the six global counts are branches of a single union, each a
    partial count per task followed by a one-row merge.
    """
    counts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(role).alias("table_name"), F.col("row_count")
        )
        for role, frame in sources.job_items()
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def register_parquet_tables(
    spark: SparkSession,
    folder: str,
    namespace: str,
    tables: list[str] | None = None,
) -> None:
    """Publish the Parquet datasets of a folder as external catalog tables.

    Creates ``namespace`` when absent and one table per dataset pointing at the
    stored files; nothing is copied. Existing tables are kept and their list of
    files is read anew, so files added since count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    location = SourceLocation(folder=folder)
    for table in tables or [*JOB_TABLES.values()]:
        path = location.path_of(table).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.`{table}` USING parquet LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {namespace}.`{table}`")
