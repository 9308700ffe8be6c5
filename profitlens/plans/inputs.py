"""Reading and checking the sources at a location: scans, schema check, row counts.

``source`` is a Parquet folder path or a :class:`SourceLocation`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from profitlens.sources import checks
from profitlens.sources.tables import (
    JOB_TABLES,
    SourceLocation,
    job_schema,
    load_sources,
    read_catalog_table,
    read_parquet_folder,
)


def scan_role(spark: SparkSession, source: SourceLocation | str, role: str) -> DataFrame:
    """The columns the job needs from one source, with their declared types.

    A missing column is an error. A Parquet folder is read with the declared
    schema and only those columns are decoded. A catalog table must already
    carry the declared types; nothing is cast, so nothing can be rounded.
    """
    location = SourceLocation.of(source)
    table = JOB_TABLES[role]
    declared = job_schema(role)
    stored = location.read(spark, table)
    missing = [f"{table}.{name}" for name in declared.fieldNames() if name not in stored.columns]
    if missing:
        # a declared schema would turn them into NULLs
        raise checks.MissingSourceColumns("missing source columns: " + ", ".join(missing))
    if location.folder is not None:
        return location.read(spark, table, declared)
    frame = stored.select(*declared.fieldNames())
    wrong = [f"{a.name}: {a.dataType.simpleString()}" for a, b in zip(frame.schema.fields, declared.fields) if a.dataType != b.dataType]
    if wrong:
        raise TypeError(f"{table} has undeclared types: {', '.join(wrong)}")
    return frame


def scan_lineitem(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Every order line with its keys and money columns as decimal(15,2)."""
    return scan_role(spark, source, "lineitem")


def scan_part(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Every part with key and name exactly as stored."""
    return scan_role(spark, source, "part")


def scan_supplier(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Every supplier with its stored nation key."""
    return scan_role(spark, source, "supplier")


def scan_partsupp(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Every offer row with part, supplier and unit cost; a missing table is an error."""
    return scan_role(spark, source, "partsupp")


def scan_orders(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Every order header with key and order date."""
    return scan_role(spark, source, "orders")


def scan_nation(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Every nation with key and name as stored."""
    return scan_role(spark, source, "nation")


def scan_parquet_folder(spark: SparkSession, folder: str, table: str = "part_catalog") -> DataFrame:
    """One table read from Parquet files in a folder, all stored columns."""
    return read_parquet_folder(spark, SourceLocation(folder=folder).path_of(table))


def folder_namespace(folder: str) -> str:
    """A catalog database name that stands for a Parquet folder."""
    return "src_" + hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def publish_folder(spark: SparkSession, folder: str, tables: list[str] | None = None) -> str:
    """Register a folder's tables in the session catalog; returns ``catalog.schema``."""
    namespace = folder_namespace(folder)
    checks.register_parquet_tables(spark, folder, namespace, tables or [*JOB_TABLES.values(), "region_codes"])
    return f"spark_catalog.{namespace}"


def scan_catalog_table(spark: SparkSession, folder: str, table: str = "nation_codes") -> DataFrame:
    """Read a table by ``catalog.schema.table`` after publishing the folder in the catalog."""
    catalog, schema = publish_folder(spark, folder, [table]).split(".")
    return read_catalog_table(spark, catalog, schema, table)


def source_schema_check(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Presence and type of each of the 17 columns the job reads."""
    return checks.source_schema_check(spark, source)


def source_row_counts(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Stored row count of each of the six sources."""
    return checks.source_row_counts(load_sources(spark, source))


__all__ = [
    "folder_namespace",
    "publish_folder",
    "scan_catalog_table",
    "scan_lineitem",
    "scan_nation",
    "scan_orders",
    "scan_parquet_folder",
    "scan_part",
    "scan_partsupp",
    "scan_role",
    "scan_supplier",
    "source_row_counts",
    "source_schema_check",
]
