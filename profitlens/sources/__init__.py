"""Reading the job's sources from a catalog or Parquet folders, and checking them."""

from profitlens.sources.checks import (
    MissingSourceColumns,
    register_parquet_tables,
    require_source_columns,
    source_row_counts,
    source_schema_check,
)
from profitlens.sources.scratch import fresh_work_path, shared_work_dir
from profitlens.sources.tables import (
    DECLARED_SCHEMAS,
    JOB_COLUMNS,
    JOB_TABLES,
    REGION_TABLE,
    SourceFrames,
    SourceLocation,
    job_schema,
    load_sources,
    read_catalog_table,
    read_parquet_folder,
)

__all__ = [
    "DECLARED_SCHEMAS",
    "JOB_COLUMNS",
    "JOB_TABLES",
    "REGION_TABLE",
    "MissingSourceColumns",
    "SourceFrames",
    "SourceLocation",
    "fresh_work_path",
    "job_schema",
    "load_sources",
    "read_catalog_table",
    "read_parquet_folder",
    "register_parquet_tables",
    "require_source_columns",
    "shared_work_dir",
    "source_row_counts",
    "source_schema_check",
]
