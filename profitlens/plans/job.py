"""The whole profit job: check and read the sources, build the report, store it, preview it.

Run as ``run_profit_job(spark, JobSettings(...))``. The job:

1. rejects empty or non-string settings before touching any data;
2. checks that every source table and column it needs exists (schemas only);
3. reads the six sources by name from the source namespace;
4. optionally keeps the whole sources in memory and prints each one's row count;
5. builds the report and overwrites the target table with it, as one file;
6. prints up to 20 rows read back from the stored table, so the report is
   computed once;
7. releases anything it kept in memory.

The table turns to the new report once that is complete, so a run that stopped
at any point is repaired by running again, and a finished run is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens import DEFAULT_WORD
from profitlens.operators.reports import profit_by_nation_year
from profitlens.operators.strategy import FACT_JOIN_STRATEGIES
from profitlens.plans.chain import ChainOptions, profit_lines
from profitlens.plans.inputs import publish_folder
from profitlens.plans.publish import (
    in_one_file,
    materialize,
    scratch_table,
    stored_layout,
    table_format,
    write_report,
    write_report_files,
)
from profitlens.plans.profit_reports import profit_by_nation_year as report_at
from profitlens.sources.checks import require_source_columns, source_row_counts
from profitlens.sources.tables import SourceFrames, SourceLocation, load_sources

DEFAULT_TARGET = "profit_margin_by_nation_and_year"


def _non_empty(name: str, value: object) -> None:
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{name} must be a non-empty string, not {value!r}")


@dataclass(frozen=True)
class JobSettings:
    """Settings of one run. Strings are checked when the settings are made."""

    source_namespace: str
    word: str = DEFAULT_WORD
    target_table: str = DEFAULT_TARGET
    target_path: str | None = None
    output_format: str | None = None
    fact_join: str = "auto"
    preview_rows: int = 20

    def __post_init__(self) -> None:
        _non_empty("source_namespace", self.source_namespace)
        if not isinstance(self.word, str) or not self.word:  # a space is a word that names may contain
            raise ValueError(f"word must be a non-empty string, not {self.word!r}")
        _non_empty("target_table", self.target_table)
        if self.output_format is not None:
            _non_empty("output_format", self.output_format)
        if self.target_path is not None:
            _non_empty("target_path", self.target_path)
        if self.fact_join not in FACT_JOIN_STRATEGIES:
            raise ValueError(f"fact_join must be one of {FACT_JOIN_STRATEGIES}")


def keep_in_memory(sources: SourceFrames) -> SourceFrames:
    """The six whole sources, each kept (memory, spilling to disk) at first use."""
    kept = {name: frame.persist(StorageLevel.MEMORY_AND_DISK) for name, frame in sources.job_items()}
    return sources.replace(**kept)


def release(sources: SourceFrames) -> None:
    """Drop every kept source."""
    for _, frame in sources.job_items():
        frame.unpersist()


def print_row_counts(sources: SourceFrames) -> None:
    """Print ``name: count`` per source in the job's order, from one counting job.

    Over kept sources, the counting job also fills the memory copies.
    """
    counts = {row["table_name"]: row["row_count"] for row in source_row_counts(sources).collect()}
    for name, _ in sources.job_items():
        print(f"{name}: {counts[name]}")


def run_profit_job(spark: SparkSession, settings: JobSettings, diagnostics: bool = False) -> DataFrame:
    """Run the whole job and return the stored target table."""
    location = SourceLocation(namespace=settings.source_namespace)
    require_source_columns(spark, location)
    sources = load_sources(spark, location)
    if diagnostics:
        sources = keep_in_memory(sources)
    try:
        if diagnostics:
            print_row_counts(sources)
        lines = profit_lines(sources, ChainOptions(word=settings.word, strategy=settings.fact_join))
        write_report(profit_by_nation_year(lines), settings.target_table, settings.target_path, settings.output_format)
    finally:
        if diagnostics:
            release(sources)
    stored = spark.table(settings.target_table)
    stored.show(settings.preview_rows, truncate=False)
    return stored


def _run_settings(spark: SparkSession, folder: str, word: str, label: str) -> JobSettings:
    namespace = publish_folder(spark, folder)
    table, path = scratch_table(spark, label)
    return JobSettings(source_namespace=namespace, word=word, target_table=table, target_path=path)


def profit_job(spark: SparkSession, folder: str, word: str = DEFAULT_WORD) -> DataFrame:
    """The whole job over a Parquet folder published in the catalog, into a new table."""
    return run_profit_job(spark, _run_settings(spark, folder, word, "profit-job"))


def profit_job_diagnostics(spark: SparkSession, folder: str, word: str = DEFAULT_WORD) -> DataFrame:
    """The whole job with source row counts and kept sources."""
    return run_profit_job(spark, _run_settings(spark, folder, word, "profit-job-diag"), diagnostics=True)


def profit_job_rerun(spark: SparkSession, folder: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Run the job after a run that stopped between its write and the table's turn to it; return the table.

    The stopped run leaves its files behind, as a killed one would.
    """
    settings = _run_settings(spark, folder, word, "profit-job-rerun")
    write_report_files(report_at(spark, SourceLocation(settings.source_namespace), word), settings.target_table, settings.target_path)
    return run_profit_job(spark, settings)


def sink_default_format(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Store the report without naming a format while the session's default is ORC; return it with ``table_format``."""
    table, path = scratch_table(spark, "sink-default")
    before = spark.conf.get("spark.sql.sources.default")
    spark.conf.set("spark.sql.sources.default", "orc")
    try:
        write_report(report_at(spark, source, word), table, path)
    finally:
        spark.conf.set("spark.sql.sources.default", before)
    return spark.table(table).withColumn("table_format", F.lit(table_format(spark, table)))


def profit_report_cached(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """The report computed from sources kept in memory; nothing stays kept afterwards.

    The sources are kept and counted, the report is computed from the kept
    copies and stored in the shared work folder, then the copies are released
    and the stored report is returned.
    """
    sources = keep_in_memory(load_sources(spark, source))
    try:
        source_row_counts(sources).collect()
        report = profit_by_nation_year(profit_lines(sources, ChainOptions(word=word)))
        return materialize(in_one_file(report), "cached-report")
    finally:
        release(sources)


def sink_overwrite_table(spark: SparkSession, source: SourceLocation | str, first_word: str = "rose", word: str = DEFAULT_WORD) -> DataFrame:
    """Write the ``first_word`` report to a new table, overwrite it with the ``word`` report, read it back."""
    table, path = scratch_table(spark, "sink-overwrite")
    write_report(report_at(spark, source, first_word), table, path)
    write_report(report_at(spark, source, word), table, path)
    return spark.table(table)


def sink_empty_report(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD, empty_word: str = "gr_en") -> DataFrame:
    """Overwrite a stored report with an empty one; the table stays, empty, with its schema."""
    table, path = scratch_table(spark, "sink-empty")
    write_report(report_at(spark, source, word), table, path)
    write_report(report_at(spark, source, empty_word), table, path)
    return spark.table(table)


def sink_single_file(spark: SparkSession, source: SourceLocation | str, word: str = DEFAULT_WORD) -> DataFrame:
    """Write the report twice to one table; return its row, file and partition-column counts."""
    table, path = scratch_table(spark, "sink-single")
    report = report_at(spark, source, word)
    write_report(report, table, path)
    write_report(report, table, path)
    return stored_layout(spark, table)
