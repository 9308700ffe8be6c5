"""The whole job, its settings, the report sink and the source checks."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark import TaskContext

from profitlens.plans import inputs, job, stages
from profitlens.plans.publish import stored_layout, write_report, write_report_files
from profitlens.plans.profit_reports import profit_by_nation_year, report_preview
from profitlens.sources.checks import MissingSourceColumns, require_source_columns
from profitlens.sources.scratch import fresh_work_path
from profitlens.sources.tables import JOB_COLUMNS, JOB_TABLES, SourceLocation
from tests.edge_tables import EXPECTED_REPORT


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def no_cached_data(spark) -> bool:
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def new_target(spark):
    path = fresh_work_path(spark, "target")
    return "default.t_" + uuid.uuid4().hex[:12], path


@pytest.mark.parametrize(
    "field, value",
    [("source_namespace", ""), ("source_namespace", None), ("word", ""), ("word", 3), ("target_table", " "), ("target_table", None)],
)
def test_settings_reject_empty_or_non_string_values(field, value):
    settings = {"source_namespace": "spark_catalog.src", "word": "green", "target_table": "t"}
    settings[field] = value
    with pytest.raises(ValueError):
        job.JobSettings(**settings)


def test_job_stores_exactly_the_report_as_one_file(spark, edge_dir, capsys):
    namespace = inputs.publish_folder(spark, edge_dir)
    table, path = new_target(spark)
    settings = job.JobSettings(source_namespace=namespace, target_table=table, target_path=path)
    stored = job.run_profit_job(spark, settings)
    assert rows(stored) == sorted(EXPECTED_REPORT, key=repr)
    assert "ALPHA" in capsys.readouterr().out
    layout = stored_layout(spark, table).first()
    assert (layout.row_count, layout.data_files, layout.partition_columns) == (7, 1, 0)
    again = job.run_profit_job(spark, settings)
    assert rows(again) == sorted(EXPECTED_REPORT, key=repr)
    assert stored_layout(spark, table).first().data_files == 1


def test_diagnostics_print_counts_in_order_and_release_memory(spark, edge_dir, capsys):
    namespace = inputs.publish_folder(spark, edge_dir)
    table, path = new_target(spark)
    stored = job.run_profit_job(spark, job.JobSettings(namespace, target_table=table, target_path=path), diagnostics=True)
    out = capsys.readouterr().out.splitlines()
    counts = [line for line in out if ": " in line and line.split(": ")[0] in job_roles()]
    assert counts == ["lineitem: 17", "orders: 4", "part: 6", "supplier: 5", "nation: 5", "partsupp: 11"]
    assert rows(stored) == sorted(EXPECTED_REPORT, key=repr)
    assert no_cached_data(spark)


def job_roles():
    return {"lineitem", "orders", "part", "supplier", "nation", "partsupp"}


def test_kept_sources_are_whole_and_serve_the_report(spark, edge_dir):
    from profitlens.operators.reports import profit_by_nation_year as report_of
    from profitlens.plans.chain import ChainOptions, profit_lines
    from profitlens.sources.tables import load_sources

    kept = job.keep_in_memory(load_sources(spark, edge_dir))
    try:
        for name, frame in kept.job_items():
            assert frame.columns == getattr(load_sources(spark, edge_dir), name).columns
            assert frame.storageLevel.useMemory and frame.storageLevel.useDisk
        report = report_of(profit_lines(kept, ChainOptions()))
        assert "InMemoryRelation" in report._jdf.queryExecution().optimizedPlan().toString()
        assert rows(report) == sorted(EXPECTED_REPORT, key=repr)
    finally:
        job.release(kept)
    assert no_cached_data(spark)


def test_cached_report_equals_uncached_and_nothing_stays_cached(spark, edge_dir):
    cached = job.profit_report_cached(spark, edge_dir)
    assert rows(cached) == sorted(EXPECTED_REPORT, key=repr)
    assert no_cached_data(spark)


def test_overwrite_replaces_rows_and_empty_report_leaves_an_empty_table(spark, edge_dir):
    table, path = new_target(spark)
    write_report(profit_by_nation_year(spark, edge_dir), table, path)
    write_report(profit_by_nation_year(spark, edge_dir, "red"), table, path)
    assert rows(spark.table(table)) == [(0, "ALPHA", 1995, Decimal("9.0000"))]
    write_report(profit_by_nation_year(spark, edge_dir, "gr_en"), table, path)
    emptied = spark.table(table)
    assert emptied.count() == 0
    assert emptied.dtypes == [("s_nationkey", "int"), ("n_name", "string"), ("order_year", "int"), ("total_profit", "decimal(38,4)")]


def test_partitions_of_a_report_are_computed_in_a_task_each_and_stored_in_one_file(spark):
    def with_task(batches):
        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    table, path = new_target(spark)
    write_report(spark.range(0, 8, 1, 4).mapInPandas(with_task, "id long, task long"), table, path)
    assert stored_layout(spark, table).first()[:2] == (8, 1)
    assert spark.table(table).select("task").distinct().count() == 4


def test_missing_column_stops_before_reading(spark, edge_dir, tmp_path):
    folder = str(tmp_path)
    for table in ("part_catalog", "suppliers", "nation_codes", "order_lines", "order_headers"):
        spark.read.parquet(f"{edge_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    spark.read.parquet(f"{edge_dir}/part_offers.parquet").drop("ps_supplycost").write.parquet(f"{folder}/part_offers.parquet")
    with pytest.raises(MissingSourceColumns, match="part_offers.ps_supplycost"):
        require_source_columns(spark, SourceLocation(folder=folder))
    check = {(r.table_name, r.column_name): (r.present, r.data_type) for r in inputs.source_schema_check(spark, folder).collect()}
    assert len(check) == 17 and check[("part_offers", "ps_supplycost")] == (False, None)
    assert check[("order_lines", "l_quantity")] == (True, "decimal(15,2)")


@pytest.mark.parametrize("role", ["lineitem", "part", "supplier", "partsupp", "orders", "nation"])
def test_a_scan_without_a_needed_column_is_an_error(spark, edge_dir, tmp_path, role):
    table, column = JOB_TABLES[role], JOB_COLUMNS[role][-1]
    spark.read.parquet(f"{edge_dir}/{table}.parquet").drop(column).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(MissingSourceColumns, match=f"{table}.{column}"):
        getattr(inputs, f"scan_{role}")(spark, str(tmp_path))


def test_preview_prints_the_rows_it_returns(spark, edge_dir, capsys):
    shown = report_preview(spark, edge_dir, rows=3).collect()
    printed = [line.split("|")[1:-1] for line in capsys.readouterr().out.splitlines() if line.startswith("|")][1:]
    assert [[cell.strip() for cell in row] for row in printed] == [["NULL" if v is None else str(v) for v in row] for row in shown]
    assert len(shown) == 3 and {tuple(r) for r in shown} <= set(EXPECTED_REPORT)
    assert rows(report_preview(spark, edge_dir)) == sorted(EXPECTED_REPORT, key=repr)


def test_a_space_is_a_word(spark):
    assert job.JobSettings(source_namespace="src", word=" ").word == " "


def test_missing_offers_table_is_an_error(spark, edge_dir, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        inputs.scan_partsupp(spark, str(tmp_path)).collect()


def test_missing_folder_or_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        inputs.scan_parquet_folder(spark, str(tmp_path / "absent")).collect()
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        inputs.read_catalog_table(spark, "spark_catalog", "default", "absent_table_" + uuid.uuid4().hex[:8]).collect()


def test_catalog_scan_returns_the_stored_rows(spark, edge_dir):
    got = inputs.scan_catalog_table(spark, edge_dir)
    assert got.count() == 5 and got.columns == ["n_nationkey", "n_name", "n_regionkey", "n_comment"]


def test_a_stopped_run_hinders_no_rerun_into_the_default_target(spark, edge_dir):
    namespace = inputs.publish_folder(spark, edge_dir)
    table = "default.t_" + uuid.uuid4().hex[:12]
    report = profit_by_nation_year(spark, edge_dir)
    settings = job.JobSettings(source_namespace=namespace, target_table=table)
    write_report_files(report, table)  # stopped before the table was made
    assert rows(job.run_profit_job(spark, settings)) == sorted(EXPECTED_REPORT, key=repr)
    write_report_files(report, table)  # stopped once it was there
    assert rows(spark.table(table)) == sorted(EXPECTED_REPORT, key=repr)
    assert rows(job.run_profit_job(spark, settings)) == sorted(EXPECTED_REPORT, key=repr)
    assert rows(job.profit_job_rerun(spark, edge_dir)) == sorted(EXPECTED_REPORT, key=repr)


def test_published_tables_show_files_added_later(spark, edge_dir, tmp_path):
    nations = spark.read.parquet(f"{edge_dir}/nation_codes.parquet")
    nations.write.parquet(f"{tmp_path}/nation_codes.parquet")
    before = inputs.scan_catalog_table(spark, str(tmp_path)).count()
    nations.write.mode("append").parquet(f"{tmp_path}/nation_codes.parquet")
    assert inputs.scan_catalog_table(spark, str(tmp_path)).count() == 2 * before


def test_default_format_is_the_sessions(spark, edge_dir):
    stored = job.sink_default_format(spark, edge_dir)
    assert {r.table_format for r in stored.collect()} == {"orc"}
    assert rows(stored.drop("table_format")) == sorted(EXPECTED_REPORT, key=repr)
    assert spark.conf.get("spark.sql.sources.default") == "parquet"


def test_a_result_needs_only_the_tables_it_reads(spark, edge_dir, tmp_path):
    for table in ("part_catalog", "part_offers"):
        spark.read.parquet(f"{edge_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    assert stages.join_part_partsupp(spark, str(tmp_path)).count() == stages.join_part_partsupp(spark, edge_dir).count()
