"""Streaming jobs: restarts neither lose nor recount lines, and closed days match a batch count."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from profitlens.plans import profit_reports, stages
from profitlens.plans.chain import ChainOptions, profit_lines
from profitlens.plans.publish import scratch_table
from profitlens.sources.scratch import fresh_work_path
from profitlens.sources.tables import load_sources
from profitlens.streaming.daily import start_daily_profit, streaming_daily_profit_watermark
from profitlens.streaming.line_sink import start_line_profit_sink, streaming_enriched_lines_sink
from profitlens.streaming.lines import read_line_stream, stored_lines
from profitlens.streaming.order_arrivals import start_waiting_line_sink
from profitlens.streaming.report import KEPT_REPORTS, start_profit_report, streaming_profit_by_nation_year
from tests.rowsets import diff_rows, spark_rows


def land_in_batches(source_dir: str, landing: str, batches: int) -> list[str]:
    """Split the stored lines, in arrival order, into files that arrive one by one."""
    table = pq.read_table(f"{source_dir}/order_lines.parquet")
    table = table.take(pc.sort_indices(table, [("l_ingested_at", "ascending")]))
    step = -(-table.num_rows // batches)
    paths = []
    for i in range(batches):
        path = f"{landing}/part-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def move_in(tmp_path, files: list[str], landing: str) -> None:
    """Copy files into the landing folder with strictly increasing modification times."""
    for f in files:
        name = f.rsplit("/", 1)[-1]
        target = tmp_path / "landing" / name
        target.write_bytes(open(f, "rb").read())
        stamp = 1_000_000_000 + int(name.split("-")[1].split(".")[0]) * 60
        os.utime(target, (stamp, stamp))


@pytest.fixture()
def staged(tmp_path, sf001):
    staging = tmp_path / "staging"
    staging.mkdir()
    (tmp_path / "landing").mkdir()
    return land_in_batches(sf001, str(staging), 4), str(tmp_path / "landing")


def test_report_survives_restarts(spark, sf001, staged, tmp_path):
    files, landing = staged
    sources = load_sources(spark, sf001)
    table, work = scratch_table(spark, "stream-report-test")
    for chunk in (files[:1], files[1:3], files[3:]):
        move_in(tmp_path, chunk, landing)
        stream = read_line_stream(spark, landing, max_files_per_trigger=1)
        start_profit_report(stream, sources, table, f"{work}/checkpoint", "green", path=f"{work}/report").awaitTermination()
    got = spark.table(table)
    want = profit_reports.profit_by_nation_year(spark, sf001)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def test_readers_keep_their_report_and_old_ones_are_removed(spark, edge_dir, tmp_path):
    (tmp_path / "in").mkdir()
    lines = pq.read_table(f"{edge_dir}/order_lines.parquet")
    step = -(-lines.num_rows // (KEPT_REPORTS + 2))
    for i in range(KEPT_REPORTS + 2):
        pq.write_table(lines.slice(i * step, step), tmp_path / "in" / f"{i}.parquet")
    table, work = scratch_table(spark, "stream-report-test")
    stream = read_line_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    start_profit_report(stream, load_sources(spark, edge_dir), table, f"{work}/checkpoint", path=f"{work}/report").awaitTermination()
    assert len(os.listdir(f"{work}/report")) == KEPT_REPORTS + 1
    assert diff_rows(spark_rows(spark.table(table)), spark_rows(profit_reports.profit_by_nation_year(spark, edge_dir))) == []


def test_line_sink_holds_each_line_once_across_restarts(spark, sf001, staged, tmp_path):
    files, landing = staged
    sources = load_sources(spark, sf001)
    work = fresh_work_path(spark, "stream-lines-test")
    for chunk in (files[:2], files[2:]):
        move_in(tmp_path, chunk, landing)
        stream = read_line_stream(spark, landing, max_files_per_trigger=1)
        start_line_profit_sink(stream, sources, f"{work}/lines", f"{work}/checkpoint").awaitTermination()
    stream = read_line_stream(spark, landing)
    start_line_profit_sink(stream, sources, f"{work}/lines", f"{work}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{work}/lines")
    want = stages.line_profit(spark, sf001)
    assert got.columns == want.columns
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def daily_batch_totals(spark, sf001):
    """Totals of the lines that arrived at most 7 days after their ship day's end."""
    lines = profit_lines(load_sources(spark, sf001), ChainOptions(word="green", line_columns=("l_shipdate", "l_ingested_at")))
    lines = lines.where("l_ingested_at < cast(l_shipdate as timestamp) + interval 8 days")
    return {
        (r.l_shipdate, r.s_nationkey, r.n_name): (r.total_profit, r.line_count)
        for r in lines.groupBy("l_shipdate", "s_nationkey", "n_name")
        .agg(F.sum("profit_margin").alias("total_profit"), F.count(F.lit(1)).alias("line_count"))
        .collect()
    }


def test_daily_profit_emits_exactly_the_closed_days(spark, sf001, staged, tmp_path):
    files, landing = staged
    move_in(tmp_path, files, landing)
    sources = load_sources(spark, sf001)
    work = fresh_work_path(spark, "stream-daily-test")
    start_daily_profit(spark, landing, sources, f"{work}/days", f"{work}/checkpoint", "green", "7 days", max_files_per_trigger=None).awaitTermination()
    got = {(r.ship_day, r.s_nationkey, r.n_name): (r.total_profit, r.line_count) for r in spark.read.parquet(f"{work}/days").collect()}
    newest = sources.lineitem.agg(F.max("l_shipdate")).first()[0]
    watermark = newest - dt.timedelta(days=7)
    want = {k: v for k, v in daily_batch_totals(spark, sf001).items() if k[0] + dt.timedelta(days=1) <= watermark}
    assert got == want


def test_daily_profit_drops_lines_behind_the_watermark(spark, sf001, tmp_path):
    # many small arrivals, so lines that arrive weeks after shipping fall behind the watermark
    (tmp_path / "staging").mkdir()
    (tmp_path / "landing").mkdir()
    landing = str(tmp_path / "landing")
    files = land_in_batches(sf001, str(tmp_path / "staging"), 24)
    move_in(tmp_path, files, landing)
    sources = load_sources(spark, sf001)
    work = fresh_work_path(spark, "stream-daily-late-test")
    start_daily_profit(spark, landing, sources, f"{work}/days", f"{work}/checkpoint", "green", "7 days", max_files_per_trigger=1).awaitTermination()
    got = {(r.ship_day, r.s_nationkey, r.n_name): (r.total_profit, r.line_count) for r in spark.read.parquet(f"{work}/days").collect()}
    closed = sources.lineitem.agg(F.max("l_shipdate")).first()[0] - dt.timedelta(days=8)
    assert got == {k: v for k, v in daily_batch_totals(spark, sf001).items() if k[0] <= closed}
    all_lines = profit_lines(sources, ChainOptions(word="green", line_columns=("l_shipdate",)))
    assert sum(v[1] for v in got.values()) < all_lines.where(F.col("l_shipdate") <= closed).count()


def test_streams_read_lines_stored_as_a_folder_of_files(spark, edge_dir, tmp_path):
    for table in ("part_catalog", "part_offers", "suppliers", "nation_codes", "order_headers", "order_lines"):
        spark.read.parquet(f"{edge_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for stream in (streaming_profit_by_nation_year, streaming_enriched_lines_sink, streaming_daily_profit_watermark):
        assert diff_rows(spark_rows(stream(spark, str(tmp_path))), spark_rows(stream(spark, edge_dir))) == []
    assert streaming_profit_by_nation_year(spark, str(tmp_path)).count() == 7


def test_lines_wait_for_their_orders_and_orders_for_their_lines(spark, edge_dir):
    sources = load_sources(spark, edge_dir)
    work = fresh_work_path(spark, "arrivals-test")
    lines, orders = spark.read.parquet(f"{edge_dir}/order_lines.parquet"), spark.read.parquet(f"{edge_dir}/order_headers.parquet")
    arrivals = [
        (lines.where("l_orderkey = 100"), orders.where("o_orderkey = 101")),  # each comes before its other half
        (lines.where("l_orderkey <> 100 or l_orderkey is null"), orders.limit(0)),
        (lines.limit(0), orders.where("o_orderkey <> 101 or o_orderkey is null")),
        (lines.limit(0), orders.where("o_orderkey = 102")),  # delivered again
    ]
    counts = []
    for new_lines, new_orders in arrivals:
        new_lines.coalesce(1).write.mode("append").parquet(f"{work}/in/order_lines.parquet")
        new_orders.coalesce(1).write.mode("append").parquet(f"{work}/in/order_headers.parquet")
        streams = [read_line_stream(spark, stored_lines(f"{work}/in", t), table=t) for t in ("order_lines", "order_headers")]
        start_waiting_line_sink(*streams, sources, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        counts.append(spark.read.schema(stages.line_profit(spark, edge_dir).schema).parquet(f"{work}/out").count())
    assert counts == [0, 2, 10, 11]
    want = profit_lines(sources.replace(orders=orders.unionByName(orders.where("o_orderkey = 102"))), ChainOptions())
    assert diff_rows(spark_rows(spark.read.parquet(f"{work}/out")), spark_rows(want)) == []
