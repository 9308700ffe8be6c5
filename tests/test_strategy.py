"""Bounded top-k, measured broadcasts and exact duplicate detection on skewed inputs."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from profitlens.operators.audits import duplicate_rows
from profitlens.operators.facts import lines_of_parts
from profitlens.operators.strategy import choose_broadcast, fits_within, measure_frame, parse_bytes, top_k_per_group


def test_parse_bytes():
    assert parse_bytes("10485760b") == 10485760
    assert parse_bytes("10MB") == 10 << 20
    assert parse_bytes("-1") == -1


def test_top_k_per_group_equals_a_plain_window_on_a_hot_group(spark):
    # one group holds most rows, with ties in the ranking value
    rows = [(0, i, (i * 37) % 101) for i in range(3000)] + [(g, i, (i * 11) % 7) for g in range(1, 6) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 5, "rank", salt_cols=["id"], salt_buckets=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 5")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_measure_frame_counts_rows_and_bounds_bytes(spark):
    df = spark.createDataFrame([(1, "abc"), (2, None), (3, "x" * 20)], "k bigint, s string")
    size = measure_frame(df)
    assert size.rows == 3
    assert size.bytes >= 3 * 16 + 8 + 24


def test_fits_within_agrees_with_the_full_measurement(spark):
    df = spark.createDataFrame([(i, None if i % 3 == 0 else "x" * (i % 29)) for i in range(500)], "k bigint, s string")
    exact = measure_frame(df).bytes
    for limit in (0, 16, exact - 1, exact, exact + 1, 10 * exact):
        assert fits_within(df.repartition(7), limit) == (0 < limit and exact <= limit)


def test_fits_within_rejects_a_large_frame_after_a_few_partitions(spark):
    sc = spark.sparkContext
    big = spark.range(0, 2_000_000, 1, 200)
    sc.setJobGroup("size-check", "bounded size check")
    try:
        assert not fits_within(big, 1 << 16)
    finally:
        sc.setJobGroup("", "")
    tracker = sc.statusTracker()
    tasks = 0
    for job_id in tracker.getJobIdsForGroup("size-check"):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            info = tracker.getStageInfo(stage_id)
            tasks += info.numTasks if info else 0
    assert 0 < tasks < 20


def test_auto_broadcasts_only_within_the_limit(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    _, taken = choose_broadcast(small, "auto", limit=1 << 20)
    assert taken == "broadcast"
    _, taken = choose_broadcast(small, "auto", limit=16)
    assert taken == "planner"


def test_lines_are_reduced_by_parts_that_are_too_many_to_broadcast(spark):
    parts = spark.range(0, 200_000, 20).selectExpr("cast(id - 1000 as int) as p_partkey")
    lines = spark.range(200_000).selectExpr("if(id % 1000 = 7, null, id - 1000) as l_partkey", "id as l_orderkey")
    limit = 100_000  # the keys take more
    assert not fits_within(parts, limit)
    kept = lines_of_parts(lines, parts, limit)
    assert kept.columns == lines.columns
    assert kept.join(parts, F.col("l_partkey") == F.col("p_partkey")).count() == 10_000  # no line of a listed part is lost
    assert kept.count() < 30_000
    assert kept.distinct().count() == kept.count()
    assert lines_of_parts(lines, parts, 0).count() == 200_000


def test_duplicate_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (1, None, "b"), (2, 5, None), (2, 5, None), (2, 5, None), (3, 1, "c")],
        "k int, n int, s string",
    )
    got = sorted(tuple(r) for r in duplicate_rows(df, ["k", "n", "s"]).collect())
    assert got == [(1, None, "a", 2), (2, 5, None, 3)]
