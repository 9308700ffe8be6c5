"""Counting copies of rows, and what they add to the report."""

from __future__ import annotations

from decimal import Decimal

from profitlens.operators.facts import counted_copies
from profitlens.operators.reports import copy_inflation
from profitlens.plans.profit_reports import profit_by_nation_year_deduplicated, profit_copy_inflation
from tests.rowsets import diff_rows, spark_rows


def test_only_rows_equal_in_every_column_are_copies(spark):
    rows = [(1, None, "a"), (1, "a", None), (1, None, "a"), (1, "a", "a"), (None, None, None), (None, None, None), (2, "a", "b")]
    found = counted_copies(spark.createDataFrame(rows, "k int, x string, `y.z` string"), ["k"], "n").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, 1), (1, 1), (1, 2), (2, 1), (None, 2)]


def test_totals_with_and_without_copies(spark):
    rows = [
        (1, "A", "1995-01-01", Decimal("2.5000"), 3),
        (1, "A", "1995-06-01", Decimal("-1.0000"), 1),
        (1, "A", "1996-01-01", Decimal("4.0000"), 1),
        (2, "B", None, None, 5),
        (3, "C", None, Decimal("0.0001"), 2),
    ]
    lines = spark.createDataFrame(rows, "s_nationkey int, n_name string, day string, profit_margin decimal(33,4), copies long")
    found = copy_inflation(lines.selectExpr("*", "cast(day as date) as o_orderdate"))
    assert dict(found.dtypes)["after_total_profit"] == dict(found.dtypes)["before_total_profit"] == "decimal(38,4)"
    assert sorted(map(tuple, found.collect())) == [
        (1, "A", 1995, Decimal("1.5000"), Decimal("6.5000"), "changed"),
        (3, "C", None, Decimal("0.0001"), Decimal("0.0002"), "changed"),
    ]


def test_copies_count_the_same_however_the_lines_are_joined(spark, edge_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for report in (profit_copy_inflation, profit_by_nation_year_deduplicated):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            want = spark_rows(report(spark, edge_dir))
            assert want
            for most in ("-1", "150", "250"):
                spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
                assert diff_rows(spark_rows(report(spark, edge_dir)), want) == [], (report.__name__, most)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
