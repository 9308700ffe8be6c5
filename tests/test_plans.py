"""Physical plans: filters and columns reach the scans, the largest table is not moved
when the dimension is small, and nothing runs in Python or as a Cartesian product."""

from __future__ import annotations

import re

from profitlens.operators.audits import offer_counts
from profitlens.operators.facts import join_lines
from profitlens.operators.reports import profit_by_nation_year
from profitlens.operators.strategy import measure_frame
from profitlens.operators.supply import matching_parts
from profitlens.plans import audit_reports, profit_reports
from profitlens.plans.by_order import store_by_order
from profitlens.plans.chain import ChainOptions, dimension_of, distinct_copy_profit_lines, profit_lines
from profitlens.sources.tables import load_sources


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_sections(text: str) -> list[str]:
    return re.findall(r"\(\d+\) Scan parquet.*?(?=\n\(\d+\) |\Z)", text, flags=re.S)


def test_name_filter_is_pushed_to_the_part_scan(spark, sf001):
    text = formatted(profit_reports.profit_by_nation_year(spark, sf001))
    part_scan = [s for s in scan_sections(text) if "part_catalog" in s]
    assert part_scan and "StringContains(p_name,green)" in part_scan[0]


def test_only_needed_columns_are_read(spark, sf001):
    text = formatted(profit_reports.profit_by_nation_year(spark, sf001))
    line_scan = [s for s in scan_sections(text) if "order_lines" in s][0]
    schema = re.search(r"ReadSchema: struct<(.*)>", line_scan).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == sorted(
        ["l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount"]
    )


def test_lines_are_streamed_not_shuffled_when_the_dimension_is_broadcast(spark, sf001):
    lines = profit_lines(load_sources(spark, sf001), ChainOptions(word="green", strategy="broadcast"))
    text = formatted(profit_by_nation_year(lines))
    assert re.search(r"BroadcastHashJoin\nLeft keys \[2\]: \[l_partkey#\d+L, l_suppkey#\d+L\]", text)
    shuffled_on = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert shuffled_on and all("l_partkey" not in keys and "l_suppkey" not in keys for keys in shuffled_on)


def test_shuffle_strategy_uses_a_sort_merge_join(spark, sf001):
    lines = profit_lines(load_sources(spark, sf001), ChainOptions(word="green", strategy="shuffle"))
    assert "SortMergeJoin" in formatted(lines)


def test_no_python_and_no_cartesian_product(spark, sf001):
    for fn in (
        profit_reports.profit_by_nation_year,
        profit_reports.profit_by_word_list,
        profit_reports.top_suppliers_per_nation,
        profit_reports.profit_year_over_year,
    ):
        text = formatted(fn(spark, sf001))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in text, (fn.__name__, banned)


def test_report_aggregates_partially_before_the_shuffle(spark, sf001):
    text = formatted(profit_reports.profit_by_nation_year(spark, sf001))
    assert text.count("HashAggregate") >= 2
    assert "partial_sum" in text


def test_lines_are_reduced_before_they_are_shuffled(spark, sf001):
    src = load_sources(spark, sf001)
    keys = matching_parts(src.part, "green").select("p_partkey")
    dimension = dimension_of(src, ChainOptions(part_name=False))
    limit = measure_frame(dimension).bytes - 1
    assert measure_frame(keys).bytes <= limit
    text = formatted(join_lines(dimension.hint("merge"), src.lineitem, broadcast_limit=limit, part_keys=keys))
    above_lines = text[: text.index("Scan parquet")]  # the lines are the first input
    assert above_lines.index("Exchange") < above_lines.index("BroadcastHashJoin LeftSemi")


def test_lines_and_orders_are_read_once(spark, sf001):
    for fn in (audit_reports.join_drop_audit, audit_reports.report_reconciliation, profit_reports.profit_copy_inflation):
        scans = scan_sections(formatted(fn(spark, sf001)))
        for table in ("order_lines", "order_headers"):
            assert sum(table in s for s in scans) == 1, (fn.__name__, table)


def test_offers_suppliers_and_nations_are_counted_in_one_pass(spark, sf001):
    src = load_sources(spark, sf001)
    scans = scan_sections(formatted(offer_counts(src.partsupp, src.supplier, src.nation)))
    assert len(scans) == 3


def test_tables_stored_by_order_are_joined_in_place(spark, sf001):
    src = store_by_order(load_sources(spark, sf001), buckets=8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are large
    try:
        text = formatted(profit_lines(src, ChainOptions(strategy="broadcast")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in text
    assert "hashpartitioning(l_orderkey" not in text and "hashpartitioning(o_orderkey" not in text


def test_copies_are_counted_without_moving_whole_lines(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are large
    try:
        for fn in (audit_reports.duplicate_lines, profit_reports.profit_copy_inflation, profit_reports.profit_by_nation_year_deduplicated):
            moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", formatted(fn(spark, sf001)))
            assert any("l_partkey" in columns for columns in moved), fn.__name__
            assert not any("l_comment" in columns for columns in moved), fn.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_lines_are_reduced_to_matching_parts_before_copies_are_counted(spark, sf001):
    src, opts = load_sources(spark, sf001), ChainOptions(part_name=False)
    pairs = dimension_of(src, opts).select("p_partkey", "ps_suppkey").distinct()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(measure_frame(pairs).bytes - 1))
    try:
        text = formatted(distinct_copy_profit_lines(src, opts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"BroadcastHashJoin\nLeft keys \[1\]: \[l_partkey#\d+L\]\nRight keys \[1\]: \[_matching#\d+L\]\nJoin type: LeftSemi", text)
