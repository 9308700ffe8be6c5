"""The profit rules on hand-made tables: matching, joins, NULLs, copies and grouping."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from profitlens.functions.measures import name_contains
from profitlens.operators.supply import matching_parts
from profitlens.plans import audit_reports, inputs, profit_reports, stages
from profitlens.sources.tables import load_sources
from tests.edge_tables import EXPECTED_COUNTS, EXPECTED_REPORT

REPORT_SCHEMA = "s_nationkey int, n_name string, order_year int, total_profit decimal(38,4)"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_matches_hand_computed_totals(spark, edge_dir):
    report = profit_reports.profit_by_nation_year(spark, edge_dir)
    assert report.schema.simpleString() == f"struct<{REPORT_SCHEMA.replace(' ', ':').replace(',:', ',')}>"
    assert rows(report) == sorted(EXPECTED_REPORT, key=repr)


def test_chain_row_counts(spark, edge_dir):
    assert stages.filter_part_name(spark, edge_dir).count() == 3
    assert stages.supply_dimension(spark, edge_dir).count() == 6
    assert stages.enriched_lines(spark, edge_dir).count() == 10


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
def test_fact_join_strategy_never_changes_the_report(spark, edge_dir, strategy):
    report = profit_reports.profit_by_nation_year(spark, edge_dir, strategy=strategy)
    assert rows(report) == sorted(EXPECTED_REPORT, key=repr)


@pytest.mark.parametrize("word", ["%", "gr_en", "%green%"])
def test_pattern_characters_are_literal(spark, edge_dir, word):
    report = profit_reports.profit_by_nation_year(spark, edge_dir, word)
    assert report.count() == 0
    assert [f.name for f in report.schema.fields] == ["s_nationkey", "n_name", "order_year", "total_profit"]


def test_empty_word_matches_every_named_part(spark, edge_dir):
    part = load_sources(spark, edge_dir).part
    assert sorted(r.p_partkey for r in matching_parts(part, "").collect()) == [1, 2, 3, 4, 6]


def test_substring_match_is_case_sensitive_and_literal(spark):
    names = spark.createDataFrame(
        [("evergreen",), ("Green",), ("GREEN",), ("gre​en",), ("ｇｒｅｅｎ",), (None,), ("seagreen",), ("Evergreen",)],
        "p_name string",
    )
    kept = sorted(r.p_name for r in names.where(name_contains("p_name", "green")).collect())
    assert kept == ["Evergreen", "evergreen", "seagreen"]


def test_source_row_counts_count_every_stored_row(spark, edge_dir):
    counts = {r.table_name: r.row_count for r in inputs.source_row_counts(spark, edge_dir).collect()}
    assert counts == EXPECTED_COUNTS


def test_report_total_equals_sum_of_line_profits(spark, edge_dir):
    row = audit_reports.report_reconciliation(spark, edge_dir).first()
    assert row.line_count == 10 and row.null_profit_lines == 2 and row.report_rows == 7
    assert row.line_profit_sum == row.report_total == Decimal("77.4969")
    assert row.balanced is True


def test_join_drop_audit_stages(spark, edge_dir):
    got = [(r.stage, r.row_count) for r in audit_reports.join_drop_audit(spark, edge_dir).orderBy("stage_order").collect()]
    assert got == [("matching_parts", 3), ("offers", 8), ("suppliers", 7), ("nations", 6), ("lines", 12), ("orders", 10)]


def test_line_profit_is_exact_and_unrounded(spark, edge_dir):
    lines = stages.line_profit(spark, edge_dir)
    assert dict(lines.dtypes)["profit_margin"] == "decimal(33,4)"
    profits = sorted((r.profit_margin for r in lines.collect()), key=lambda v: (v is None, v))
    assert profits[:8] == [Decimal(x) for x in ("-100.0000", "-1.0000", "0.9969", "2.5000", "7.0000", "8.0000", "80.0000", "80.0000")]
    assert profits[8:] == [None, None]


def test_audits_on_edge_tables(spark, edge_dir):
    no_offer = audit_reports.lines_without_offer(spark, edge_dir)
    assert sorted((r.l_partkey, r.l_suppkey) for r in no_offer.collect()) == [(2, 20)]
    no_order = {(r.l_orderkey, r.reason) for r in audit_reports.lines_without_order(spark, edge_dir).collect()}
    assert no_order == {(999, "unknown_order"), (None, "null_key")}
    pairs = [tuple(r) for r in audit_reports.duplicate_offer_pairs(spark, edge_dir).collect()]
    assert pairs == [(2, 50, 2, 2)]
    copies = [(r.l_orderkey, r.l_partkey, r.copies) for r in audit_reports.duplicate_lines(spark, edge_dir).collect()]
    assert copies == [(100, 1, 2)]
    nulls = audit_reports.null_measure_lines(spark, edge_dir).collect()
    assert sorted((r.null_quantity, r.null_discount) for r in nulls) == [(False, True), (True, False)]


def test_region_rollup_drops_unknown_regions(spark, edge_dir):
    got = rows(profit_reports.profit_by_region_year(spark, edge_dir))
    assert got == sorted(
        [
            (0, "NORTH", 1995, Decimal("159.0000")),
            (0, "NORTH", 1996, Decimal("-100.0000")),
            (1, "SOUTH", 1995, None),
            (1, "SOUTH", 1996, Decimal("0.9969")),
            (1, "SOUTH", None, Decimal("2.5000")),
        ],
        key=repr,
    )


def test_rollup_levels(spark, edge_dir):
    got = profit_reports.profit_rollup_nation_year(spark, edge_dir)
    by_level = {lvl: n for lvl, n in ((r.level, r.c) for r in got.groupBy("level").agg(F.count("*").alias("c")).collect())}
    assert by_level == {0: 7, 1: 4, 2: 1}
    grand = got.where("level = 2").first()
    assert grand.total_profit == Decimal("77.4969") and grand.s_nationkey is None


def test_year_over_year_uses_the_previous_calendar_year(spark, edge_dir):
    got = {(r.s_nationkey, r.order_year): (r.prev_total_profit, r.change) for r in profit_reports.profit_year_over_year(spark, edge_dir).collect()}
    assert got[(0, 1996)] == (Decimal("160.0000"), Decimal("-260.0000"))
    assert got[(0, 1995)] == (None, None)
    assert got[(1, 1996)] == (None, None)
    assert (1, None) not in got


def test_deduplicated_report_counts_a_copied_line_once(spark, edge_dir):
    got = {(r.s_nationkey, r.order_year): r.total_profit for r in profit_reports.profit_by_nation_year_deduplicated(spark, edge_dir).collect()}
    assert got[(0, 1995)] == Decimal("80.0000")
    assert got[(3, 1995)] == Decimal("15.0000")  # offers keep their copies


def test_margin_ratio_uses_only_lines_with_a_known_profit(spark, edge_dir):
    got = {(r.s_nationkey, r.order_year): (r.total_profit, r.total_revenue, r.margin_ratio)
           for r in profit_reports.profit_margin_ratio_by_nation_year(spark, edge_dir).collect()}
    assert got[(0, 1995)] == (Decimal("160.0000"), Decimal("180.0000"), 160 / 180)
    assert got[(1, 1995)] == (None, None, None)
    assert got[(2, 1995)][2] is None  # full discount: zero revenue
