"""Results of the single reports and audits, worked out by hand from the lines in ``edge_tables``."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from profitlens.operators.audits import late_line_arrivals
from profitlens.plans import audit_reports, profit_reports, stages
from profitlens.sources.tables import load_sources
from tests.edge_tables import EXPECTED_REPORT

NATION_YEARS = [(key, year, total) for key, _, year, total in EXPECTED_REPORT]
FIRST_TOTAL = (0, 1995, Decimal("160.0000"))

EXPECTED = {
    "profit_by_nation_total": ("s_nationkey total_profit line_count", [(0, 60, 4), (1, 3.4969, 3), (2, -1, 1), (3, 15, 2)]),
    "profit_by_year_total": ("order_year total_profit", [(1995, 174), (1996, -99.0031), (None, 2.5)]),
    "profit_by_supplier_year": (
        "ps_suppkey order_year total_profit line_count",
        [
            (10, 1995, 160, 3), (10, 1996, -100, 1), (20, 1995, None, 1), (20, 1996, 0.9969, 1),
            (20, None, 2.5, 1), (40, 1995, -1, 1), (50, 1995, 15, 2),
        ],
    ),
    "profit_by_nation_month": (
        "s_nationkey order_year order_month total_profit",
        [
            (0, 1995, 12, 160), (0, 1996, 1, -100), (1, 1995, 12, None), (1, 1996, 1, 0.9969),
            (1, None, None, 2.5), (2, 1995, 12, -1), (3, 1995, 12, 15),
        ],
    ),
    "profit_by_ship_year": ("s_nationkey ship_year total_profit", [(0, 1995, 60), (1, 1995, 3.4969), (2, 1995, -1), (3, 1995, 15)]),
    "profit_by_part_type": (
        "p_type order_year total_profit line_count",
        [("TYPE 1", 1995, 160, 4), ("TYPE 1", 1996, 0.9969, 1), ("TYPE 1", None, 2.5, 1), ("TYPE 0", 1995, 14, 3), ("TYPE 0", 1996, -100, 1)],
    ),
    "profit_per_order": ("o_orderkey total_profit line_count", [(100, 174, 7), (101, -99.0031, 2), (102, 2.5, 1)]),
    "loss_making_lines": ("l_orderkey p_partkey ps_suppkey profit_margin", [(101, 2, 10, -100), (100, 2, 40, -1)]),
    "loss_nation_years": ("s_nationkey order_year total_profit", [(0, 1996, -100), (2, 1995, -1)]),
    "profit_share_within_year": (
        "s_nationkey order_year share",
        [
            (0, 1995, 160 / 174), (1, 1995, None), (2, 1995, -1 / 174), (3, 1995, 15 / 174),
            (0, 1996, 100 / 99.0031), (1, 1996, -0.9969 / 99.0031),
        ],
    ),
    "cumulative_profit_by_nation": (
        "s_nationkey order_year cumulative_profit",
        [(0, 1995, 160), (0, 1996, 60), (1, 1995, None), (1, 1996, 0.9969), (2, 1995, -1), (3, 1995, 15)],
    ),
    "top_parts_by_profit": ("profit_rank p_partkey total_profit", [(1, 1, 163.4969), (2, 2, -86)]),
    # parts named with other words add 9 each on one line of the first nation's first year
    "profit_all_parts": ("s_nationkey order_year total_profit", [(0, 1995, 187), *(r for r in NATION_YEARS if r != FIRST_TOTAL)]),
    "profit_by_word_list": (
        "word s_nationkey order_year total_profit",
        [("green", *r) for r in NATION_YEARS] + [("een", 0, 1995, 169)] + [("een", *r) for r in NATION_YEARS if r != FIRST_TOTAL],
    ),
    "profit_components": (
        "revenue supply_cost",
        [(90, 10), (90, 10), (None, 5), (200, 300), (30.9969, 30), (10, None), (10, 7.5), (0, 1), (10, 2), (10, 3)],
    ),
    "filter_part_substring": ("p_partkey", [(1,), (2,), (3,), (6,)]),
    "offer_cost_spread": (
        "ps_partkey offer_rows suppliers min_cost max_cost avg_cost",
        [(1, 2, 2, 5, 7.5, 6.25), (2, 6, 5, 1, 100, 18), (3, 1, 1, 1, 1, 1), (4, 1, 1, 1, 1, 1), (5, 1, 1, 1, 1, 1)],
    ),
    "cheapest_offer_per_part": ("ps_partkey ps_suppkey min_cost", [(1, 10, 5), (2, 30, 1), (2, 40, 1), (2, 60, 1), (3, 10, 1), (4, 10, 1), (5, 10, 1)]),
    "part_word_match_counts": (
        "word matching_parts",
        [("green", 3), ("Green", 1), ("GREEN", 0), ("een", 4), ("rose", 0), ("gr_en", 0), ("%green%", 0), ("", 5)],
    ),
    "duplicate_lines": ("l_orderkey l_partkey l_suppkey copies", [(100, 1, 10, 2)]),
    "lines_without_order": ("l_orderkey reason", [(999, "unknown_order"), (None, "null_key")]),
}


def multiset(rows) -> Counter:
    """Rows as a multiset, with numbers of all kinds as rounded floats."""
    return Counter(tuple(round(float(v), 6) if isinstance(v, (int, float, Decimal)) else v for v in row) for row in rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_equals_values_worked_out_by_hand(spark, edge_dir, name):
    columns, expected = EXPECTED[name]
    function = next(getattr(m, name) for m in (profit_reports, audit_reports, stages) if hasattr(m, name))
    assert multiset(function(spark, edge_dir).select(*columns.split()).collect()) == multiset(expected)


def test_sorted_report_lists_newest_years_first(spark, edge_dir):
    found = [(r.n_name, r.order_year) for r in profit_reports.profit_by_nation_year_sorted(spark, edge_dir).collect()]
    dated = [r for r in found if r[1] is not None]
    assert len(found) == len(EXPECTED_REPORT)
    assert [name for name, _ in found] == sorted(name for name, _ in found)
    assert dated == sorted(dated, key=lambda r: (r[0], -r[1]))


def test_one_name_of_two_nations_is_reported(spark, edge_dir):
    assert [(r.folded_name, r.nation_keys) for r in audit_reports.nation_name_collisions(spark, edge_dir).collect()] == [("ALPHA", [0, 2])]


def test_only_whole_days_make_a_line_late(spark, edge_dir):
    lines = load_sources(spark, edge_dir).lineitem  # all arrived a day and a half after they shipped
    assert late_line_arrivals(lines, days=0).count() == 17
    assert late_line_arrivals(lines, days=1).count() == 0
