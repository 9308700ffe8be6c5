"""Changes between versions of the report, on hand-made rows.

Every value is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from profitlens.operators.reports import late_line_report_changes, report_changes

D = Decimal
SHIP = dt.date(1996, 3, 1)
ON_TIME = dt.datetime(1996, 3, 8, 23, 59, 59)  # 7 whole days after midnight of the ship date
LATE = dt.datetime(1996, 3, 9, 0, 0, 0)  # 8 whole days


def lines(spark, data):
    schema = (
        "s_nationkey int, n_name string, o_orderdate date, profit_margin decimal(33,4), "
        "l_shipdate date, l_ingested_at timestamp"
    )
    return spark.createDataFrame(data, schema)


def test_only_groups_whose_total_moves_are_listed(spark):
    y96, y97 = dt.date(1996, 5, 1), dt.date(1997, 5, 1)
    data = [
        (0, "ALPHA", y96, D("10"), SHIP, ON_TIME),    # on time at the 7-day edge
        (0, "ALPHA", y96, D("5"), SHIP, LATE),        # late: ALPHA 1996 changes 10 -> 15
        (0, "ALPHA", y97, D("4"), SHIP, ON_TIME),
        (0, "ALPHA", y97, None, SHIP, LATE),          # late but NULL profit: total unchanged, not listed
        (1, "BETA", y96, D("-3"), SHIP, LATE),        # only late lines: the group is added
        (2, "GAMMA", y96, D("7"), None, LATE),        # unknown ship date: not late
        (2, "GAMMA", y96, D("1"), SHIP, None),        # unknown arrival: not late
        (3, "DELTA", None, None, SHIP, ON_TIME),      # NULL year group, on-time NULL profit
        (3, "DELTA", None, D("2"), SHIP, LATE),       # NULL -> 2 is a change
    ]
    got = sorted(tuple(r) for r in late_line_report_changes(lines(spark, data)).collect())
    assert got == sorted(
        [
            (0, "ALPHA", 1996, D("10.0000"), D("15.0000"), D("5.0000"), 1, "changed"),
            (1, "BETA", 1996, None, D("-3.0000"), D("-3.0000"), 1, "added"),
            (3, "DELTA", None, None, D("2.0000"), D("2.0000"), 1, "changed"),
        ],
        key=repr,
    )


def test_a_longer_allowance_makes_the_line_on_time(spark):
    data = [(0, "ALPHA", dt.date(1996, 5, 1), D("5"), SHIP, LATE)]
    assert late_line_report_changes(lines(spark, data), days=8).count() == 0
    assert late_line_report_changes(lines(spark, data), days=7).count() == 1


REPORT = "s_nationkey int, n_name string, order_year int, total_profit decimal(38,4)"


def test_report_changes_lists_added_removed_and_changed_rows(spark):
    before = spark.createDataFrame(
        [
            (0, "ALPHA", 1996, D("1.0000")),   # unchanged
            (0, "ALPHA", 1997, D("2.0000")),   # changed
            (0, "ALPHA", None, D("3.0000")),   # NULL year, unchanged: NULL keys match
            (1, "BETA", 1996, None),           # NULL -> 5 is a change
            (2, "GAMMA", 1996, D("4.0000")),   # removed
            (3, "DELTA", 1996, None),          # NULL -> NULL is no change
        ],
        REPORT,
    )
    after = spark.createDataFrame(
        [
            (0, "ALPHA", 1996, D("1.0000")),
            (0, "ALPHA", 1997, D("2.5000")),
            (0, "ALPHA", None, D("3.0000")),
            (1, "BETA", 1996, D("5.0000")),
            (3, "DELTA", 1996, None),
            (4, "EPSILON", None, D("6.0000")),  # added, with a NULL year
        ],
        REPORT,
    )
    got = sorted((tuple(r) for r in report_changes(before, after).collect()), key=repr)
    assert got == sorted(
        [
            (0, "ALPHA", 1997, D("2.0000"), D("2.5000"), "changed"),
            (1, "BETA", 1996, None, D("5.0000"), "changed"),
            (2, "GAMMA", 1996, D("4.0000"), None, "removed"),
            (4, "EPSILON", None, None, D("6.0000"), "added"),
        ],
        key=repr,
    )


def test_identical_reports_have_no_changes(spark):
    report = spark.createDataFrame([(0, "ALPHA", None, None), (1, "BETA", 1996, D("1.0000"))], REPORT)
    assert report_changes(report, report).count() == 0
