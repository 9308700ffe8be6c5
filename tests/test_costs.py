"""Costs over time against a day-by-day search, the lowest cost, and the causes of a changed profit."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from profitlens.operators.analytics import change_causes
from profitlens.operators.cost_history import cost_history, lines_at_cost_in_force
from profitlens.plans.cost_reports import profit_at_lowest_cost
from profitlens.sources.tables import DECLARED_SCHEMAS, load_sources

START, DAYS = dt.date(1995, 1, 1), 60


def day(n):
    return START + dt.timedelta(n)


def made_up_periods(pairs=((1, 10), (1, 20), (2, 10), (2, 40)), each=12):
    """Random periods that overlap, leave gaps, never end, end before they begin or have no cost."""
    draw, rows = random.Random(4), []
    for part, supplier in pairs:
        for _ in range(each):
            first = draw.randrange(DAYS)
            last = None if draw.random() < 0.1 else day(first + draw.randrange(-3, 12))
            cost = None if draw.random() < 0.2 else Decimal(draw.randrange(1, 4))
            rows.append((len(rows), part, supplier, day(first), last, cost))
    draw.shuffle(rows)
    return rows


def in_force(rows, part, supplier, on):
    """Whether a record covers the day, and the cost of the latest."""
    found = [r for r in rows if r[1:3] == (part, supplier) and r[3] <= on and (r[4] is None or on <= r[4])]
    return (True, max(found)[5]) if found else (False, None)


def test_history_equals_a_search_of_each_day(spark):
    rows = made_up_periods()
    got = cost_history(spark.createDataFrame(rows + rows[:5], DECLARED_SCHEMAS["offer_costs"])).collect()
    for part, supplier in {r[1:3] for r in rows}:
        runs = sorted((r for r in got if (r.oc_partkey, r.oc_suppkey) == (part, supplier)), key=lambda r: r.valid_from)
        for n in range(-2, DAYS + 30):
            on = [r for r in runs if r.valid_from <= day(n) and (r.valid_to is None or day(n) <= r.valid_to)]
            assert len(on) <= 1
            assert (bool(on), on[0].supply_cost if on else None) == in_force(rows, part, supplier, day(n))
        for a, b in zip(runs, runs[1:]):  # runs are as long as they can be
            assert a.supply_cost != b.supply_cost or a.valid_to + dt.timedelta(1) < b.valid_from


def test_history_of_one_offer_with_most_records(spark):
    rows = [(k, 1, 1, day(k % 50), None, Decimal(k)) for k in range(5000)] + [(9000, 2, 2, dt.date(1992, 1, 1), dt.date(9999, 12, 31), None)]
    got = sorted(tuple(r) for r in cost_history(spark.createDataFrame(rows, DECLARED_SCHEMAS["offer_costs"])).collect())
    # the last record of each first day counts until a later one begins
    assert len(got) == 51 and got[0] == (1, 1, day(0), day(0), Decimal(4950)) and got[49] == (1, 1, day(49), None, Decimal(4999))
    assert got[50] == (2, 2, dt.date(1992, 1, 1), dt.date(9999, 12, 31), None)


def test_no_records_no_history(spark):
    reversed_only = [(1, 1, 1, day(5), day(4), Decimal(1))]
    for rows in ([], reversed_only):
        assert cost_history(spark.createDataFrame(rows, DECLARED_SCHEMAS["offer_costs"])).count() == 0


def test_history_of_odd_records(spark):
    rows = [
        (1, None, 5, day(0), day(9), Decimal(1)), (2, None, 5, day(5), None, Decimal(2)),  # offers without a part or a supplier
        (3, 5, None, day(0), day(1), None),
        (4, 6, 6, None, day(9), Decimal(9)),  # covers no day
        (5, 7, 7, day(0), day(3), Decimal(3)), (5, 7, 7, day(0), day(3), Decimal(4)), (5, 7, 7, day(0), day(3), None),  # one key for three records
        (None, 8, 8, day(0), day(3), Decimal(5)), (1, 8, 8, day(2), day(3), Decimal(6)),
    ]
    got = {tuple(r) for r in cost_history(spark.createDataFrame(rows, DECLARED_SCHEMAS["offer_costs"])).collect()}
    assert got == {
        (None, 5, day(0), day(4), Decimal(1)), (None, 5, day(5), None, Decimal(2)),
        (5, None, day(0), day(1), None),
        (7, 7, day(0), day(3), Decimal(4)),
        (8, 8, day(0), day(1), Decimal(5)), (8, 8, day(2), day(3), Decimal(6)),
    }


def test_history_searches_the_records_of_a_day_once(spark):
    history = cost_history(spark.createDataFrame(made_up_periods(), DECLARED_SCHEMAS["offer_costs"]))
    assert history._jdf.queryExecution().optimizedPlan().toString().count("array_max(") == 1


def test_lines_are_priced_at_the_cost_of_their_day(spark, edge_dir):
    rows, src = made_up_periods(), load_sources(spark, edge_dir)
    dates = [(100 + n, day(n)) for n in range(DAYS + 20)] + [(999, None), (105, day(5))]
    orders = spark.createDataFrame(dates, "o_orderkey long, o_orderdate date")
    sold = [(o, p, s, Decimal(2), Decimal(100), Decimal(0)) for o, _ in dates for p, s in ((1, 10), (2, 40), (2, 50), (4, 10))]
    lines = spark.createDataFrame(sold, "l_orderkey long, l_partkey long, l_suppkey long, l_quantity decimal(15,2), l_extendedprice decimal(15,2), l_discount decimal(15,2)")
    costs = spark.createDataFrame(rows, DECLARED_SCHEMAS["offer_costs"])
    got = lines_at_cost_in_force(src.part, costs, src.supplier, src.nation, lines, orders, "green")
    want = []
    for order, part, supplier, *_ in sold:
        for _, on in (d for d in dates if d[0] == order and d[1] is not None):
            covered, cost = in_force(rows, part, supplier, on)
            if covered:
                want.append((order, part, supplier, None if cost is None else 100 - 2 * cost))
    found = [(r.l_orderkey, r.l_partkey, r.ps_suppkey, r.profit_margin) for r in got.collect()]
    assert want and sorted(found, key=repr) == sorted(((*w[:3], None if w[3] is None else w[3].quantize(Decimal("0.0001"))) for w in want), key=repr)


def test_gain_at_the_lowest_cost(spark, edge_dir):
    got = {tuple(r)[:3]: tuple(map(float, tuple(r)[3:])) for r in profit_at_lowest_cost(spark, edge_dir).collect()}
    # part 1 costs 5.00 at least, part 2 costs 1.00
    assert got == {
        (0, "ALPHA", 1995): (160, 160, 0),
        (0, "ALPHA", 1996): (-100, 197, 297),
        (1, "BETA", 1996): (0.9969, 10.9969, 10),
        (1, "BETA", None): (2.5, 5, 2.5),
        (2, "ALPHA", 1995): (-1, -1, 0),
        (3, "GAMMA", 1995): (15, 18, 3),
    }


def test_causes_of_a_changed_profit(spark):
    def line(year, part, quantity, price, cost, nation=1):
        money = [None if v is None else Decimal(v) for v in (quantity, price, 0, cost)]
        return (nation, "N", dt.date(year, 2, 1), part, *money, None if cost is None else money[1] - money[3] * money[0])

    rows = [
        line(1995, 1, 10, 100, 5), line(1996, 1, 20, 240, 6),  # twice as many, at 12 instead of 10, costing 6 instead of 5
        line(1995, 2, 1, 30, 10),                              # given up: 20 less
        line(1996, 3, 1, 9, 2), line(1996, 3, 1, 9, None),     # new: 7 more; an unknown profit does not count
        line(1998, 1, 1, 1, 1), line(1995, 1, 1, 5, 1, 2),     # no year before or after
    ]
    columns = "s_nationkey int, n_name string, o_orderdate date, l_partkey long, l_quantity decimal(15,2), l_extendedprice decimal(15,2), l_discount decimal(15,2), ps_supplycost decimal(15,2), profit_margin decimal(33,4)"
    got = [tuple(r) for r in change_causes(spark.createDataFrame(rows, columns)).collect()]
    assert got == [(1, "N", 1996, Decimal(57), 40.0, -20.0, 50.0, Decimal(-13))]
