"""Approximate and sampled results against exact brute-force values."""

from __future__ import annotations

import math
from collections import defaultdict

from profitlens.plans import profit_reports, stages


def test_approx_distinct_parts_within_fifteen_percent(spark, sf001):
    approx = {(r.s_nationkey, r.n_name, r.order_year): r.approx_distinct_parts
              for r in profit_reports.approx_distinct_parts_by_nation_year(spark, sf001).collect()}
    exact = {(r.s_nationkey, r.n_name, r.order_year): r.distinct_parts
             for r in profit_reports.distinct_parts_by_nation_year(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_quantiles_are_group_values_near_the_exact_rank(spark, sf001):
    groups = defaultdict(list)
    for r in stages.line_profit(spark, sf001).collect():
        if r.profit_margin is not None:
            groups[(r.s_nationkey, r.n_name)].append(float(r.profit_margin))
    got = {(r.s_nationkey, r.n_name): (r.p50, r.p90) for r in profit_reports.approx_line_profit_quantiles(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, value in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            window = values[max(0, target - 1 - slack): min(n, target + slack)]
            assert value in window, (key, q)


def test_full_sample_gives_the_exact_report(spark, sf001):
    est = {(r.s_nationkey, r.n_name, r.order_year): (r.estimated_total_profit, r.standard_error)
           for r in profit_reports.sampled_profit_estimate(spark, sf001, fraction=1.0).collect()}
    exact = {(r.s_nationkey, r.n_name, r.order_year): r.total_profit
             for r in profit_reports.profit_by_nation_year(spark, sf001).collect()}
    assert est.keys() == {k for k, v in exact.items() if v is not None} | {k for k in exact if exact[k] is None}
    for key, total in exact.items():
        value, error = est[key]
        if total is None:
            assert value is None
        else:
            assert math.isclose(value, float(total), rel_tol=1e-9, abs_tol=1e-6) and error == 0.0


def test_half_sample_estimates_the_grand_total(spark, sf001):
    est = profit_reports.sampled_profit_estimate(spark, sf001, fraction=0.5, seed=3).collect()
    exact = sum(float(r.total_profit or 0) for r in profit_reports.profit_by_nation_year(spark, sf001).collect())
    total = sum(r.estimated_total_profit or 0.0 for r in est)
    error = math.sqrt(sum((r.standard_error or 0.0) ** 2 for r in est))
    assert abs(total - exact) <= 4 * error
    again = profit_reports.sampled_profit_estimate(spark, sf001, fraction=0.5, seed=3).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, est), key=repr)


def test_trend_matches_a_direct_least_squares_fit(spark, sf001):
    points = defaultdict(list)
    for r in profit_reports.profit_by_nation_year(spark, sf001).collect():
        if r.order_year is not None and r.total_profit is not None:
            points[(r.s_nationkey, r.n_name)].append((float(r.order_year), float(r.total_profit)))
    for r in profit_reports.profit_trend_by_nation(spark, sf001).collect():
        pts = points[(r.s_nationkey, r.n_name)]
        assert r.points == len(pts)
        mx = sum(x for x, _ in pts) / len(pts)
        my = sum(y for _, y in pts) / len(pts)
        sxx = sum((x - mx) ** 2 for x, _ in pts)
        if sxx == 0:
            assert r.slope is None and r.forecast is None
            continue
        slope = sum((x - mx) * (y - my) for x, y in pts) / sxx
        assert math.isclose(r.slope, slope, rel_tol=1e-7, abs_tol=1e-6)
        assert r.next_year == int(max(x for x, _ in pts)) + 1
        assert math.isclose(r.forecast, my - slope * mx + slope * r.next_year, rel_tol=1e-6, abs_tol=1e-3)
