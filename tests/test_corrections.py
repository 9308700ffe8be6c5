"""Order changes and what they do to stored orders and reports, on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from profitlens.operators.changes import apply_changes, latest_changes
from profitlens.operators.reports import profit_by_nation_year
from profitlens.plans.chain import ChainOptions, profit_lines
from profitlens.plans.corrections import changes_between_runs, refresh_report, start_report, store_run
from profitlens.plans.publish import scratch_table, table_folder
from profitlens.sources.tables import DECLARED_SCHEMAS, load_sources

DAY = dt.date(1996, 5, 1)


def changes(spark, rows):
    """Changes from ``(change key, order, removed, date)``; other values follow from the change key."""
    names = DECLARED_SCHEMAS["order_changes"].fieldNames()
    stated = [
        {"ch_changekey": k, "ch_orderkey": o, "ch_removed": gone, "ch_orderdate": day, "ch_comment": None if gone else f"change {k}"}
        for k, o, gone, day in rows
    ]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in stated], DECLARED_SCHEMAS["order_changes"])


def orders(spark, rows):
    names = DECLARED_SCHEMAS["order_headers"].fieldNames()
    stated = [{"o_orderkey": k, "o_orderdate": day, "o_comment": text} for k, day, text in rows]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in stated], DECLARED_SCHEMAS["order_headers"])


def short(frame):
    return sorted((tuple(r) for r in frame.select("o_orderkey", "o_orderdate", "o_comment").collect()), key=repr)


def test_the_latest_change_of_each_order_wins(spark):
    stored = orders(spark, [(1, DAY, "a"), (2, DAY, "b"), (2, DAY, "b"), (3, DAY, "c"), (3, DAY, "c"), (4, DAY, "d")])
    log = changes(spark, [(9, 2, False, None), (5, 2, True, None), (6, 4, False, DAY), (7, 4, True, None), (8, 5, False, DAY), (8, 5, False, DAY)])
    want = [(1, DAY, "a"), (2, None, "change 9"), (3, DAY, "c"), (3, DAY, "c"), (5, DAY, "change 8")]
    once = apply_changes(stored, log)
    assert once.schema.names == stored.schema.names and short(once) == want
    assert short(apply_changes(once, log)) == want
    assert short(apply_changes(stored, log.orderBy(F.desc("ch_changekey")))) == want


def test_an_order_with_most_changes_is_held_once(spark):
    log = changes(spark, [(k, 1 if k % 3 else k, False, DAY) for k in range(3000)])
    assert latest_changes(log).where("ch_orderkey = 1").collect()[0].ch_changekey == 2999
    assert apply_changes(orders(spark, []), log).count() == log.select("ch_orderkey").distinct().count()


def test_no_changes_leave_the_orders_as_stored(spark):
    stored = orders(spark, [(1, DAY, "a"), (1, DAY, "a"), (None, DAY, "no key")])
    assert short(apply_changes(stored, changes(spark, []))) == short(stored)
    ignored = changes(spark, [(1, None, False, DAY)])
    assert short(apply_changes(stored, ignored)) == short(stored)


def report(spark, rows):
    typed = [(k, n, y, None if t is None else Decimal(t)) for k, n, y, t in rows]
    return spark.createDataFrame(typed, "s_nationkey int, n_name string, order_year int, total_profit decimal(38,4)")


def test_stored_runs_are_kept_and_compared(spark):
    table, path = scratch_table(spark, "runs")
    before = [(1, "A", 1995, "1"), (1, "A", None, "2"), (1, "A", 1996, None), (2, "B", 1995, "3"), (3, "C", 1995, "4")]
    after = [(1, "A", 1995, "1"), (1, "A", None, "5"), (1, "A", 1996, "0"), (3, "C", 1995, "4"), (3, "C", 1997, None)]
    store_run(report(spark, before), table, "first", path)
    store_run(report(spark, after), table, "it's second", path)
    store_run(report(spark, before), table, "first", path)  # again: replaces that run alone
    got = {tuple(r)[:4]: tuple(r)[4:] for r in changes_between_runs(spark, table, "first", "it's second").collect()}
    assert got == {
        (1, "A", None, "changed"): (2, 5),
        (1, "A", 1996, "changed"): (None, 0),
        (2, "B", 1995, "removed"): (3, None),
        (3, "C", 1997, "added"): (None, None),
    }
    assert changes_between_runs(spark, table, "first", "first").count() == 0


@pytest.fixture()
def delivered(spark, edge_dir):
    return load_sources(spark, edge_dir).replace(changes=changes(spark, []))


def rerun(sources):
    fresh = sources.replace(orders=apply_changes(sources.orders, sources.changes))
    return sorted((tuple(r) for r in profit_by_nation_year(profit_lines(fresh, ChainOptions())).collect()), key=repr)


def refreshed(spark, table):
    return sorted((tuple(r)[:4] for r in spark.table(table).collect()), key=repr)


def test_refreshing_equals_a_full_rerun(spark, delivered):
    table, path = scratch_table(spark, "refreshed")
    start_report(delivered, table, path)
    assert refreshed(spark, table) == rerun(delivered)
    # 999 was unknown and has a line; 101 moves its year; then 100, which holds most lines, goes and comes back undated
    log = [(1, 999, False, DAY), (2, 101, False, dt.date(1999, 1, 1))]
    for more in ([], [(3, 100, True, None), (3, 100, True, None)], [(4, 100, False, None), (5, 101, True, None)]):
        log += more
        sources = delivered.replace(changes=changes(spark, log))
        assert refresh_report(sources, table, path)
        assert refreshed(spark, table) == rerun(sources)
        folder = table_folder(spark, table)
        assert not refresh_report(sources, table, path)
        assert table_folder(spark, table) == folder


def test_only_lines_of_changed_orders_are_priced(spark, delivered):
    table, path = scratch_table(spark, "refreshed")
    start_report(delivered, table, path)
    before = refreshed(spark, table)
    # lines of orders that did not change get another price: they must not count
    dearer = delivered.lineitem.withColumn("l_extendedprice", F.when(F.col("l_orderkey") != 102, 0).otherwise(F.col("l_extendedprice")).cast("decimal(15,2)"))
    refresh_report(delivered.replace(lineitem=dearer, changes=changes(spark, [(1, 102, True, None)])), table, path)
    assert refreshed(spark, table) == [row for row in before if row[2] is not None]


def test_scratch_tables_have_names_of_their_own(spark):
    assert scratch_table(spark, "t")[0] != scratch_table(spark, "t")[0] and uuid.UUID(scratch_table(spark, "t")[1][-32:])
