"""Corrections of stored orders: of each order's changes the latest counts, and it states the whole order anew.

A change log may name one order many times and deliver a change more than
once. It is reduced to one change per order by an aggregate with a partial
step, so an order that holds a third of all changes costs no more than any
other. Only that reduced log meets the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest ``ch_changekey`` of each ``ch_orderkey``, with all its columns.

    Copies of a change count once. Changes without an order key or a change key are left out.
    """
    keyed = changes.where(F.col("ch_orderkey").isNotNull() & F.col("ch_changekey").isNotNull())
    stated = F.struct(*[c for c in changes.columns if c != "ch_orderkey"])
    latest = keyed.groupBy("ch_orderkey").agg(F.max_by(stated, "ch_changekey").alias("latest"))
    return latest.select("ch_orderkey", "latest.*").select(*changes.columns)


def orders_stated(latest: DataFrame, columns: list[str]) -> DataFrame:
    """The orders as the latest changes state them, removed ones left out, with the given order columns."""
    held = latest.where(~F.coalesce("ch_removed", F.lit(False)))
    return held.select(*[F.col("ch_" + c.removeprefix("o_")).alias(c) for c in columns])


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` after ``changes``, with the columns of ``orders``.

    An order with a change is held once, as its latest change states it, or not
    at all if that removes it, however often it was stored before. Orders
    without a change stay as stored, copies included. Applying the same changes
    again alters nothing. Only the change columns that ``orders`` needs are read.
    """
    wanted = ["ch_" + c.removeprefix("o_") for c in orders.columns]
    latest = latest_changes(changes.select("ch_changekey", "ch_removed", *wanted))
    untouched = orders.join(latest.select("ch_orderkey"), F.col("o_orderkey") == F.col("ch_orderkey"), "left_anti")
    return untouched.unionByName(orders_stated(latest, orders.columns))
