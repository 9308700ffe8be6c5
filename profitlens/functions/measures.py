"""Built-in column expressions for matching and money.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and can be pushed into Parquet scans where Spark supports it.
Decimal inputs stay decimal: with ``decimal(15,2)`` money the line profit is an
exact ``decimal(33,4)`` and its sum an exact ``decimal(38,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_contains(name: ColumnOrName, word: str) -> Column:
    """Literal, case-sensitive substring test.

    No wildcards (``%`` and ``_`` are ordinary characters), no trimming, case
    folding or Unicode normalisation. NULL names never match; the empty word
    matches every non-NULL name. Spark pushes it to Parquet as ``StringContains``.
    """
    return _col(name).contains(F.lit(word))


def revenue(price: ColumnOrName = "l_extendedprice", discount: ColumnOrName = "l_discount") -> Column:
    """Discounted revenue of a line: price x (1 - discount).

    The price is already the line total, so quantity does not enter; tax is ignored.
    """
    return _col(price) * (F.lit(1) - _col(discount))


def supply_cost(unit_cost: ColumnOrName = "ps_supplycost", quantity: ColumnOrName = "l_quantity") -> Column:
    """What the supplier charged for the line: unit cost x quantity."""
    return _col(unit_cost) * _col(quantity)


def profit_margin() -> Column:
    """Line profit as an amount (not a ratio): revenue - supply cost.

    May be negative, is never rounded and is NULL when any operand is NULL.
    """
    return revenue() - supply_cost()


def calendar_year(day: ColumnOrName) -> Column:
    """Calendar year of a date (or a local date-time); no time zone applies."""
    return F.year(_col(day))


def calendar_month(day: ColumnOrName) -> Column:
    """Calendar month 1-12 of a date."""
    return F.month(_col(day))


def utc_day_start(day: ColumnOrName) -> Column:
    """Midnight UTC of a date as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86400))


_MICROS_PER_DAY = 86_400_000_000


def whole_days_between(day: ColumnOrName, instant: ColumnOrName) -> Column:
    """Whole days from midnight UTC of ``day`` to the timestamp ``instant``, rounded down."""
    elapsed = F.unix_micros(_col(instant)) - F.unix_date(_col(day)).cast("long") * F.lit(_MICROS_PER_DAY)
    return F.floor(elapsed / F.lit(_MICROS_PER_DAY)).cast("int")
