"""A hand-made set of source tables covering the matching, join, NULL and copy rules.

Every value is made up for the tests. Each order line is listed with the
profit it should contribute and why.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from profitlens.sources.tables import DECLARED_SCHEMAS

D = Decimal

PARTS = [
    (1, "forest green rod"),
    (2, "evergreen bolt"),
    (3, "Green gear"),
    (4, "red ring"),
    (5, None),
    (6, "green unsupplied"),
]
OFFERS = [
    (1, 10, "5.00"), (1, 20, "7.50"), (2, 10, "100.00"), (2, 30, "1.00"), (2, 40, "1.00"),
    (2, 50, "2.00"), (2, 50, "3.00"), (2, 60, "1.00"), (3, 10, "1.00"), (4, 10, "1.00"), (5, 10, "1.00"),
]
SUPPLIERS = [(10, 0), (20, 1), (30, 99), (40, 2), (50, 3)]
NATIONS = [(0, "ALPHA", 0), (1, "BETA", 1), (2, "ALPHA", 0), (3, "GAMMA", 9), (4, "IDLE", 1)]
REGIONS = [(0, "NORTH"), (1, "SOUTH")]
ORDERS = [(100, dt.date(1995, 12, 31)), (101, dt.date(1996, 1, 1)), (102, None), (None, dt.date(1997, 6, 1))]

# (order, part, supplier, quantity, price, discount): profit contributed, case
LINES = [
    (100, 1, 10, "2", "100.00", "0.10"),   # 80: ordinary line, last day of a year
    (100, 1, 10, "2", "100.00", "0.10"),   # 80: an exact copy counts again
    (100, 1, 10, "1", "50.00", None),      # NULL: skipped by the sum
    (101, 2, 10, "3", "200.00", "0.00"),   # -100: loss; match inside a word; first day of a year
    (101, 1, 20, "4", "33.33", "0.07"),    # 0.9969: no rounding; another supplier's cost
    (100, 1, 20, None, "10.00", "0.00"),   # NULL: a group with only NULL profit
    (102, 1, 20, "1", "10.00", "0.00"),    # 2.5: NULL order date
    (100, 2, 40, "1", "10.00", "1.00"),    # -1: full discount; same nation name, other key
    (100, 2, 50, "1", "10.00", "0.00"),    # 8 and 7: a pair offered twice doubles the line
    (100, 2, 20, "1", "10.00", "0.00"),    # dropped: the pair has no offer
    (100, 2, 30, "1", "10.00", "0.00"),    # dropped: unknown nation
    (100, 2, 60, "1", "10.00", "0.00"),    # dropped: unknown supplier
    (999, 1, 10, "1", "10.00", "0.00"),    # dropped: unknown order
    (None, 1, 10, "1", "10.00", "0.00"),   # dropped: a NULL key matches nothing
    (100, 3, 10, "1", "10.00", "0.00"),    # dropped: letter case differs
    (100, 4, 10, "1", "10.00", "0.00"),    # dropped: name does not match
    (100, 5, 10, "1", "10.00", "0.00"),    # dropped: NULL name
]

EXPECTED_REPORT = [
    (0, "ALPHA", 1995, D("160.0000")),
    (0, "ALPHA", 1996, D("-100.0000")),
    (1, "BETA", 1995, None),
    (1, "BETA", 1996, D("0.9969")),
    (1, "BETA", None, D("2.5000")),
    (2, "ALPHA", 1995, D("-1.0000")),
    (3, "GAMMA", 1995, D("15.0000")),
]

EXPECTED_COUNTS = {"lineitem": 17, "orders": 4, "part": 6, "supplier": 5, "nation": 5, "partsupp": 11}


def _money(v: str | None) -> Decimal | None:
    return None if v is None else Decimal(v)


def _rows(table: str, given: list[dict]) -> list[tuple]:
    names = DECLARED_SCHEMAS[table].fieldNames()
    return [tuple(row.get(n) for n in names) for row in given]


def edge_rows() -> dict[str, list[tuple]]:
    """Rows of every table, in the declared column order."""
    ship = dt.date(1995, 6, 1)
    ingested = dt.datetime(1995, 6, 2, 12, 0)
    return {
        "part_catalog": _rows("part_catalog", [{"p_partkey": k, "p_name": n, "p_type": f"TYPE {k % 2}"} for k, n in PARTS]),
        "part_offers": _rows(
            "part_offers", [{"ps_partkey": p, "ps_suppkey": s, "ps_supplycost": _money(c)} for p, s, c in OFFERS]
        ),
        "suppliers": _rows("suppliers", [{"s_suppkey": s, "s_nationkey": n} for s, n in SUPPLIERS]),
        "nation_codes": _rows(
            "nation_codes", [{"n_nationkey": k, "n_name": n, "n_regionkey": r} for k, n, r in NATIONS]
        ),
        "region_codes": _rows("region_codes", [{"r_regionkey": k, "r_name": n} for k, n in REGIONS]),
        "order_headers": _rows("order_headers", [{"o_orderkey": k, "o_orderdate": d} for k, d in ORDERS]),
        "order_lines": _rows(
            "order_lines",
            [
                {
                    "l_orderkey": o,
                    "l_partkey": p,
                    "l_suppkey": s,
                    "l_linenumber": 1 if i == 2 else i,
                    "l_quantity": _money(q),
                    "l_extendedprice": _money(pr),
                    "l_discount": _money(dc),
                    "l_shipdate": ship,
                    "l_ingested_at": ingested,
                }
                for i, (o, p, s, q, pr, dc) in enumerate(LINES, start=1)
            ],
        ),
    }


def write_edge_tables(spark: SparkSession, folder: str) -> None:
    """Write each table as ``<folder>/<table>.parquet`` with its declared schema."""
    for table, rows in edge_rows().items():
        spark.createDataFrame(rows, DECLARED_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
