"""Names that differ from the word only by their spelling."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from profitlens.functions.spelling import with_plain_form
from profitlens.plans.profit_reports import parts_missed_by_spelling

#: Made up: each holds the word in another spelling, but for the last five.
NAMES = [
    "Green gear", "GREEN", "gréen", "gréen", "ｇｒｅｅｎ rod", "gr​een", "g­reen",
    "ⓖreen", "ḡrëen", "evergreen", "Evergreen green", "gr een", "гreen", "",
]


def plain(name: str) -> str:
    bare = (c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M" and unicodedata.category(c) != "Cf")
    return "".join(bare).lower()


def test_plain_forms_equal_unicode_data(spark):
    frame = spark.createDataFrame([(n,) for n in [*NAMES, "光 パ ﬁ", None]], "name string")
    got = {r.name: r.plain for r in with_plain_form(frame, "name", "plain").collect()}
    assert got == {n: None if n is None else plain(n) for n in got} and len(got) == len(NAMES) + 2


def test_missed_parts_are_listed_with_their_profit(spark, edge_dir, tmp_path):
    stored = spark.read.parquet(f"{edge_dir}/part_catalog.parquet")
    odd = spark.createDataFrame([(100 + i, n) for i, n in enumerate(NAMES)], "p_partkey long, p_name string")
    stored.unionByName(odd, allowMissingColumns=True).write.parquet(f"{tmp_path}/part_catalog.parquet")
    for table in ("part_offers", "suppliers", "nation_codes", "order_lines", "order_headers"):
        spark.read.parquet(f"{edge_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    got = {r.p_partkey: (r.p_name, r.total_profit) for r in parts_missed_by_spelling(spark, str(tmp_path)).collect()}
    missed = {100 + i: (n, None) for i, n in enumerate(NAMES[:9])}
    assert got == {3: ("Green gear", Decimal("9.0000")), **missed}
