"""Source tables of the profit job: names, declared schemas and readers.

A source location is either a catalog namespace (``catalog.schema``), whose
tables are read with ``spark.read.table``, or a folder holding one Parquet
dataset per table (``<folder>/<table>.parquet``, a file or a folder of files).
Readers are lazy: nothing is scanned until an action runs, so Catalyst prunes
columns and pushes filters into every scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The job's role for each source and the table that holds it.
JOB_TABLES: dict[str, str] = {
    "lineitem": "order_lines",
    "orders": "order_headers",
    "part": "part_catalog",
    "supplier": "suppliers",
    "nation": "nation_codes",
    "partsupp": "part_offers",
}
REGION_TABLE = "region_codes"
#: Tables that only some results read: corrections of the orders, and the offers' costs with their periods.
EXTRA_TABLES = {"region": REGION_TABLE, "changes": "order_changes", "costs": "offer_costs"}

_money = T.DecimalType(15, 2)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "region_codes": T.StructType(
        [
            T.StructField("r_regionkey", T.IntegerType()),
            T.StructField("r_name", T.StringType()),
            T.StructField("r_comment", T.StringType()),
        ]
    ),
    "nation_codes": T.StructType(
        [
            T.StructField("n_nationkey", T.IntegerType()),
            T.StructField("n_name", T.StringType()),
            T.StructField("n_regionkey", T.IntegerType()),
            T.StructField("n_comment", T.StringType()),
        ]
    ),
    "suppliers": T.StructType(
        [
            T.StructField("s_suppkey", T.LongType()),
            T.StructField("s_name", T.StringType()),
            T.StructField("s_address", T.StringType()),
            T.StructField("s_nationkey", T.IntegerType()),
            T.StructField("s_phone", T.StringType()),
            T.StructField("s_acctbal", _money),
            T.StructField("s_comment", T.StringType()),
        ]
    ),
    "part_catalog": T.StructType(
        [
            T.StructField("p_partkey", T.LongType()),
            T.StructField("p_name", T.StringType()),
            T.StructField("p_mfgr", T.StringType()),
            T.StructField("p_brand", T.StringType()),
            T.StructField("p_type", T.StringType()),
            T.StructField("p_size", T.IntegerType()),
            T.StructField("p_container", T.StringType()),
            T.StructField("p_retailprice", _money),
            T.StructField("p_comment", T.StringType()),
        ]
    ),
    "part_offers": T.StructType(
        [
            T.StructField("ps_partkey", T.LongType()),
            T.StructField("ps_suppkey", T.LongType()),
            T.StructField("ps_availqty", T.IntegerType()),
            T.StructField("ps_supplycost", _money),
            T.StructField("ps_comment", T.StringType()),
        ]
    ),
    "order_headers": T.StructType(
        [
            T.StructField("o_orderkey", T.LongType()),
            T.StructField("o_custkey", T.LongType()),
            T.StructField("o_orderstatus", T.StringType()),
            T.StructField("o_totalprice", _money),
            T.StructField("o_orderdate", T.DateType()),
            T.StructField("o_orderpriority", T.StringType()),
            T.StructField("o_clerk", T.StringType()),
            T.StructField("o_shippriority", T.IntegerType()),
            T.StructField("o_comment", T.StringType()),
        ]
    ),
    "order_changes": T.StructType(
        [
            T.StructField("ch_changekey", T.LongType()),
            T.StructField("ch_orderkey", T.LongType()),
            T.StructField("ch_removed", T.BooleanType()),
            T.StructField("ch_custkey", T.LongType()),
            T.StructField("ch_orderstatus", T.StringType()),
            T.StructField("ch_totalprice", _money),
            T.StructField("ch_orderdate", T.DateType()),
            T.StructField("ch_orderpriority", T.StringType()),
            T.StructField("ch_clerk", T.StringType()),
            T.StructField("ch_shippriority", T.IntegerType()),
            T.StructField("ch_comment", T.StringType()),
        ]
    ),
    "offer_costs": T.StructType(
        [
            T.StructField("oc_costkey", T.LongType()),
            T.StructField("oc_partkey", T.LongType()),
            T.StructField("oc_suppkey", T.LongType()),
            T.StructField("oc_validfrom", T.DateType()),
            T.StructField("oc_validto", T.DateType()),
            T.StructField("oc_supplycost", _money),
        ]
    ),
    "order_lines": T.StructType(
        [
            T.StructField("l_orderkey", T.LongType()),
            T.StructField("l_partkey", T.LongType()),
            T.StructField("l_suppkey", T.LongType()),
            T.StructField("l_linenumber", T.IntegerType()),
            T.StructField("l_quantity", _money),
            T.StructField("l_extendedprice", _money),
            T.StructField("l_discount", _money),
            T.StructField("l_tax", _money),
            T.StructField("l_returnflag", T.StringType()),
            T.StructField("l_linestatus", T.StringType()),
            T.StructField("l_shipdate", T.DateType()),
            T.StructField("l_commitdate", T.DateType()),
            T.StructField("l_receiptdate", T.DateType()),
            T.StructField("l_shipinstruct", T.StringType()),
            T.StructField("l_shipmode", T.StringType()),
            T.StructField("l_comment", T.StringType()),
            T.StructField("l_ingested_at", T.TimestampType()),
        ]
    ),
}

# The 17 columns the profit report reads, by role, in the job's order.
JOB_COLUMNS: dict[str, tuple[str, ...]] = {
    "part": ("p_partkey", "p_name"),
    "partsupp": ("ps_partkey", "ps_suppkey", "ps_supplycost"),
    "supplier": ("s_suppkey", "s_nationkey"),
    "nation": ("n_nationkey", "n_name"),
    "lineitem": ("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount"),
    "orders": ("o_orderkey", "o_orderdate"),
}


#: The order in which the job counts and prints its sources.
JOB_ORDER = ("lineitem", "orders", "part", "supplier", "nation", "partsupp")


def job_schema(role: str, table: str | None = None) -> T.StructType:
    """Declared schema of the columns the job reads from one source."""
    declared = DECLARED_SCHEMAS[table or JOB_TABLES[role]]
    wanted = JOB_COLUMNS[role]
    by_name = {f.name: f for f in declared.fields}
    return T.StructType([by_name[c] for c in wanted])


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass(frozen=True)
class SourceLocation:
    """Where the source tables live: a catalog namespace or a Parquet folder."""

    namespace: str | None = None
    folder: str | None = None

    def __post_init__(self) -> None:
        if (self.namespace is None) == (self.folder is None):
            raise ValueError("give exactly one of namespace or folder")
        for value in (self.namespace, self.folder):
            if value is not None and (not isinstance(value, str) or not value.strip()):
                raise ValueError("source location must be a non-empty string")

    @classmethod
    def of(cls, where: "SourceLocation | str") -> "SourceLocation":
        """A location as given, or a Parquet folder from a path string."""
        return where if isinstance(where, SourceLocation) else cls(folder=where)

    def path_of(self, table: str) -> str:
        if self.folder is None:
            raise ValueError("a catalog namespace has no table paths")
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Lazily read one table; a missing table or folder is an error."""
        if self.namespace is not None:
            return spark.read.table(f"{_quote(self.namespace)}.`{table}`")
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path_of(table))


def read_catalog_table(spark: SparkSession, catalog: str, schema: str, table: str) -> DataFrame:
    """Every stored row of ``catalog.schema.table`` with its stored columns and types."""
    for part in (catalog, schema, table):
        if not isinstance(part, str) or not part:
            raise ValueError("catalog, schema and table must be non-empty strings")
    return spark.read.table(f"`{catalog}`.`{schema}`.`{table}`")


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of a Parquet dataset; Spark fails on a missing path."""
    return spark.read.parquet(path)


class SourceFrames:
    """The sources by role: lineitem, orders, part, supplier, nation, partsupp, region, changes and costs.

    Each is a DataFrame, or a function that opens one when the source is first
    used, so a result needs only the tables that it reads.
    """

    def __init__(self, **sources: DataFrame | Callable[[], DataFrame]) -> None:
        self._sources = sources

    def __getattr__(self, role: str) -> DataFrame:
        if role.startswith("_") or role not in self._sources:
            raise AttributeError(role)
        if callable(self._sources[role]):
            self._sources[role] = self._sources[role]()
        return self._sources[role]

    def job_items(self) -> list[tuple[str, DataFrame]]:
        """The six job sources in the job's order: lineitem, orders, part, supplier, nation, partsupp."""
        return [(role, getattr(self, role)) for role in JOB_ORDER]

    def replace(self, **frames: DataFrame | Callable[[], DataFrame]) -> "SourceFrames":
        """The same sources, with some of them exchanged."""
        return SourceFrames(**{**self._sources, **frames})


def load_sources(
    spark: SparkSession,
    where: SourceLocation | str,
    table_names: dict[str, str] | None = None,
) -> SourceFrames:
    """Every source table at a location; each is opened on first use."""
    location = SourceLocation.of(where)
    names = {**JOB_TABLES, **EXTRA_TABLES, **(table_names or {})}
    return SourceFrames(**{role: partial(location.read, spark, table) for role, table in names.items()})
