"""Connected components of a table of links, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.tables import stored


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point every node's neighbours at the least node among them.

    With ``both_ways`` a node tells its greater neighbours, otherwise its lesser ones and itself.
    """
    if both_ways:
        around = edges.union(edges.select("parent", "node")).toDF("centre", "other")
    else:
        around = edges.toDF("centre", "other")
    least = around.groupBy("centre").agg(F.min("other").alias("least"))
    least = least.select("centre", F.least("least", "centre").alias("least"))
    told = around.join(least, "centre")
    if both_ways:
        told = told.where("other > centre").select(F.col("other").alias("node"), F.col("least").alias("parent"))
    else:
        told = told.select(F.col("other").alias("node"), F.col("least").alias("parent")).union(
            least.select("centre", "least")
        )
    return told.where("node > parent").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``: the least node that it reaches.

    Alternates two steps that turn each component into a star around its least
    node. The number of passes grows with the logarithm of the component's size,
    whatever its shape, and no component is ever gathered in one task.
    Links with a null end or between a node and itself link nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        edges = stored(_toward_least(_toward_least(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("parent").distinct()
    return edges.union(roots.select("parent", "parent")).toDF("node", "component")
