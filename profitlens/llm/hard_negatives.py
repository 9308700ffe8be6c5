"""Hard negatives: for an anchor and each of its positives, the closest vectors of other labels within a margin.

All vectors are cut into tiles of a bounded size, and each tile is packed into an
R-tree by one task. Every anchor visits every tile, where boxes that cannot
matter stay closed, and only the few vectors it finds there are compared across
tiles. Anchors stream past the tree, so a task holds one tile and no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.packed_tree import PackedTree, packing_order
from profitlens.llm.tables import stored
from profitlens.llm.vectors import matrix, usable_vectors

#: Vectors in a tile, about.
TILE_ROWS = 1 << 16
#: Fixed-point steps in one unit of a component; scores are whole numbers.
STEPS = 256

_ROWS = "tile int, place int, vec_id long, label long, point array<double>, others array<long>, scores array<long>"
_FOUND = "anchor_id long, other_id long, other_score long, found_id long, score long"


def packed_tiles(vectors: DataFrame, length: int) -> DataFrame:
    """``tile, place, vec_id, label, point``: all vectors in the packing order of their tile.

    Tiles are cut along the first component and, among equal vectors, by id, so copies do not pile up in one.
    Exact copies of a row, which share its id, count once.
    """
    spark = vectors.sparkSession
    tiles = max(2 * spark.sparkContext.defaultParallelism, -(-vectors.count() // TILE_ROWS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held).combine_chunks()
        points = np.floor(STEPS * matrix(table.column("embedding").combine_chunks(), length))
        ids, labels = (table.column(name).cast(pa.int64()).to_numpy() for name in ("vec_id", "label"))
        _, kept = np.unique(np.column_stack([ids, labels, points]), axis=0, return_index=True)
        kept = kept[packing_order(points[kept], ids[kept])]
        for begin in range(0, len(kept), 4096):
            part = kept[begin : begin + 4096]
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * length)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(part), TaskContext.get().partitionId(), np.int32)),
                    pa.array(np.arange(begin, begin + len(part), dtype=np.int32)),
                    pa.array(ids[part]),
                    pa.array(labels[part]),
                    pa.ListArray.from_arrays(offsets, pa.array(points[part].ravel())),
                ],
                ["tile", "place", "vec_id", "label", "point"],
            )

    cut = vectors.select("vec_id", "label", "embedding").repartitionByRange(tiles, F.col("embedding")[0], "vec_id")
    return stored(cut.mapInArrow(pack, _ROWS.partition(", others")[0]), "tiles")


def search_tiles(tiles: DataFrame, queries: DataFrame, length: int, most: int, margin: tuple[int, int] | None) -> DataFrame:
    """What each of the ``queries`` finds in each tile: ``anchor_id, other_id, other_score, found_id, score``.

    Queries hold ``vec_id, label, point, others, scores``. Without a ``margin`` they
    look for the first ``most`` vectors of their own label. With one they look, for each of
    the ``others`` and its score, for the first ``most`` of other labels whose score lies from the
    first to the second of so many hundredths of it.
    """
    numbers = [row.tile for row in tiles.select("tile").distinct().collect()]
    none = F.array().cast("array<long>")
    held = tiles.select("*", none.alias("others"), none.alias("scores"))
    every = F.explode(F.array(*[F.lit(tile) for tile in numbers]).cast("array<int>")).alias("tile")
    asked = queries.select(every, F.lit((1 << 31) - 1).alias("place"), "vec_id", "label", "point", "others", "scores")
    rows = held.unionByName(asked).repartition(max(len(numbers), 1), "tile").sortWithinPartitions("tile", "place")

    def answered(tree: PackedTree, row: dict) -> Iterator[tuple[int, int, int, int, int]]:
        same = tree.labels == row["label"]
        if margin is None:
            others, scores = [row["vec_id"]], [0]
            floors, ceilings, allowed = np.array([-np.inf]), np.array([np.inf]), same & (tree.ids != row["vec_id"])
        else:
            others, scores = row["others"], row["scores"]
            floors = np.array([-(-margin[0] * score // 100) for score in scores], float)
            ceilings = np.array([margin[1] * score // 100 for score in scores], float)
            allowed = ~same
        found = tree.search(np.array(row["point"]), allowed, floors, ceilings, most)
        for other, other_score, (values, ids) in zip(others, scores, found, strict=True):
            for value, found_id in zip(values.tolist(), ids.tolist(), strict=True):
                yield row["vec_id"], other, other_score, found_id, int(value)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, tree, parts = None, None, []
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch.column("tile").to_numpy(), prepend=-1, append=-1))
            for begin, end in zip(starts[:-1], starts[1:], strict=True):
                piece = batch.slice(begin, end - begin)
                if piece.column("tile")[0].as_py() != tile:
                    tile, tree, parts = piece.column("tile")[0].as_py(), None, []
                points = int(np.searchsorted(piece.column("place").to_numpy(), (1 << 31) - 1))
                if points:
                    parts.append(piece.slice(0, points))
                rows = piece.slice(points).select(["vec_id", "label", "point", "others", "scores"]).to_pylist()
                if rows and tree is None:
                    vectors = pa.Table.from_batches(parts).combine_chunks()
                    values = matrix(vectors.column("point").combine_chunks(), length)
                    tree = PackedTree(values, vectors.column("vec_id").to_numpy(), vectors.column("label").to_numpy())
                answers = [answer for row in rows for answer in answered(tree, row)]
                columns = zip(*answers, strict=True) if answers else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], [f.split()[0] for f in _FOUND.split(", ")])

    return rows.mapInArrow(search, _FOUND)


def _first(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` of what each anchor found for each other vector in all tiles, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "other_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    margin: tuple[int, int] = (30, 90),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` hold ``vec_id``, a whole number as ``label``, and ``embedding``; other
    columns are ignored. Scores are inner products of fixed-point vectors. An anchor's positives are the ``positives``
    vectors of its label with the highest scores; each has up to ``negatives`` vectors of
    other labels whose score lies within ``margin`` hundredths of the positive's.
    Ties go to the lesser id. Rows without a label, and those whose vector is null, has a null or
    non-finite component or another length than most, take no part. Exact copies of a row count once.
    An anchor that is alone with its label, and an empty table, give no rows.
    """
    usable, length = usable_vectors(vectors.where(F.col("label").isNotNull()))
    tiles = packed_tiles(usable, length)
    none = F.array().cast("array<long>")
    anchors = tiles.where(is_anchor).select("vec_id", "label", "point", none.alias("others"), none.alias("scores"))
    closest = stored(_first(search_tiles(tiles, anchors, length, positives, None), positives), "positives")
    pairs = F.array_sort(F.collect_list(F.struct("rank", "found_id", "score")))
    known = closest.groupBy("anchor_id").agg(pairs.alias("pairs"))
    queries = anchors.drop("others", "scores").join(known, F.col("vec_id") == F.col("anchor_id"))
    queries = queries.select("vec_id", "label", "point", F.col("pairs.found_id").alias("others"), F.col("pairs.score").alias("scores"))
    found = _first(search_tiles(tiles, queries, length, negatives, margin), negatives)
    return found.select(
        "anchor_id",
        F.col("other_id").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("other_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
