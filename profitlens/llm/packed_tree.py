"""A packed R-tree over points, searched by inner product."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

#: Points in a leaf, and children of an inner box.
LEAF = 128
FANOUT = 8


def packing_order(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order of the points: cut into slabs along one coordinate, and each slab along the next.

    Coordinates are taken by falling spread. Equal points are ordered by id.
    """
    order = np.argsort(ids, kind="stable")
    coordinates = np.argsort(-np.ptp(points, axis=0), kind="stable") if len(points) else []
    slabs = [order]
    for used, coordinate in enumerate(coordinates):
        tiles = []
        for slab in slabs:
            leaves = -(-len(slab) // LEAF)
            if leaves <= 1:
                tiles.append(slab)
                continue
            cuts = int(np.ceil(leaves ** (1 / (len(coordinates) - used))))
            size = -(-leaves // cuts) * LEAF
            slab = slab[np.argsort(points[slab, coordinate], kind="stable")]
            tiles += [slab[i : i + size] for i in range(0, len(slab), size)]
        slabs = tiles
    return np.concatenate(slabs)


class PackedTree:
    """Boxes over ``points`` that are in packing order, with their ids and labels; each level's boxes hold ``FANOUT`` of the one below."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        self.points, self.ids, self.labels = points, ids, labels
        low, high, first = points, points, ids
        self.levels = []
        step = LEAF
        while not self.levels or len(low) > 1:
            heads = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)
            first = np.minimum.reduceat(first, heads)
            self.levels.append((low, high, first))
            step = FANOUT

    def search(
        self, point: np.ndarray, allowed: np.ndarray, floors: np.ndarray, ceilings: np.ndarray, most: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores from ``floors`` to ``ceilings``, the first ``most`` allowed points in it: scores and ids.

        Higher scores come first, ties by lesser id. The sides of a box bound each
        coordinate's part in the inner product, and so the scores inside. The box with
        the greatest bound is opened next. Boxes outside all windows, or unable to
        better the last of ``most`` points found, stay closed.
        """
        up, down = np.maximum(point, 0), np.minimum(point, 0)
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in floors]
        last_score, last_id = np.full(len(floors), -np.inf), np.full(len(floors), -1)
        queue: list[tuple[float, int, int, float, int]] = []

        def push(level: int, begin: int, end: int) -> None:
            low, high, first = (side[begin:end] for side in self.levels[level])
            bounds = zip((high @ up + low @ down).tolist(), (low @ up + high @ down).tolist(), first.tolist(), strict=True)
            for box, (most_score, least_score, least_id) in enumerate(bounds, start=begin):
                heappush(queue, (-most_score, level, box, least_score, least_id))

        push(len(self.levels) - 1, 0, 1)
        while queue:
            bound, level, box, least_score, least_id = heappop(queue)
            reach = np.minimum(-bound, ceilings)
            open_windows = (reach >= floors) & (reach >= last_score)
            if not open_windows.any():
                break  # no other box reaches higher
            open_windows &= (least_score <= ceilings) & ((reach > last_score) | (least_id < last_id))
            if not open_windows.any():
                continue
            if level:
                push(level - 1, box * FANOUT, (box + 1) * FANOUT)
                continue
            leaf = slice(box * LEAF, (box + 1) * LEAF)
            scores, ids, wanted = self.points[leaf] @ point, self.ids[leaf], allowed[leaf]
            for window in np.flatnonzero(open_windows):
                inside = wanted & (scores >= max(floors[window], last_score[window])) & (scores <= ceilings[window])
                if not inside.any():
                    continue
                held = np.concatenate([found[window][0], scores[inside]]), np.concatenate([found[window][1], ids[inside]])
                first = np.lexsort((held[1], -held[0]))[:most]
                found[window] = held[0][first], held[1][first]
                if len(first) == most:
                    last_score[window], last_id[window] = found[window][0][-1], found[window][1][-1]
        return found
