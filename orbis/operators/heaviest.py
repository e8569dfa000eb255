"""Finds, pick after pick, the point with the most open weight around it, without scoring every point.

The points are covered by boxes.  One Spark job measures about a thousand boxes:
the open weight within the radius of *some* place in a box is the most that any
of its points can score, and the weight within the radius of *every* place the
least.  Boxes whose most is below another's least are never opened; the others
are replaced by up to 64 smaller ones.  A box of a single location has equal
bounds, its points' exact score.

Scores only fall as more points are covered, so bounds from earlier picks still
hold, and a new pick measures only the boxes that lead.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.functions import geometry as G
from orbis.operators.blocks import distances, pack, read

#: Boxes measured by the first job of a pick; each further one measures twice as many, so that jobs stay few.
BOXES = 1024
#: Of so many boxes one point each is scored too, since the best score found rules out other boxes.
TRIED = 64
#: Parts per side into which a box is cut, on its two longest sides.
PARTS = 8
#: Points that are measured together where they all count or none does.
TILE_POINTS = 128
#: A group of at most so many boxes is compared with single points, unless more runs than this lie between.
GROUP_BOXES, GROUP_TILES = 32, 128
#: So few boxes are each compared with the points.
DENSE_BOXES = 4

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Box:
    """The smallest box around some points, the first of these by ``ord``, and the bounds on their scores."""

    low: np.ndarray
    high: np.ndarray
    ord: int
    id: int
    coords: list[float]
    most: float = float("inf")
    least: int = -1
    #: The number of picks when the bounds were measured, -1 if never.
    measured: int = -1

    def __lt__(self, other: Box) -> bool:
        return (-self.most, self.ord) < (-other.most, other.ord)


def _reach(low: np.ndarray, high: np.ndarray, off: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Which points lie within the radius of some place in a box, and which of every place.

    ``low`` and ``high`` are the corners of boxes, and ``off`` is how far points
    lie from the middle of a box, all with one row an axis.
    """
    middle, half = (low + high) / 2, (high - low) / 2
    nearest = farthest = np.zeros(1)
    for away, h in zip(off, half):
        nearest = nearest + np.square(np.maximum(away - h, 0))
        farthest = farthest + np.square(away + h)
    # A location is measured exactly, a wider box with room for rounding.
    slack = np.where(half.any(axis=0), 1e-12 * (np.abs(middle).max(axis=0) + radius), 0.0)
    return np.sqrt(nearest) <= radius + slack, np.sqrt(farthest) <= radius - slack


def _reach_all(low: np.ndarray, high: np.ndarray, runs: tuple[np.ndarray, np.ndarray], radius: float) -> tuple:
    """``_reach`` for all points of each run, and for any of them, by the corners of the run's own box.

    What holds for the farthest or nearest place of a run holds for its points,
    since no step of the measure falls as the distance grows.
    """
    middle = (low + high) / 2
    ends = np.abs(runs[0] - middle), np.abs(runs[1] - middle)
    astride = (runs[0] <= middle) & (middle <= runs[1])
    return (np.array(_reach(low, high, np.maximum(*ends), radius)),
            np.array(_reach(low, high, np.where(astride, 0, np.minimum(*ends)), radius)))


def _halves(low: np.ndarray, high: np.ndarray, boxes: np.ndarray) -> list[np.ndarray]:
    """The boxes in two groups of neighbours."""
    places = low[:, boxes] + high[:, boxes]
    return np.array_split(boxes[np.argsort(places[np.argmax(np.ptp(places, axis=1))], kind="stable")], 2)


def _add_reached(found: np.ndarray, low: np.ndarray, high: np.ndarray, boxes: np.ndarray, coords: np.ndarray,
                 weights: np.ndarray, radius: float) -> None:
    """Adds to ``found`` what the given points weigh within the radius of each of the given boxes."""
    if len(boxes) > 1:
        around = low[:, boxes].min(axis=1)[:, None], high[:, boxes].max(axis=1)[:, None]
        some, every = _reach(*around, np.abs(coords - (around[0] + around[1]) / 2), radius)
        found[:, boxes] += weights[every].sum()
        between = np.flatnonzero(some & ~every)
        coords, weights = coords[:, between], weights[between]
    if len(boxes) > DENSE_BOXES and len(weights) > TILE_POINTS:
        for half in _halves(low, high, boxes):
            _add_reached(found, low, high, half, coords, weights, radius)
    elif len(weights):
        own = low[:, boxes, None], high[:, boxes, None]
        for i, reached in enumerate(_reach(*own, np.abs(coords[:, None] - (own[0] + own[1]) / 2), radius)):
            found[i, boxes] += np.where(reached, weights, 0).sum(axis=1)


class Tiles:
    """The points of a block in runs of neighbours, so that most are counted or left out a run at a time."""

    def __init__(self, coords: np.ndarray, weights: np.ndarray):
        self.coords, self.weights = coords, weights
        starts = np.arange(0, coords.shape[1], TILE_POINTS)
        self.runs = tuple(f.reduceat(coords, starts, axis=1) for f in (np.minimum, np.maximum))
        self.sums = np.add.reduceat(weights, starts)
        self.ends = self.runs[0].min(axis=1)[:, None], self.runs[1].max(axis=1)[:, None]

    def _points(self, tiles: np.ndarray) -> np.ndarray:
        points = (np.flatnonzero(tiles)[:, None] * TILE_POINTS + np.arange(TILE_POINTS)).ravel()
        return points[points < self.coords.shape[1]]

    def reached(self, low: np.ndarray, high: np.ndarray, radius: float) -> np.ndarray:
        """For each box (a column), the weight within the radius of some place in it, and of every place.

        Boxes near each other are measured as a group: what holds for one box around them all holds for each.
        Only the points between are measured again, for ever smaller groups.
        """
        whole, partly = _reach_all(low, high, self.ends, radius)
        found = whole * self.sums.sum()
        boxes = np.flatnonzero((partly & ~whole).any(axis=0))
        found[:, boxes] = 0
        # Wide boxes have too little in common.
        wide = (high - low)[:, boxes].max(axis=0) > radius / 4
        groups = [(x, np.arange(len(self.sums))) for x in [boxes[~wide], *boxes[wide, None]] if len(x)]
        while groups:
            boxes, tiles = groups.pop()
            around = low[:, boxes].min(axis=1)[:, None], high[:, boxes].max(axis=1)[:, None]
            whole, partly = _reach_all(*around, tuple(x[:, tiles] for x in self.runs), radius)
            found[:, boxes] += self.sums[tiles[whole[1]]].sum()
            between = partly[0] & ~whole[1]
            if len(boxes) == 1:
                # Runs wholly within reach of some place, but with no point within reach of every place, are settled.
                settled = whole[0] & ~partly[1]
                found[0, boxes] += self.sums[tiles[settled]].sum()
                between &= ~settled
            tiles = tiles[between]
            if not len(tiles):
                continue
            if len(boxes) > GROUP_BOXES or len(boxes) > 1 and len(tiles) > GROUP_TILES:
                groups += [(half, tiles) for half in _halves(low, high, boxes)]
            else:
                points = (tiles[:, None] * TILE_POINTS + np.arange(TILE_POINTS)).ravel()
                points = points[points < self.coords.shape[1]]
                _add_reached(found, low, high, boxes, self.coords[:, points], self.weights[points], radius)
        return found

    def inside(self, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The boxes that hold points, each with the places of these."""
        for i in np.flatnonzero(((self.ends[0] <= high) & (self.ends[1] >= low) & (low < high).any(axis=0)).all(axis=0)):
            box = low[:, i:i + 1], high[:, i:i + 1]
            points = self._points(((self.runs[0] <= box[1]) & (self.runs[1] >= box[0])).all(axis=0))
            coords = self.coords[:, points]
            points = points[((coords >= box[0]) & (coords <= box[1])).all(axis=0)]
            if len(points):
                yield i, points


def _parts(low: np.ndarray, high: np.ndarray, coords: np.ndarray, order: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The smaller boxes that hold the given points of a box: number, first point (ord, id, coords), low and high."""
    size = high - low
    part = np.zeros(coords.shape[1], np.int64)
    for axis in np.argsort(-size, kind="stable")[:2]:
        if size[axis]:
            place = np.floor((coords[axis] - low[axis]) / size[axis] * PARTS)
            part = part * PARTS + np.minimum(place, PARTS - 1).astype(np.int64)
    by_part = np.lexsort((order, part))
    numbers, first = np.unique(part[by_part], return_index=True)
    coords, order, ids = coords[:, by_part], order[by_part][first], ids[by_part][first]
    return [numbers, order, ids, *coords[:, first], *np.minimum.reduceat(coords, first, axis=1),
            *np.maximum.reduceat(coords, first, axis=1)]


def _in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks with their points, which come by ascending c0, in strips of that axis and by the next one in each."""
    for batch in batches:
        for i in range(batch.num_rows):
            n = len(read(batch, i, "ord"))
            coords = read(batch, i, "coords", np.float64).reshape(-1, n)
            strip = np.arange(n) // (TILE_POINTS * max(1, round((n / TILE_POINTS) ** 0.5)))
            order = np.lexsort((coords[min(1, len(coords) - 1)], strip))
            columns = {c: [read(batch, i, c)[order].tobytes()] for c in ("ord", "id", "weight")}
            yield pa.RecordBatch.from_pydict({"shard": batch["shard"].slice(i, 1), **columns,
                                              "coords": [coords[:, order].tobytes()]})


class PackedPoints:
    """Distributed points (id, ord, c0.., weight) as blocks that serve searches for any radius."""

    def __init__(self, points: DataFrame):
        self.names = G.coord_names(G.dims_of(points.columns))
        ends = [f(n).alias(f"{k}{i}") for i, n in enumerate(self.names) for k, f in (("low", F.min), ("high", F.max))]
        self.ends = points.agg(F.min(F.struct("ord", "id", *self.names)).alias("first"), *ends).first()
        # Neighbours share a block, and a run within it.
        near = points.repartitionByRange("c0").sortWithinPartitions(self.names[min(1, len(self.names) - 1)])
        blocks = pack(near.withColumn("shard", F.lit(0)), ["ord", "id", "weight"]) \
            .repartition(points.sparkSession.sparkContext.defaultParallelism)
        self.blocks = blocks.mapInArrow(_in_tiles, blocks.schema).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.blocks.unpersist()


class HeaviestBalls:
    """The search for balls of one radius; a pick covers all points within another."""

    def __init__(self, points: PackedPoints, score_radius: float, cover_radius: float):
        self.blocks, self.d = points.blocks, len(points.names)
        self.score_radius, self.cover_radius = score_radius, cover_radius
        self.picks: list[list[float]] = []
        ends = points.ends
        low, high = (np.array([ends[f"{k}{i}"] for i in range(self.d)]) for k in ("low", "high"))
        order, point, *coords = ends["first"]
        self.waiting = [Box(low, high, order, point, coords)]

    def _measure(self, boxes: list[Box]) -> list[Box]:
        """Sets the bounds of the boxes for the present picks, and returns the smaller boxes inside those not settled."""
        lows, highs = (np.array([getattr(b, k) for b in boxes]).T for k in ("low", "high"))
        picks, score_radius, cover_radius, d = self.picks, self.score_radius, self.cover_radius, self.d
        places = [f"{k}{i}" for k in ("first", "low", "high") for i in range(d)]
        longs = ["box", "part", "most", "least", "ord", "id"]

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    order, ids, weights = (read(batch, i, c) for c in ("ord", "id", "weight"))
                    coords = read(batch, i, "coords", np.float64).reshape(d, -1)
                    for pick in picks:
                        weights = np.where(distances(coords, pick) <= cover_radius, 0, weights)
                    tiles = Tiles(coords, weights)
                    found = tiles.reached(lows, highs, score_radius)
                    some = np.flatnonzero(found[0])
                    none = np.zeros(len(some), np.int64)
                    rows = [[some, none - 1, *found[:, some], none, none, *[none.astype(float)] * len(places)]]
                    for box, own in tiles.inside(lows, highs):
                        number, *first = _parts(lows[:, box], highs[:, box], coords[:, own], order[own], ids[own])
                        none = np.zeros(len(number), np.int64)
                        rows.append([none + box, number, none, none, *first])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], longs + places)

        ends = [(F.min_by(c, "ord") if c.startswith("first") else F.min(c) if c.startswith("low") else F.max(c)).alias(c)
                for c in places]
        found = self.blocks.mapInArrow(measure, ", ".join([f"{n} long" for n in longs] + [f"{n} double" for n in places])) \
            .groupBy("box", "part").agg(F.sum("most").alias("most"), F.sum("least").alias("least"),
                                        F.min_by("id", "ord").alias("id"), F.min("ord").alias("ord"), *ends).toArrow()
        columns = {n: found[n].to_numpy() for n in found.column_names}
        for box in boxes:
            box.most, box.least, box.measured = 0, 0, len(picks)
        for i in np.flatnonzero(columns["part"] < 0):
            box = boxes[columns["box"][i]]
            box.most, box.least = int(columns["most"][i]), int(columns["least"][i])
        first, low, high = (np.array([columns[f"{k}{i}"] for i in range(d)]).T for k in ("first", "low", "high"))
        unsettled = np.array([b.least < b.most for b in boxes])
        return [Box(low[i], high[i], int(columns["ord"][i]), int(columns["id"][i]), first[i].tolist(), boxes[columns["box"][i]].most)
                for i in np.flatnonzero((columns["part"] >= 0) & unsettled[columns["box"]])]

    def _drop_covered(self, pick: list[float]) -> None:
        """Leaves out the boxes around which a pick has covered everything within the score radius."""
        low, high = (np.array([getattr(b, k) for b in self.waiting]) for k in ("low", "high"))
        farthest = np.sqrt(np.square(np.maximum(np.abs(low - pick), np.abs(high - pick))).sum(axis=1))
        beyond = (farthest + self.score_radius) * (1 + 1e-9) > self.cover_radius
        self.waiting = [box for box, kept in zip(self.waiting, beyond) if kept]
        heapq.heapify(self.waiting)

    def next_pick(self) -> Box:
        """The point with the heaviest ball, the lowest ``ord`` on ties, as a box whose bounds are its score.

        The points around it are then covered.
        """
        floor, most_boxes = 0, BOXES
        while True:
            leading: list[Box] = []
            while self.waiting and len(leading) < most_boxes and self.waiting[0].most >= floor:
                # Boxes come by falling bound, then rising ord: none behind a settled one can be better.
                if self.waiting[0].measured == len(self.picks):
                    break
                leading.append(heapq.heappop(self.waiting))
            if not leading:
                best = self.waiting[0]
                self.picks.append(best.coords)
                self._drop_covered(best.coords)
                return best
            tried = [Box(np.array(b.coords), np.array(b.coords), b.ord, b.id, b.coords) for b in leading[:TRIED]]
            parts = self._measure(leading + tried)
            floor = max(floor, *[b.least for b in leading + tried])
            most_boxes *= 2
            for box in [b for b in leading if b.least == b.most] + parts:
                heapq.heappush(self.waiting, box)
