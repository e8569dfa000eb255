"""Farthest-first traversal per shard, and the weighted coreset built from it.

In every shard the first pick is the point with the lowest id, or a given one;
each next pick is the point farthest from its nearest earlier pick (lowest id on
ties), and picking stops after ``m`` picks or when that distance is 0.

All shards are traversed together, and no shard is ever gathered in one task.
The points are packed into blocks of bounded size.  A round is one Spark job over
the blocks and yields several picks: every task finds, per shard, its
``CANDIDATES`` farthest points and the greatest distance among the points it left
out.  The driver picks from these candidates, and works out how near each new
pick comes to the others, for as long as the farthest candidate lies strictly
beyond all that was left out; then the next round starts.  What a round sends to
the driver grows with the number of cores and shards, not with the points.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from orbis.config import fresh_path, spread
from orbis.functions import geometry as G
from orbis.operators.blocks import distances, pack, read

#: Points of a shard that a task offers as its next picks.
CANDIDATES = 64
#: So many picks of a shard are applied to the same blocks before new ones are written.
PICKS_KEPT = 64
BLOCKS = "shard int, id binary, weight binary, coords binary, near binary, near_rank binary"
FARTHEST = "shard int, ids binary, coords binary, near binary, left_out double"

# The per-block steps are shipped to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _picks_schema(names: list[str]) -> StructType:
    return StructType(
        [StructField("shard", IntegerType()), StructField("rank", IntegerType()), StructField("id", LongType())]
        + [StructField(n, DoubleType()) for n in names]
        + [StructField("pick_distance", DoubleType())]
    )


class Traversal:
    """Result of a farthest-first traversal.

    ``picks``: shard, rank, id, c0.., pick_distance (null at rank 0) and
    weight, the summed weight of the shard points whose nearest pick it is
    (the earliest pick on ties).
    ``coverage``: per shard, picks, points, weight and coverage_radius, the
    largest distance from a shard point to its nearest pick.
    ``weights_at``: for each requested size, the pick weights that a traversal
    stopped at that size has, by (shard, rank).
    """

    def __init__(self, picks: DataFrame, coverage: DataFrame, cached: list[DataFrame],
                 weights_at: dict[int, dict[tuple[int, int], int]]):
        self.picks = picks
        self.weights_at = weights_at
        self.coverage = coverage
        self._cached = cached

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached = []


def _arrays(batch: pa.RecordBatch, i: int, d: int) -> tuple[np.ndarray, ...]:
    """Ids, weights, coordinates, and the distance and rank of each point's nearest pick; infinity at first."""
    ids, weights, coords = read(batch, i, "id"), read(batch, i, "weight"), read(batch, i, "coords", np.float64)
    if batch["near"][i].is_valid:
        state = read(batch, i, "near", np.float64), read(batch, i, "near_rank", np.int32)
    else:
        state = np.full(len(ids), np.inf), np.zeros(len(ids), np.int32)
    return ids, weights, coords.reshape(d, -1), *state


def _nearest(coords: np.ndarray, near: np.ndarray, rank: np.ndarray,
             picks: list[tuple[int, list[float]]]) -> tuple[np.ndarray, np.ndarray]:
    """Distance and rank of each point's nearest pick once ``picks`` (rank, coordinates) have joined; earlier ones win ties."""
    for pick_rank, pick in picks:
        distance = distances(coords, pick)
        rank = np.where(distance < near, np.int32(pick_rank), rank)
        near = np.minimum(distance, near)
    return near, rank


class Candidates:
    """The farthest points of one shard, farthest first and by lowest id, and how far away any point left out can be."""

    def __init__(self, ids: np.ndarray, coords: np.ndarray, near: np.ndarray, left_out: float = -1.0):
        self.ids, self.coords, self.near, self.left_out = ids, coords, near, left_out

    def joined(self, other: Candidates) -> Candidates:
        return Candidates(np.append(self.ids, other.ids), np.append(self.coords, other.coords, axis=1),
                          np.append(self.near, other.near), max(self.left_out, other.left_out))

    def farthest(self, n: int) -> Candidates:
        """The first ``n``; the next one's distance bounds all others."""
        some = np.arange(len(self.near))
        if len(some) > n + 1:
            some = np.flatnonzero(self.near >= -np.partition(-self.near, n)[n])
        order = some[np.lexsort((self.ids[some], -self.near[some]))]
        left_out = max(self.left_out, self.near[order[n]]) if len(order) > n else self.left_out
        return Candidates(self.ids[order[:n]], self.coords[:, order[:n]], self.near[order[:n]], left_out)

    def next_pick(self, fresh: bool) -> int | None:
        """The place of the shard's farthest point; None if a point left out may be as far away.

        ``fresh`` says that no pick was made since the candidates were found:
        the farthest of them is then the farthest of all points.
        """
        at = int(np.lexsort((self.ids, -self.near))[0])
        return at if fresh or self.near[at] > self.left_out else None


def _candidates(blocks: DataFrame, recent: dict[int, list[tuple[int, list[float]]]], d: int) -> dict[int, Candidates]:
    """Every shard's farthest points once the ``recent`` picks have joined."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Candidates] = {}
        for batch in batches:
            for i, shard in enumerate(batch["shard"].to_pylist()):
                ids, _, coords, near, rank = _arrays(batch, i, d)
                near, _ = _nearest(coords, near, rank, recent.get(shard, []))
                own = Candidates(ids, coords, near).farthest(CANDIDATES)
                found[shard] = found[shard].joined(own).farthest(CANDIDATES) if shard in found else own
        rows = [{"shard": shard, "ids": c.ids.tobytes(), "coords": np.ascontiguousarray(c.coords).tobytes(),
                 "near": c.near.tobytes(), "left_out": float(c.left_out)} for shard, c in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("shard", pa.int32()), ("ids", pa.binary()), ("coords", pa.binary()), ("near", pa.binary()),
            ("left_out", pa.float64())]))

    found: dict[int, Candidates] = {}
    for row in blocks.mapInArrow(find, FARTHEST).collect():
        own = Candidates(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["coords"]).reshape(d, -1),
                         np.frombuffer(row["near"]), row["left_out"])
        found[row["shard"]] = found[row["shard"]].joined(own) if row["shard"] in found else own
    return found


def _with_picks(blocks: DataFrame, recent: dict[int, list[tuple[int, list[float]]]], d: int) -> DataFrame:
    """The blocks once the ``recent`` picks have joined."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rank = [], []
            for i, shard in enumerate(batch["shard"].to_pylist()):
                _, _, coords, *state = _arrays(batch, i, d)
                for held, values in zip((near, rank), _nearest(coords, *state, recent.get(shard, []))):
                    held.append(values.tobytes())
            kept = ["shard", "id", "weight", "coords"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(near), pa.array(rank)],
                                             [*kept, "near", "near_rank"])

    return blocks.mapInArrow(update, BLOCKS)


def _served(blocks: DataFrame, picks: dict[int, list[tuple[int, list[float]]]], sizes: Collection[int], d: int) -> DataFrame:
    """Per size, shard and pick: the points it is nearest to, their weight and the farthest of them.

    A size counts the shard's picks that take part, the first ones in order.
    """
    schema = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("rank", pa.int32()), ("points", pa.int64()),
                        ("weight", pa.int64()), ("far", pa.float64())])

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, shard in enumerate(batch["shard"].to_pylist()):
                _, weights, coords, near, rank = _arrays(batch, i, d)
                for size, below in zip(sorted(sizes), [0, *sorted(sizes)]):
                    joining = [p for p in picks.get(shard, []) if below <= p[0] < size]
                    near, rank = _nearest(coords, near, rank, joining)
                    order = np.argsort(rank, kind="stable")
                    ranks, first = np.unique(rank[order], return_index=True)
                    found = (ranks, np.diff(first, append=len(rank)), np.add.reduceat(weights[order], first),
                             np.maximum.reduceat(near[order], first))
                    rows += [{"size": size, "shard": shard, "rank": r, "points": n, "weight": w, "far": f}
                             for r, n, w, f in zip(*[x.tolist() for x in found])]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return blocks.mapInArrow(serve, "size int, shard int, rank int, points long, weight long, far double") \
        .groupBy("size", "shard", "rank").agg(F.sum("points").alias("points"), F.sum("weight").alias("weight"),
                                              F.max("far").alias("far"))


def farthest_first(points: DataFrame, m: int, first: dict[int, tuple[int, list[float]]] | None = None,
                   sizes: Collection[int] = ()) -> Traversal:
    """Run the traversal in every shard of ``points`` (id, c0.., weight, shard).

    ``first`` names another first pick for some shards, as id and coordinates.
    The first picks of a traversal are those of a shorter one; ``sizes`` asks for
    the weights of such shorter ones too.
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    names = G.coord_names(G.dims_of(points.columns))
    d, spark = len(names), points.sparkSession
    base = spread(points.select(F.col("shard").cast("int").alias("shard"), "id", *names, "weight"))
    untouched = [F.lit(None).cast("binary").alias(c) for c in ("near", "near_rank")]
    packed = blocks = pack(base, ["id", "weight"]).select("*", *untouched).persist(StorageLevel.MEMORY_AND_DISK)
    picks: dict[int, list[tuple[int, int, list[float], float | None]]] = {}
    recent: dict[int, list[tuple[int, list[float]]]] = {}
    open_shards: set[int] | None = None
    while open_shards is None or open_shards:
        found = _candidates(blocks, recent, d)
        open_shards = set(found) if open_shards is None else open_shards
        for shard in list(open_shards):
            candidates, own, fresh = found[shard], picks.setdefault(shard, []), True
            while len(own) < m:
                at = candidates.next_pick(fresh)
                if at is None:
                    break
                distance = float(candidates.near[at])
                if distance <= 0:
                    open_shards.discard(shard)
                    break
                pick = int(candidates.ids[at]), candidates.coords[:, at].tolist()
                if not own:
                    pick = (first or {}).get(shard, pick)
                recent.setdefault(shard, []).append((len(own), pick[1]))
                own.append((len(own), *pick, distance if own else None))
                candidates.near = np.minimum(candidates.near, distances(candidates.coords, pick[1]))
                fresh = False
            if len(own) == m:
                open_shards.discard(shard)
        if open_shards and max(map(len, recent.values())) >= PICKS_KEPT:
            path = fresh_path(spark, "traversal-blocks")
            _with_picks(blocks, recent, d).write.parquet(path)
            blocks, recent = spark.read.schema(BLOCKS).parquet(path), {}
    rows = [(shard, rank, i, *coords, distance) for shard, own in picks.items() for rank, i, coords, distance in own]
    chosen = spark.createDataFrame(rows, _picks_schema(names))
    served = _served(blocks, recent, [m], d).drop("size").persist()
    weights_at: dict[int, dict[tuple[int, int], int]] = {n: {} for n in sizes}
    if sizes:
        places = {shard: [(rank, coords) for rank, _, coords, _ in own] for shard, own in picks.items()}
        for r in _served(packed, places, set(sizes), d).collect():
            weights_at[r["size"]][r["shard"], r["rank"]] = r["weight"]
    weighted = chosen.join(served.select("shard", "rank", "weight"), ["shard", "rank"], "left").select(
        *chosen.columns, F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight")
    )
    counts = chosen.groupBy("shard").agg(F.count("*").cast("int").alias("picks"))
    per_shard = served.groupBy("shard").agg(
        F.sum("points").alias("points"), F.sum("weight").alias("weight"), F.max("far").alias("coverage_radius"))
    coverage = counts.join(per_shard, "shard").select("shard", "picks", "points", "weight", "coverage_radius")
    return Traversal(weighted, coverage, [served, packed], weights_at)


def weighted_coreset(traversal: Traversal) -> DataFrame:
    """Picks with their weights: shard, rank, id, c0.., weight.

    A shard's pick weights add up to the shard's total weight.
    """
    return traversal.picks.drop("pick_distance")


def coverage_by_shard(traversal: Traversal) -> DataFrame:
    """Per shard: picks, points, weight and the largest distance to the nearest pick."""
    return traversal.coverage.select(
        F.col("shard").cast("int").alias("shard"), "picks",
        F.col("points").cast("bigint").alias("points"), F.col("weight").cast("bigint").alias("weight"),
        "coverage_radius",
    )


def kcenter_no_outliers(traversal: Traversal) -> DataFrame:
    """One row from a single-shard traversal: center count, objective and ids in pick order."""
    picks = traversal.picks.agg(
        F.count("*").cast("int").alias("centers"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))), lambda s: s["id"]).alias("center_ids"),
    )
    objective = traversal.coverage.agg(F.max("coverage_radius").alias("objective"))
    return picks.crossJoin(objective).select("centers", "objective", "center_ids")
