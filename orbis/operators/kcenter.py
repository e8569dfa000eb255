"""Weighted k-center with z outliers: greedy trials inside a radius-doubling search.

Points are in the library layout plus ``ord``, a unique order used for every
tie (lowest ``ord`` wins) and for "the first m points".  ``id`` is what the
result reports.

A *trial* at radius r (slack alpha) starts with every point uncovered and,
while fewer than k centers are picked and uncovered weight is above 0, scores
every point -- covered ones too -- by the uncovered weight within
(1+2 alpha) r, picks the best, and marks everything within (3+4 alpha) r of it
covered.  The *search* starts at half the least distance among the first m
points (0 when fewer than two), retries a failed 0 at half the least distance
among the first m distinct locations, and otherwise doubles r until a trial
leaves at most z weight uncovered.

Two executions of the same definition:

* ``solve_distributed`` keeps the points distributed and packs them once for all
  radii.  Each pick is found by bounds on boxes of points
  (``operators.heaviest``).  Radii at which no k balls can hold enough weight
  fail without a trial.  The chosen centers travel back into the plan as
  literals, so "uncovered" is a projection, not a join.
* ``solve_bounded`` runs the same search in one task with NumPy, for inputs
  whose size is checked to be at most ``MAX_LOCAL_POINTS`` -- the weighted
  coreset of the two-round solver, whose size is L*(k+z+1) by construction.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StructField, StructType,
)

from orbis.config import spread
from orbis.functions import geometry as G
from orbis.operators.heaviest import HeaviestBalls, PackedPoints
from orbis.operators.radius import half_closest_gap

# The single-task kernel is shipped to executors by value, so a cluster runs it
# whether or not this package is installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_GUESSES = 256
MAX_LOCAL_POINTS = 4000

SOLUTION_SCHEMA = StructType([
    StructField("initial_radius", DoubleType()),
    StructField("final_radius", DoubleType()),
    StructField("guesses", IntegerType()),
    StructField("uncovered_weight", LongType()),
    StructField("center_ids", ArrayType(LongType())),
])


def radii(r: float, alpha: float, slack: float = 0.0) -> tuple[float, float]:
    """Scoring and covering radii of a trial.

    ``slack`` widens both by that share.  On whole-number coordinates a tiny one
    makes a distance that equals a radius count as within it, whatever the
    rounding of the roots, and lets no farther point in.
    """
    return (1 + 2 * alpha) * r * (1 + slack), (3 + 4 * alpha) * r * (1 + slack)


def _check(k: int, z: int, alpha: float) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if z < 0:
        raise ValueError("z must not be negative")
    if alpha < 0:
        raise ValueError("alpha must not be negative")


# ---------------------------------------------------------------- distributed


@dataclass
class Pick:
    rank: int
    ord: int
    id: int
    coords: list[float]
    score: int
    uncovered_after: int


def _uncovered(points: DataFrame, names: list[str], picks: list[Pick], cover: float) -> DataFrame:
    cond = F.lit(True)
    for p in picks:
        cond = cond & (G.distance(G.cols(names), G.lits(p.coords)) > F.lit(cover))
    return points.where(cond)


def _weight(df: DataFrame) -> int:
    return int(df.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])


def _must_fail(points: DataFrame, names: list[str], k: int, z: int, cover_r: float) -> bool:
    """True if no k balls of radius ``cover_r`` can leave at most z weight uncovered.

    The weight of a ball is at most that of the grid cells around it, so one sum
    per cell rules out most small radii without a trial.
    """
    side = cover_r * (1 + 1e-9)
    cells = [(F.floor(F.col(n) / side) if side else F.col(n)).alias(f"g{i}") for i, n in enumerate(names)]
    keys = [f"g{i}" for i in range(len(names))]
    held = points.select(*cells, "weight").groupBy(*keys).agg(F.sum("weight").alias("weight"))
    total = _weight(held)
    for key in keys if side else []:
        around = held.select(*[F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)).alias(c) if c == key else c
                               for c in keys], "weight")
        held = around.groupBy(*keys).agg(F.sum("weight").alias("weight"))
    heaviest = held.agg(F.max("weight")).first()[0] or 0
    return k * heaviest < total - z


def greedy_trial(points: DataFrame, k: int, r: float, alpha: float = 0.0, packed: PackedPoints | None = None,
                 slack: float = 0.0) -> list[Pick]:
    """One trial at radius ``r`` on distributed points (id, ord, c0.., weight).

    Bounds on whole boxes of points find each pick, so most points are never
    scored (``operators.heaviest``).  ``packed`` are the same points, packed
    once for many trials.
    """
    _check(k, 0, alpha)
    names = G.coord_names(G.dims_of(points.columns))
    score_r, cover_r = radii(r, alpha, slack)
    open_weight = _weight(points)
    picks: list[Pick] = []
    held = packed or PackedPoints(points)
    try:
        search = HeaviestBalls(held, score_r, cover_r)
        while len(picks) < k and open_weight > 0:
            best = search.next_pick()
            picks.append(Pick(len(picks), best.ord, best.id, best.coords, best.least, 0))
            open_weight = picks[-1].uncovered_after = _weight(_uncovered(points, names, picks, cover_r))
    finally:
        if not packed:
            held.release()
    return picks


def _first_gap(points: DataFrame, m: int, distinct: bool) -> float | None:
    names = G.coord_names(G.dims_of(points.columns))
    if distinct:
        rows = points.groupBy(*names).agg(F.min("ord").alias("ord")).orderBy("ord").limit(m)
    else:
        rows = points.select("ord", *names).orderBy("ord").limit(m)
    pts = [[r[n] for n in names] for r in rows.collect()]
    return half_closest_gap(np.array(pts, dtype=np.float64).reshape(len(pts), len(names)))


def _anchor_gap(points: DataFrame, limit: float) -> float | None:
    """Half the least distance from the first point (lowest ord) to another within ``limit``."""
    names = G.coord_names(G.dims_of(points.columns))
    first = points.orderBy("ord").limit(1).first()
    d = G.distance(G.cols(names), G.lits([first[n] for n in names]))
    return points.where(F.col("ord") != F.lit(first["ord"])).select(d.alias("d")).where(
        F.col("d") <= F.lit(float(limit))
    ).agg((F.min("d") / 2).alias("r")).first()["r"]


def solve_distributed(
    points: DataFrame, k: int, z: int, alpha: float = 0.0, m: int | None = None, init: str = "prefix",
    slack: float = 0.0,
) -> dict:
    """The full search on distributed points; returns the solution as a dict.

    ``init`` picks the first radius: ``prefix`` (half the least gap among the
    first k+z+1 points) or ``anchor`` (half the gap from the first point to
    its nearest neighbour among those within the count k+z+1 used as a
    distance); an anchor with no such neighbour is rejected.
    """
    _check(k, z, alpha)
    if init not in ("prefix", "anchor"):
        raise ValueError(f"unknown first-radius rule {init!r}")
    m = m or k + z + 1
    names = G.coord_names(G.dims_of(points.columns))
    cached = spread(points.select("id", "ord", *names, "weight")).persist(StorageLevel.MEMORY_AND_DISK)
    packed = None
    try:
        if cached.isEmpty():
            raise ValueError("no points to cluster")
        if init == "anchor":
            r = _anchor_gap(cached, k + z + 1)
            if r is None:
                raise ValueError("no point lies within k+z+1 of the first point")
        else:
            r = _first_gap(cached, m, distinct=False) or 0.0
        initial = r
        packed = PackedPoints(cached)
        for guess in range(1, MAX_GUESSES + 1):
            fails = _must_fail(cached, names, k, z, radii(r, alpha, slack)[1])
            picks = [] if fails else greedy_trial(cached, k, r, alpha, packed, slack)
            uncovered = picks[-1].uncovered_after if picks else None
            if uncovered is not None and uncovered <= z:
                return {
                    "initial_radius": initial, "final_radius": r, "guesses": guess,
                    "uncovered_weight": uncovered, "center_ids": [p.id for p in picks], "picks": picks,
                }
            r = (_first_gap(cached, m, distinct=True) or 0.0) if r == 0 else 2 * r
        raise RuntimeError(f"no feasible radius after {MAX_GUESSES} guesses")
    finally:
        if packed:
            packed.release()
        cached.unpersist()


# ---------------------------------------------------------------- bounded, in one task


def _pairwise(X: np.ndarray) -> np.ndarray:
    """Euclidean distances, squared differences added dimension by dimension."""
    sq = np.zeros((X.shape[0], X.shape[0]), dtype=np.float64)
    for i in range(X.shape[1]):
        diff = X[:, i][:, None] - X[:, i][None, :]
        sq = sq + diff * diff
    return np.sqrt(sq)


def _first_distinct(X: np.ndarray, m: int) -> np.ndarray:
    seen: dict[tuple, None] = {}
    for row in X:
        key = tuple(0.0 if v == 0 else float(v) for v in row)
        if key not in seen:
            seen[key] = None
            if len(seen) == m:
                break
    return np.array(list(seen), dtype=np.float64).reshape(len(seen), X.shape[1])


def search_local(ids: np.ndarray, X: np.ndarray, w: np.ndarray, k: int, z: int, alpha: float, m: int,
                 slack: float = 0.0) -> dict:
    """The search on in-memory arrays already sorted by ``ord``."""
    D = _pairwise(X)
    wf = w.astype(np.float64)
    r = half_closest_gap(X[:m]) or 0.0
    initial = r
    for guess in range(1, MAX_GUESSES + 1):
        score_r, cover_r = radii(r, alpha, slack)
        near = (D <= score_r).astype(np.float64)
        cover = D <= cover_r
        open_ = np.ones(len(ids), dtype=bool)
        centers: list[int] = []
        while len(centers) < k and wf[open_].sum() > 0:
            j = int(np.argmax(near @ (wf * open_)))
            centers.append(j)
            open_ &= ~cover[j]
        uncovered = int(w[open_].sum())
        if uncovered <= z:
            return {"initial_radius": initial, "final_radius": r, "guesses": guess,
                    "uncovered_weight": uncovered, "center_ids": [int(ids[j]) for j in centers]}
        r = (half_closest_gap(_first_distinct(X, m)) or 0.0) if r == 0 else 2 * r
    raise RuntimeError(f"no feasible radius after {MAX_GUESSES} guesses")


def solve_bounded(points: DataFrame, k: int, z: int, alpha: float = 0.0, m: int | None = None,
                  slack: float = 0.0) -> DataFrame:
    """The search in a single task over a table of at most ``MAX_LOCAL_POINTS`` rows.

    The size is checked before the rows are grouped; one row is returned.
    """
    _check(k, z, alpha)
    m = m or k + z + 1
    names = G.coord_names(G.dims_of(points.columns))
    n = points.count()
    if n == 0:
        raise ValueError("no points to cluster")
    if n > MAX_LOCAL_POINTS:
        raise ValueError(f"{n} points exceed the single-task bound of {MAX_LOCAL_POINTS}")

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ord", kind="stable")
        sol = search_local(
            pdf["id"].to_numpy(np.int64), pdf[names].to_numpy(np.float64),
            pdf["weight"].to_numpy(np.int64), k, z, alpha, m, slack,
        )
        return pd.DataFrame([sol])

    return (
        points.select(F.lit(0).alias("_one"), "id", "ord", *names, "weight")
        .groupBy("_one")
        .applyInPandas(kernel, SOLUTION_SCHEMA)
    )


def solve(points: DataFrame, k: int, z: int, alpha: float = 0.0, m: int | None = None, slack: float = 0.0) -> DataFrame:
    """Pick the bounded single-task path when the input is small enough, else distributed."""
    if points.limit(MAX_LOCAL_POINTS + 1).count() <= MAX_LOCAL_POINTS:
        return solve_bounded(points, k, z, alpha, m, slack)
    sol = solve_distributed(points, k, z, alpha, m, slack=slack)
    sol.pop("picks")
    return points.sparkSession.createDataFrame([sol], SOLUTION_SCHEMA)


def objective(points: DataFrame, centers: list[list[float]], z: int) -> DataFrame:
    """One row: the (z+1)-th largest distance from a point to its nearest center; 0 if N <= z.

    Each point's distance is one projection against literal centers; the top
    z+1 are kept by a ``TakeOrderedAndProject`` -- per-partition top-k, then a
    merge of at most (z+1) rows per partition.
    """
    names = G.coord_names(G.dims_of(points.columns))
    dists = [G.distance(G.cols(names), G.lits(c)) for c in centers]
    d = dists[0] if len(dists) == 1 else F.least(*dists)
    top = points.select(d.alias("distance"), "id").orderBy(F.col("distance").desc(), "id").limit(z + 1)
    return top.agg(
        F.when(F.count("*") == z + 1, F.min("distance")).otherwise(F.lit(0.0)).alias("objective")
    )

