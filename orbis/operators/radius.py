"""First radius guesses for the k-center-with-outliers search.

The prefix rule takes only the ``k+z+1`` lowest ids, through a top-k
(``orderBy`` + ``limit``), and finds their closest pair by sorting; no matrix of
all pairs is built, so z may be large.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.functions import geometry as G

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def half_closest_gap(coords: np.ndarray) -> float | None:
    """Half the least distance between two rows; None with fewer than two.

    The rows are sorted along their widest coordinate.  Each is compared with
    the next one, then with the one after it, and so on, until that coordinate
    alone sets it as far apart as the closest pair so far.
    """
    if len(coords) < 2:
        return None
    widest = int(np.argmax(np.ptp(coords, axis=0)))
    rows = coords[np.argsort(coords[:, widest], kind="stable")]
    least, step, open_ = np.inf, 1, np.arange(len(rows) - 1)
    while len(open_):
        sq = np.zeros(len(open_))
        for column in rows.T:
            sq += (column[open_] - column[open_ + step]) ** 2
        least = min(least, float(np.sqrt(sq.min())))
        step += 1
        open_ = open_[open_ < len(rows) - step]
        open_ = open_[rows[open_ + step, widest] - rows[open_, widest] < least]
    return least / 2


def _half_min_gap(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row: ``radius``, null with fewer than two rows."""

    def gap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coords = [np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches]
        found = half_closest_gap(np.concatenate(coords)) if coords else None
        yield pa.RecordBatch.from_pydict({"radius": pa.array([found], pa.float64())})

    return rows.select(*names).coalesce(1).mapInArrow(gap, "radius double").agg(F.min("radius").alias("radius"))


def prefix_radius(points: DataFrame, m: int) -> DataFrame:
    """One row: ``radius`` and ``positive_radius`` from the first ``m`` points by id.

    ``radius`` is half the least distance among the ``m`` lowest ids (0 with
    fewer than two points or a repeated location).  ``positive_radius`` is the
    same over the first ``m`` distinct locations in id order, null when only
    one location exists.
    """
    names = G.coord_names(G.dims_of(points.columns))
    first = points.select("id", *names).orderBy("id").limit(m)
    distinct_first = (
        points.groupBy(*names).agg(F.min("id").alias("id")).orderBy("id").limit(m)
    )
    r = _half_min_gap(first, names).select(F.coalesce("radius", F.lit(0.0)).alias("radius"))
    pr = _half_min_gap(distinct_first, names).select(F.col("radius").alias("positive_radius"))
    return r.crossJoin(pr)


def anchor_radius(points: DataFrame, k: int, z: int) -> DataFrame:
    """One row: half the least distance from the lowest-id point to another within ``k+z+1``.

    The count ``k+z+1`` is used as a distance limit; null when no other point
    is that close.
    """
    names = G.coord_names(G.dims_of(points.columns))
    anchor = points.select("id", *[F.col(n).alias(f"a_{n}") for n in names]).orderBy("id").limit(1)
    others = points.select(F.col("id").alias("o_id"), *names)
    dist = G.distance(G.cols([f"a_{n}" for n in names]), G.cols(names))
    return (
        others.join(F.broadcast(anchor), F.col("o_id") != F.col("id"))
        .select(dist.alias("d"))
        .where(F.col("d") <= F.lit(float(k + z + 1)))
        .agg((F.min("d") / 2).alias("radius"))
    )
