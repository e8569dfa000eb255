"""Point-to-center operators.

Center sets are small by nature (at most k centers each), so they are gathered
with a checked bound and sent along with the tasks: every batch of points is
compared with all centers where it lies, with no join and no shuffle of the
points.  Ties between centers at the same distance go to the lowest rank (the
earliest center).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from orbis.config import collect_bounded, spread
from orbis.functions import geometry as G

MAX_CENTERS = 1_000_000

# The per-batch step is shipped to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CenterSet:
    """One named set of centers: ranks and coordinates, gathered from a small table."""

    def __init__(self, set_id: str, ranks: Sequence[int], coords: Sequence[Sequence[float]], ids=None):
        self.set_id = set_id
        self.ranks = list(ranks)
        self.coords = [list(c) for c in coords]
        self.ids = list(ids) if ids is not None else [None] * len(self.ranks)

    def __len__(self) -> int:
        return len(self.ranks)


def gather_center_sets(centers: DataFrame, d: int) -> list[CenterSet]:
    """Collect ``set_id, rank, c0..`` rows (bounded) into sets ordered by rank."""
    names = G.coord_names(d)
    extra = ["id"] if "id" in centers.columns else []
    rows = collect_bounded(
        centers.select("set_id", "rank", *names, *extra), MAX_CENTERS, "center sets"
    )
    by_set: dict[str, list] = {}
    for r in rows:
        by_set.setdefault(r["set_id"], []).append(r)
    out = []
    for set_id in sorted(by_set):
        rs = sorted(by_set[set_id], key=lambda r: r["rank"])
        out.append(CenterSet(
            set_id, [r["rank"] for r in rs], [[r[n] for n in names] for r in rs],
            [r["id"] for r in rs] if extra else None,
        ))
    return out


def nearest_center(points: DataFrame, sets: list[CenterSet], keep: Sequence[str] = (),
                   farthest: int | None = None) -> DataFrame:
    """One row per (set, point): ``set_id, id, center_rank, distance`` (+ ``keep`` columns).

    With ``farthest``, only rows that can be among so many farthest ones of their
    set: each batch leaves out what lies closer than its own.

    Each batch of points is compared with one center after the other, and a
    later center wins only if it is closer.  Squared differences are added
    dimension by dimension, as the column expressions of ``functions.geometry`` do.
    """
    names = G.coord_names(G.dims_of(points.columns))
    centers = [(s.set_id, s.ranks, np.array(s.coords, dtype=np.float64)) for s in sets]
    points = spread(points.select("id", *keep, *names))
    kept = [f for f in points.schema.fields if f.name == "id" or f.name in keep]
    schema = StructType([StructField("set_id", StringType()), kept[0], StructField("center_rank", IntegerType()),
                         StructField("distance", DoubleType()), *kept[1:]])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axes = [batch[n].to_numpy(zero_copy_only=False) for n in names]
            for set_id, ranks, coords in centers:
                distance = np.full(batch.num_rows, np.inf)
                rank = np.zeros(batch.num_rows, np.int32)
                for r, center in zip(ranks, coords):
                    square = np.zeros(batch.num_rows)
                    for axis, value in zip(axes, center):
                        square += (axis - value) * (axis - value)
                    root = np.sqrt(square)
                    closer = root < distance
                    rank[closer] = r
                    distance = np.where(closer, root, distance)
                found = pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(set_id, pa.string()), batch.num_rows), batch["id"], pa.array(rank),
                     pa.array(distance), *[batch[f.name] for f in kept[1:]]], schema.fieldNames())
                if farthest and batch.num_rows > farthest:
                    found = found.filter(pa.array(distance >= np.partition(distance, -farthest)[-farthest]))
                yield found

    return points.mapInArrow(assign, schema)


def nearest_center_id(points: DataFrame, cs: CenterSet, keep: Sequence[str] = ()) -> DataFrame:
    """Points with the id and rank of their nearest center in one set, and the distance."""
    near = nearest_center(points, [cs], keep=keep)
    id_of = F.element_at(F.array(*[F.lit(i) for i in cs.ids]), F.col("center_rank") + 1)
    return near.select("id", "center_rank", id_of.cast("bigint").alias("center_id"), "distance", *keep)


def point_center_distances(points: DataFrame, cs: CenterSet) -> DataFrame:
    """Long form: one row per (point, center) with squared and rooted distance."""
    names = G.coord_names(G.dims_of(points.columns))
    rows = F.array(*[
        F.struct(F.lit(rank).alias("center_rank"), F.expr(G.distance_sql(names, c).replace("sqrt(", "(", 1)).alias("sq_distance"))
        for rank, c in zip(cs.ranks, cs.coords)
    ])
    return spread(points.select("id", *names)).select("id", F.inline(rows)).select(
        "id", "center_rank", "sq_distance", F.sqrt("sq_distance").alias("distance")
    )


def center_weights(points: DataFrame, centers: DataFrame, sets: list[CenterSet]) -> DataFrame:
    """Per center of every set: points it serves and their summed weight (0 and 0 if none)."""
    served = (
        nearest_center(points, sets, keep=["weight"])
        .groupBy("set_id", F.col("center_rank").alias("rank"))
        .agg(F.count("*").alias("points"), F.sum("weight").alias("weight"))
    )
    return (
        centers.select("set_id", "rank")
        .join(served, ["set_id", "rank"], "left")
        .select(
            "set_id", "rank",
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
            F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight"),
        )
    )


def uncovered_points(points: DataFrame, cs: CenterSet, radius: float) -> DataFrame:
    """Points farther than ``radius`` from every center; a point exactly at it is covered."""
    return (
        nearest_center(points, [cs], keep=["weight"])
        .where(F.col("distance") > F.lit(float(radius)))
        .select("id", "weight")
    )


def farthest_points(points: DataFrame, sets: list[CenterSet], n: int) -> DataFrame:
    """Per set, the ``n`` points farthest from their nearest center (position from 1).

    Each batch of points keeps its own farthest, so little is left to sort.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("set_id").orderBy(F.col("distance").desc(), F.col("id").asc())
    return (
        nearest_center(points, sets, farthest=n)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("set_id", F.col("position").cast("int").alias("position"), "id", "center_rank", "distance")
    )


def kcenter_objective(points: DataFrame, sets: list[CenterSet], z: int) -> DataFrame:
    """Per set, the (z+1)-th largest nearest-center distance; 0 with at most z points.

    Rows are counted, not weights, and equal distances count separately.
    """
    if z < 0:
        raise ValueError("z must not be negative")
    top = farthest_points(points, sets, z + 1)
    scored = top.groupBy("set_id").agg(
        F.count("*").alias("kept"), F.min("distance").alias("smallest")
    )
    spark = points.sparkSession
    all_sets = spark.createDataFrame([(cs.set_id,) for cs in sets], "set_id string")
    return all_sets.join(F.broadcast(scored), "set_id", "left").select(
        "set_id",
        F.when(F.col("kept") == z + 1, F.col("smallest")).otherwise(F.lit(0.0)).alias("objective"),
    )


def center_distance_profile(points: DataFrame, cs: CenterSet) -> DataFrame:
    """Per center, every point sorted by distance then id, numbered from 1.

    The numbering is a global range-partitioned sort on (center, distance, id)
    rather than a window per center: a window would put all points of one
    center in one task, leaving only k tasks for N times k rows.
    """
    from orbis.operators.ordering import with_sequence

    long = point_center_distances(points, cs).select("center_rank", "id", "distance")
    seq = with_sequence(long, ["center_rank", "distance", "id"], "_g")
    first = seq.groupBy("center_rank").agg(F.min("_g").alias("_first"))
    return seq.join(F.broadcast(first), "center_rank").select(
        "center_rank",
        (F.col("_g") - F.col("_first") + 1).alias("position"),
        "id",
        "distance",
    )
