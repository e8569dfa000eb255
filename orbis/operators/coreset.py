"""The two-round coreset solver for k-center with z outliers.

Round 1 builds, in every shard, ``m = k+z+1`` farthest-first picks weighted by
the shard weight nearest to each (``operators.traversal``); all shards run in
the same DataFrame rounds.  Round 2 solves the weighted problem on the union of
the picks, ordered by (shard, pick), with slack alpha (radii 5r and 11r at the
default alpha = 2).  The union has at most L*m rows, so it is solved in one
task when that is below the checked bound, else by the distributed solver.
Finally every input point is scored against the chosen centers.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from orbis.config import collect_bounded
from orbis.functions import geometry as G
from orbis.operators import kcenter as K
from orbis.operators.sharding import assign_shards
from orbis.operators.traversal import farthest_first, weighted_coreset

RESULT_SCHEMA = StructType([
    StructField("n_points", LongType()),
    StructField("coreset_points", LongType()),
    StructField("initial_radius", DoubleType()),
    StructField("final_radius", DoubleType()),
    StructField("guesses", IntegerType()),
    StructField("objective", DoubleType()),
    StructField("center_ids", ArrayType(LongType())),
])


@dataclass
class CoresetRun:
    """Everything one run produced: the result row, centers, coreset and phase times."""

    n_points: int
    coreset_points: int
    initial_radius: float
    final_radius: float
    guesses: int
    objective: float
    center_ids: list[int]
    centers: list[list[float]]
    coreset: DataFrame | None = None
    timings_ms: dict[str, float] = field(default_factory=dict)

    def row(self) -> tuple:
        return (self.n_points, self.coreset_points, self.initial_radius, self.final_radius,
                self.guesses, self.objective, self.center_ids)


def coreset_from_shards(points: DataFrame, m: int, first: dict | None = None) -> tuple[DataFrame, object]:
    """Round 1 on points that already carry ``shard``: the weighted coreset with ``ord``."""
    trav = farthest_first(points, m, first)
    core = weighted_coreset(trav).withColumn(
        "ord", (F.col("shard").cast("bigint") * F.lit(m) + F.col("rank")).cast("bigint")
    )
    return core, trav


def solve_coreset(core: DataFrame, k: int, z: int, alpha: float, m: int, slack: float = 0.0) -> dict:
    """Round 2: the radius search on the weighted coreset; one row as a dict."""
    row = K.solve(core.select("id", "ord", *G.coord_names(G.dims_of(core.columns)), "weight"), k, z, alpha, m, slack)
    row = row.first()
    return row.asDict()


def run_coreset_kcenter(
    points: DataFrame, k: int, z: int, num_shards: int, alpha: float = 2.0,
    shards: DataFrame | None = None, first: dict | None = None, slack: float = 0.0,
) -> CoresetRun:
    """Both rounds and the objective on valid points (id, c0.., weight).

    ``shards`` may supply points that already carry a ``shard`` column (for a
    shard rule other than ``id mod L``); ``num_shards`` then bounds its values.
    ``first`` names another first pick for some shards, as in ``farthest_first``.
    ``slack`` widens the radii of the second round, as in ``kcenter.radii``.
    """
    K._check(k, z, alpha)
    m = k + z + 1
    names = G.coord_names(G.dims_of(points.columns))
    timings: dict[str, float] = {}

    t0 = time.perf_counter()
    sharded = shards if shards is not None else assign_shards(points, num_shards, method="mod")
    sharded = sharded.persist()
    n_points = sharded.count()
    if n_points == 0:
        sharded.unpersist()
        raise ValueError("no points to cluster")
    timings["load_ms"] = (time.perf_counter() - t0) * 1000

    t0 = time.perf_counter()
    core, trav = coreset_from_shards(sharded, m, first)
    core = core.persist()
    coreset_points = core.count()
    trav.release()
    timings["round1_ms"] = (time.perf_counter() - t0) * 1000

    t0 = time.perf_counter()
    sol = solve_coreset(core, k, z, alpha, m, slack)
    ids = list(sol["center_ids"])
    located = collect_bounded(
        core.where(F.col("id").isin(ids)).select("id", *names), K.MAX_LOCAL_POINTS, "chosen centers"
    )
    by_id = {r["id"]: [r[n] for n in names] for r in located}
    centers = [by_id[i] for i in ids]
    timings["round2_ms"] = (time.perf_counter() - t0) * 1000

    t0 = time.perf_counter()
    obj = K.objective(sharded, centers, z).first()["objective"]
    timings["objective_ms"] = (time.perf_counter() - t0) * 1000
    sharded.unpersist()

    return CoresetRun(
        n_points, coreset_points, sol["initial_radius"], sol["final_radius"], sol["guesses"],
        float(obj), ids, centers, core, timings,
    )


def result_frame(spark, runs: list[CoresetRun]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in runs], RESULT_SCHEMA)
