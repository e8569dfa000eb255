"""Many runs of the two-round solver in one pass over the points.

A parameter sweep solves the two-round problem for several (k, z, L).  Run
one by one, every run would traverse all points again.  Farthest-first
traversal does not depend on how many picks are wanted -- the first m picks
of a longer traversal are exactly the picks of a traversal stopped at m --
so one traversal per shard layout, run to the largest m, yields every
coreset: only the weights differ, and they are snapshotted whenever the
traversal passes a requested m.  All layouts are traversed in the same
rounds (each point appears once per layout), all second rounds run as
one grouped job over their bounded coresets, and all objectives come from one
scoring pass.  Each result equals the result of its own independent run.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from orbis.config import collect_bounded
from orbis.functions import geometry as G
from orbis.operators import kcenter as K
from orbis.operators.centers import CenterSet, nearest_center
from orbis.operators.coreset import CoresetRun, run_coreset_kcenter
from orbis.operators.traversal import farthest_first

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _coresets(points: DataFrame, names: list[str], layouts: dict[int, list[int]]) -> DataFrame:
    """Weighted coresets for every (layout L, m): layout, m, shard, rank, id, c0.., weight."""
    first_shard, parts, base = {}, [], 0
    for num_shards in sorted(layouts):
        first_shard[num_shards] = base
        shard = F.lit(base) + F.pmod(F.col("id"), F.lit(num_shards))
        parts.append(points.select(shard.cast("int").alias("shard"), "id", *names, "weight"))
        base += num_shards
    sizes = sorted({m for ms in layouts.values() for m in ms})
    traversal = farthest_first(reduce(DataFrame.unionByName, parts), sizes[-1], sizes=sizes)
    picks = traversal.picks.select("shard", "rank", "id", *names).collect()
    traversal.release()
    rows = [
        (layout, m, p["shard"] - start, p["rank"], p["id"], *[p[n] for n in names],
         traversal.weights_at[m].get((p["shard"], p["rank"]), 0))
        for layout, start in first_shard.items() for m in sorted(set(layouts[layout]))
        for p in picks if start <= p["shard"] < start + layout and p["rank"] < m
    ]
    coordinates = ", ".join(f"{n} double" for n in names)
    return points.sparkSession.createDataFrame(
        rows, f"layout int, m int, shard int, rank int, id long, {coordinates}, weight long")


SOLUTION = StructType([
    StructField("param", IntegerType()),
    StructField("initial_radius", DoubleType()), StructField("final_radius", DoubleType()),
    StructField("guesses", IntegerType()), StructField("uncovered_weight", LongType()),
    StructField("center_ids", ArrayType(LongType())),
])


def _solve_all(core: DataFrame, names: list[str], params: list[tuple[int, int, int]], alpha: float) -> DataFrame:
    spark = core.sparkSession
    table = spark.createDataFrame(
        [(i, num_shards, k + z + 1) for i, (k, z, num_shards) in enumerate(params)],
        "param int, layout int, m int",
    )
    tagged = core.join(F.broadcast(table), ["layout", "m"]).withColumn(
        "ord", (F.col("shard").cast("bigint") * F.col("m") + F.col("rank")).cast("bigint")
    )
    settings = {i: (k, z, k + z + 1) for i, (k, z, num_shards) in enumerate(params)}

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ord", kind="stable")
        i = int(pdf["param"].iloc[0])
        k, z, m = settings[i]
        sol = K.search_local(pdf["id"].to_numpy(np.int64), pdf[names].to_numpy(np.float64),
                             pdf["weight"].to_numpy(np.int64), k, z, alpha, m)
        return pd.DataFrame([{"param": i, **sol}])

    return tagged.select("param", "ord", "id", *names, "weight").groupBy("param").applyInPandas(kernel, SOLUTION)


def _objectives(points: DataFrame, sets: list[CenterSet], zs: list[int]) -> dict[str, float]:
    top = max(zs) + 1
    near = nearest_center(points, sets, farthest=top)
    w = Window.partitionBy("set_id").orderBy(F.col("distance").desc(), F.col("id").asc())
    ranked = near.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= top)
    limits = points.sparkSession.createDataFrame([(s.set_id, z + 1) for s, z in zip(sets, zs)], "set_id string, n int")
    kept = (
        ranked.join(F.broadcast(limits), "set_id").where(F.col("pos") <= F.col("n"))
        .groupBy("set_id").agg(F.count("*").alias("kept"), F.min("distance").alias("d"), F.first("n").alias("n"))
    )
    rows = collect_bounded(kept, len(sets), "objectives")
    return {r["set_id"]: (r["d"] if r["kept"] == r["n"] else 0.0) for r in rows}


def sweep_coreset_kcenter(
    points: DataFrame, params: list[tuple[int, int, int]], alpha: float = 2.0
) -> list[CoresetRun]:
    """Solve every (k, z, L) of ``params`` on valid points (id, c0.., weight)."""
    for k, z, num_shards in params:
        K._check(k, z, alpha)
        if num_shards < 1:
            raise ValueError("the number of shards must be at least 1")
    names = G.coord_names(G.dims_of(points.columns))
    layouts: dict[int, list[int]] = {}
    for k, z, num_shards in params:
        layouts.setdefault(num_shards, []).append(k + z + 1)
    pts = points.select("id", *names, "weight").persist()
    try:
        n_points = pts.count()
        if n_points == 0:
            raise ValueError("no points to cluster")
        bounded = all(num_shards * (k + z + 1) <= K.MAX_LOCAL_POINTS for k, z, num_shards in params)
        if not bounded:
            return [run_coreset_kcenter(pts, k, z, num_shards, alpha) for k, z, num_shards in params]
        core = _coresets(pts, names, layouts).persist()
        sizes = {(r["layout"], r["m"]): r["n"] for r in core.groupBy("layout", "m").agg(F.count("*").alias("n")).collect()}
        sols = {r["param"]: r for r in _solve_all(core, names, params, alpha).collect()}
        wanted_ids = sorted({i for s in sols.values() for i in s["center_ids"]})
        located = {
            (r["layout"], r["m"], r["id"]): [r[n] for n in names]
            for r in collect_bounded(
                core.where(F.col("id").isin(wanted_ids)).select("layout", "m", "id", *names),
                len(params) * K.MAX_LOCAL_POINTS, "chosen centers",
            )
        }
        core.unpersist()
        sets, zs, runs = [], [], []
        for i, (k, z, num_shards) in enumerate(params):
            s = sols[i]
            centers = [located[(num_shards, k + z + 1, cid)] for cid in s["center_ids"]]
            sets.append(CenterSet(str(i), list(range(len(centers))), centers))
            zs.append(z)
            runs.append(CoresetRun(n_points, sizes[(num_shards, k + z + 1)], s["initial_radius"], s["final_radius"],
                                   s["guesses"], 0.0, list(s["center_ids"]), centers))
        objectives = _objectives(pts, sets, zs)
        for i, run in enumerate(runs):
            run.objective = float(objectives.get(str(i), 0.0))
        return runs
    finally:
        pts.unpersist()
