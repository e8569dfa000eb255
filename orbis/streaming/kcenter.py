"""k-center with z outliers over a stream of points, in bounded memory.

Composable coresets, merged and reduced: every micro-batch is summarised by
a weighted farthest-first coreset per hash shard (as in round 1 of the
two-round solver), the batch summary is merged with the stored running
summary, and the union is reduced again by a weighted farthest-first pass to
at most ``summary_size`` points, each carrying the weight nearest to it.  The
stored summary is all the state, so memory does not grow with the stream.
After each batch the weighted k-center-with-outliers search runs on the
summary and its solution is stored with the batch id.

Summary and solution of a batch are recorded together; a replayed batch that is
recorded already is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.config import collect_bounded, fresh_path
from orbis.functions import geometry as G
from orbis.ledger import Ledger
from orbis.operators import kcenter as K
from orbis.operators.sharding import assign_shards
from orbis.operators.traversal import farthest_first, weighted_coreset
from orbis.sources import points as S
from orbis.streaming.jobs import _run, stored_table_stream

SOLUTION_COLUMNS = "batch_id bigint, points_seen bigint, summary_points bigint, initial_radius double, " \
    "final_radius double, guesses int, uncovered_weight bigint, center_ids array<bigint>"


def _weighted_reduce(points: DataFrame, size: int) -> DataFrame:
    """Weighted farthest-first summary of at most ``size`` points (one shard)."""
    trav = farthest_first(points.withColumn("shard", F.lit(0)), size)
    try:
        names = G.coord_names(G.dims_of(points.columns))
        rows = collect_bounded(weighted_coreset(trav).select("id", *names, "weight"), size, "summary")
    finally:
        trav.release()
    spark = points.sparkSession
    schema = "id bigint, " + ", ".join(f"{n} double" for n in names) + ", weight bigint"
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def kcenter_stream(
    points: DataFrame, work_dir: str, k: int, z: int, d: int = 2, shards: int = 8,
    summary_size: int | None = None,
) -> None:
    """Maintain the summary and the solution while site points stream in."""
    K._check(k, z, 0.0)
    m = k + z + 1
    size = summary_size or 4 * m
    spark = points.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(spark, work_dir)
        if batch_id in ledger.runs():
            return
        pts = S.valid_points(batch, d)
        sharded = assign_shards(pts, shards, method="hash")
        folders = list(ledger.runs().values())
        parts = [spark.read.parquet(f"{folder}/summary") for folder in folders[-1:]]
        if not sharded.isEmpty():
            trav = farthest_first(sharded, m)
            try:
                parts.append(_localize(weighted_coreset(trav).drop("shard", "rank"), shards * m))
            finally:
                trav.release()
        if not parts:
            return
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        summary = _weighted_reduce(union, size)
        ordered = summary.withColumn("ord", F.col("id"))
        sol = K.solve_bounded(ordered, k, z, 0.0).first()
        seen = summary.agg(F.sum("weight")).first()[0]
        solution = spark.createDataFrame(
            [(batch_id, seen, summary.count(), sol.initial_radius, sol.final_radius, sol.guesses,
              sol.uncovered_weight, list(sol.center_ids))],
            SOLUTION_COLUMNS,
        )
        ledger.record({"summary": summary, "solutions": solution}, batch_id)

    _run(points.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work_dir}/checkpoint/kcenter"))


def _localize(df: DataFrame, bound: int) -> DataFrame:
    """A bounded coreset as a small local table, detached from the batch's plan."""
    rows = collect_bounded(df, bound, "batch coreset")
    return df.sparkSession.createDataFrame([tuple(r) for r in rows], df.schema)


def streaming_kcenter_outliers(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Per micro-batch of the site point stream, the solution on the running summary."""
    work = work_dir or fresh_path(spark, "kcenter_stream")
    kcenter_stream(stored_table_stream(spark, tables_dir, "site_points"), work, k, z)
    return Ledger(spark, work).read("solutions", SOLUTION_COLUMNS)
