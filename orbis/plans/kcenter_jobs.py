"""k-center jobs: farthest-first traversal, weighted coresets, the direct and the
two-round solvers, parameter sweeps and labelling, over the stored point tables.

Defaults: k = 5 centers and z = 10 outliers on the site points (a handful of
far outliers sit thousands of kilometres away), L = 8 shards, alpha = 2 in the
coreset's second round and 0 for the direct solver.

Iterative jobs write their result to a fresh table under the session's shared
folder and return that table: the caches of the iterations are released and
no lineage back into them survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StructField, StructType,
)

from orbis.config import fresh_path, run_folder, write_new
from orbis.ledger import Ledger
from orbis.operators import coreset as CS
from orbis.operators import kcenter as K
from orbis.operators.centers import CenterSet, nearest_center_id
from orbis.operators.ordering import with_sequence
from orbis.operators.popularity import purchase_condition
from orbis.operators.sharding import assign_shards
from orbis.operators.traversal import (
    coverage_by_shard, farthest_first, kcenter_no_outliers, weighted_coreset as build_coreset,
)
from orbis.functions import geometry as G
from orbis.functions.timeparts import utc_date
from orbis.sources import points as S
from orbis.sources.invoices import read_transactions

K_CENTERS = 5
Z_OUTLIERS = 10
SHARDS = 8
#: Picks in a block of the distance matrix: a task makes the square of it in pairs.
MATRIX_BLOCK = 2_000


def _materialize(df: DataFrame, name: str, output_path: str | None = None) -> DataFrame:
    spark = df.sparkSession
    path = run_folder(spark, output_path, name)
    write_new(df, path)
    return spark.read.parquet(path)


def _site_traversal(spark: SparkSession, tables_dir: str, num_shards: int, m: int):
    pts = assign_shards(S.site_points(spark, tables_dir), num_shards, method="mod")
    return farthest_first(pts, m)


def _coreset_columns(core: DataFrame) -> DataFrame:
    return core.select(
        F.col("shard").cast("int").alias("shard"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("point_id"), F.array("c0", "c1").alias("coords"), "weight",
    )


def weighted_coreset(spark: SparkSession, tables_dir: str, num_shards: int = 4, m: int = 10) -> DataFrame:
    """Round 1 alone: per shard (point_id mod L), m weighted farthest-first picks."""
    trav = _site_traversal(spark, tables_dir, num_shards, m)
    try:
        return _materialize(_coreset_columns(build_coreset(trav)), "weighted_coreset")
    finally:
        trav.release()


def coreset_coverage_radius(spark: SparkSession, tables_dir: str, num_shards: int = 4, m: int = 10) -> DataFrame:
    """Per shard: picks, points, weight and the farthest distance to a pick."""
    trav = _site_traversal(spark, tables_dir, num_shards, m)
    try:
        return _materialize(coverage_by_shard(trav), "coreset_coverage")
    finally:
        trav.release()


def coreset_distance_matrix(spark: SparkSession, tables_dir: str, num_shards: int = 4, m: int = 10) -> DataFrame:
    """All ordered pairs of coreset picks with squared and rooted distance.

    The picks are numbered in blocks.  Each pick is repeated once per block of
    the other side, and blocks meet by an equal key, so the pairs are made in
    many tasks of bounded size, however many picks there are.
    """
    trav = _site_traversal(spark, tables_dir, num_shards, m)
    try:
        picks = _materialize(build_coreset(trav).select("id", "c0", "c1"), "coreset_picks")
    finally:
        trav.release()
    n_blocks = -(-num_shards * m // MATRIX_BLOCK)
    own, other = F.pmod(F.xxhash64("id"), F.lit(n_blocks)), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    a = picks.select(F.col("id").alias("left_id"), F.col("c0").alias("a0"), F.col("c1").alias("a1"),
                     own.cast("int").alias("left_block"), other.alias("right_block"))
    b = picks.select(F.col("id").alias("right_id"), F.col("c0").alias("b0"), F.col("c1").alias("b1"),
                     own.cast("int").alias("right_block"), other.alias("left_block"))
    sq = G.sq_distance(G.cols(["a0", "a1"]), G.cols(["b0", "b1"]))
    return a.join(b, ["left_block", "right_block"]).select(
        "left_id", "right_id", sq.alias("sq_distance"), F.sqrt(sq).alias("distance")
    )


def farthest_first_centers(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    """m farthest-first picks over the whole table with the distance at each pick."""
    trav = _site_traversal(spark, tables_dir, 1, m)
    try:
        return _materialize(
            trav.picks.select(F.col("rank").cast("int").alias("rank"), F.col("id").alias("point_id"),
                              "pick_distance"),
            "farthest_first",
        )
    finally:
        trav.release()


def kcenter_without_outliers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Plain k-center: k farthest-first centers and the largest distance to them."""
    trav = _site_traversal(spark, tables_dir, 1, k)
    try:
        return _materialize(kcenter_no_outliers(trav), "kcenter_plain")
    finally:
        trav.release()


GREEDY_SCHEMA = StructType([
    StructField("rank", IntegerType()), StructField("point_id", LongType()),
    StructField("score", LongType()), StructField("uncovered_after", LongType()),
])


def greedy_cover(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, radius: float = 25.0, alpha: float = 0.0
) -> DataFrame:
    """One greedy trial at a fixed radius on all valid site points."""
    pts = S.site_points(spark, tables_dir).withColumn("ord", F.col("id"))
    picks = K.greedy_trial(pts, k, radius, alpha)
    return spark.createDataFrame(
        [(p.rank, p.id, p.score, p.uncovered_after) for p in picks], GREEDY_SCHEMA
    )


DIRECT_SCHEMA = StructType([
    StructField("initial_radius", DoubleType()), StructField("final_radius", DoubleType()),
    StructField("guesses", IntegerType()), StructField("uncovered_weight", LongType()),
    StructField("center_ids", ArrayType(LongType())),
])


def _direct(points: DataFrame, k: int, z: int, alpha: float, init: str = "prefix") -> dict:
    return K.solve_distributed(points.withColumn("ord", F.col("id")), k, z, alpha, init=init)


def weighted_kcenter_outliers(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS, alpha: float = 0.0,
    init: str = "prefix",
) -> DataFrame:
    """The direct solver on all valid, weighted site points.

    ``init='anchor'`` starts from the anchor radius instead of the prefix radius.
    """
    sol = _direct(S.site_points(spark, tables_dir), k, z, alpha, init)
    return spark.createDataFrame(
        [(sol["initial_radius"], sol["final_radius"], sol["guesses"], sol["uncovered_weight"], sol["center_ids"])],
        DIRECT_SCHEMA,
    )


def run_site_coreset(spark: SparkSession, tables_dir: str, k: int, z: int, num_shards: int) -> CS.CoresetRun:
    return CS.run_coreset_kcenter(S.site_points(spark, tables_dir), k, z, num_shards)


def coreset_kcenter_outliers(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS,
    num_shards: int = SHARDS, output_dir: str | None = None,
) -> DataFrame:
    """The two-round solver on the site points; writes the centers and a run report."""
    run = run_site_coreset(spark, tables_dir, k, z, num_shards)
    out = run_folder(spark, output_dir, "coreset_kcenter")
    _write_run(spark, run, k, z, num_shards, out)
    return CS.result_frame(spark, [run])


RESTARTS = """seed int, coreset_points bigint, final_radius double, guesses int, objective double,
    center_ids array<bigint>, is_best boolean"""


def kcenter_seeded_restarts(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS, num_shards: int = SHARDS,
    restarts: int = 3,
) -> DataFrame:
    """The two-round solver from several starts; the least objective is marked, the lowest seed on ties.

    Seed s starts each shard at the point in place s * 2147483647 modulo the
    shard's size, by id from 0, so seed 0 is the usual run.
    """
    pts = assign_shards(S.site_points(spark, tables_dir), num_shards).persist()
    try:
        sizes = {r["shard"]: r["count"] for r in pts.groupBy("shard").count().collect()}
        placed = with_sequence(pts, ["shard", "id"], "place")
        before, starts = 0, []
        for shard in sorted(sizes):
            starts += [(seed, before + seed * 2147483647 % sizes[shard]) for seed in range(restarts)]
            before += sizes[shard]
        found = placed.join(F.broadcast(spark.createDataFrame(starts, "seed int, place bigint")), "place").collect()
        runs = []
        for seed in range(restarts):
            first = {r["shard"]: (r["id"], [r["c0"], r["c1"]]) for r in found if r["seed"] == seed}
            run = CS.run_coreset_kcenter(pts, k, z, num_shards, shards=pts, first=first)
            run.coreset.unpersist()
            runs.append(run)
    finally:
        pts.unpersist()
    best = min(range(restarts), key=lambda i: runs[i].objective)
    return spark.createDataFrame(
        [(i, r.coreset_points, r.final_radius, r.guesses, r.objective, r.center_ids, i == best)
         for i, r in enumerate(runs)], RESTARTS)


REPORT_SCHEMA = StructType([
    StructField("k", IntegerType()), StructField("z", IntegerType()), StructField("num_shards", IntegerType()),
    StructField("n_points", LongType()), StructField("coreset_points", LongType()),
    StructField("centers", IntegerType()), StructField("initial_radius", DoubleType()),
    StructField("final_radius", DoubleType()), StructField("guesses", IntegerType()),
    StructField("objective", DoubleType()), StructField("load_ms", DoubleType()),
    StructField("round1_ms", DoubleType()), StructField("round2_ms", DoubleType()),
    StructField("objective_ms", DoubleType()),
])

CENTERS_SCHEMA = StructType([
    StructField("rank", IntegerType()), StructField("point_id", LongType()),
    StructField("coords", ArrayType(DoubleType())),
])


def _write_run(spark: SparkSession, run: CS.CoresetRun, k: int, z: int, num_shards: int, out: str) -> None:
    t = run.timings_ms
    report = (k, z, num_shards, run.n_points, run.coreset_points, len(run.center_ids), run.initial_radius,
              run.final_radius, run.guesses, run.objective, t.get("load_ms"), t.get("round1_ms"),
              t.get("round2_ms"), t.get("objective_ms"))
    write_new(spark.createDataFrame([report], REPORT_SCHEMA), f"{out}/report")
    write_new(spark.createDataFrame(
        [(i, cid, [float(v) for v in c]) for i, (cid, c) in enumerate(zip(run.center_ids, run.centers))],
        CENTERS_SCHEMA,
    ), f"{out}/centers")
    if run.coreset is not None:
        run.coreset.unpersist()


def coreset_run_report(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS, num_shards: int = SHARDS
) -> DataFrame:
    """One row: the two-round solver's parameters, sizes, radii, objective and phase times.

    The phases are reading and validating the points (load), building the
    coresets (round 1), the radius search on their union (round 2) and
    scoring every point (objective), each in milliseconds of wall time.
    """
    run = run_site_coreset(spark, tables_dir, k, z, num_shards)
    if run.coreset is not None:
        run.coreset.unpersist()
    t = run.timings_ms
    row = (k, z, num_shards, run.n_points, run.coreset_points, len(run.center_ids), run.initial_radius,
           run.final_radius, run.guesses, run.objective, t.get("load_ms"), t.get("round1_ms"),
           t.get("round2_ms"), t.get("objective_ms"))
    return spark.createDataFrame([row], REPORT_SCHEMA)


def vector_coreset_kcenter(
    spark: SparkSession, tables_dir: str, k: int = 12, z: int = 10, num_shards: int = 4
) -> DataFrame:
    """The two-round solver on the 8-dimensional profile vectors, unit weights."""
    run = CS.run_coreset_kcenter(S.profile_points(spark, tables_dir), k, z, num_shards)
    if run.coreset is not None:
        run.coreset.unpersist()
    return CS.result_frame(spark, [run])


SWEEP_K_SCHEMA = StructType([
    StructField("k", IntegerType()), StructField("final_radius", DoubleType()),
    StructField("guesses", IntegerType()), StructField("objective", DoubleType()),
    StructField("center_ids", ArrayType(LongType())),
])


def _solve_many(spark: SparkSession, tables_dir: str, params: list[tuple[int, int, int]]) -> list[CS.CoresetRun]:
    """All (k, z, L) runs with one traversal pass, one grouped second round and one scoring pass."""
    from orbis.operators.sweep import sweep_coreset_kcenter

    return sweep_coreset_kcenter(S.site_points(spark, tables_dir), params)


def kcenter_k_sweep(
    spark: SparkSession, tables_dir: str, max_k: int = 8, z: int = Z_OUTLIERS, num_shards: int = SHARDS
) -> DataFrame:
    """The two-round solver for every k in 1..K, each solved independently."""
    runs = _solve_many(spark, tables_dir, [(k, z, num_shards) for k in range(1, max_k + 1)])
    return spark.createDataFrame(
        [(k, r.final_radius, r.guesses, r.objective, r.center_ids) for k, r in zip(range(1, max_k + 1), runs)],
        SWEEP_K_SCHEMA,
    )


SWEEP_Z_SCHEMA = StructType([
    StructField("z", IntegerType()), StructField("final_radius", DoubleType()),
    StructField("guesses", IntegerType()), StructField("objective", DoubleType()),
    StructField("center_ids", ArrayType(LongType())),
])


def kcenter_z_sweep(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, max_z: int = 12, num_shards: int = SHARDS
) -> DataFrame:
    """The two-round solver for every outlier budget z in 0..Z."""
    runs = _solve_many(spark, tables_dir, [(k, z, num_shards) for z in range(0, max_z + 1)])
    return spark.createDataFrame(
        [(z, r.final_radius, r.guesses, r.objective, r.center_ids) for z, r in zip(range(0, max_z + 1), runs)],
        SWEEP_Z_SCHEMA,
    )


SHARD_SWEEP_SCHEMA = StructType([
    StructField("num_shards", IntegerType()), StructField("coreset_points", LongType()),
    StructField("final_radius", DoubleType()), StructField("guesses", IntegerType()),
    StructField("objective", DoubleType()),
])


def coreset_shard_sweep(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS,
    shard_counts: tuple[int, ...] = (1, 2, 4, 8, 16),
) -> DataFrame:
    """The two-round solver at several shard counts."""
    if len(set(shard_counts)) != len(shard_counts):
        raise ValueError("shard counts must be distinct")
    runs = _solve_many(spark, tables_dir, [(k, z, n) for n in shard_counts])
    return spark.createDataFrame(
        [(n, r.coreset_points, r.final_radius, r.guesses, r.objective) for n, r in zip(shard_counts, runs)],
        SHARD_SWEEP_SCHEMA,
    )


GAP_SCHEMA = StructType([
    StructField("coreset_objective", DoubleType()), StructField("direct_objective", DoubleType()),
    StructField("ratio", DoubleType()),
])


def coreset_vs_direct_gap(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS, num_shards: int = SHARDS
) -> DataFrame:
    """Objective of the two-round solver against the direct solver on the same points."""
    pts = S.site_points(spark, tables_dir).persist()
    try:
        run = CS.run_coreset_kcenter(pts, k, z, num_shards)
        if run.coreset is not None:
            run.coreset.unpersist()
        sol = _direct(pts, k, z, 0.0)
        coords = {p.id: p.coords for p in sol["picks"]}
        direct = K.objective(pts, [coords[i] for i in sol["center_ids"]], z).first()["objective"]
    finally:
        pts.unpersist()
    ratio = run.objective / direct if direct else None
    return spark.createDataFrame([(run.objective, float(direct), ratio)], GAP_SCHEMA)


LABELS = "point_id bigint, center_id bigint, distance double, is_outlier boolean"


def _labels(points: DataFrame, run: CS.CoresetRun, z: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every point's nearest center, its distance, and whether it is one of the z farthest (lowest id on ties)."""
    near = nearest_center_id(points, CenterSet("solution", range(len(run.center_ids)), run.centers, run.center_ids), keep)
    # The z-th farthest point; every point is compared with it, however large z is.
    last = near.select("distance", "id").orderBy(F.col("distance").desc(), "id").offset(z - 1).limit(1).first() \
        if z else None
    outlier = F.lit(z > 0) if last is None else (
        (F.col("distance") > last["distance"]) | ((F.col("distance") == last["distance"]) & (F.col("id") <= last["id"])))
    return near.select("id", *keep, "center_id", "distance", outlier.alias("is_outlier"))


def label_points_after_solve(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS,
    num_shards: int = SHARDS, output_dir: str | None = None,
) -> DataFrame:
    """Solve with the two-round solver, then label every valid point.

    Each point gets its nearest center (earliest picked on ties) and the
    distance; the z points farthest from their centers (ties by point_id) are
    the outliers.  Writes ``labeled`` partitioned by center and ``outliers``
    under ``output_dir`` and returns the labels.
    """
    pts = S.site_points(spark, tables_dir).persist()
    try:
        run = CS.run_coreset_kcenter(pts, k, z, num_shards)
        if run.coreset is not None:
            run.coreset.unpersist()
        labeled = _labels(pts, run, z).withColumnRenamed("id", "point_id")
        out = run_folder(spark, output_dir, "labeled_points")
        write_new(labeled, f"{out}/labeled", partition_by="center_id")
        result = spark.read.schema(LABELS).parquet(f"{out}/labeled")
        write_new(result.where("is_outlier"), f"{out}/outliers")
    finally:
        pts.unpersist()
    return result.select("point_id", "center_id", "distance", "is_outlier")


def customer_segments(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS, num_shards: int = SHARDS
) -> DataFrame:
    """Customers grouped by how often, how variedly and on how many days they buy.

    A customer's point is the number of distinct invoices, products and UTC days
    among their purchases.  The two-round solver picks k typical customers, with
    z unusual ones set aside; every customer gets the nearest of these, the
    earliest picked on ties, and the z farthest customers are marked.
    """
    counts = {"invoices": F.col("invoice_no"), "products": F.col("product_id"), "days": utc_date(F.col("invoice_ts"))}
    customers = read_transactions(spark, tables_dir).where(purchase_condition()).groupBy(F.col("customer_id").alias("id")) \
        .agg(*[F.count_distinct(c).alias(n) for n, c in counts.items()])
    points = customers.select("*", *[F.col(n).cast("double").alias(f"c{i}") for i, n in enumerate(counts)],
                              F.lit(1).cast("bigint").alias("weight")).persist()
    try:
        if points.isEmpty():
            return spark.createDataFrame([], SEGMENTS)
        # Coordinates are whole numbers, so distances equal to a radius can be told from others.
        run = CS.run_coreset_kcenter(points, k, z, num_shards, slack=1e-12)
        run.coreset.unpersist()
        found = _labels(points, run, z, tuple(counts)).withColumnRenamed("id", "customer_id")
        return _materialize(found.select(*[c.split()[0] for c in SEGMENTS.split(", ")]), "customer_segments")
    finally:
        points.unpersist()


SEGMENTS = "customer_id bigint, invoices bigint, products bigint, days bigint, center_id bigint, distance double, " \
    "is_outlier boolean"

DAY_MARKS = "day int, m int, n bigint, mark bigint, run int"
DAY_CORESETS = "day int, run int, rank int, id bigint, c0 double, c1 double, weight bigint"
DAY_CORESETS_COLUMNS = ["day", "run", "rank", "id", "c0", "c1", "weight"]
DAILY_SCHEMA = StructType([StructField("num_shards", IntegerType())] + list(CS.RESULT_SCHEMA.fields))


def daily_coreset_rollup(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS,
    store_dir: str | None = None, alpha: float = 2.0,
) -> DataFrame:
    """One coreset per UTC observation day, solved together.

    Day coresets are stored under ``store_dir`` with the coreset size and a
    checksum of the day's points.  A stored one is used only while both still
    hold, so late points and other parameters rebuild just the days they touch.
    A day is the UTC date of ``observed_at``.  The second round orders picks by
    (day, pick).
    """
    m = k + z + 1
    store = Ledger(spark, store_dir or fresh_path(spark, "daily_coresets"))
    pts = S.site_points(spark, tables_dir, keep=("observed_at",)).withColumn(
        "day", F.unix_date(utc_date(F.col("observed_at")))
    ).drop("observed_at").persist()
    try:
        marks = {r["day"]: (r["n"], r["mark"]) for r in pts.groupBy("day").agg(
            F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id, c0, c1, weight))").alias("mark")).collect()}
        days = sorted(marks)
        held = {}
        for r in store.read("days", DAY_MARKS).where(F.col("m") == m).collect():
            if marks.get(r["day"]) == (r["n"], r["mark"]):
                held[r["day"]] = r["run"]
        todo = [d for d in days if d not in held]
        if todo:
            number = max(store.runs(), default=-1) + 1
            trav = farthest_first(pts.where(F.col("day").isin(todo)).withColumn("shard", F.col("day")), m)
            try:
                core = build_coreset(trav).withColumnRenamed("shard", "day").withColumn("run", F.lit(number))
                rebuilt = spark.createDataFrame([(d, m, *marks[d], number) for d in todo], DAY_MARKS)
                store.record({"coresets": core.select(*DAY_CORESETS_COLUMNS), "days": rebuilt}, number)
            finally:
                trav.release()
            held |= {d: number for d in todo}
        wanted = spark.createDataFrame(list(held.items()), "day int, run int")
        core = store.read("coresets", DAY_CORESETS, sorted(set(held.values()))).join(F.broadcast(wanted), ["day", "run"])
        core = core.withColumn("ord", (F.col("day").cast("bigint") * F.lit(m) + F.col("rank")).cast("bigint"))
        core = core.persist()
        coreset_points = core.count()
        sol = CS.solve_coreset(core, k, z, alpha, m)
        names = ["c0", "c1"]
        located = {r["id"]: [r[n] for n in names]
                   for r in core.where(F.col("id").isin(sol["center_ids"])).select("id", *names).collect()}
        centers = [located[i] for i in sol["center_ids"]]
        obj = K.objective(pts, centers, z).first()["objective"]
        n_points = pts.count()
        core.unpersist()
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        [(len(days), n_points, coreset_points, sol["initial_radius"], sol["final_radius"], sol["guesses"],
          float(obj), list(sol["center_ids"]))],
        DAILY_SCHEMA,
    )


def _ingested_points(spark: SparkSession, tables_dir: str, d: int = 2) -> DataFrame:
    from orbis.plans.point_jobs import ingest_point_exports

    typed = ingest_point_exports(spark, tables_dir, d)
    return S.points_from_typed(typed, d)


def coreset_kcenter_from_exports(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS,
    num_shards: int = SHARDS, output_dir: str | None = None,
) -> DataFrame:
    """End to end: parse point text, build coresets, solve, score; writes a timed report."""
    import time

    t0 = time.perf_counter()
    pts = _ingested_points(spark, tables_dir).persist()
    pts.count()
    parse_ms = (time.perf_counter() - t0) * 1000
    try:
        run = CS.run_coreset_kcenter(pts, k, z, num_shards)
    finally:
        pts.unpersist()
    run.timings_ms["load_ms"] = run.timings_ms.get("load_ms", 0.0) + parse_ms
    out = run_folder(spark, output_dir, "coreset_from_exports")
    _write_run(spark, run, k, z, num_shards, out)
    return CS.result_frame(spark, [run])


DIRECT_EXPORT_SCHEMA = StructType([
    StructField("n_points", LongType()), StructField("initial_radius", DoubleType()),
    StructField("final_radius", DoubleType()), StructField("guesses", IntegerType()),
    StructField("objective", DoubleType()), StructField("center_ids", ArrayType(LongType())),
])


def direct_kcenter_from_exports(
    spark: SparkSession, tables_dir: str, k: int = K_CENTERS, z: int = Z_OUTLIERS,
    output_dir: str | None = None,
) -> DataFrame:
    """End to end: parse point text, run the direct solver (alpha = 0), score; reports solver time."""
    import time

    pts = _ingested_points(spark, tables_dir).persist()
    try:
        n = pts.count()
        t0 = time.perf_counter()
        sol = _direct(pts, k, z, 0.0)
        solver_ms = (time.perf_counter() - t0) * 1000
        coords = {p.id: p.coords for p in sol["picks"]}
        obj = K.objective(pts, [coords[i] for i in sol["center_ids"]], z).first()["objective"]
    finally:
        pts.unpersist()
    out = run_folder(spark, output_dir, "direct_from_exports")
    write_new(spark.createDataFrame([(n, len(sol["center_ids"]), sol["guesses"], solver_ms)],
                                    "n_points bigint, centers int, guesses int, solver_ms double"), f"{out}/report")
    return spark.createDataFrame(
        [(n, sol["initial_radius"], sol["final_radius"], sol["guesses"], float(obj), sol["center_ids"])],
        DIRECT_EXPORT_SCHEMA,
    )


# SQL statements of the same results with the jobs' default parameters, as
# recursive queries.  The traversal carries each shard's picks as one list per
# coordinate; the next pick is the point farthest from its nearest pick, lowest
# id on ties.  The radius search then carries the chosen centers and the open
# mask over the ordered picks.  Squared differences are added dimension by
# dimension, in the same order as the jobs.


def _xs(d: int) -> list[str]:
    return [f"x{i}" for i in range(d)]


def _sq(pairs) -> str:
    return " + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in pairs)


def _valid_sql(d: int) -> str:
    finite = " AND ".join(f"isfinite(coords[{i + 1}])" for i in range(d))
    return f"coords IS NOT NULL AND len(coords) = {d} AND {finite}"


_SITE_SOURCE = f"""
SELECT point_id AS id, coords[1] AS x0, coords[2] AS x1, weight FROM site_points WHERE {_valid_sql(2)}
"""

_SITE_DAY_SOURCE = f"""
SELECT point_id AS id, coords[1] AS x0, coords[2] AS x1, weight,
       CAST(datediff('day', DATE '1970-01-01', CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS day
FROM site_points WHERE {_valid_sql(2)}
"""

_VECTOR_SOURCE = (
    "SELECT vector_id AS id, " + ", ".join(f"coords[{i + 1}] AS x{i}" for i in range(8))
    + f", CAST(1 AS BIGINT) AS weight FROM profile_vectors WHERE {_valid_sql(8)}"
)

_EXPORT_SOURCE = """
SELECT id, coords[1] AS x0, coords[2] AS x1, weight FROM (
  WITH parsed AS (
    SELECT file_name, line_no,
      list_transform(string_split(line, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS pieces
    FROM point_exports WHERE NOT regexp_full_match(line, '\\s*')),
  ok AS (
    SELECT file_name, line_no, list_transform(pieces, lambda p: CAST(p AS DOUBLE)) AS coords FROM parsed
    WHERE len(pieces) = 2 AND list_bool_and(list_transform(pieces, lambda p:
      regexp_full_match(p, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))))
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS id, coords, CAST(1 AS BIGINT) AS weight
  FROM ok WHERE list_bool_and(list_transform(coords, lambda v: isfinite(v))))
"""


def _traversal_sql(
    num_shards: int, m: int, source: str = _SITE_SOURCE, shard_sql: str | None = None, d: int = 2
) -> str:
    xs = _xs(d)
    near = ("list_min(list_transform(range(1, len(ff.ids) + 1), lambda i: sqrt("
            + _sq([(f"p.{x}", f"ff.l{j}[i]") for j, x in enumerate(xs)]) + ")))")
    shard = shard_sql or f"CAST(id % {num_shards} AS INTEGER)"
    return f"""
WITH RECURSIVE pts AS (SELECT id, {", ".join(xs)}, weight, {shard} AS shard FROM ({source})),
firsts AS (SELECT shard, min(id) AS id FROM pts GROUP BY shard),
ff(shard, step, ids, {", ".join(f"l{j}" for j in range(d))}, dists) AS (
  SELECT f.shard, 1, [p.id], {", ".join(f"[p.{x}]" for x in xs)}, [NULL::DOUBLE]
  FROM firsts f JOIN pts p ON p.id = f.id
  UNION ALL
  SELECT ff.shard, ff.step + 1, list_append(ff.ids, nxt.id),
         {", ".join(f"list_append(ff.l{j}, nxt.{x})" for j, x in enumerate(xs))}, list_append(ff.dists, nxt.d)
  FROM ff, LATERAL (
    SELECT p.id, {", ".join(f"p.{x}" for x in xs)}, {near} AS d
    FROM pts p WHERE p.shard = ff.shard ORDER BY d DESC, p.id LIMIT 1) nxt
  WHERE ff.step < {m} AND nxt.d > 0),
final AS (SELECT * FROM ff WHERE step = (SELECT max(step) FROM ff f2 WHERE f2.shard = ff.shard)),
picks AS (
  SELECT shard, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS rank, unnest(ids) AS point_id,
         {", ".join(f"unnest(l{j}) AS {x}" for j, x in enumerate(xs))}, unnest(dists) AS pick_distance
  FROM final),
assigned AS (
  SELECT p.shard, p.weight, list_transform(range(1, len(f.ids) + 1), lambda i:
           sqrt({_sq([(f"p.{x}", f"f.l{j}[i]") for j, x in enumerate(xs)])})) AS ds
  FROM pts p JOIN final f ON f.shard = p.shard),
near AS (
  SELECT shard, weight, CAST(list_position(ds, list_min(ds)) - 1 AS INTEGER) AS rank, list_min(ds) AS mind
  FROM assigned)
"""


FARTHEST_FIRST_CENTERS_SQL = _traversal_sql(1, 10) + """
SELECT rank, point_id, pick_distance FROM picks
"""

KCENTER_WITHOUT_OUTLIERS_SQL = _traversal_sql(1, 10) + """
SELECT CAST(len(ids) AS INTEGER) AS centers, (SELECT max(mind) FROM near) AS objective, ids AS center_ids
FROM final
"""

WEIGHTED_CORESET_SQL = _traversal_sql(4, 10) + """
SELECT p.shard, p.rank, p.point_id, [p.x0, p.x1] AS coords, CAST(coalesce(SUM(n.weight), 0) AS BIGINT) AS weight
FROM picks p LEFT JOIN near n ON n.shard = p.shard AND n.rank = p.rank
GROUP BY p.shard, p.rank, p.point_id, p.x0, p.x1
"""

CORESET_COVERAGE_RADIUS_SQL = _traversal_sql(4, 10) + """
SELECT f.shard, CAST(len(f.ids) AS INTEGER) AS picks, CAST(COUNT(*) AS BIGINT) AS points,
       CAST(SUM(n.weight) AS BIGINT) AS weight, max(n.mind) AS coverage_radius
FROM final f JOIN near n ON n.shard = f.shard GROUP BY f.shard, f.ids
"""

CORESET_DISTANCE_MATRIX_SQL = _traversal_sql(4, 10) + f"""
SELECT a.point_id AS left_id, b.point_id AS right_id,
       {_sq([("a.x0", "b.x0"), ("a.x1", "b.x1")])} AS sq_distance,
       sqrt({_sq([("a.x0", "b.x0"), ("a.x1", "b.x1")])}) AS distance
FROM picks a, picks b
"""


def _search_sql(k: int, z: int, alpha: float, d: int = 2) -> str:
    """Recursive radius search over a CTE ``ordered(o, point_id, x0.., weight)``.

    Each recursion step is one greedy pick, or the end of a trial: accept when
    the open weight is at most z, else restart with the next radius.  The
    points travel as lists in ``o`` order; ``labels`` assigns every row of
    ``pts`` to its nearest center (earliest pick on ties) and ``obj`` is the
    (z+1)-th largest of those distances.
    """
    m = k + z + 1
    xs = _xs(d)
    score_r, cover_r = 1 + 2 * alpha, 3 + 4 * alpha

    def dist(a: str, b: str) -> str:
        return "sqrt(" + _sq([(f"c.l{j}[{a}]", f"c.l{j}[{b}]") for j in range(d)]) + ")"

    pair = "sqrt(" + _sq([(f"a.{x}", f"b.{x}") for x in xs]) + ")"
    score = ("list_transform(range(1, c.t + 1), lambda j: list_sum(list_transform(range(1, c.t + 1), lambda i: "
             f"CASE WHEN s.open[i] AND {dist('j', 'i')} <= {score_r} * s.r THEN c.ws[i] ELSE 0 END)))")
    to_center = "sqrt(" + _sq([(f"p.{x}", f"ch.{x}") for x in xs]) + ")"
    return f""",
core AS (
  SELECT {", ".join(f"list({x} ORDER BY o) AS l{j}" for j, x in enumerate(xs))},
         list(weight ORDER BY o) AS ws, list(point_id ORDER BY o) AS ids, COUNT(*) AS t
  FROM ordered),
firstm AS (SELECT * FROM ordered ORDER BY o LIMIT {m}),
distinctm AS (
  SELECT {", ".join(xs)}, o FROM (SELECT {", ".join(xs)}, min(o) AS o FROM ordered GROUP BY {", ".join(xs)})
  ORDER BY o LIMIT {m}),
init AS (
  SELECT coalesce((SELECT min({pair}) / 2 FROM firstm a, firstm b WHERE a.o < b.o), 0.0) AS r0,
         (SELECT min({pair}) / 2 FROM distinctm a, distinctm b WHERE a.o < b.o) AS rpos),
search(guess, r, centers, open, done) AS (
  SELECT 1, init.r0, []::INTEGER[], list_transform(range(1, c.t + 1), lambda i: true), false FROM core c, init
  UNION ALL
  SELECT
    CASE WHEN st.stepping OR st.ok THEN s.guess ELSE s.guess + 1 END,
    CASE WHEN st.stepping OR st.ok THEN s.r WHEN s.r = 0 THEN init.rpos ELSE 2 * s.r END,
    CASE WHEN st.stepping THEN list_append(s.centers, st.best) WHEN st.ok THEN s.centers ELSE []::INTEGER[] END,
    CASE WHEN st.stepping THEN list_transform(range(1, c.t + 1), lambda i:
           s.open[i] AND NOT ({dist('st.best', 'i')} <= {cover_r} * s.r))
         WHEN st.ok THEN s.open ELSE list_transform(range(1, c.t + 1), lambda i: true) END,
    (NOT st.stepping) AND st.ok
  FROM search s, core c, init, LATERAL (
    SELECT len(s.centers) < {k} AND uw > 0 AS stepping, uw <= {z} AS ok,
           CASE WHEN len(s.centers) < {k} AND uw > 0 THEN CAST(list_position(sc, list_max(sc)) AS INTEGER) END AS best
    FROM (SELECT list_sum(list_transform(range(1, c.t + 1), lambda i: CASE WHEN s.open[i] THEN c.ws[i] ELSE 0 END))
                   AS uw,
                 CASE WHEN len(s.centers) < {k} THEN {score} END AS sc)) st
  WHERE NOT s.done),
answer AS (SELECT * FROM search WHERE done),
chosen AS (
  SELECT CAST(generate_subscripts(a.centers, 1) - 1 AS INTEGER) AS crank,
         unnest(list_transform(a.centers, lambda j: c.ids[j])) AS cid,
         {", ".join(f"unnest(list_transform(a.centers, lambda j: c.l{j}[j])) AS {x}" for j, x in enumerate(xs))}
  FROM answer a, core c),
labels AS (
  SELECT id, cid AS center_id, d AS distance FROM (
    SELECT p.id, ch.cid, {to_center} AS d,
           ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY {to_center}, ch.crank) AS rn
    FROM pts p, chosen ch)
  WHERE rn = 1),
obj AS (SELECT distance FROM labels ORDER BY distance DESC LIMIT 1 OFFSET {z})"""


def _solution_sql(
    k: int, z: int, num_shards: int, alpha: float = 2.0, source: str = _SITE_SOURCE,
    shard_sql: str | None = None, d: int = 2,
) -> str:
    """The two-round solver as SQL: round 1 as above, then the radius search on the picks."""
    m = k + z + 1
    xs = ", ".join(_xs(d))
    pxs = ", ".join(f"p.{x}" for x in _xs(d))
    return _traversal_sql(num_shards, m, source, shard_sql, d) + f""",
wpicks AS (
  SELECT p.shard, p.rank, p.point_id, {pxs}, CAST(coalesce(SUM(n.weight), 0) AS BIGINT) AS weight
  FROM picks p LEFT JOIN near n ON n.shard = p.shard AND n.rank = p.rank
  GROUP BY p.shard, p.rank, p.point_id, {pxs}),
ordered AS (SELECT shard * {m} + rank AS o, point_id, {xs}, weight FROM wpicks)""" + _search_sql(k, z, alpha, d) + """,
result AS (
  SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM pts) AS n_points, CAST(c.t AS BIGINT) AS coreset_points,
         init.r0 AS initial_radius, a.r AS final_radius, CAST(a.guess AS INTEGER) AS guesses,
         coalesce((SELECT distance FROM obj), 0.0) AS objective,
         list_transform(a.centers, lambda j: c.ids[j]) AS center_ids
  FROM answer a, core c, init)
"""


def _direct_sql(k: int, z: int, source: str) -> str:
    """The direct solver (alpha = 0) as SQL over every point, in id order."""
    return f"""
WITH RECURSIVE pts AS (SELECT id, x0, x1, weight FROM ({source})),
ordered AS (SELECT id AS o, id AS point_id, x0, x1, weight FROM pts)""" + _search_sql(k, z, 0.0) + """,
result AS (
  SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM pts) AS n_points, init.r0 AS initial_radius, a.r AS final_radius,
         CAST(a.guess AS INTEGER) AS guesses, coalesce((SELECT distance FROM obj), 0.0) AS objective,
         list_transform(a.centers, lambda j: c.ids[j]) AS center_ids
  FROM answer a, core c, init)
"""


CORESET_KCENTER_OUTLIERS_SQL = _solution_sql(K_CENTERS, Z_OUTLIERS, SHARDS) + "SELECT * FROM result"

VECTOR_CORESET_KCENTER_SQL = _solution_sql(12, 10, 4, source=_VECTOR_SOURCE, d=8) + "SELECT * FROM result"

KCENTER_K_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_solution_sql(k, Z_OUTLIERS, SHARDS)} "
    f"SELECT CAST({k} AS INTEGER) AS k, final_radius, guesses, objective, center_ids FROM result)"
    for k in range(1, 9)
)

KCENTER_Z_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_solution_sql(K_CENTERS, z, SHARDS)} "
    f"SELECT CAST({z} AS INTEGER) AS z, final_radius, guesses, objective, center_ids FROM result)"
    for z in range(0, 13)
)

CORESET_SHARD_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_solution_sql(K_CENTERS, Z_OUTLIERS, n)} "
    f"SELECT CAST({n} AS INTEGER) AS num_shards, coreset_points, final_radius, guesses, objective FROM result)"
    for n in (1, 2, 4, 8, 16)
)

LABEL_POINTS_AFTER_SOLVE_SQL = _solution_sql(K_CENTERS, Z_OUTLIERS, SHARDS) + f"""
SELECT id AS point_id, center_id, distance,
       ROW_NUMBER() OVER (ORDER BY distance DESC, id) <= {Z_OUTLIERS} AS is_outlier
FROM labels
"""

CORESET_KCENTER_FROM_EXPORTS_SQL = _solution_sql(K_CENTERS, Z_OUTLIERS, SHARDS, source=_EXPORT_SOURCE) + \
    "SELECT * FROM result"

DIRECT_KCENTER_FROM_EXPORTS_SQL = _direct_sql(K_CENTERS, Z_OUTLIERS, _EXPORT_SOURCE) + "SELECT * FROM result"

DAILY_CORESET_ROLLUP_SQL = _solution_sql(K_CENTERS, Z_OUTLIERS, 1, source=_SITE_DAY_SOURCE, shard_sql="day") + """
SELECT (SELECT CAST(COUNT(DISTINCT shard) AS INTEGER) FROM pts) AS num_shards, * FROM result
"""


def _greedy_cover_sql(k: int, radius: float, alpha: float) -> str:
    """One greedy trial over all valid site points: neighbour pairs within the
    scoring radius once, then one recursion step per pick."""
    score_r, cover_r = (1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius
    uncovered = ("coalesce(list_bool_and(list_transform(range(1, len(g.cx0) + 1), lambda i: "
                 f"sqrt({_sq([('q.x0', 'g.cx0[i]'), ('q.x1', 'g.cx1[i]')])}) > {cover_r})), true)")
    return f"""
WITH RECURSIVE pts AS ({_SITE_SOURCE}),
pairs AS (
  SELECT p.id AS pid, p.x0 AS px0, p.x1 AS px1, q.x0, q.x1, q.weight FROM pts p JOIN pts q
    ON q.x0 BETWEEN p.x0 - {score_r} AND p.x0 + {score_r} AND q.x1 BETWEEN p.x1 - {score_r} AND p.x1 + {score_r}
  WHERE sqrt({_sq([('p.x0', 'q.x0'), ('p.x1', 'q.x1')])}) <= {score_r}),
g(step, ids, cx0, cx1, scores, afters) AS (
  SELECT 0, []::BIGINT[], []::DOUBLE[], []::DOUBLE[], []::BIGINT[], []::BIGINT[]
  UNION ALL
  SELECT g.step + 1, list_append(g.ids, b.pid), list_append(g.cx0, b.px0), list_append(g.cx1, b.px1),
         list_append(g.scores, b.score),
         list_append(g.afters, (SELECT CAST(coalesce(SUM(q.weight), 0) AS BIGINT) FROM pts q
            WHERE sqrt({_sq([('q.x0', 'b.px0'), ('q.x1', 'b.px1')])}) > {cover_r} AND {uncovered}))
  FROM g, LATERAL (
    SELECT pid, px0, px1, CAST(SUM(weight) AS BIGINT) AS score FROM pairs q WHERE {uncovered}
    GROUP BY pid, px0, px1 ORDER BY score DESC, pid LIMIT 1) b
  WHERE g.step < {k} AND (g.step = 0 OR g.afters[g.step] > 0))
SELECT CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS rank, unnest(ids) AS point_id,
       unnest(scores) AS score, unnest(afters) AS uncovered_after
FROM g WHERE step = (SELECT max(step) FROM g)
"""


GREEDY_COVER_SQL = _greedy_cover_sql(K_CENTERS, 25.0, 0.0)
