"""Jobs over the site point table, the candidate center sets and point text.

Each job takes (spark, tables_dir) and optional parameters, reads the tables
it needs and returns a DataFrame with the job's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.config import run_folder, write_new
from orbis.functions import geometry as G
from orbis.operators import centers as C
from orbis.operators import neighbors as NB
from orbis.operators import radius as R
from orbis.operators.sharding import assign_shards
from orbis.sources import points as S

PLANNER_SET = "k5_planner"


def _sets(spark: SparkSession, tables_dir: str, set_id: str | None = None) -> list[C.CenterSet]:
    centers = S.center_table(S.read_center_sets(spark, tables_dir), S.SITE_DIMS)
    if set_id is not None:
        centers = centers.where(F.col("set_id") == F.lit(set_id))
    sets = C.gather_center_sets(centers, S.SITE_DIMS)
    if set_id is not None and not sets:
        raise ValueError(f"no center set named {set_id!r}")
    return sets


def point_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many site points are usable, and why the others are not.

    ``duplicate_locations`` counts valid rows sharing their location with a
    valid row of lower id: valid rows minus distinct valid locations.
    """
    table = S.read_site_points(spark, tables_dir)
    reason = G.invalid_reason(F.col("coords"), S.SITE_DIMS)
    counts = table.agg(
        F.count("*").alias("total_rows"),
        F.count(F.when(reason == "null_coords", True)).alias("null_coords"),
        F.count(F.when(reason == "wrong_dimension", True)).alias("wrong_dimension"),
        F.count(F.when(reason == "non_finite", True)).alias("non_finite"),
        F.count(F.when(reason.isNull(), True)).alias("valid"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("weight"))), F.lit(0)).cast("bigint").alias("valid_weight"),
    )
    locations = NB.collapse_locations(S.site_points(spark, tables_dir)).agg(
        F.count("*").alias("locations")
    )
    return counts.crossJoin(locations).select(
        "total_rows", "null_coords", "wrong_dimension", "non_finite", "valid", "valid_weight",
        (F.col("valid") - F.col("locations")).alias("duplicate_locations"),
    )


def assign_point_shards(spark: SparkSession, tables_dir: str, num_shards: int = 8) -> DataFrame:
    """Valid site points with a hash shard in [0, L), a function of point_id alone."""
    return assign_shards(S.site_points(spark, tables_dir), num_shards, method="hash").select(
        F.col("id").alias("point_id"), "shard"
    )


def point_center_distances(spark: SparkSession, tables_dir: str, set_id: str = PLANNER_SET) -> DataFrame:
    """Distance from every valid site point to every center of one set."""
    (cs,) = _sets(spark, tables_dir, set_id)
    return C.point_center_distances(S.site_points(spark, tables_dir), cs).withColumnRenamed("id", "point_id")


def close_vector_pairs(spark: SparkSession, tables_dir: str, radius: float = 0.05) -> DataFrame:
    """Unordered pairs of valid profile vectors within ``radius``."""
    return NB.close_pairs(S.profile_points(spark, tables_dir), radius)


def ball_weights(spark: SparkSession, tables_dir: str, radius: float = 2.0) -> DataFrame:
    """Weight of valid site points within ``radius`` of each valid site point."""
    return NB.ball_weights(S.site_points(spark, tables_dir), radius).withColumnRenamed("id", "point_id")


def uncovered_points(
    spark: SparkSession, tables_dir: str, set_id: str = PLANNER_SET, radius: float = 150.0
) -> DataFrame:
    """Valid site points farther than ``radius`` from every center of the set."""
    (cs,) = _sets(spark, tables_dir, set_id)
    return C.uncovered_points(S.site_points(spark, tables_dir), cs, radius).withColumnRenamed("id", "point_id")


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest center of every valid site point in every candidate set."""
    return C.nearest_center(S.site_points(spark, tables_dir), _sets(spark, tables_dir)).withColumnRenamed(
        "id", "point_id"
    )


def center_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and weight served by each center of each set."""
    centers = S.center_table(S.read_center_sets(spark, tables_dir), S.SITE_DIMS)
    return C.center_weights(S.site_points(spark, tables_dir), centers, _sets(spark, tables_dir))


def prefix_initial_radius(spark: SparkSession, tables_dir: str, k: int = 5, z: int = 4) -> DataFrame:
    """Half the closest gap among the first k+z+1 valid points, and its positive fallback."""
    return R.prefix_radius(S.site_points(spark, tables_dir), k + z + 1)


def anchor_radius(spark: SparkSession, tables_dir: str, k: int = 5, z: int = 4) -> DataFrame:
    """Half the gap from the lowest-id point to its nearest neighbour within k+z+1."""
    return R.anchor_radius(S.site_points(spark, tables_dir), k, z)


def kcenter_objective(spark: SparkSession, tables_dir: str, z: int = 4) -> DataFrame:
    """Objective of every candidate set with z outliers ignored."""
    return C.kcenter_objective(S.site_points(spark, tables_dir), _sets(spark, tables_dir), z)


def farthest_points(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n points each set serves worst."""
    return C.farthest_points(S.site_points(spark, tables_dir), _sets(spark, tables_dir), n).withColumnRenamed(
        "id", "point_id"
    )


def center_distance_profile(spark: SparkSession, tables_dir: str, set_id: str = "k3_planner") -> DataFrame:
    """For each center of one set, all valid points by distance."""
    (cs,) = _sets(spark, tables_dir, set_id)
    return C.center_distance_profile(S.site_points(spark, tables_dir), cs).withColumnRenamed("id", "point_id")


def collapse_duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted point per distinct valid location."""
    merged = NB.collapse_locations(S.site_points(spark, tables_dir))
    return merged.select(
        F.col("id").alias("point_id"), F.array("c0", "c1").alias("coords"),
        F.col("weight").cast("bigint").alias("weight"), F.col("copies").cast("bigint").alias("copies"),
    )


def ingest_point_exports(
    spark: SparkSession, tables_dir: str, d: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Parse point text into the typed point table with ids 0, 1, 2, ... in file order.

    Writes ``points`` (id, coords, weight, file_name, line_no), ``quarantine``
    (file_name, line_no, line, reason) and ``counts`` (accepted and rejected
    lines) under ``output_dir`` and returns the written point table.
    """
    out = run_folder(spark, output_dir, "point_ingest")
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/point_exports.parquet")
    classified = S.classify_point_lines(lines, d).persist()
    try:
        write_new(S.typed_points_from_lines(classified), f"{out}/points")
        write_new(classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                  f"{out}/quarantine")
        write_new(classified.agg(
            F.count(F.when(F.col("reason").isNull(), True)).alias("accepted"),
            F.count("reason").alias("rejected"),
        ), f"{out}/counts")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out}/points")


# SQL statements of the same results with the jobs' default parameters.

_VALID = "coords IS NOT NULL AND len(coords) = 2 AND isfinite(coords[1]) AND isfinite(coords[2])"
_PTS = f"(SELECT point_id, coords[1] AS x, coords[2] AS y, weight FROM site_points WHERE {_VALID})"
_SQ = "(p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)"
_CENTERS = "(SELECT set_id, rank, coords[1] AS x, coords[2] AS y FROM center_sets)"
_NEAREST = f"""
SELECT set_id, point_id, weight, center_rank, distance FROM (
  SELECT c.set_id, p.point_id, p.weight, c.rank AS center_rank, sqrt({_SQ}) AS distance,
         ROW_NUMBER() OVER (PARTITION BY c.set_id, p.point_id ORDER BY sqrt({_SQ}), c.rank) AS rn
  FROM {_PTS} p, {_CENTERS} c)
WHERE rn = 1
"""

POINT_VALIDATION_REPORT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
  CAST(COUNT(*) FILTER (WHERE coords IS NULL) AS BIGINT) AS null_coords,
  CAST(COUNT(*) FILTER (WHERE coords IS NOT NULL AND len(coords) <> 2) AS BIGINT) AS wrong_dimension,
  CAST(COUNT(*) FILTER (WHERE coords IS NOT NULL AND len(coords) = 2
        AND NOT coalesce(isfinite(coords[1]) AND isfinite(coords[2]), false)) AS BIGINT) AS non_finite,
  CAST(COUNT(*) FILTER (WHERE {_VALID}) AS BIGINT) AS valid,
  CAST(coalesce(SUM(weight) FILTER (WHERE {_VALID}), 0) AS BIGINT) AS valid_weight,
  CAST(COUNT(*) FILTER (WHERE {_VALID}) - (SELECT COUNT(*) FROM (SELECT DISTINCT x, y FROM {_PTS})) AS BIGINT)
    AS duplicate_locations
FROM site_points
"""

POINT_CENTER_DISTANCES_SQL = f"""
SELECT p.point_id, c.rank AS center_rank, {_SQ} AS sq_distance, sqrt({_SQ}) AS distance
FROM {_PTS} p, {_CENTERS} c WHERE c.set_id = 'k5_planner'
"""

CLOSE_VECTOR_PAIRS_SQL = """
WITH v AS (SELECT vector_id AS id, coords AS c FROM profile_vectors
           WHERE coords IS NOT NULL AND len(coords) = 8
             AND list_bool_and(list_transform(coords, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT a.id AS left_id, b.id AS right_id,
  sqrt((a.c[1]-b.c[1])*(a.c[1]-b.c[1]) + (a.c[2]-b.c[2])*(a.c[2]-b.c[2]) + (a.c[3]-b.c[3])*(a.c[3]-b.c[3])
     + (a.c[4]-b.c[4])*(a.c[4]-b.c[4]) + (a.c[5]-b.c[5])*(a.c[5]-b.c[5]) + (a.c[6]-b.c[6])*(a.c[6]-b.c[6])
     + (a.c[7]-b.c[7])*(a.c[7]-b.c[7]) + (a.c[8]-b.c[8])*(a.c[8]-b.c[8])) AS distance
FROM v a JOIN v b ON a.id < b.id
WHERE distance <= 0.05
"""

BALL_WEIGHTS_SQL = f"""
SELECT p.point_id, CAST(SUM(c.weight) AS BIGINT) AS ball_weight
FROM {_PTS} p JOIN {_PTS} c ON abs(p.x - c.x) <= 2.0 AND abs(p.y - c.y) <= 2.0 AND sqrt({_SQ}) <= 2.0
GROUP BY p.point_id
"""

UNCOVERED_POINTS_SQL = f"""
SELECT point_id, weight FROM ({_NEAREST}) WHERE set_id = 'k5_planner' AND distance > 150.0
"""

NEAREST_CENTER_SQL = f"SELECT set_id, point_id, CAST(center_rank AS INTEGER) AS center_rank, distance FROM ({_NEAREST})"

CENTER_WEIGHTS_SQL = f"""
SELECT c.set_id, c.rank, CAST(COUNT(n.point_id) AS BIGINT) AS points, CAST(coalesce(SUM(n.weight), 0) AS BIGINT) AS weight
FROM center_sets c LEFT JOIN ({_NEAREST}) n ON n.set_id = c.set_id AND n.center_rank = c.rank
GROUP BY c.set_id, c.rank
"""

PREFIX_INITIAL_RADIUS_SQL = f"""
WITH f AS (SELECT * FROM {_PTS} ORDER BY point_id LIMIT 10),
l AS (SELECT MIN(point_id) AS point_id, x, y FROM {_PTS} GROUP BY x, y ORDER BY point_id LIMIT 10)
SELECT coalesce((SELECT MIN(sqrt({_SQ})) / 2 FROM f p JOIN f c ON p.point_id < c.point_id), 0.0) AS radius,
       (SELECT MIN(sqrt({_SQ})) / 2 FROM l p JOIN l c ON p.point_id < c.point_id) AS positive_radius
"""

ANCHOR_RADIUS_SQL = f"""
WITH a AS (SELECT * FROM {_PTS} ORDER BY point_id LIMIT 1)
SELECT MIN(sqrt({_SQ})) / 2 AS radius
FROM a c JOIN {_PTS} p ON p.point_id <> c.point_id
WHERE sqrt({_SQ}) <= 10
"""

KCENTER_OBJECTIVE_SQL = f"""
WITH ranked AS (
  SELECT set_id, distance, ROW_NUMBER() OVER (PARTITION BY set_id ORDER BY distance DESC, point_id) AS rn
  FROM ({_NEAREST}))
SELECT s.set_id, coalesce((SELECT r.distance FROM ranked r WHERE r.set_id = s.set_id AND r.rn = 5), 0.0) AS objective
FROM (SELECT DISTINCT set_id FROM center_sets) s
"""

FARTHEST_POINTS_SQL = f"""
SELECT set_id, CAST(position AS INTEGER) AS position, point_id, CAST(center_rank AS INTEGER) AS center_rank, distance FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY set_id ORDER BY distance DESC, point_id) AS position FROM ({_NEAREST}))
WHERE position <= 5
"""

CENTER_DISTANCE_PROFILE_SQL = f"""
SELECT CAST(c.rank AS INTEGER) AS center_rank,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.rank ORDER BY sqrt({_SQ}), p.point_id) AS BIGINT) AS position,
       p.point_id, sqrt({_SQ}) AS distance
FROM {_PTS} p, {_CENTERS} c WHERE c.set_id = 'k3_planner'
"""

COLLAPSE_DUPLICATE_POINTS_SQL = f"""
SELECT MIN(point_id) AS point_id, [x, y] AS coords, CAST(SUM(weight) AS BIGINT) AS weight,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM {_PTS} GROUP BY x, y
"""

_PIECE = "'[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?'"
INGEST_POINT_EXPORTS_SQL = f"""
WITH parsed AS (
  SELECT file_name, line_no,
    list_transform(string_split(line, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS pieces
  FROM point_exports WHERE NOT regexp_full_match(line, '\\s*')),
ok AS (
  SELECT file_name, line_no, list_transform(pieces, lambda p: CAST(p AS DOUBLE)) AS coords FROM parsed
  WHERE len(pieces) = 2 AND list_bool_and(list_transform(pieces, lambda p: regexp_full_match(p, {_PIECE}))))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS id, coords,
       CAST(1 AS BIGINT) AS weight, file_name, line_no
FROM ok WHERE list_bool_and(list_transform(coords, lambda v: isfinite(v)))
"""
