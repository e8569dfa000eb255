"""Point and center jobs against DuckDB SQL, plus laws and built edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbis.operators import centers as C
from orbis.operators import radius as R
from orbis.plans import point_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.point_validation_report, jobs.POINT_VALIDATION_REPORT_SQL),
    (jobs.point_center_distances, jobs.POINT_CENTER_DISTANCES_SQL),
    (jobs.close_vector_pairs, jobs.CLOSE_VECTOR_PAIRS_SQL),
    (jobs.ball_weights, jobs.BALL_WEIGHTS_SQL),
    (jobs.uncovered_points, jobs.UNCOVERED_POINTS_SQL),
    (jobs.nearest_center, jobs.NEAREST_CENTER_SQL),
    (jobs.center_weights, jobs.CENTER_WEIGHTS_SQL),
    (jobs.prefix_initial_radius, jobs.PREFIX_INITIAL_RADIUS_SQL),
    (jobs.anchor_radius, jobs.ANCHOR_RADIUS_SQL),
    (jobs.kcenter_objective, jobs.KCENTER_OBJECTIVE_SQL),
    (jobs.farthest_points, jobs.FARTHEST_POINTS_SQL),
    (jobs.center_distance_profile, jobs.CENTER_DISTANCE_PROFILE_SQL),
    (jobs.collapse_duplicate_points, jobs.COLLAPSE_DUPLICATE_POINTS_SQL),
    (jobs.ingest_point_exports, jobs.INGEST_POINT_EXPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _points(spark, xs, weights=None):
    weights = weights or [1] * len(xs)
    rows = [(i, float(x), 0.0, w) for i, (x, w) in enumerate(zip(xs, weights))]
    return spark.createDataFrame(rows, "id bigint, c0 double, c1 double, weight bigint")


def test_shards_balanced_and_stable(spark, sf001):
    a = jobs.assign_point_shards(spark, sf001, 4)
    counts = [r["count"] for r in a.groupBy("shard").count().collect()]
    n = sum(counts)
    assert n == a.select("point_id").distinct().count()
    assert all(0.9 * n / 4 <= c <= 1.1 * n / 4 for c in counts)
    b = jobs.assign_point_shards(spark, sf001, 4).orderBy(F.desc("point_id"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_objective_short_input_and_far_points(spark):
    p = _points(spark, [100, 90, 80, 1, 2, 3, 4, 5])
    cs = C.CenterSet("s", [0], [[0.0, 0.0]])
    assert C.kcenter_objective(p, [cs], 3).first().objective == 5.0
    assert C.kcenter_objective(p, [cs], 8).first().objective == 0.0
    far = [r.id for r in C.farthest_points(p, [cs], 3).orderBy("position").collect()]
    assert far == [0, 1, 2]


def test_nearest_prefers_earlier_rank_on_ties(spark):
    p = _points(spark, [5, 0])
    cs = C.CenterSet("s", [0, 1, 2], [[10.0, 0.0], [0.0, 0.0], [0.0, 0.0]])
    got = {r.id: r.center_rank for r in C.nearest_center(p, [cs]).collect()}
    assert got == {0: 0, 1: 1}


def test_closest_gap_equals_all_pairs():
    draw = np.random.default_rng(5)
    for n, d in ((0, 2), (1, 2), (2, 1), (50, 2), (300, 8), (400, 3)):
        for coords in (draw.normal(size=(n, d)), draw.integers(0, 10**4, (n, d)).astype(float), np.zeros((n, d))):
            pairs = [float(np.sqrt(((a - b) ** 2).cumsum()[-1])) for i, a in enumerate(coords) for b in coords[:i]]
            assert R.half_closest_gap(coords) == (min(pairs) / 2 if pairs else None)
    assert 0 < R.half_closest_gap(draw.normal(size=(100_000, 2))) < 1e-3


def test_radius_guesses_edge_cases(spark):
    p = _points(spark, [7, 7, 7])
    r = R.prefix_radius(p, 3).first()
    assert (r.radius, r.positive_radius) == (0.0, None)
    q = _points(spark, [0, 100, 101])
    assert R.anchor_radius(q, 1, 1).first().radius is None
    assert R.prefix_radius(q, 3).first().radius == 0.5


def test_point_text_edge_cases(spark):
    from orbis.sources import points as S

    # Made-up point lines covering every malformed form the point files may hold.
    lines = [
        "x,y", "", "   ", " 1.5 , 2.25 ", "1e2,-3E-1", "445.02699999999999,672.90300000000002",
        "NaN,1", "inf,2", "7", "1,2,3", "4;5", "6,7,", "+8,.5", "1e999,1",
    ]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    classified = S.classify_point_lines(df, 2)
    typed = S.typed_points_from_lines(classified).orderBy("id").collect()
    assert [(r.id, r.line_no, list(r.coords)) for r in typed] == [
        (0, 3, [1.5, 2.25]), (1, 4, [100.0, -0.3]), (2, 5, [445.027, 672.903]), (3, 12, [8.0, 0.5]),
    ]
    reasons = {r.line_no: r.reason for r in classified.where("reason IS NOT NULL").collect()}
    assert reasons == {
        0: "not_a_finite_number", 1: "blank", 2: "blank", 6: "not_a_finite_number", 7: "not_a_finite_number",
        8: "wrong_piece_count", 9: "wrong_piece_count", 10: "wrong_piece_count", 11: "wrong_piece_count",
        13: "not_a_finite_number",
    }


def test_point_validity_classes(spark):
    from orbis.functions import geometry as G

    # Made-up coordinate arrays: valid, null, short, long, NaN, infinite and a null element.
    rows = [([1.0, 2.0],), (None,), ([1.0],), ([1.0, 2.0, 3.0],), ([float("nan"), 1.0],),
            ([1.0, float("inf")],), ([None, 1.0],)]
    df = spark.createDataFrame(rows, "coords array<double>")
    got = [(r.ok, r.reason) for r in df.select(
        G.has_valid_coords(F.col("coords"), 2).alias("ok"), G.invalid_reason(F.col("coords"), 2).alias("reason")
    ).collect()]
    assert got == [(True, None), (False, "null_coords"), (False, "wrong_dimension"), (False, "wrong_dimension"),
                   (False, "non_finite"), (False, "non_finite"), (False, "non_finite")]


def test_only_the_farthest_rows_of_a_batch_are_passed_on(spark):
    points = spark.range(1000).repartition(8).selectExpr("id", "double(id div 2) AS c0", "0D AS c1", "1L AS weight")
    sets = [C.CenterSet("a", [0], [[0.0, 0.0]]), C.CenterSet("b", [0], [[499.0, 0.0]])]
    # Eight batches and two sets, where a tie may bring one row more.
    assert C.nearest_center(points, sets, farthest=3).count() <= 8 * 2 * 4
    farthest = C.farthest_points(points, sets, 3).orderBy("set_id", "position").select("set_id", "id").collect()
    assert [tuple(r) for r in farthest] == [("a", 998), ("a", 999), ("a", 996), ("b", 0), ("b", 1), ("b", 2)]
