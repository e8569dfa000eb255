"""k-center operators against brute-force versions and built cases.

The brute-force versions here are written independently of the library's kernels: plain
loops over small inputs, exact by construction.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbis.operators import coreset as CS
from orbis.operators import kcenter as K
from orbis.operators import blocks, heaviest, traversal as T
from orbis.operators.heaviest import Tiles
from orbis.operators.sharding import assign_shards
from orbis.plans import kcenter_jobs as jobs
from orbis.sources import points as S

SCHEMA = "id bigint, ord bigint, c0 double, c1 double, weight bigint"

# The eleven points of the standard small case: three tight triples and two
# far outliers, unit weights, ids 0..10.
P1 = [(0, 0), (1, 0), (0, 1), (10, 10), (11, 10), (10, 11), (20, 0), (21, 0), (20, 1), (100, 100), (-80, 60)]


def _frame(spark, coords, weights=None):
    weights = weights or [1] * len(coords)
    rows = [(i, i, float(c[0]), float(c[1] if len(c) > 1 else 0.0), w)
            for i, (c, w) in enumerate(zip(coords, weights))]
    return spark.createDataFrame(rows, SCHEMA)


def _dist(a, b):
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def brute_search(coords, weights, k, z, alpha):
    """Brute-force radius search with plain loops."""
    n = len(coords)
    m = k + z + 1

    def half_gap(pts):
        gaps = [_dist(pts[i], pts[j]) for i in range(len(pts)) for j in range(i + 1, len(pts))]
        return min(gaps) / 2 if gaps else 0.0

    r = half_gap(coords[:m])
    initial, guesses = r, 0
    while True:
        guesses += 1
        score_r, cover_r = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
        open_ = [True] * n
        centers = []
        while len(centers) < k and sum(w for w, o in zip(weights, open_) if o) > 0:
            scores = [sum(weights[j] for j in range(n) if open_[j] and _dist(coords[i], coords[j]) <= score_r)
                      for i in range(n)]
            best = max(range(n), key=lambda i: (scores[i], -i))
            centers.append(best)
            for j in range(n):
                if _dist(coords[best], coords[j]) <= cover_r:
                    open_[j] = False
        left = sum(w for w, o in zip(weights, open_) if o)
        if left <= z:
            return {"initial_radius": initial, "final_radius": r, "guesses": guesses,
                    "uncovered_weight": left, "center_ids": centers}
        if r == 0:
            seen = []
            for c in coords:
                if c not in seen:
                    seen.append(c)
            r = half_gap(seen[:m])
        else:
            r *= 2


@pytest.mark.parametrize("k,z,alpha,expected", [
    (3, 2, 0.0, (0.5, 0.5, 1, [0, 3, 6])),
    (2, 2, 0.0, (0.5, 8.0, 5, [0, 9])),
    (3, 0, 0.0, (0.5, 8.0, 5, [0, 9, 10])),
])
def test_small_case_both_solvers(spark, k, z, alpha, expected):
    df = _frame(spark, P1)
    dist = K.solve_distributed(df, k, z, alpha)
    bounded = K.solve_bounded(df, k, z, alpha).first().asDict()
    got = (dist["initial_radius"], dist["final_radius"], dist["guesses"], dist["center_ids"])
    assert got == expected
    dist.pop("picks")
    assert bounded == dist


def test_weights_stay_on_their_rows(spark):
    df = _frame(spark, [(0,), (1,), (50,), (100,), (200,)], [5, 1, 1, 4, 1])
    sol = K.solve_distributed(df, 2, 2, 0.0)
    assert (sol["center_ids"], sol["final_radius"], sol["guesses"], sol["uncovered_weight"]) == ([0, 3], 0.5, 1, 2)


def test_covered_point_can_be_center(spark):
    df = _frame(spark, [(0,), (3,), (4,)], [10, 1, 1])
    picks = K.greedy_trial(df, 2, 1.0, 0.0)
    assert [p.id for p in picks] == [0, 1]
    assert picks[-1].uncovered_after == 0


def test_zero_first_radius_retries_positive(spark):
    df = _frame(spark, [(0,), (0,), (10,)])
    sol = K.solve_bounded(df, 1, 0, 0.0).first()
    assert (sol.initial_radius, sol.final_radius, sol.guesses, sol.center_ids) == (0.0, 5.0, 2, [0])


def test_random_inputs_match_brute_force(spark):
    rng = np.random.default_rng(7)
    for trial in range(3):
        # Random clustered points with a few repeated locations and weights.
        base = rng.normal(size=(4, 2)) * 40
        pts = [tuple(np.round(base[i % 4] + rng.normal(size=2) * 3, 1)) for i in range(36)]
        pts[5] = pts[2]
        pts += [(400.0, -300.0), (-500.0, 250.0)]
        weights = [int(w) for w in rng.integers(1, 4, size=len(pts))]
        k, z, alpha = 3, 2, float(trial)
        want = brute_search(pts, weights, k, z, alpha)
        df = _frame(spark, pts, weights)
        got = K.solve_distributed(df, k, z, alpha)
        got.pop("picks")
        assert got == want
        assert K.solve_bounded(df, k, z, alpha).first().asDict() == want


def brute_traversal(ids, coords, weights, m):
    picks, pick_dist = [0], [None]
    near = [0] * len(ids)
    mind = [_dist(coords[0], c) for c in coords]
    while len(picks) < m:
        far = max(range(len(ids)), key=lambda i: (mind[i], -ids[i]))
        if mind[far] <= 0:
            break
        picks.append(far)
        pick_dist.append(mind[far])
        for i, c in enumerate(coords):
            d = _dist(coords[far], c)
            if d < mind[i]:
                mind[i], near[i] = d, len(picks) - 1
    w = [sum(weights[i] for i in range(len(ids)) if near[i] == r) for r in range(len(picks))]
    return [ids[p] for p in picks], pick_dist, w, max(mind)


@pytest.mark.parametrize("block_points", [65_536, 40])
def test_traversal_matches_brute_force(spark, sf0001, block_points, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(T, "PICKS_KEPT", 3)
    monkeypatch.setattr(T, "CANDIDATES", 2)
    pts = assign_shards(S.site_points(spark, sf0001), 3).persist()
    trav = T.farthest_first(pts, 6)
    picks = {(r.shard, r.rank): r for r in trav.picks.collect()}
    cover = {r.shard: r for r in trav.coverage.collect()}
    rows = sorted(pts.collect(), key=lambda r: r.id)
    for shard in range(3):
        mine = [r for r in rows if r.shard == shard]
        ids, pick_dist, w, radius = brute_traversal(
            [r.id for r in mine], [(r.c0, r.c1) for r in mine], [r.weight for r in mine], 6)
        got = [picks[(shard, i)] for i in range(len(ids))]
        assert [g.id for g in got] == ids
        assert [g.weight for g in got] == w
        assert [g.pick_distance for g in got] == pick_dist
        assert cover[shard].coverage_radius == radius
        assert cover[shard].weight == sum(r.weight for r in mine)
    trav.release()
    pts.unpersist()


def test_coreset_finds_planted_outliers(spark):
    # Five tight clusters of 60 points plus four far outliers, made up for the test.
    rng = np.random.default_rng(3)
    centers = [(0, 0), (300, 0), (0, 300), (300, 300), (150, 150)]
    pts = [(cx + float(rng.normal() * 5), cy + float(rng.normal() * 5)) for cx, cy in centers for _ in range(60)]
    outliers = [(5000.0, 5000.0), (-4000.0, 100.0), (100.0, 6000.0), (-3000.0, -3000.0)]
    pts += outliers
    df = _frame(spark, pts).drop("ord")
    run = CS.run_coreset_kcenter(df, 5, 4, 4)
    assert run.coreset_points <= 4 * 10
    assert len(run.center_ids) == 5
    assert run.objective < 40
    weights = run.coreset.agg(F.sum("weight")).first()[0]
    assert weights == len(pts)
    run.coreset.unpersist()


def test_single_shard_coreset_equals_traversal(spark, sf0001):
    pts = assign_shards(S.site_points(spark, sf0001), 1)
    core = sorted(T.weighted_coreset(T.farthest_first(pts, 8)).collect(), key=lambda r: r.rank)
    ff = sorted(jobs.farthest_first_centers(spark, sf0001, 8).collect(), key=lambda r: r["rank"])
    assert [r.id for r in core] == [r.point_id for r in ff]


def test_objective_laws(spark, sf0001):
    pts = S.site_points(spark, sf0001)
    centers = [[200.0, 200.0], [700.0, 700.0]]
    values = [K.objective(pts, centers, z).first()["objective"] for z in (0, 1, 5, 20)]
    assert values == sorted(values, reverse=True)
    n = pts.count()
    assert K.objective(pts, centers, n).first()["objective"] == 0.0


def test_daily_rollup_reuses_stored_days(spark, sf0001, tmp_path):
    store = str(tmp_path / "days")
    first = jobs.daily_coreset_rollup(spark, sf0001, 3, 2, store_dir=store).first()
    stamps = sorted(p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet"))
    second = jobs.daily_coreset_rollup(spark, sf0001, 3, 2, store_dir=store).first()
    assert first == second
    assert sorted(p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")) == stamps


def test_label_points_outliers(spark, sf0001, tmp_path):
    labels = jobs.label_points_after_solve(spark, sf0001, 3, 4, 2, output_dir=str(tmp_path / "out"))
    rows = labels.collect()
    assert sum(r.is_outlier for r in rows) == 4
    far = sorted(rows, key=lambda r: (-r.distance, r.point_id))[:4]
    assert all(r.is_outlier for r in far)
    assert len(rows) == S.site_points(spark, sf0001).count()


@pytest.mark.parametrize("radius", [0.0, 60.0, 900.0])
def test_greedy_trial_matches_arrays(spark, sf0001, radius):
    pts = S.site_points(spark, sf0001).withColumn("ord", F.col("id")).persist()
    rows = sorted(pts.collect(), key=lambda r: r.id)
    near = K._pairwise(np.array([(r.c0, r.c1) for r in rows]))
    weight, open_, want = np.array([r.weight for r in rows]), np.ones(len(rows), bool), []
    while len(want) < 5 and open_.any():
        best = int(np.argmax((near <= radius) @ (weight * open_)))
        open_ &= near[best] > 3 * radius
        want.append((rows[best].id, int(weight[open_].sum())))
    assert [(p.id, p.uncovered_after) for p in K.greedy_trial(pts, 5, radius, 0.0)] == want
    pts.unpersist()


def test_a_pick_that_covers_everything_ends_the_trial(spark):
    # Built points: weighted clumps, a repeated location, and points that one
    # wide pick covers entirely, so the trial stops before k picks.
    coords = [(0, 0), (0.5, 0.2), (0.4, 0.4), (9, 9), (9.2, 9.1), (9, 9), (30, 1), (30.4, 1.3), (200, -50)]
    weights = [1, 2, 1, 3, 1, 1, 2, 2, 5]
    df = _frame(spark, coords, weights)
    assert len(K.greedy_trial(df, 3, 100.0, 0.0)) == 1
    got = K.solve_distributed(df, 2, 1, 0.0)
    got.pop("picks")
    assert got == brute_search(coords, weights, 2, 1, 0.0)


def test_batched_sweep_equals_independent_runs(spark, sf0001):
    from orbis.operators.sweep import sweep_coreset_kcenter

    pts = S.site_points(spark, sf0001).persist()
    params = [(1, 2, 4), (3, 2, 4), (3, 0, 4), (3, 5, 4), (2, 2, 1), (2, 2, 3)]
    batched = sweep_coreset_kcenter(pts, params)
    for (k, z, n), got in zip(params, batched):
        want = CS.run_coreset_kcenter(pts, k, z, n)
        want.coreset.unpersist()
        assert got.row() == want.row(), (k, z, n)
    pts.unpersist()


def test_shorter_traversals_share_picks_and_have_their_own_weights(spark, sf0001):
    pts = assign_shards(S.site_points(spark, sf0001), 3).persist()
    longest = T.farthest_first(pts, 9, sizes=[1, 4])
    for m in (1, 4):
        short = T.farthest_first(pts, m)
        assert {(r["shard"], r["rank"]): r["weight"] for r in short.picks.collect()} == longest.weights_at[m]
        short.release()
    longest.release()
    pts.unpersist()


def test_day_coresets_follow_late_points_and_parameters(spark, sf0001, tmp_path):
    points = spark.read.parquet(f"{sf0001}/site_points.parquet")
    early, whole, store = str(tmp_path / "early"), str(tmp_path / "whole"), str(tmp_path / "store")
    points.where("point_id % 7 <> 3").write.parquet(f"{early}/site_points.parquet")
    points.write.parquet(f"{whole}/site_points.parquet")
    jobs.daily_coreset_rollup(spark, early, 1, 0, store_dir=store)
    jobs.daily_coreset_rollup(spark, early, 3, 2, store_dir=store)
    again = jobs.daily_coreset_rollup(spark, whole, 3, 2, store_dir=store).first()
    assert again == jobs.daily_coreset_rollup(spark, whole, 3, 2).first()


def test_run_report_matches_the_solver(spark, sf0001):
    report = jobs.coreset_run_report(spark, sf0001, 3, 2, 4).first()
    result = jobs.coreset_kcenter_outliers(spark, sf0001, 3, 2, 4).first()
    assert (report.n_points, report.coreset_points, report.final_radius, report.guesses, report.objective) == (
        result.n_points, result.coreset_points, result.final_radius, result.guesses, result.objective)
    assert report.centers == len(result.center_ids)
    assert all(t >= 0 for t in (report.load_ms, report.round1_ms, report.round2_ms, report.objective_ms))


def test_anchor_first_radius(spark):
    # Built points: the first point has neighbours at 1.0 and 3.0 within k+z+1 = 4.
    coords = [(0, 0), (1, 0), (3, 0), (50, 0), (52, 0), (400, 0)]
    df = _frame(spark, coords)
    sol = K.solve_distributed(df, 2, 1, 0.0, init="anchor")
    assert sol["initial_radius"] == 0.5
    r, guesses = 0.5, 1
    while True:
        picks = K.greedy_trial(df, 2, r, 0.0)
        if picks[-1].uncovered_after <= 1:
            break
        r, guesses = 2 * r, guesses + 1
    assert (sol["final_radius"], sol["guesses"], sol["center_ids"]) == (r, guesses, [p.id for p in picks])
    lonely = _frame(spark, [(0, 0), (100, 0), (101, 0)])
    with pytest.raises(ValueError):
        K.solve_distributed(lonely, 1, 1, 0.0, init="anchor")


def test_restarts_begin_with_the_usual_run(spark, sf0001):
    runs = jobs.kcenter_seeded_restarts(spark, sf0001, 3, 2, 4, restarts=2).collect()
    usual = jobs.coreset_kcenter_outliers(spark, sf0001, 3, 2, 4).first()
    assert (runs[0].coreset_points, runs[0].final_radius, runs[0].guesses, runs[0].objective, runs[0].center_ids) == (
        usual.coreset_points, usual.final_radius, usual.guesses, usual.objective, usual.center_ids)
    assert [r.is_best for r in runs] == [runs[0].objective <= runs[1].objective, runs[0].objective > runs[1].objective]


def test_runs_of_points_are_counted_as_their_points_are():
    rng = np.random.default_rng(3)
    coords = np.round(rng.uniform(0, 40, (2, 1000)))
    weights = rng.integers(0, 5, 1000)
    coords = coords[:, np.lexsort((coords[1], coords[0] // 8))]
    low = np.round(rng.uniform(0, 40, (2, 60)))
    high = low + np.round(rng.uniform(0, 6, (2, 60))) * (np.arange(60) % 3 > 0)
    tiles = Tiles(coords, weights)
    for radius in (0.0, 5.0, 13.0, 80.0):
        found = tiles.reached(low, high, radius)
        for i in range(60):
            off = np.abs(coords - ((low[:, i] + high[:, i]) / 2)[:, None])
            half = ((high[:, i] - low[:, i]) / 2)[:, None]
            slack = 1e-9 * half.any()
            some = np.hypot(*np.maximum(off - half, 0)) <= radius + slack
            every = np.hypot(*(off + half)) <= radius - slack
            assert found[:, i].tolist() == [weights[some].sum(), weights[every].sum()]


def test_neighbouring_boxes_share_the_points_measured(monkeypatch):
    rng = np.random.default_rng(8)
    coords, weights = rng.uniform(0, 40, (2, 40_000)), rng.integers(1, 5, 40_000)
    coords = coords[:, np.lexsort((coords[1], coords[0] // 2))]
    low = rng.uniform(20, 21, (2, 256))
    measured = []
    reach = heaviest._reach

    def counted(low, high, off, radius):
        found = reach(low, high, off, radius)
        measured.append(found[0].size)
        return found

    monkeypatch.setattr(heaviest, "_reach", counted)
    found = Tiles(coords, weights).reached(low, low, 10.0)
    scores = [weights[np.hypot(*(coords - place[:, None])) <= 10].sum() for place in low.T]
    assert found.tolist() == [scores, scores]
    assert sum(measured) < 256 * 2_500


def test_jobs_of_a_pick_grow_so_that_they_stay_few(spark, monkeypatch):
    rng = np.random.default_rng(9)
    places = rng.uniform(0, 100, (600, 2)).tolist()
    points = spark.createDataFrame([(i, i, *p, 1) for i, p in enumerate(places)],
                                   "id long, ord long, c0 double, c1 double, weight long")
    jobs = []
    measure = heaviest.HeaviestBalls._measure
    monkeypatch.setattr(heaviest, "BOXES", 4)
    monkeypatch.setattr(heaviest.HeaviestBalls, "_measure", lambda self, boxes: jobs.append(len(boxes)) or measure(self, boxes))
    [best] = K.greedy_trial(points, 1, 10.0)
    scores = [sum(_dist(a, b) <= 10 for b in places) for a in places]
    assert (best.id, best.score) == (int(np.argmax(scores)), max(scores))
    assert len(jobs) < 12
