"""Round-1 k-center jobs against recursive DuckDB SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from orbis.plans import kcenter_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.farthest_first_centers, jobs.FARTHEST_FIRST_CENTERS_SQL),
    (jobs.kcenter_without_outliers, jobs.KCENTER_WITHOUT_OUTLIERS_SQL),
    (jobs.weighted_coreset, jobs.WEIGHTED_CORESET_SQL),
    (jobs.coreset_coverage_radius, jobs.CORESET_COVERAGE_RADIUS_SQL),
    (jobs.coreset_distance_matrix, jobs.CORESET_DISTANCE_MATRIX_SQL),
    (jobs.coreset_kcenter_outliers, jobs.CORESET_KCENTER_OUTLIERS_SQL),
    (jobs.kcenter_k_sweep, jobs.KCENTER_K_SWEEP_SQL),
    (jobs.kcenter_z_sweep, jobs.KCENTER_Z_SWEEP_SQL),
    (jobs.coreset_shard_sweep, jobs.CORESET_SHARD_SWEEP_SQL),
    (jobs.label_points_after_solve, jobs.LABEL_POINTS_AFTER_SOLVE_SQL),
    (jobs.coreset_kcenter_from_exports, jobs.CORESET_KCENTER_FROM_EXPORTS_SQL),
    (jobs.direct_kcenter_from_exports, jobs.DIRECT_KCENTER_FROM_EXPORTS_SQL),
    (jobs.daily_coreset_rollup, jobs.DAILY_CORESET_ROLLUP_SQL),
    (jobs.vector_coreset_kcenter, jobs.VECTOR_CORESET_KCENTER_SQL),
    (jobs.greedy_cover, jobs.GREEDY_COVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
