"""Hard negatives against a search row by row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbis.llm import negative_mining as N


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 130), (65, 33, 67), (200, 129, 90), (40, 0, 50)])
def test_recursive_product_is_exact(shape):
    draw = np.random.default_rng(0)
    a, b = draw.integers(-2**28, 2**28, shape[:2]), draw.integers(-2**28, 2**28, shape[1:])
    assert (N.strassen(a, b) == a @ b).all()


def negatives(rows: list[tuple], anchors: set[int], k: int) -> list[tuple]:
    """(anchor, positive, rank, negative, scores) by comparing each anchor with all rows."""
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(int(x * y) for x, y in zip(vector, v)), i, l) for i, l, v in rows if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:k]:
            close = [(n, i) for n, i, l in scored if l != label and 80 * -p <= 100 * -n <= 100 * -p][:k]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(close, 1)]
    return sorted(out)


def test_negatives_equal_a_search_row_by_row(spark):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(0, 4)), draw.integers(-9, 40, 5).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, [9.0] * 5) for i in range(120)]  # many equal scores
    rows += [(500, 77, [1.0, 2.0, 3.0]), (501, 77, [2.0, 0.0, 0.0]), (502, 78, [-1.0] * 5), (503, 79, [])]
    left_out = [(None, 1, [1.0] * 5), (600, None, [1.0] * 5), (601, 1, None), (3, 9, [0.0] * 5), rows[10]]
    vectors = spark.createDataFrame(rows + left_out, "vec_id long, label int, vector array<double>")
    expected = negatives(rows, {i for i, _, _ in rows if i % 20 == 0}, 5)
    for rows_per_tile, anchors_per_tile in ((4096, 1024), (50, 7)):
        found = N.mine_negatives(vectors, F.col("vec_id") % 20 == 0, rows_per_tile=rows_per_tile,
                                 anchors_per_tile=anchors_per_tile)
        assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 200
    assert N.mine_negatives(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0
