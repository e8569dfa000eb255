"""Customer segments against plain loops over whole numbers."""

from __future__ import annotations

import math
import random

from orbis.plans import kcenter_jobs as jobs


def square(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def representatives(points: dict[int, tuple], m: int) -> list[tuple[int, int]]:
    """Farthest-first picks of one shard, with how many points each is nearest to."""
    picks = [min(points)]
    while len(picks) < m:
        near = {i: min(square(x, points[p]) for p in picks) for i, x in points.items()}
        far = max(points, key=lambda i: (near[i], -i))
        if not near[far]:
            break
        picks.append(far)
    nearest = [min(range(len(picks)), key=lambda r: (square(x, points[picks[r]]), r)) for x in points.values()]
    return [(p, nearest.count(r)) for r, p in enumerate(picks)]


def typical_customers(points: dict[int, tuple], k: int, z: int, shards: int) -> list[int]:
    """The chosen customers; radii are kept as four times their square, so that no distance is rounded."""
    m = k + z + 1
    core = [x for s in range(shards) if any(i % shards == s for i in points)
            for x in representatives({i: c for i, c in points.items() if i % shards == s}, m)]

    def least_gap(ids):
        return min((square(points[a], points[b]) for i, a in enumerate(ids) for b in ids[:i]), default=0)

    radius = least_gap([i for i, _ in core[:m]])
    while True:
        still_open, chosen = dict(core), []
        while len(chosen) < k and still_open:
            score = lambda i: sum(w for j, w in still_open.items() if 4 * square(points[i], points[j]) <= 25 * radius)
            chosen.append(max(core, key=lambda x: score(x[0]))[0])
            still_open = {j: w for j, w in still_open.items() if 4 * square(points[chosen[-1]], points[j]) > 121 * radius}
        if sum(still_open.values()) <= z:
            return chosen
        distinct = list({points[i]: i for i, _ in reversed(core)}.values())[::-1]
        radius = 4 * radius or least_gap(sorted(distinct, key=[i for i, _ in core].index)[:m])


def test_segments_equal_plain_loops(spark, tmp_path):
    # Made-up invoice lines, with returns, guests and repeated lines among them.
    draw, lines = random.Random(8), []
    for customer in range(1, 160):
        size = 40 if customer % 50 == 0 else draw.choice([1, 2, 3, 9])
        for _ in range(size):
            day = draw.randint(1, 28)
            lines.append((f"i{customer}-{draw.randrange(size)}", f"p{draw.randrange(30)}", draw.choice([1, 1, 1, 0, -2]),
                          f"2026-03-{day:02d} 23:59:59", draw.choice([customer] * 9 + [None])))
    lines += lines[:50]
    spark.createDataFrame(lines, "invoice_no string, stock_code string, quantity int, t string, customer_id long").selectExpr(
        "invoice_no", "stock_code", "quantity", "CAST(t AS timestamp) AS invoice_ts", "customer_id").write.parquet(
        str(tmp_path / "invoice_lines.parquet"))
    bought: dict[int, list] = {}
    for invoice, product, quantity, time, customer in lines:
        if quantity > 0 and customer:
            bought.setdefault(customer, []).append((invoice, product, time[:10]))
    points = {i: tuple(len(set(column)) for column in zip(*rows)) for i, rows in bought.items()}
    for k, z, shards in ((3, 4, 3), (4, 0, 1)):
        centers = typical_customers(points, k, z, shards)
        near = {i: min((square(x, points[c]), r) for r, c in enumerate(centers)) for i, x in points.items()}
        far = sorted(points, key=lambda i: (-near[i][0], i))[:z]
        expected = {(i, *x, centers[near[i][1]], math.sqrt(near[i][0]), i in far) for i, x in points.items()}
        assert set(map(tuple, jobs.customer_segments(spark, str(tmp_path), k, z, shards).collect())) == expected
