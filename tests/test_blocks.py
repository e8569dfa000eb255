"""Blocks of points: what a task holds while it fills them, and what it receives at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orbis.operators.blocks import fill, pack


def test_many_shards_take_no_more_memory_than_few():
    rng = np.random.default_rng(1)
    start, held = pa.total_allocated_bytes(), []

    def batches():
        for i in range(50):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(rng.integers(0, 500, 5000), pa.int32()), "id": np.arange(5000) + i * 5000,
                "c0": rng.random(5000)})
            held.append(pa.total_allocated_bytes() - start)

    blocks = [(b["shard"][0].as_py(), np.frombuffer(b["id"][0].as_py(), np.int64), np.frombuffer(b["coords"][0].as_py()))
              for b in fill(batches(), ["id"], ["c0"])]
    assert [shard for shard, *_ in blocks] == list(range(500))
    assert sorted(np.concatenate([ids for _, ids, _ in blocks])) == list(range(250_000))
    assert all((np.diff(c0) >= 0).all() for *_, c0 in blocks)
    # 20 bytes a row, and room for the buffers' padding.
    assert max(held) < 1.2 * 20 * 250_000


def test_python_receives_a_few_blocks_at_once(spark):
    points = spark.range(0, 600_000, 1, 1).selectExpr("0 AS shard", "id", "rand(1) AS c0", "rand(2) AS c1")
    sizes = pack(points, ["id"]).cache().mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r["size"] for r in sizes) > 14_000_000
    assert max(r["size"] for r in sizes) < 8_000_000
