"""Points packed into blocks: one row holds the arrays of many points, so that iterative jobs move few rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.functions import geometry as G

BLOCK_POINTS = 65_536

# The per-batch step is shipped to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blocks(held: list[pa.RecordBatch], longs: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The blocks of the rows held, shard by shard."""
    columns = {n: np.concatenate([x[n].to_numpy(zero_copy_only=False) for x in held]) for n in ["shard", *longs, *names]}
    by_shard = np.argsort(columns["shard"], kind="stable")
    shards, first = np.unique(columns["shard"][by_shard], return_index=True)
    for shard, own in zip(shards.tolist(), np.split(by_shard, first[1:])):
        for rows in np.array_split(own, max(1, len(own) // BLOCK_POINTS)):
            rows = rows[np.argsort(columns["c0"][rows], kind="stable")]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), **{n: [columns[n][rows].astype(np.int64).tobytes()] for n in longs},
                "coords": [b"".join(columns[n][rows].astype(np.float64).tobytes() for n in names)]})


def fill(batches: Iterator[pa.RecordBatch], longs: list[str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Blocks filled across batches; the batches wait whole, so many shards take no more memory than few."""
    held: list[pa.RecordBatch] = []
    seen: set[int] = set()
    n = 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        seen.update(np.unique(batch["shard"].to_numpy(zero_copy_only=False)).tolist())
        if n >= min(16, len(seen)) * BLOCK_POINTS:
            yield from _blocks(held, longs, names)
            held, n = [], 0
    if n:
        yield from _blocks(held, longs, names)


def pack(points: DataFrame, longs: list[str]) -> DataFrame:
    """``points`` (shard, c0.. and the ``longs`` columns) as blocks of one shard each.

    A block holds its points by ascending c0: each of ``longs`` as int64 values
    and coords as doubles, one coordinate after the other, all as bytes.  A task
    fills blocks across the batches it receives, and holds at most about as many
    points as 16 full blocks.

    For the rest of the session Python receives a few blocks at once; by default
    Spark's batches grow with the partition, up to 64 MB.
    """
    names = G.coord_names(G.dims_of(points.columns))
    points.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    schema = ", ".join(["shard int", *[f"{n} binary" for n in longs], "coords binary"])
    return points.select(F.col("shard").cast("int"), *longs, *names) \
        .mapInArrow(lambda batches: fill(batches, longs, names), schema)


def read(batch: pa.RecordBatch, i: int, column: str, kind: type = np.int64) -> np.ndarray:
    """One array of the i-th block."""
    return np.frombuffer(batch[column][i].as_buffer(), kind)


def distances(coords: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distances of the points (one column each), squares added dimension by dimension."""
    square = np.zeros(coords.shape[1])
    for axis, value in zip(coords, point):
        square += (axis - value) * (axis - value)
    return np.sqrt(square)
