"""Dense global numbering across many partitions, against plain sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orbis.operators.ordering import with_sequence


def test_sequence_is_dense_and_ordered(spark):
    rng = random.Random(5)
    # Built rows: one large "file" holding a third of the rows and many small ones, shuffled.
    rows = [("big", i) for i in range(3000)] + [(f"f{rng.randrange(500):03d}", i) for i in range(6000)]
    rows = list({r: None for r in rows})
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(13)
    got = with_sequence(df, ["file_name", "line_no"], "id", start=0, partitions=7).collect()
    want = {r: i for i, r in enumerate(sorted(rows))}
    assert sorted(r.id for r in got) == list(range(len(rows)))
    assert all(want[(r.file_name, r.line_no)] == r.id for r in got)


def test_sequence_start_offset(spark):
    df = spark.range(50).select(F.col("id").alias("k"))
    got = sorted(r.n for r in with_sequence(df, ["k"], "n", start=10, partitions=4).collect())
    assert got == list(range(10, 60))
