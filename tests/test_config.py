"""Session helpers: bounded collection and spreading of single-split inputs."""

from __future__ import annotations

import pytest

from orbis.config import collect_bounded, fresh_path, shared_dir, spread


def test_collect_bounded_refuses_large_tables(spark):
    assert len(collect_bounded(spark.range(10), 10, "ten rows")) == 10
    with pytest.raises(ValueError):
        collect_bounded(spark.range(11), 10, "eleven rows")


def test_spread_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(1000).repartition(cores * 2)
    assert spread(many) is many


def test_spread_keeps_all_rows_and_sorts_none(spark):
    rows = [(i % 7 or None, float(i % 5)) for i in range(200)]
    one = spark.createDataFrame(rows, "id long, c0 double").coalesce(1)
    dealt = spread(one)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, one.collect()))
    # Dealing rows in turn sorts each split first, and holds it in memory for that.
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan


def test_fresh_paths_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
