"""Splitting points into L shards, the unit of per-shard coreset building.

``hash`` spreads any id pattern evenly (``xxhash64`` of the id); ``mod`` is
``id mod L``, which is balanced for dense ids and lets a SQL engine reproduce
every choice.  Both are functions of the id alone, so reruns and input order
never move a point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_of(id_col: Column, num_shards: int, method: str = "mod", seed: int = 0) -> Column:
    if num_shards < 1:
        raise ValueError("the number of shards must be at least 1")
    if method == "mod":
        return F.pmod(id_col, F.lit(num_shards)).cast("int")
    if method == "hash":
        return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(num_shards)).cast("int")
    raise ValueError(f"unknown shard method {method!r}")


def assign_shards(points: DataFrame, num_shards: int, method: str = "mod", seed: int = 0) -> DataFrame:
    """Add an int ``shard`` column in [0, num_shards)."""
    return points.withColumn("shard", shard_of(F.col("id"), num_shards, method, seed))
