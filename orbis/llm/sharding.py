"""Contiguous shards of near-equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orbis.llm.common import saved


def contiguous_shards(rows: DataFrame, n_shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (place in the shard, from 0).

    Rows are ordered by ``key``.  Each range partition's total gives where it
    begins among all bytes, and a row belongs to the shard whose equal share of
    the bytes holds the row's middle, so a shard misses its target by at most
    one row.  Null sizes count as 0 and null keys come first; rows that share a
    key are ordered by size.  Existing ``shard`` and ``slot`` columns are replaced.
    """
    rows = rows.drop("shard", "slot")
    ordered = rows.repartitionByRange(key, size).withColumn("_part", F.spark_partition_id())
    ordered = saved(ordered.withColumn("_size", F.coalesce(F.col(size).cast("long"), F.lit(0))), "shard-ranges")

    # One row per range partition: bytes and rows before it.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_part").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
    starts = totals.select("_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_rows_before"))
    total = ordered.agg(F.coalesce(F.sum("_size"), F.lit(0)).alias("n")).first()["n"]

    within = Window.partitionBy("_part").orderBy(F.col(key), F.col("_size"))
    running = F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        ordered.withColumns({"_end": running, "_row": F.row_number().over(within) - 1})
        .join(F.broadcast(starts), "_part")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.col("_size") / 2)
        .withColumn("shard", F.least(F.lit(n_shards - 1), F.floor(F.col("_middle") * n_shards / max(total, 1))).cast("int"))
        .withColumn("_row", F.col("_rows_before") + F.col("_row"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *[placed[c] for c in rows.columns], "shard", (F.col("_row") - F.col("_first")).alias("slot"))
