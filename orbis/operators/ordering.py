"""Dense, gap-free row numbers in a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position).
The row count of each partition -- one small row per partition -- gives the
offset of the partition, and the number is offset + position.  Every step is
parallel; only a table with one row per partition is ever gathered.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def with_sequence(
    df: DataFrame, order_cols: list[str], name: str, start: int = 0, partitions: int | None = None
) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order_cols`` order.

    The order columns must identify rows uniquely, so the numbering does not
    depend on how rows arrive and a recomputed partition gets the same numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_seq_tag", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftright(F.col("_seq_tag"), _POSITION_BITS))
        .withColumn("_seq_pos", F.col("_seq_tag") - F.shiftleft(F.col("_seq_part"), _POSITION_BITS))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = tagged.groupBy("_seq_part").agg(F.count("*").alias("_seq_rows"))
    offsets = sizes.select(
        "_seq_part",
        (F.sum("_seq_rows").over(Window.orderBy("_seq_part")) - F.col("_seq_rows")).alias("_seq_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, (F.col("_seq_offset") + F.col("_seq_pos") + F.lit(start)).cast("bigint"))
        .drop("_seq_tag", "_seq_part", "_seq_pos", "_seq_offset")
    )
