"""A keyed table updated by streaming micro-batches, exactly once.

File formats without transactions cannot update rows, so each micro-batch
writes a new version of the table as one run of a :class:`~orbis.ledger.Ledger`:
the previous version with the batch's rows replacing or adding keys.  A
replayed batch has the same number: once recorded it is skipped, and what an
unfinished attempt left is never read.

An unpartitioned table is rewritten whole by every batch, which suits tables
bounded by a catalog (one row per product).  A table that grows with time
(hour-by-product counts) is given a partition expression: a batch then writes
only the partitions its changes touch, and a read takes each partition from
its latest version, so the work per batch follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from orbis.ledger import Ledger

PART = "_part"


class VersionedTable:
    """A keyed table stored as one run per applied batch, optionally partitioned."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str],
                 partition: Column | None = None):
        self.spark = spark
        self.ledger = Ledger(spark, root)
        self.schema = schema
        self.keys = keys
        self.partition = partition

    def _before(self, number: int | None) -> DataFrame:
        runs = self.ledger.runs()
        earlier = [n for n in runs if number is None or n < number]
        if self.partition is None:
            return self.ledger.read("table", self.schema, earlier[-1:])
        newest = {part: n for n in earlier for part in self.ledger.partitions(n, "table")}
        paths = [f"{runs[n]}/table/{part}" for part, n in sorted(newest.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self) -> DataFrame:
        return self._before(None)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the previous version with ``changes`` applied.

        Batches without changes -- Structured Streaming runs some just to move
        the watermark -- write nothing; reads fall back to earlier versions.
        """
        changes = changes.persist()
        try:
            if changes.isEmpty():
                return
            previous = self._before(batch_id)
            columns = previous.columns
            if self.partition is not None:
                touched = changes.select(self.partition.alias(PART)).distinct()
                previous = previous.withColumn(PART, self.partition).join(touched, PART, "left_semi")
            merged = previous.select(*columns).join(changes.select(*self.keys), self.keys, "left_anti") \
                .unionByName(changes.select(*columns))
            if self.partition is not None:
                merged = merged.withColumn(PART, self.partition)
            self.ledger.record({"table": merged}, batch_id, PART if self.partition is not None else None)
        finally:
            changes.unpersist()
