"""Tables written run by run, each run recorded once it is complete.

Every attempt at a run writes its tables into a folder of its own.  When all of
them are written, an empty marker file records the run; its name carries the
run's number and the attempt, so a single file creation publishes everything
the run wrote.  Readers follow the markers alone: files of an attempt that
stopped half-way are never read, whatever state they are in, and a replay of a
recorded run does nothing.  Nothing is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Ledger:
    """The recorded runs under one folder.  One writer at a time is expected."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm_path

    def _names(self, path: str) -> list[str]:
        fs, folder = self._fs(path)
        return sorted(x.getPath().getName() for x in fs.listStatus(folder)) if fs.exists(folder) else []

    def runs(self) -> dict[int, str]:
        """The folder of every recorded run, by ascending number."""
        found: dict[int, str] = {}
        for name in self._names(f"{self.root}/recorded"):
            number = int(name.partition("-")[0])
            found.setdefault(number, f"{self.root}/attempts/{name}")
        return dict(sorted(found.items()))

    def record(self, tables: dict[str, DataFrame], number: int | None = None, partition_by: str | None = None) -> int:
        """Write ``tables`` as run ``number`` (by default the next one), unless it is recorded already."""
        runs = self.runs()
        number = max(runs, default=-1) + 1 if number is None else number
        if number not in runs:
            attempt = f"{number}-{uuid.uuid4().hex[:12]}"
            for name, table in tables.items():
                writer = table.write.partitionBy(partition_by) if partition_by else table.write
                writer.parquet(f"{self.root}/attempts/{attempt}/{name}")
            self._publish(attempt)
        return number

    def _publish(self, attempt: str) -> None:
        fs, marker = self._fs(f"{self.root}/recorded/{attempt}")
        fs.create(marker, False).close()

    def read(self, name: str, schema: str, numbers: list[int] | None = None) -> DataFrame:
        """Table ``name`` of all recorded runs, or of the given ones, together."""
        paths = [f"{folder}/{name}" for n, folder in self.runs().items() if numbers is None or n in numbers]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` of the last recorded run."""
        return self.read(name, schema, list(self.runs())[-1:])

    def partitions(self, number: int, name: str) -> list[str]:
        """Names of the partition folders that a run wrote."""
        return [x for x in self._names(f"{self.runs()[number]}/{name}") if "=" in x]
