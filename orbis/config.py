"""Session-level helpers: where jobs may write, and size-checked collection."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    It is the checkpoint folder configured on the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Jobs never
    fall back to a machine-local temporary folder: on a cluster that would
    silently lose data when an executor goes away.  Only when the master is
    ``local`` -- one machine, where every executor thread shares the disk -- and
    nothing is configured does it make a fresh folder of its own.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orbis-"))
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is small by construction, failing loudly if it is not.

    Fetches at most ``max_rows + 1`` rows, so a wrongly sized input never
    floods the Spark driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A small input file arrives as a single split, which would run distance
    computations in one task.  When the input has fewer partitions than the
    cluster has cores, its rows are dealt out by a hash of their values, which
    needs no sort: dealing them in turn would first sort each split in memory.
    A large input already has more splits than cores and passes through without
    a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *df.columns)
    return df


def run_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """A folder that this run creates for its output.

    Under the shared folder when no ``output_dir`` is given, else a new
    sub-folder of ``output_dir``.  Jobs never delete or replace a folder they
    were given: every run writes beside the earlier ones.
    """
    if output_dir is None:
        return fresh_path(spark, name)
    return f"{output_dir.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_new(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a folder that must not exist yet; nothing is ever removed."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
