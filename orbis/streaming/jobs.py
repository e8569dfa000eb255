"""Streaming jobs over the invoice log, the export lines and the site points.

Every job reads its source with ``readStream`` (a folder of Parquet files, or a
table stored as one file, picked out of its folder with ``pathGlobFilter``), keeps
its progress in a checkpoint folder under ``work_dir`` and writes its results
under ``work_dir`` too.  Run with the same ``work_dir`` again and a job resumes
after the last committed micro-batch; files it has seen are not read again.
``trigger(availableNow=True)`` processes everything available and stops, which
is how the jobs run as scheduled batches; a long-running deployment passes a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.config import fresh_path
from orbis.functions import geometry as G
from orbis.functions.timeparts import MICROS_PER_HOUR, utc_date, utc_hour_start
from orbis.operators.popularity import purchase_condition
from orbis.ledger import Ledger
from orbis.sources import exports as ex
from orbis.streaming.versioned import VersionedTable

LATE_ALLOWANCE_HOURS = 48


def table_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``.

    The schema is declared up front from the files already present, as file
    streams require; files that land later must share it.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` stored as ``<tables_dir>/<name>.parquet``, a single file or a folder of them."""
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    fs = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(stored).isDirectory():
        return table_stream(spark, stored.toString(), max_files_per_trigger=max_files_per_trigger)
    return table_stream(spark, tables_dir, stored.getName(), max_files_per_trigger)


def _run(query_builder, trigger_once: bool = True):
    writer = query_builder
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------- product popularity


def popularity_stream(lines: DataFrame, work_dir: str) -> VersionedTable:
    """Keep distinct buyers per product current while invoice lines stream in.

    Streaming de-duplication keeps one state row per (product, customer) pair
    ever seen, so re-delivered copies, replays and lines that arrive weeks
    late add nothing beyond their first effect.  The aggregation emits, per
    batch, the new totals of the products it touched (update mode), and the
    sink upserts them into a versioned table.  On a cluster the state store
    should be RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{work_dir}/popularity", "product_id string, popularity bigint", ["product_id"])
    counts = (
        lines.where(purchase_condition())
        .select(F.col("stock_code").alias("product_id"), "customer_id")
        .dropDuplicates(["product_id", "customer_id"])
        .groupBy("product_id")
        .agg(F.count("*").alias("popularity"))
    )

    def sink(changes: DataFrame, batch_id: int) -> None:
        table.upsert(changes, batch_id)

    _run(
        counts.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/checkpoint/popularity")
    )
    return table


def streaming_product_popularity(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct buyers per product, maintained from the invoice log read as a stream."""
    work = work_dir or fresh_path(spark, "popularity_stream")
    lines = stored_table_stream(spark, tables_dir, "invoice_lines")
    return popularity_stream(lines, work).latest()


# ------------------------------------------------------------- hourly buyers


def hourly_buyers_stream(lines: DataFrame, work_dir: str) -> VersionedTable:
    """The buyers of each product in each UTC hour of invoice time, late lines dropped.

    A purchase counts only if it was loaded at most 48 hours after the end of
    its hour.  That rule looks at the line alone, and the buyers seen so far are
    kept in the table, so the result depends neither on the order in which lines
    arrive nor on lines with wrong dates.  The table is partitioned by UTC day:
    a batch rewrites only the days it changes, and there is no other state.
    """
    spark = lines.sparkSession
    table = VersionedTable(
        spark, f"{work_dir}/hourly", "window_start timestamp, product_id string, customer_id bigint",
        ["window_start", "product_id", "customer_id"],
        partition=F.unix_date(utc_date(F.col("window_start"))),
    )
    start = utc_hour_start(F.col("invoice_ts"))
    deadline = F.unix_micros(start) + F.lit((1 + LATE_ALLOWANCE_HOURS) * MICROS_PER_HOUR)
    counted = lines.where(purchase_condition() & (F.unix_micros("loaded_at") <= deadline)).select(
        start.alias("window_start"), F.col("stock_code").alias("product_id"), "customer_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.distinct(), batch_id)

    _run(counted.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work_dir}/checkpoint/hourly"))
    return table


def hourly_counts(buyers: DataFrame) -> DataFrame:
    """Number of buyers per hour and product."""
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR))
    return buyers.groupBy("window_start", end.alias("window_end"), "product_id").agg(F.count("*").alias("buyers"))


def hourly_product_buyers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct buyers per product per hour from the invoice log read as a stream."""
    work = work_dir or fresh_path(spark, "hourly_stream")
    lines = stored_table_stream(spark, tables_dir, "invoice_lines")
    return hourly_counts(hourly_buyers_stream(lines, work).latest())


# ------------------------------------------------------------- appending ingests


def point_ingest_stream(points: DataFrame, work_dir: str, d: int = 2) -> None:
    """Validate streamed site points; append valid rows, quarantine the rest with a reason.

    Each micro-batch is one recorded run, so a replay neither doubles nor loses rows.
    """
    reason = G.invalid_reason(F.col("coords"), d)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", reason).persist()
        try:
            Ledger(batch.sparkSession, work_dir).record({
                "clean": tagged.where(F.col("reason").isNull()).select("point_id", "coords", "weight", "observed_at"),
                "quarantine": tagged.where(F.col("reason").isNotNull()),
            }, batch_id)
        finally:
            tagged.unpersist()

    _run(
        points.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work_dir}/checkpoint/points")
    )


def streaming_point_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The clean point table built from site points read as a stream."""
    work = work_dir or fresh_path(spark, "point_stream")
    point_ingest_stream(stored_table_stream(spark, tables_dir, "site_points"), work)
    return Ledger(spark, work).read("clean", "point_id bigint, coords array<double>, weight bigint, observed_at timestamp")


def export_ingest_stream(lines: DataFrame, work_dir: str) -> None:
    """Ingest export lines as their files land, exactly once per (file_name, line_no).

    Streaming de-duplication on (file_name, line_no) drops lines an earlier
    batch already took -- a file delivered twice -- with one state-store lookup
    per line, so a batch costs its own size, not the history's.  Each batch is
    parsed with the strict quote-aware reader; accepted lines are appended to
    ``typed`` and rejected ones to ``quarantine`` with a reason, as one recorded
    run, so a replayed batch adds nothing.
    On a cluster the state store should be RocksDB.
    """
    fresh_lines = lines.dropDuplicates(["file_name", "line_no"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = ex.classify_export_lines(batch).persist()
        try:
            Ledger(batch.sparkSession, work_dir).record({
                "typed": ex.typed_invoice_lines(classified),
                "quarantine": ex.quarantined_lines(classified),
                "counts": ex.ingest_counts(classified),
            }, batch_id)
        finally:
            classified.unpersist()

    _run(
        fresh_lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{work_dir}/checkpoint/exports")
    )


def incremental_export_ingest(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The typed invoice table built from export lines read as a stream."""
    work = work_dir or fresh_path(spark, "export_stream")
    export_ingest_stream(stored_table_stream(spark, tables_dir, "invoice_exports", files_per_batch), work)
    return Ledger(spark, work).read("typed", ex.TYPED_INVOICE_SCHEMA)


# SQL statements of the final results, over the stored tables.

STREAMING_PRODUCT_POPULARITY_SQL = """
SELECT stock_code AS product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY stock_code
"""

HOURLY_PRODUCT_BUYERS_SQL = """
WITH p AS (
  SELECT date_trunc('hour', invoice_ts AT TIME ZONE 'UTC') AS window_start, stock_code AS product_id,
         customer_id, loaded_at AT TIME ZONE 'UTC' AS loaded
  FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers
FROM p WHERE loaded <= window_start + INTERVAL 49 HOUR
GROUP BY window_start, product_id
"""

STREAMING_POINT_INGEST_SQL = """
SELECT point_id, coords, weight, observed_at FROM site_points
WHERE coords IS NOT NULL AND len(coords) = 2 AND isfinite(coords[1]) AND isfinite(coords[2])
"""
