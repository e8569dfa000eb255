"""Reader for the typed invoice log.

The log has one row per invoice line; a line delivered twice appears as an
exact copy with the same ``line_id``.  Operators work on the neutral names
``product_id`` / ``customer_id`` / ``quantity`` / ``country``, so the same
operators serve the typed log and lines parsed from raw export text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.sources.tables import read_table

INVOICE_COLUMNS = [
    "line_id", "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country", "loaded_at",
]
INVOICE_LINES = """line_id bigint, invoice_no string, stock_code string, description string, quantity int,
    invoice_ts timestamp, unit_price double, customer_id bigint, country string, loaded_at timestamp"""


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored invoice log, all ten columns as stored."""
    return read_table(spark, tables_dir, "invoice_lines")


def as_transactions(lines: DataFrame) -> DataFrame:
    """Rename ``stock_code`` to ``product_id``; every other column passes through.

    Column pruning reaches the Parquet scan, so only the columns a later step
    uses are read.
    """
    return lines.withColumnRenamed("stock_code", "product_id")


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice log with the product column named ``product_id``."""
    return as_transactions(read_invoice_lines(spark, tables_dir)).withColumn(
        "customer_id", F.col("customer_id").cast("bigint")
    )
