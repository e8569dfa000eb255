"""Readers for raw invoice export text.

An export table has one row per text line: ``file_name``, ``line_no`` and
``line``.  Two readings exist:

* *positional* -- split at every comma with no quote handling and read fields
  1, 3, 6 and 7 (product, quantity, customer, country).  This is how the
  ranking jobs read exports: a description with a comma shifts the fields and
  the line simply fails the quantity test.
* *typed ingest* -- quote-aware split into exactly eight fields, every field
  validated; lines that fail go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from orbis.config import spread
from orbis.functions import parsing as P
from orbis.sources.tables import read_table

# Declared result of the positional reading.
POSITIONAL_SCHEMA = StructType([
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("customer_id", LongType()),
    StructField("country", StringType()),
])

# Declared result of the typed ingest.
TYPED_INVOICE_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("invoice_no", StringType()),
    StructField("stock_code", StringType()),
    StructField("description", StringType()),
    StructField("quantity", IntegerType()),
    StructField("invoice_ts", TimestampType()),
    StructField("unit_price", DoubleType()),
    StructField("customer_id", LongType()),
    StructField("country", StringType()),
])

PARSE_CLASSES = ["blank", "short", "bad_quantity", "bad_customer", "parsed"]

EXPORT_FIELDS = 8


def read_invoice_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_exports")


def positional_transactions(exports: DataFrame) -> DataFrame:
    """Exports read positionally into the declared transaction schema.

    Missing fields are null and extra fields are ignored.  Quantity and
    customer must be optionally signed ASCII digit runs that fit 32 and 64 bits.
    """
    fields = P.split_plain(F.col("line"))
    cols = {
        "product_id": P.field(fields, 1),
        "quantity": P.digits_as(P.field(fields, 3), "int"),
        "customer_id": P.digits_as(P.field(fields, 6), "bigint"),
        "country": P.field(fields, 7),
    }
    return exports.select(
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in POSITIONAL_SCHEMA.fields]
    )


def parse_class(line) -> "F.Column":
    """The first positional parse class that applies to a line."""
    fields = P.split_plain(line)
    customer = P.field(fields, 6)
    return (
        F.when(P.is_blank(line), F.lit("blank"))
        .when(F.size(fields) < EXPORT_FIELDS, F.lit("short"))
        .when(P.digits_as(P.field(fields, 3), "int").isNull(), F.lit("bad_quantity"))
        .when(
            (customer != F.lit("")) & P.digits_as(customer, "bigint").isNull(),
            F.lit("bad_customer"),
        )
        .otherwise(F.lit("parsed"))
    )


def export_parse_report(exports: DataFrame) -> DataFrame:
    """Per file: total lines and the count of each parse class, zeros included.

    One aggregate with conditional counts: partial aggregation per file runs
    map-side, so even a file holding a third of all lines costs one small row
    per partition in the shuffle.
    """
    cls = parse_class(F.col("line"))
    counts = [F.count(F.when(cls == F.lit(c), True)).alias(c) for c in PARSE_CLASSES]
    return exports.groupBy("file_name").agg(F.count("*").alias("lines"), *counts)


def _rejection(line, fields) -> "F.Column":
    return (
        F.when(P.is_blank(line), F.lit("blank"))
        .when(~P.is_well_quoted(line), F.lit("unbalanced_quotes"))
        .when(F.size(fields) != EXPORT_FIELDS, F.lit("field_count"))
        .when(P.digits_as(F.get(fields, 3), "int").isNull(), F.lit("bad_quantity"))
        .when(P.utc_minute_timestamp(F.get(fields, 4)).isNull(), F.lit("bad_invoice_time"))
        .when(P.plain_decimal(F.get(fields, 5)).isNull(), F.lit("bad_unit_price"))
        .when(
            (F.get(fields, 6) != F.lit("")) & P.digits_as(F.get(fields, 6), "bigint", signed=False).isNull(),
            F.lit("bad_customer"),
        )
    )


def classify_export_lines(exports: DataFrame) -> DataFrame:
    """Every line with its quote-aware fields and a rejection reason (null if accepted)."""
    quoted = P.split_quoted(F.col("line"))
    fields = F.when(P.is_well_quoted(F.col("line")), quoted).otherwise(F.array().cast("array<string>"))
    return spread(exports).select("file_name", "line_no", "line", fields.alias("fields")).withColumn(
        "reason", _rejection(F.col("line"), F.col("fields"))
    )


def typed_invoice_lines(classified: DataFrame) -> DataFrame:
    """Accepted lines in the declared typed schema."""
    f = F.col("fields")
    cols = {
        "file_name": F.col("file_name"),
        "line_no": F.col("line_no"),
        "invoice_no": F.get(f, 0),
        "stock_code": F.get(f, 1),
        "description": F.when(F.get(f, 2) != F.lit(""), F.get(f, 2)),
        "quantity": P.digits_as(F.get(f, 3), "int"),
        "invoice_ts": P.utc_minute_timestamp(F.get(f, 4)),
        "unit_price": P.plain_decimal(F.get(f, 5)),
        "customer_id": F.when(F.get(f, 6) != F.lit(""), P.digits_as(F.get(f, 6), "bigint", signed=False)),
        "country": F.get(f, 7),
    }
    return classified.where(F.col("reason").isNull()).select(
        *[cols[s.name].cast(s.dataType).alias(s.name) for s in TYPED_INVOICE_SCHEMA.fields]
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, the text and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def ingest_counts(classified: DataFrame) -> DataFrame:
    """Per file, how many lines were accepted and how many rejected."""
    return classified.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), True)).alias("accepted"),
        F.count(F.col("reason")).alias("rejected"),
    )


def strict_lines(exports: DataFrame) -> DataFrame:
    """Export lines read positionally with ``bad``: true where the quantity is not a whole 32-bit number."""
    fields = P.split_plain(F.col("line"))
    quantity = P.digits_as(P.field(fields, 3), "int")
    return exports.select(
        "file_name", "line_no", "line", quantity.isNull().alias("bad"), P.field(fields, 1).alias("product_id"),
        quantity.alias("quantity"), P.digits_as(P.field(fields, 6), "bigint").alias("customer_id"),
        P.field(fields, 7).alias("country"))
