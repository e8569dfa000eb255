"""Daily incremental merge of invoice lines into a stored popularity table.

Batches are the UTC loading days of ``invoice_lines``.  The store is a
:class:`~orbis.ledger.Ledger`; each run records together

* ``pairs``: the (product, customer) pairs that no earlier run had seen;
* ``popularity``: the popularity table after the run;
* ``applied``: the days it applied, with their number of lines.

A day is never closed.  A run applies every day whose number of lines differs
from what was last recorded, so a day that was loaded in part, or that late
lines reached, is applied again.  Applying a day twice changes nothing, because
only pairs not seen before count, and neither does the order of the days.  A
run that stops before it is recorded leaves nothing that a later run reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.config import fresh_path
from orbis.functions.timeparts import utc_date
from orbis.ledger import Ledger
from orbis.operators.popularity import purchase_condition
from orbis.sources.invoices import read_invoice_lines

PAIRS = "product_id string, customer_id bigint"
POPULARITY = "product_id string, popularity bigint"
APPLIED = "day int, lines bigint"


def merge_daily(lines: DataFrame, store_dir: str, days: list[int] | None = None) -> DataFrame:
    """Apply the new and changed loading days of ``lines`` (or only ``days``); the popularity table after it."""
    store = Ledger(lines.sparkSession, store_dir)
    dated = lines.withColumn("day", F.unix_date(utc_date(F.col("loaded_at"))))
    if days is not None:
        dated = dated.where(F.col("day").isin(days))
    applied = store.read("applied", APPLIED).groupBy("day").agg(F.max("lines").alias("known"))
    changed = dated.groupBy("day").agg(F.count("*").alias("lines")).join(applied, "day", "left") \
        .where(F.col("known").isNull() | (F.col("lines") > F.col("known"))).select("day", "lines").persist()
    try:
        if changed.isEmpty():
            return store.latest("popularity", POPULARITY)
        bought = dated.where(purchase_condition()).join(changed.select("day"), "day", "left_semi")
        pairs = bought.select(F.col("stock_code").alias("product_id"), "customer_id").distinct() \
            .join(store.read("pairs", PAIRS), ["product_id", "customer_id"], "left_anti").persist()
        gained = pairs.groupBy("product_id").agg(F.count("*").alias("popularity"))
        popularity = store.latest("popularity", POPULARITY).unionByName(gained) \
            .groupBy("product_id").agg(F.sum("popularity").alias("popularity"))
        store.record({"pairs": pairs, "popularity": popularity, "applied": changed})
        pairs.unpersist()
    finally:
        changed.unpersist()
    return store.latest("popularity", POPULARITY)


def incremental_popularity_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored popularity table after merging every loading day of the invoice log."""
    store = store_dir or fresh_path(spark, "popularity_store")
    return merge_daily(read_invoice_lines(spark, tables_dir), store)


INCREMENTAL_POPULARITY_MERGE_SQL = """
SELECT stock_code AS product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY stock_code
"""
