"""Distinct-buyer analytics over transactions.

A *transaction* table has at least ``product_id``, ``customer_id``,
``quantity`` and ``country``.  A *purchase* is a transaction with a positive
quantity, a known customer and, unless the country argument is exactly
``"all"``, a country equal to it byte for byte (no trimming, no case folding;
a null country never matches).

Popularity of a product is its number of distinct buyers.  Every measure is
computed from distinct (product, customer) pairs, so repeated rows and repeat
purchases never change it.  Spark plans each count as a two-phase aggregate:
the pairs are de-duplicated map-side before the shuffle, so a product that sits
on a tenth of all lines only ships one partial row per partition and key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbis.functions.timeparts import utc_month

# The steps on blocks of products are shipped to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_COUNTRIES = "all"

FILTER_REASONS = ["non_positive_quantity", "missing_customer", "other_country", "kept"]


def purchase_condition(country: str = ALL_COUNTRIES) -> Column:
    """Boolean column that is true exactly for purchases of ``country``.

    The ``all`` test is decided here, on the driver, so the plan carries no
    per-row comparison with the literal.
    """
    cond = (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    if country != ALL_COUNTRIES:
        cond = cond & (F.col("country") == F.lit(country))
    return F.coalesce(cond, F.lit(False))


def purchases(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchases of ``country`` as (product_id, customer_id); repeats are kept."""
    return tx.where(purchase_condition(country)).select("product_id", "customer_id")


def purchase_lines(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One (product_id, customer_id) row per distinct purchase line.

    Re-delivered copies share a ``line_id`` and are one line.  The filter runs
    before the de-duplication shuffle, so only purchase rows are shuffled.
    """
    return (
        tx.where(purchase_condition(country))
        .select("line_id", "product_id", "customer_id")
        .dropDuplicates(["line_id"])
        .select("product_id", "customer_id")
    )


def distinct_pairs(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row per (product_id, customer_id) that bought at least once."""
    return purchases(tx, country).distinct()


def product_popularity(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """(product_id, popularity): distinct buyers per purchased product."""
    return (
        distinct_pairs(tx, country)
        .groupBy("product_id")
        .agg(F.count("*").alias("popularity"))
    )


def customer_id_sum(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """(product_id, customer_id_sum): exact 64-bit sum of the distinct buyer ids."""
    return (
        distinct_pairs(tx, country)
        .groupBy("product_id")
        .agg(F.sum("customer_id").cast("bigint").alias("customer_id_sum"))
    )


def product_listing(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Every purchased product with popularity and buyer-id sum, in product order.

    Both measures come from one aggregate over the distinct pairs.  Spark
    compares strings by their UTF-8 bytes, which is code-point order, so
    ``"10"`` sorts before ``"9"`` and upper case before lower case.
    """
    return (
        distinct_pairs(tx, country)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("popularity"),
            F.sum("customer_id").cast("bigint").alias("customer_id_sum"),
        )
        .orderBy("product_id")
    )


def rank_order() -> list[Column]:
    """Ranking order: most popular first, then product code in code-point order."""
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def top_products(popularity: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular rows of a (product_id, popularity) table.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    partition keeps its own top ``h`` and only those reach the final merge.
    """
    if h < 0:
        raise ValueError("h must not be negative")
    return popularity.orderBy(*rank_order()).limit(h)


def top_per_group(popularity: DataFrame, group_cols: list[str], h: int) -> DataFrame:
    """Per group, the ``h`` most popular products with rank 1..h.

    A ``row_number() <= h`` filter lets Spark insert a partial window group
    limit before the shuffle, so a group holding half of all rows still sends
    at most ``h`` rows per partition to its final task.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*rank_order())
    return (
        popularity.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= h)
        .select(*group_cols, F.col("rank").cast("int").alias("rank"), "product_id", "popularity")
    )


def popularity_by_country(tx: DataFrame) -> DataFrame:
    """(country, product_id, popularity) for every recorded country in one pass."""
    return (
        tx.where(purchase_condition() & F.col("country").isNotNull())
        .select("country", "product_id", "customer_id")
        .distinct()
        .groupBy("country", "product_id")
        .agg(F.count("*").alias("popularity"))
    )


def top_products_per_country(tx: DataFrame, h: int) -> DataFrame:
    """(country, rank, product_id, popularity): the top ``h`` products per country."""
    return top_per_group(popularity_by_country(tx), ["country"], h)


def monthly_popularity(tx: DataFrame) -> DataFrame:
    """(month, product_id, popularity) by UTC calendar month of ``invoice_ts``."""
    return (
        tx.where(purchase_condition())
        .select(utc_month(F.col("invoice_ts")).alias("month"), "product_id", "customer_id")
        .distinct()
        .groupBy("month", "product_id")
        .agg(F.count("*").alias("popularity"))
    )


def monthly_top_products(tx: DataFrame, h: int) -> DataFrame:
    """(month, rank, product_id, popularity): the top ``h`` products per month."""
    return top_per_group(monthly_popularity(tx), ["month"], h)


def purchase_counts(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: stored rows, distinct purchase lines, distinct purchase pairs.

    A single aggregate over one scan; the two distinct counts are planned by
    Spark as one expanded two-level aggregate.
    """
    cond = purchase_condition(country)
    return tx.agg(
        F.count("*").alias("input_rows"),
        F.count_distinct(F.when(cond, F.col("line_id"))).alias("purchases"),
        F.count_distinct(
            F.when(cond, F.col("product_id")), F.when(cond, F.col("customer_id"))
        ).alias("pairs"),
    )


def purchase_filter_report(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """(reason, lines): the first filter rule that rejects each distinct line.

    All four reasons are always listed, with 0 where no line has it.
    """
    reason = (
        F.when(F.col("quantity") <= 0, F.lit("non_positive_quantity"))
        .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
    )
    if country != ALL_COUNTRIES:
        reason = reason.when(
            F.col("country").isNull() | (F.col("country") != F.lit(country)),
            F.lit("other_country"),
        )
    reason = reason.otherwise(F.lit("kept"))
    counted = (
        tx.select("line_id", "quantity", "customer_id", "country")
        .dropDuplicates(["line_id"])
        .groupBy(reason.alias("reason"))
        .agg(F.count("*").alias("lines"))
    )
    spark = tx.sparkSession
    reasons = spark.createDataFrame([(r,) for r in FILTER_REASONS], "reason string")
    return (
        reasons.join(counted, "reason", "left")
        .select("reason", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))
    )


def approx_product_popularity(
    tx: DataFrame, country: str = ALL_COUNTRIES, rsd: float = 0.01
) -> DataFrame:
    """(product_id, est_popularity): HyperLogLog++ estimate of distinct buyers.

    Memory per product is fixed by ``rsd`` (about 2**14 registers at 1%),
    whatever the number of buyers, and a repeated row sets no new register.
    No de-duplication shuffle is needed, unlike the exact count.
    """
    return (
        tx.where(purchase_condition(country))
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_popularity"))
    )


def approx_top_products(
    tx: DataFrame, h: int, country: str = ALL_COUNTRIES, rsd: float = 0.01
) -> DataFrame:
    """The ``h`` products with the highest estimated popularity."""
    if h < 1:
        raise ValueError("h must be at least 1")
    return (
        approx_product_popularity(tx, country, rsd)
        .orderBy(F.col("est_popularity").desc(), F.col("product_id").asc())
        .limit(h)
    )


def dedupe_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Keep each re-delivered line once; values pass through untouched."""
    return lines.dropDuplicates([key])


def country_spelling_variants(lines: DataFrame) -> DataFrame:
    """Recorded country spellings grouped by their trimmed lower-case form.

    Country filters match byte for byte, so ``United Kingdom``, ``united
    kingdom`` and ``United Kingdom `` are different countries to them.  One row
    per spelling: its normalized form, the distinct lines recorded with it, and
    how many spellings share the normalized form.
    """
    normalized = F.lower(F.trim(F.col("country")))
    per_spelling = (
        lines.where(F.col("country").isNotNull())
        .select(normalized.alias("normalized_country"), "country", "line_id")
        .groupBy("normalized_country", "country")
        .agg(F.count_distinct("line_id").alias("lines"))
    )
    w = Window.partitionBy("normalized_country")
    return per_spelling.withColumn("spellings", F.count("*").over(w))


def product_companions(pairs: DataFrame, h: int, block_pairs: int = 500_000) -> DataFrame:
    """Per product, the ``h`` other products that most of its buyers also bought.

    ``pairs`` holds each product and customer once.  Products are dealt to blocks
    of about ``block_pairs`` buyers, and every block meets every block.  Where two
    meet, the common buyers of their products are counted in place, and only the
    best ``h`` companions of each product are passed on.  Ties go to the lower code.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    pairs = pairs.where("product_id IS NOT NULL AND customer_id IS NOT NULL") \
        .select("product_id", F.col("customer_id").cast("long").alias("customer_id")).persist()
    # A row holds a whole block, so batches are bounded by their size.
    pairs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    n_blocks = -(-pairs.count() // block_pairs) or 1

    def gather(block: pa.Table) -> pa.Table:
        codes = block["product_id"].combine_chunks().dictionary_encode()
        names = codes.dictionary.to_pylist()
        by_code = sorted(range(len(names)), key=names.__getitem__)
        place = np.empty(len(names), np.int64)
        place[by_code] = np.arange(len(names))
        product, customer = place[codes.indices.to_numpy()], block["customer_id"].to_numpy()
        order = np.lexsort((customer, product))
        return pa.table({"codes": pa.array([[names[i] for i in by_code]], pa.list_(pa.string())),
                         "product": [product[order].tobytes()], "customer": [customer[order].tobytes()]})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                product, customer, other, buyer = (
                    np.frombuffer(batch[c][i].as_buffer(), np.int64) for c in ("product", "customer", "_product", "_customer"))
                codes, others = batch["codes"][i].as_py(), batch["_codes"][i].as_py()
                yield pa.RecordBatch.from_pydict(
                    _best_companions(codes, product, customer, others, other, buyer, h), _SHARED)

    blocks = pairs.withColumn("_block", F.pmod(F.xxhash64("product_id"), F.lit(n_blocks))).groupBy("_block") \
        .applyInArrow(gather, "codes array<string>, product binary, customer binary").persist()
    others = blocks.select(*[F.col(c).alias(f"_{c}") for c in blocks.columns])
    cells = blocks.repartition(n_blocks).crossJoin(others.repartition(n_blocks).hint("shuffle_replicate_nl"))
    shared = cells.mapInArrow(meet, "product_id string, companion_id string, common_buyers long")
    best = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "companion_id")
    return shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= h) \
        .select("product_id", "rank", "companion_id", "common_buyers")


_SHARED = pa.schema([("product_id", pa.string()), ("companion_id", pa.string()), ("common_buyers", pa.int64())])


def _best_companions(codes: list[str], product: np.ndarray, customer: np.ndarray, others: list[str],
                     other: np.ndarray, buyer: np.ndarray, h: int) -> dict[str, list]:
    """The ``h`` best companions among ``others`` of each product in ``codes``, both in order of their codes."""
    by_buyer = np.argsort(buyer, kind="stable")
    other = other[by_buyer]
    buyers, start = np.unique(buyer[by_buyer], return_index=True)
    start = np.append(start, len(other))
    at = np.searchsorted(buyers, customer)
    known = np.append(buyers, -1)[at] == customer
    known &= at < len(buyers)
    product, at = product[known], at[known]
    edges = np.searchsorted(product, np.arange(len(codes) + 1)).tolist()
    first, last = start[at].tolist(), start[at + 1].tolist()
    own = {code: i for i, code in enumerate(others)}
    falling = np.arange(len(others))[::-1]
    found: dict[str, list] = {"product_id": [], "companion_id": [], "common_buyers": []}
    for code, a, b in zip(codes, edges, edges[1:]):
        if a == b:
            continue
        common = np.bincount(np.concatenate([other[x:y] for x, y in zip(first[a:b], last[a:b])]), minlength=len(others))
        if code in own:
            common[own[code]] = 0
        order = common * len(others) + falling
        best = np.argpartition(order, -h)[-h:] if h < len(others) else np.arange(len(others))
        best = best[common[best] > 0]
        found["product_id"] += [code] * len(best)
        found["companion_id"] += [others[i] for i in best]
        found["common_buyers"] += common[best].tolist()
    return found
