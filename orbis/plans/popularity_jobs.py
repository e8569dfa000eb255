"""Product popularity jobs over the stored invoice log.

Each job reads ``invoice_lines`` from a data folder and returns a DataFrame.
Parameters default to the values the jobs are normally run with; callers pass
their own country ``S`` and list length ``H``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbis.config import fresh_path, run_folder, write_new
from orbis.ledger import Ledger
from orbis.operators import popularity as pop
from orbis.sources.invoices import INVOICE_LINES, read_invoice_lines, read_transactions

HOME_COUNTRY = "United Kingdom"


def qualifying_purchases(spark: SparkSession, tables_dir: str, country: str = "Germany") -> DataFrame:
    """Purchase lines of a country as (product_id, customer_id), one per distinct line."""
    return pop.purchase_lines(read_transactions(spark, tables_dir), country)


def distinct_buyer_pairs(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Distinct (product_id, customer_id) pairs among a country's purchases."""
    return pop.distinct_pairs(read_transactions(spark, tables_dir), country)


def product_popularity(spark: SparkSession, tables_dir: str, country: str = pop.ALL_COUNTRIES) -> DataFrame:
    """Distinct buyers per product."""
    return pop.product_popularity(read_transactions(spark, tables_dir), country)


def customer_id_sum(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Sum of the distinct buyer ids per product."""
    return pop.customer_id_sum(read_transactions(spark, tables_dir), country)


def product_listing(
    spark: SparkSession, tables_dir: str, country: str = pop.ALL_COUNTRIES, output_path: str | None = None
) -> DataFrame:
    """Full listing in product-code order, written as one ordered table.

    The sort is a range shuffle, so the written part files hold consecutive
    product ranges in file order; the returned frame reads the listing back.
    """
    listing = pop.product_listing(read_transactions(spark, tables_dir), country)
    path = run_folder(spark, output_path, "product_listing")
    write_new(listing, path)
    return spark.read.parquet(path).orderBy("product_id")


def top_products(
    spark: SparkSession, tables_dir: str, h: int = 10, country: str = pop.ALL_COUNTRIES
) -> DataFrame:
    """The H products with the most distinct buyers."""
    return pop.top_products(pop.product_popularity(read_transactions(spark, tables_dir), country), h)


def product_popularity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per (country, product) in one pass."""
    return pop.popularity_by_country(read_transactions(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """Top H products of every recorded country."""
    return pop.top_products_per_country(read_transactions(spark, tables_dir), h)


def monthly_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per (UTC month, product)."""
    return pop.monthly_popularity(read_transactions(spark, tables_dir))


def monthly_top_products(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """Top H products of every UTC month."""
    return pop.monthly_top_products(read_transactions(spark, tables_dir), h)


def purchase_counts(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Stored rows, distinct purchase lines and distinct pairs, as one row."""
    return pop.purchase_counts(read_transactions(spark, tables_dir), country)


def purchase_filter_report(spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY) -> DataFrame:
    """Distinct lines per filter outcome."""
    return pop.purchase_filter_report(read_transactions(spark, tables_dir), country)


def approx_product_popularity(
    spark: SparkSession, tables_dir: str, country: str = pop.ALL_COUNTRIES
) -> DataFrame:
    """Estimated distinct buyers per product in fixed memory per product."""
    return pop.approx_product_popularity(read_transactions(spark, tables_dir), country)


def approx_top_products(
    spark: SparkSession, tables_dir: str, h: int = 10, country: str = pop.ALL_COUNTRIES
) -> DataFrame:
    """Top H products by estimated distinct buyers."""
    return pop.approx_top_products(read_transactions(spark, tables_dir), h, country)


def dedupe_invoice_lines(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the invoice log with each re-delivered line kept once.

    Each run writes a new table and then records it as the current one, which
    :func:`clean_invoice_lines` reads; earlier output is left in place.  The
    de-duplication is a hash shuffle on ``line_id``, which spreads evenly because
    ids are unique per delivered line.
    """
    clean = pop.dedupe_lines(read_invoice_lines(spark, tables_dir))
    root = output_path or fresh_path(spark, "invoice_lines_clean")
    Ledger(spark, root).record({"lines": clean})
    return clean_invoice_lines(spark, root)


def clean_invoice_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """The table that the last complete run of :func:`dedupe_invoice_lines` wrote."""
    return Ledger(spark, output_path).latest("lines", INVOICE_LINES)


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each recorded country, grouped by trimmed lower-case form."""
    return pop.country_spelling_variants(read_invoice_lines(spark, tables_dir))


def product_companions(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """For each product, the H other products that most of its buyers also bought."""
    pairs = pop.distinct_pairs(read_transactions(spark, tables_dir), pop.ALL_COUNTRIES)
    return pop.product_companions(pairs, h)


# SQL statements of the same results over tables registered under their own
# names, with the jobs' default parameters; the test suite checks the jobs
# against them on an independent engine.

_PURCHASE = "quantity > 0 AND customer_id IS NOT NULL"

QUALIFYING_PURCHASES_SQL = f"""
SELECT stock_code AS product_id, customer_id FROM (
  SELECT DISTINCT line_id, stock_code, customer_id FROM invoice_lines
  WHERE {_PURCHASE} AND country = 'Germany')
"""

DISTINCT_BUYER_PAIRS_SQL = f"""
SELECT DISTINCT stock_code AS product_id, customer_id FROM invoice_lines
WHERE {_PURCHASE} AND country = 'United Kingdom'
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT stock_code AS product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_PURCHASE} GROUP BY stock_code
"""

CUSTOMER_ID_SUM_SQL = f"""
SELECT product_id, CAST(SUM(customer_id) AS BIGINT) AS customer_id_sum FROM (
  SELECT DISTINCT stock_code AS product_id, customer_id FROM invoice_lines
  WHERE {_PURCHASE} AND country = 'United Kingdom')
GROUP BY product_id
"""

PRODUCT_LISTING_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS popularity,
       CAST(SUM(customer_id) AS BIGINT) AS customer_id_sum
FROM (SELECT DISTINCT stock_code AS product_id, customer_id FROM invoice_lines WHERE {_PURCHASE})
GROUP BY product_id ORDER BY product_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT stock_code AS product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_PURCHASE} GROUP BY stock_code
ORDER BY popularity DESC, product_id LIMIT 10
"""

PRODUCT_POPULARITY_BY_COUNTRY_SQL = f"""
SELECT country, stock_code AS product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_PURCHASE} AND country IS NOT NULL GROUP BY country, stock_code
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, product_id, popularity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS rank
  FROM ({PRODUCT_POPULARITY_BY_COUNTRY_SQL}))
WHERE rank <= 5
"""

MONTHLY_PRODUCT_POPULARITY_SQL = f"""
SELECT CAST(date_trunc('month', invoice_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       stock_code AS product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines WHERE {_PURCHASE} GROUP BY 1, 2
"""

MONTHLY_TOP_PRODUCTS_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, popularity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY popularity DESC, product_id) AS rank
  FROM ({MONTHLY_PRODUCT_POPULARITY_SQL}))
WHERE rank <= 5
"""

PURCHASE_COUNTS_SQL = f"""
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM invoice_lines) AS input_rows,
       CAST(COUNT(DISTINCT line_id) AS BIGINT) AS purchases,
       CAST(COUNT(DISTINCT (stock_code, customer_id)) AS BIGINT) AS pairs
FROM invoice_lines WHERE {_PURCHASE} AND country = 'United Kingdom'
"""

PURCHASE_FILTER_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, quantity, customer_id, country FROM invoice_lines),
reasons(reason) AS (VALUES ('non_positive_quantity'), ('missing_customer'), ('other_country'), ('kept')),
tagged AS (
  SELECT CASE WHEN quantity <= 0 THEN 'non_positive_quantity'
              WHEN customer_id IS NULL THEN 'missing_customer'
              WHEN country IS NULL OR country <> 'United Kingdom' THEN 'other_country'
              ELSE 'kept' END AS reason FROM lines)
SELECT r.reason, CAST(COUNT(t.reason) AS BIGINT) AS lines
FROM reasons r LEFT JOIN tagged t ON r.reason = t.reason GROUP BY r.reason
"""

DEDUPE_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"

COUNTRY_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(trim(country)) AS normalized_country, country, CAST(COUNT(DISTINCT line_id) AS BIGINT) AS lines
  FROM invoice_lines WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT normalized_country, country, lines,
       CAST(COUNT(*) OVER (PARTITION BY normalized_country) AS BIGINT) AS spellings
FROM s
"""

PRODUCT_COMPANIONS_SQL = f"""
WITH p AS (SELECT DISTINCT stock_code AS product_id, customer_id FROM invoice_lines WHERE {_PURCHASE}),
shared AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS common_buyers
  FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(ROW_NUMBER() OVER w AS INT) AS rank, companion_id, common_buyers FROM shared
WINDOW w AS (PARTITION BY product_id ORDER BY common_buyers DESC, companion_id) QUALIFY ROW_NUMBER() OVER w <= 5
"""
