"""Jobs over raw invoice export text.

The ranking and listing jobs read exports positionally (no quote handling);
the ingest job does a strict quote-aware parse into the typed invoice schema
and quarantines everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orbis.config import run_folder, write_new
from orbis.operators import popularity as pop
from orbis.sources import exports as ex

HOME_COUNTRY = "United Kingdom"


def _observed_ranking_input(spark: SparkSession, tables_dir: str, country: str):
    """Positional transactions and distinct pairs, with their counts observed in the same job."""
    lines_seen, pairs_seen = Observation(), Observation()
    tx = ex.positional_transactions(ex.read_invoice_exports(spark, tables_dir)).observe(
        lines_seen, F.count(F.lit(1)).alias("input_lines")
    )
    pairs = pop.distinct_pairs(tx, country).observe(pairs_seen, F.count(F.lit(1)).alias("pairs"))
    return pairs, lines_seen, pairs_seen


def _write_counts(spark: SparkSession, out: str, lines_seen: Observation, pairs_seen: Observation) -> None:
    write_new(spark.createDataFrame(
        [(int(lines_seen.get["input_lines"]), int(pairs_seen.get["pairs"]))], "input_lines bigint, pairs bigint"
    ), f"{out}/counts")


def top_products_from_exports(
    spark: SparkSession, tables_dir: str, h: int = 10, country: str = HOME_COUNTRY, output_dir: str | None = None
) -> DataFrame:
    """Parse export lines positionally and rank the H products with most distinct buyers.

    The input line count and the distinct-pair count are observed on the same
    plan as the ranking and written to ``<output_dir>/counts``; the ranking
    itself (at most H rows) is written to ``<output_dir>/top``.
    """
    out = run_folder(spark, output_dir, "export_ranking")
    pairs, lines_seen, pairs_seen = _observed_ranking_input(spark, tables_dir, country)
    popularity = pairs.groupBy("product_id").agg(F.count("*").alias("popularity"))
    write_new(pop.top_products(popularity, h), f"{out}/top")
    _write_counts(spark, out, lines_seen, pairs_seen)
    return spark.read.parquet(f"{out}/top").orderBy(*pop.rank_order())


def product_listing_from_exports(
    spark: SparkSession, tables_dir: str, country: str = pop.ALL_COUNTRIES, output_dir: str | None = None
) -> DataFrame:
    """Every purchased product of the exports with popularity and buyer-id sum, in code order.

    Writes the ordered listing to ``<output_dir>/listing`` and the observed
    input-line and pair counts to ``<output_dir>/counts``.
    """
    out = run_folder(spark, output_dir, "export_listing")
    pairs, lines_seen, pairs_seen = _observed_ranking_input(spark, tables_dir, country)
    listing = (
        pairs.groupBy("product_id")
        .agg(F.count("*").alias("popularity"), F.sum("customer_id").cast("bigint").alias("customer_id_sum"))
        .orderBy("product_id")
    )
    write_new(listing, f"{out}/listing")
    _write_counts(spark, out, lines_seen, pairs_seen)
    return spark.read.parquet(f"{out}/listing").orderBy("product_id")


def export_ranking_counts(
    spark: SparkSession, tables_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """One row with the counts the ranking job reports: input lines, purchases, pairs."""
    tx = ex.positional_transactions(ex.read_invoice_exports(spark, tables_dir))
    cond = pop.purchase_condition(country)
    return tx.agg(
        F.count("*").alias("input_lines"),
        F.count(F.when(cond, True)).alias("purchases"),
        F.count_distinct(F.when(cond, F.col("product_id")), F.when(cond, F.col("customer_id"))).alias("pairs"),
    )


def export_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, lines per positional parse class."""
    return ex.export_parse_report(ex.read_invoice_exports(spark, tables_dir))


def ingest_invoice_exports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse exports into the typed invoice table, quarantining rejected lines.

    Writes three tables under ``output_dir``: ``typed`` (accepted lines),
    ``quarantine`` (file_name, line_no, line, reason) and ``counts`` (accepted
    and rejected lines per file).  The classification is computed once and
    persisted, so the three writes share one parse of the text.
    """
    out = run_folder(spark, output_dir, "invoice_ingest")
    classified = ex.classify_export_lines(ex.read_invoice_exports(spark, tables_dir)).persist()
    try:
        write_new(ex.typed_invoice_lines(classified), f"{out}/typed")
        write_new(ex.quarantined_lines(classified), f"{out}/quarantine")
        write_new(ex.ingest_counts(classified), f"{out}/counts")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out}/typed")


def strict_export_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, fail: bool = False
) -> DataFrame:
    """Load the purchases of export files whose quantities are all whole numbers; refuse the other files.

    One row per file: its lines, whether it was accepted, else its first bad
    line, and its purchases.  The purchases of accepted files are written to
    ``purchases`` in the run's folder.  With ``fail``, a bad line ends the run
    with an error that names it, and nothing is written.
    """
    lines = ex.strict_lines(ex.read_invoice_exports(spark, tables_dir))
    bought = (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    bad_no = F.when(F.col("bad"), F.col("line_no"))
    files = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.min(bad_no).alias("bad_line_no"), F.min_by("line", bad_no).alias("bad_line"),
        F.count_if(bought).alias("bought"))
    accepted = F.col("bad_line_no").isNull()
    report = files.select("file_name", "lines", accepted.alias("accepted"), "bad_line_no", "bad_line",
                          F.when(accepted, F.col("bought")).alias("purchases"))
    out = run_folder(spark, output_dir, "strict_load")
    if fail:
        first = report.where("NOT accepted").orderBy("file_name").first()
        if first:
            raise ValueError(f"{first['file_name']}, line {first['bad_line_no']}: {first['bad_line']!r}")
    write_new(report, f"{out}/files")
    report = spark.read.schema(report.schema).parquet(f"{out}/files")
    purchases = lines.where(bought).join(report.where("accepted").select("file_name"), "file_name", "left_semi")
    write_new(purchases.select("file_name", "product_id", "customer_id", "country"), f"{out}/purchases")
    return report


# SQL statements of the same results with the jobs' default parameters.

_FIELDS = "string_split(line, ',')"
_QTY = f"CASE WHEN regexp_full_match({_FIELDS}[4], '[+-]?[0-9]+') THEN TRY_CAST({_FIELDS}[4] AS INTEGER) END"
_CUST = f"CASE WHEN regexp_full_match({_FIELDS}[7], '[+-]?[0-9]+') THEN TRY_CAST({_FIELDS}[7] AS BIGINT) END"
_POSITIONAL = f"""
SELECT {_FIELDS}[2] AS product_id, {_QTY} AS quantity, {_CUST} AS customer_id, {_FIELDS}[8] AS country
FROM invoice_exports
"""

TOP_PRODUCTS_FROM_EXPORTS_SQL = f"""
SELECT product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS popularity
FROM ({_POSITIONAL})
WHERE quantity > 0 AND customer_id IS NOT NULL AND country = 'United Kingdom'
GROUP BY product_id ORDER BY popularity DESC, product_id LIMIT 10
"""

PRODUCT_LISTING_FROM_EXPORTS_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS popularity, CAST(SUM(customer_id) AS BIGINT) AS customer_id_sum
FROM (SELECT DISTINCT product_id, customer_id FROM ({_POSITIONAL})
      WHERE quantity > 0 AND customer_id IS NOT NULL)
GROUP BY product_id ORDER BY product_id
"""

EXPORT_RANKING_COUNTS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS input_lines,
  CAST(COUNT(*) FILTER (WHERE quantity > 0 AND customer_id IS NOT NULL AND country = 'United Kingdom') AS BIGINT)
    AS purchases,
  CAST(COUNT(DISTINCT (product_id, customer_id)) FILTER (
    WHERE quantity > 0 AND customer_id IS NOT NULL AND country = 'United Kingdom') AS BIGINT) AS pairs
FROM ({_POSITIONAL})
"""

EXPORT_PARSE_REPORT_SQL = f"""
WITH classed AS (
  SELECT file_name,
    CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
         WHEN len({_FIELDS}) < 8 THEN 'short'
         WHEN ({_QTY}) IS NULL THEN 'bad_quantity'
         WHEN {_FIELDS}[7] <> '' AND ({_CUST}) IS NULL THEN 'bad_customer'
         ELSE 'parsed' END AS c
  FROM invoice_exports)
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(*) FILTER (WHERE c = 'blank') AS BIGINT) AS blank,
  CAST(COUNT(*) FILTER (WHERE c = 'short') AS BIGINT) AS short,
  CAST(COUNT(*) FILTER (WHERE c = 'bad_quantity') AS BIGINT) AS bad_quantity,
  CAST(COUNT(*) FILTER (WHERE c = 'bad_customer') AS BIGINT) AS bad_customer,
  CAST(COUNT(*) FILTER (WHERE c = 'parsed') AS BIGINT) AS parsed
FROM classed GROUP BY file_name
"""

_Q_FIELD = '"(?:[^"]|"")*"|[^,"]*'
INGEST_INVOICE_EXPORTS_SQL = f"""
WITH split AS (
  SELECT file_name, line_no, line,
    list_transform(regexp_extract_all(',' || line, ',({_Q_FIELD})', 1),
      lambda f: CASE WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM invoice_exports
  WHERE NOT regexp_full_match(line, '\\s*')
    AND regexp_full_match(line, '(?:{_Q_FIELD})(?:,(?:{_Q_FIELD}))*')),
typed AS (
  SELECT file_name, line_no, f[1] AS invoice_no, f[2] AS stock_code, NULLIF(f[3], '') AS description,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M') END AS invoice_ts,
    CASE WHEN regexp_full_match(f[6], '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS unit_price,
    f[7] AS customer_text,
    CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS customer_id,
    f[8] AS country, len(f) AS n
  FROM split)
SELECT file_name, line_no, invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country
FROM typed
WHERE n = 8 AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND unit_price IS NOT NULL
  AND (customer_text = '' OR customer_id IS NOT NULL)
"""

STRICT_EXPORT_LOAD_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, {_QTY} AS quantity, {_CUST} AS customer_id FROM invoice_exports)
SELECT file_name, COUNT(*) AS lines, BOOL_AND(quantity IS NOT NULL) AS accepted,
  MIN(line_no) FILTER (WHERE quantity IS NULL) AS bad_line_no,
  ARG_MIN(line, line_no) FILTER (WHERE quantity IS NULL) AS bad_line,
  CASE WHEN BOOL_AND(quantity IS NOT NULL)
    THEN COUNT(*) FILTER (WHERE quantity > 0 AND customer_id IS NOT NULL) END AS purchases
FROM l GROUP BY file_name
"""
