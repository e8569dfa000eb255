"""Export text jobs against DuckDB SQL, plus parsing cases on built lines."""

from __future__ import annotations

import pytest

from orbis.plans import export_jobs as jobs
from orbis.sources import exports as ex
from tests.oracle import assert_same

CASES = [
    (jobs.top_products_from_exports, jobs.TOP_PRODUCTS_FROM_EXPORTS_SQL, True),
    (jobs.product_listing_from_exports, jobs.PRODUCT_LISTING_FROM_EXPORTS_SQL, True),
    (jobs.export_parse_report, jobs.EXPORT_PARSE_REPORT_SQL, False),
    (jobs.export_ranking_counts, jobs.EXPORT_RANKING_COUNTS_SQL, False),
    (jobs.strict_export_load, jobs.STRICT_EXPORT_LOAD_SQL, False),
    (jobs.ingest_invoice_exports, jobs.INGEST_INVOICE_EXPORTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.csv", i, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def test_positional_fields(spark):
    # Made-up export lines covering signs, spaces, decimals, overflow and short lines.
    texts = [
        "1,A,x,+3,t,1.0,007,IT",
        "1,B,x, 3,t,1.0,12,IT",
        "1,C,x,6.0,t,1.0,12,IT",
        "1,D,x,3,t,1.0,17850.0,IT",
        "1,E,x,99999999999,t,1.0,12,IT",
        "1,F,x,2",
        "1,G,\"a, b\",4,t,1.0,12,IT",
    ]
    rows = ex.positional_transactions(_lines(spark, texts)).collect()
    got = [(r.product_id, r.quantity, r.customer_id, r.country) for r in rows]
    assert got == [
        ("A", 3, 7, "IT"), ("B", None, 12, "IT"), ("C", None, 12, "IT"), ("D", 3, None, "IT"),
        ("E", None, 12, "IT"), ("F", 2, None, None), ("G", None, None, "12"),
    ]


def test_parse_classes_add_up(spark):
    texts = ["", "   ", "a,b", "1,A,x,q,t,1.0,12,IT", "1,A,x,1,t,1.0,1.5,IT", "1,A,x,1,t,1.0,,IT",
             "1,A,x,1,t,1.0,12,IT,extra"]
    row = ex.export_parse_report(_lines(spark, texts)).first()
    assert (row.lines, row.blank, row.short, row.bad_quantity, row.bad_customer, row.parsed) == (7, 2, 1, 1, 1, 2)


def test_quote_aware_ingest(spark):
    # Made-up export lines: quoted commas, doubled quotes, broken quotes, bad fields.
    texts = [
        'C5,84029E,"RED, WHITE ""HEART""",6,2026-03-14 09:30,2.55,17850,United Kingdom',
        '5,X,,1,2026-03-14 09:30,-1.5,,France',
        '5,X,"open,1,2026-03-14 09:30,1.5,1,France',
        '5,X,d,1,2026-02-30 09:30,1.5,1,France',
        '5,X,d,1,2026-03-14 09:30,1.5,17850.0,France',
        '5,X,d,1,2026-03-14 09:30,abc,1,France',
        'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country',
        '5,X,d,1,2026-03-14 09:30,1.5,1',
    ]
    classified = ex.classify_export_lines(_lines(spark, texts))
    typed = ex.typed_invoice_lines(classified).orderBy("line_no").collect()
    assert [(r.stock_code, r.description, r.quantity, r.unit_price, r.customer_id) for r in typed] == [
        ("84029E", 'RED, WHITE "HEART"', 6, 2.55, 17850), ("X", None, 1, -1.5, None),
    ]
    reasons = [r.reason for r in ex.quarantined_lines(classified).orderBy("line_no").collect()]
    assert reasons == ["unbalanced_quotes", "bad_invoice_time", "bad_customer", "bad_unit_price",
                       "bad_quantity", "field_count"]


def test_ranking_job_reports_counts(spark, sf001, tmp_path):
    out = tmp_path / "ranking"
    jobs.top_products_from_exports(spark, sf001, output_dir=str(out)).collect()
    (run,) = [p for p in out.iterdir() if p.is_dir()]
    counts = spark.read.parquet(str(run / "counts")).first()
    expected = jobs.export_ranking_counts(spark, sf001).first()
    assert (counts.input_lines, counts.pairs) == (expected.input_lines, expected.pairs)


def test_strict_load_can_fail_on_the_first_bad_line(spark, sf0001):
    with pytest.raises(ValueError, match=", line "):
        jobs.strict_export_load(spark, sf0001, fail=True)
