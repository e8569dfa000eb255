"""Popularity jobs against DuckDB SQL at sf0.01, plus golden cases on built rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orbis.operators import popularity as pop
from orbis.plans import popularity_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.product_companions, jobs.PRODUCT_COMPANIONS_SQL, False),
    (jobs.qualifying_purchases, jobs.QUALIFYING_PURCHASES_SQL, False),
    (jobs.distinct_buyer_pairs, jobs.DISTINCT_BUYER_PAIRS_SQL, False),
    (jobs.product_popularity, jobs.PRODUCT_POPULARITY_SQL, False),
    (jobs.customer_id_sum, jobs.CUSTOMER_ID_SUM_SQL, False),
    (jobs.product_listing, jobs.PRODUCT_LISTING_SQL, True),
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL, True),
    (jobs.product_popularity_by_country, jobs.PRODUCT_POPULARITY_BY_COUNTRY_SQL, False),
    (jobs.top_products_per_country, jobs.TOP_PRODUCTS_PER_COUNTRY_SQL, False),
    (jobs.monthly_product_popularity, jobs.MONTHLY_PRODUCT_POPULARITY_SQL, False),
    (jobs.monthly_top_products, jobs.MONTHLY_TOP_PRODUCTS_SQL, False),
    (jobs.purchase_counts, jobs.PURCHASE_COUNTS_SQL, False),
    (jobs.purchase_filter_report, jobs.PURCHASE_FILTER_REPORT_SQL, False),
    (jobs.dedupe_invoice_lines, jobs.DEDUPE_INVOICE_LINES_SQL, False),
    (jobs.country_spelling_variants, jobs.COUNTRY_SPELLING_VARIANTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def _tx(spark):
    rows = [
        ("t1", "A", 2, 10, "IT"), ("t2", "A", 1, 10, "IT"), ("t3", "A", 5, 20, "FR"),
        ("t4", "B", 1, 10, "IT"), ("t5", "B", -1, 30, "IT"), ("t6", "B", 3, 40, "IT"),
        ("t7", "C", 0, None, "IT"), ("t8", "10", 1, 20, "FR"), ("t9", "9", 1, 20, "it"),
        ("t9", "9", 1, 20, "it"), ("t10", "D", 4, None, "IT"), ("t11", "E", 4, 50, None),
    ]
    return spark.createDataFrame(
        rows, "line_id string, product_id string, quantity int, customer_id bigint, country string"
    )


def test_listing_golden(spark):
    got = [tuple(r) for r in pop.product_listing(_tx(spark)).collect()]
    assert got == [("10", 1, 20), ("9", 1, 20), ("A", 2, 30), ("B", 2, 50), ("E", 1, 50)]
    it = [tuple(r) for r in pop.product_listing(_tx(spark), "IT").collect()]
    assert it == [("A", 1, 10), ("B", 2, 50)]


def test_top_products_tie_break_and_bounds(spark):
    p = pop.product_popularity(_tx(spark))
    assert [r.product_id for r in pop.top_products(p, 3).collect()] == ["A", "B", "10"]
    assert pop.top_products(p, 100).count() == 5
    with pytest.raises(ValueError):
        pop.top_products(p, -1)


def test_counts_and_filter_report(spark):
    c = pop.purchase_counts(_tx(spark), "IT").first()
    assert (c.input_rows, c.purchases, c.pairs) == (12, 4, 3)
    report = {r.reason: r.lines for r in pop.purchase_filter_report(_tx(spark), "IT").collect()}
    assert report == {"non_positive_quantity": 2, "missing_customer": 1, "other_country": 4, "kept": 4}
    assert sum(report.values()) == 11


def test_popularity_law_pairs(spark, sf001):
    tx = jobs.read_transactions(spark, sf001)
    total = pop.product_popularity(tx).agg(F.sum("popularity")).first()[0]
    assert total == pop.distinct_pairs(tx).count()


def test_by_country_matches_single_country(spark, sf001):
    tx = jobs.read_transactions(spark, sf001)
    by_country = pop.popularity_by_country(tx).where(F.col("country") == "Austria").drop("country")
    single = pop.product_popularity(tx, "Austria")
    assert sorted(by_country.collect()) == sorted(single.collect())


def test_approx_within_bounds(spark, sf001):
    tx = jobs.read_transactions(spark, sf001)
    exact = {r.product_id: r.popularity for r in pop.product_popularity(tx).collect()}
    est = {r.product_id: r.est_popularity for r in pop.approx_product_popularity(tx).collect()}
    assert set(exact) == set(est)
    errors = sorted(abs(est[p] - exact[p]) / exact[p] for p in exact)
    assert errors[-1] <= 0.15
    assert errors[int(0.99 * (len(errors) - 1))] <= 0.05
    top = pop.approx_top_products(tx, 10).collect()
    p_h = sorted(exact.values(), reverse=True)[9]
    assert len(top) == 10
    assert all(exact[r.product_id] >= 0.9 * p_h for r in top)


def test_window_group_limit_in_plan(spark, sf001):
    plan = jobs.top_products_per_country(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_companions_are_counted_across_blocks(spark):
    # Buyer c took every product whose number divides c, so products meet on buyers in many ways, with ties.
    baskets = {c: [f"p{n}" for n in range(1, 31) if c % n == 0] for c in range(1, 201)}
    pairs = spark.createDataFrame([(p, c) for c, took in baskets.items() for p in took], "product_id string, customer_id long")
    common = Counter((p, q) for took in baskets.values() for p in took for q in took if p != q)
    expected = set()
    for p in {p for p, _ in common}:
        best = sorted((-n, q) for (a, q), n in common.items() if a == p)[:4]
        expected |= {(p, rank, q, -n) for rank, (n, q) in enumerate(best, 1)}
    found = pop.product_companions(pairs, 4, block_pairs=100).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
