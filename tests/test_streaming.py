"""Streaming and incremental jobs: final state equals the one-shot result,
restarts resume, and replays or duplicate files change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orbis.ledger import Ledger
from orbis.plans import export_jobs
from orbis.sources import exports as ex
from orbis.streaming import incremental as inc
from orbis.streaming import jobs as sj
from orbis.streaming.kcenter import SOLUTION_COLUMNS, kcenter_stream, streaming_kcenter_outliers
from tests.oracle import assert_same

CASES = [
    (sj.streaming_product_popularity, sj.STREAMING_PRODUCT_POPULARITY_SQL),
    (sj.hourly_product_buyers, sj.HOURLY_PRODUCT_BUYERS_SQL),
    (sj.streaming_point_ingest, sj.STREAMING_POINT_INGEST_SQL),
    (sj.incremental_export_ingest, export_jobs.INGEST_INVOICE_EXPORTS_SQL),
    (inc.incremental_popularity_merge, inc.INCREMENTAL_POPULARITY_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_against_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _land(spark, lines, folder, name, days):
    """Write the lines loaded on ``days`` as one landing file."""
    part = lines.where(F.dayofyear("loaded_at").isin(days)).coalesce(1)
    tmp = os.path.join(folder, "_tmp_" + name)
    part.write.parquet(tmp)
    (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.rename(os.path.join(tmp, src), os.path.join(folder, name))


def _land_where(lines, folder, name, condition):
    tmp = os.path.join(folder, "_tmp_" + name)
    lines.where(condition).coalesce(1).write.parquet(tmp)
    (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.rename(os.path.join(tmp, src), os.path.join(folder, name))


def _batch_popularity(lines):
    return {
        (r.stock_code, r.popularity)
        for r in lines.where("quantity > 0 AND customer_id IS NOT NULL")
        .groupBy("stock_code").agg(F.countDistinct("customer_id").alias("popularity")).collect()
    }


def test_popularity_stream_restarts_without_double_counting(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    _land(spark, lines, str(landing), "a.parquet", list(range(1, 120)))
    table = sj.popularity_stream(sj.table_stream(spark, str(landing)), work)
    first = {tuple(r) for r in table.latest().collect()}
    assert first == _batch_popularity(lines.where(F.dayofyear("loaded_at") < 120))
    # Later files, one of which re-delivers lines already counted.
    _land(spark, lines, str(landing), "b.parquet", list(range(120, 367)))
    _land(spark, lines, str(landing), "c.parquet", list(range(100, 200)))
    table = sj.popularity_stream(sj.table_stream(spark, str(landing)), work)
    assert {tuple(r) for r in table.latest().collect()} == _batch_popularity(lines)
    versions = table.ledger.runs()
    table = sj.popularity_stream(sj.table_stream(spark, str(landing)), work)
    assert table.ledger.runs() == versions


def test_export_stream_ignores_a_file_delivered_twice(spark, sf0001, tmp_path):
    exports = spark.read.parquet(f"{sf0001}/invoice_exports.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    names = sorted(r.file_name for r in exports.select("file_name").distinct().collect())
    half = names[: len(names) // 2]
    for i, chunk in enumerate([half, names[len(names) // 2:], half[:3]]):
        tmp = str(tmp_path / f"tmp{i}")
        exports.where(F.col("file_name").isin(chunk)).coalesce(1).write.parquet(tmp)
        (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(os.path.join(tmp, src), str(landing / f"part{i}.parquet"))
    work = str(tmp_path / "work")
    sj.export_ingest_stream(sj.table_stream(spark, str(landing), max_files_per_trigger=1), work)
    typed = Ledger(spark, work).read("typed", ex.TYPED_INVOICE_SCHEMA)
    assert typed.count() == typed.select("file_name", "line_no").distinct().count()
    one_shot = export_jobs.ingest_invoice_exports(spark, sf0001)
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, one_shot.collect()))


def test_incremental_merge_in_steps_and_reapplied(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    store = str(tmp_path / "store")
    days = sorted(r[0] for r in lines.select(F.unix_date(F.to_date("loaded_at"))).distinct().collect())
    inc.merge_daily(lines, store, days[: len(days) // 3])
    table = inc.merge_daily(lines, store)
    final = {tuple(r) for r in table.collect()}
    assert final == _batch_popularity(lines)
    before = Ledger(spark, store).runs()
    assert {tuple(r) for r in inc.merge_daily(lines, store, days[:5]).collect()} == final
    assert Ledger(spark, store).runs() == before


def test_incremental_merge_after_stops_and_late_lines(spark, sf0001, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    store = str(tmp_path / "store")
    days = sorted(r[0] for r in lines.select(F.unix_date(F.to_date("loaded_at"))).distinct().collect())
    half = len(days) // 2
    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "_publish", _stop)
        with pytest.raises(InterruptedError):
            inc.merge_daily(lines, store, days[:half])
    # A newer day comes first, the others half loaded.
    inc.merge_daily(lines, store, days[-1:])
    inc.merge_daily(lines.where("line_id % 2 = 0"), store, days[:half])
    assert {tuple(r) for r in inc.merge_daily(lines, store).collect()} == _batch_popularity(lines)


def _stop(*_):
    raise InterruptedError


def test_a_run_that_stopped_before_its_record_is_never_read(spark, tmp_path, monkeypatch):
    ledger, rows = Ledger(spark, str(tmp_path)), spark.range(10)
    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "_publish", _stop)
        with pytest.raises(InterruptedError):
            ledger.record({"t": rows}, 4)
    assert ledger.read("t", "id long").count() == 0
    for _ in range(2):
        ledger.record({"t": rows}, 4)
        assert ledger.read("t", "id long").count() == 10
    assert ledger.record({"t": spark.range(3)}) == 5 and ledger.latest("t", "id long").count() == 3


def test_point_stream_replays_a_batch_that_stopped(spark, sf0001, tmp_path, monkeypatch):
    work = str(tmp_path / "work")
    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "_publish", _stop)
        with pytest.raises(Exception):
            sj.streaming_point_ingest(spark, sf0001, work)
    found = sj.streaming_point_ingest(spark, sf0001, work)
    once = sj.streaming_point_ingest(spark, sf0001)
    assert found.count() == once.count() == found.select("point_id").distinct().count()


def test_streaming_kcenter_summary_stays_bounded(spark, sf0001, tmp_path):
    points = spark.read.parquet(f"{sf0001}/site_points.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        tmp = str(tmp_path / f"tmp{i}")
        points.where(F.col("point_id") % 3 == i).coalesce(1).write.parquet(tmp)
        (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(os.path.join(tmp, src), str(landing / f"p{i}.parquet"))
    work = str(tmp_path / "work")
    kcenter_stream(sj.table_stream(spark, str(landing), max_files_per_trigger=1), work, 3, 2, summary_size=24)
    sols = Ledger(spark, work).read("solutions", SOLUTION_COLUMNS).orderBy("batch_id").collect()
    assert [s.batch_id for s in sols] == [0, 1, 2]
    assert all(s.summary_points <= 24 and len(s.center_ids) <= 3 for s in sols)
    valid_weight = points.where("coords IS NOT NULL AND size(coords) = 2").where(
        "NOT isnan(coords[0]) AND NOT isnan(coords[1]) AND abs(coords[0]) < double('inf') "
        "AND abs(coords[1]) < double('inf')"
    ).agg(F.sum("weight")).first()[0]
    assert sols[-1].points_seen == valid_weight
    assert all(s.uncovered_weight <= 2 for s in sols)


def test_hourly_stream_rewrites_only_touched_days(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    _land_where(lines, str(landing), "a.parquet", F.col("loaded_at") < F.lit("2026-07-01").cast("timestamp"))
    sj.hourly_buyers_stream(sj.table_stream(spark, str(landing)), work)
    _land_where(lines, str(landing), "b.parquet", F.col("loaded_at") >= F.lit("2026-07-01").cast("timestamp"))
    table = sj.hourly_buyers_stream(sj.table_stream(spark, str(landing)), work)
    written = [set(table.ledger.partitions(n, "table")) for n in table.ledger.runs()]
    assert len(written) >= 2 and all(written)
    assert len(written[-1]) < len(set().union(*written))
    sql_rows = duckdb_hourly(sf0001)
    got = {(r.window_start, r.product_id, r.buyers) for r in sj.hourly_counts(table.latest()).collect()}
    assert got == sql_rows


def test_hourly_stream_keeps_lines_behind_a_wrong_date(spark, tmp_path):
    # Made-up lines: the first file holds one dated years ahead.
    files = [[("A", 1, "2031-05-01 10:10:00", "2031-05-01 11:00:00"), ("B", 1, "2026-03-01 09:00:00", "2026-03-01 09:30:00")],
             [("B", 2, "2026-03-01 09:59:59", "2026-03-02 00:00:00"), ("B", 1, "2026-03-01 09:10:00", "2026-03-01 10:00:00")],
             [("C", 3, "2026-02-01 08:00:00", "2026-02-03 09:00:00"), ("C", 4, "2026-02-01 08:00:00", "2026-02-03 09:00:01")]]
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    for i, rows in enumerate(files):
        lines = spark.createDataFrame(rows, "stock_code string, customer_id long, invoice string, loaded string").selectExpr(
            "stock_code", "customer_id", "1 AS quantity", "CAST(invoice AS timestamp) AS invoice_ts", "CAST(loaded AS timestamp) AS loaded_at")
        _land_where(lines, str(landing), f"{i}.parquet", F.lit(True))
        table = sj.hourly_buyers_stream(sj.table_stream(spark, str(landing)), work)
    counts = sj.hourly_counts(table.latest()).collect()
    assert sorted((r.product_id, r.buyers) for r in counts) == [("A", 1), ("B", 2), ("C", 1)]


def duckdb_hourly(tables_dir):
    from tests.oracle import duckdb_rows

    _, rows = duckdb_rows(tables_dir, sj.HOURLY_PRODUCT_BUYERS_SQL)
    return {(r[0], r[2], r[3]) for r in rows}


SALES = """SELECT id AS line_id, 'i' AS invoice_no, 'mug' AS stock_code, 'a mug' AS description, 1 AS quantity,
    timestamp'2020-01-01 10:30:00' AS invoice_ts, 1.5D AS unit_price, id AS customer_id, 'France' AS country,
    timestamp'2020-01-01 12:00:00' AS loaded_at FROM range(6)"""
POINTS = """SELECT id AS point_id, array(double(id), 0D) AS coords, 1L AS weight,
    timestamp'2020-01-01 12:00:00' AS observed_at FROM range(20)"""
EXPORTS = """SELECT 'a.csv' AS file_name, id AS line_no, 'i,mug,a mug,1,2020-01-01 10:30,1.5,7,France' AS line
    FROM range(6)"""
IN_FOLDERS = [
    # job, its table, the table's rows, a total that needs every row
    (sj.hourly_product_buyers, "invoice_lines", SALES, "sum(buyers)", 6),
    (sj.incremental_export_ingest, "invoice_exports", EXPORTS, "count(*)", 6),
    (streaming_kcenter_outliers, "site_points", POINTS, "sum(points_seen)", 20),
    (sj.streaming_point_ingest, "site_points", POINTS, "count(*)", 20),
    (sj.streaming_product_popularity, "invoice_lines", SALES, "sum(popularity)", 6),
]


@pytest.mark.parametrize("job,name,rows,total,expected", IN_FOLDERS, ids=[c[0].__name__ for c in IN_FOLDERS])
def test_a_table_may_be_a_folder_of_files(spark, tmp_path, job, name, rows, total, expected):
    spark.sql(rows).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).selectExpr(total).first()[0] == expected
