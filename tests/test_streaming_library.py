"""Streaming jobs on landing folders built by the tests themselves."""

from datetime import datetime
from decimal import Decimal

from yardstick import schemas
from yardstick.plans.workspace import new_output_dir
from yardstick.streaming import lots as lot_stream
from yardstick.streaming import runs as run_stream


def _runs(spark, rows):
    full = [(rid, None, None, t, job, None, None, status, 10, 0, None, t) for rid, job, t, status in rows]
    return spark.createDataFrame(full, schemas.JOB_RUNS)


def test_late_records_beyond_the_limit_are_dropped(spark):
    base = new_output_dir(spark, "test-latedrop")
    landing = f"{base}/landing"
    _runs(spark, [(1, 1, datetime(2026, 10, 1, 8), "Failed"), (2, 1, datetime(2026, 10, 5, 8), "Succeeded")]).write.parquet(landing)
    run_stream.run_daily_trend_with_lateness(spark, landing, f"{base}/ck", f"{base}/out")
    # arrives after the watermark passed: the 1st is more than a day behind the 5th
    _runs(spark, [(3, 1, datetime(2026, 10, 1, 9), "Failed"), (4, 1, datetime(2026, 10, 5, 9), "Failed")]).write.mode("append").parquet(landing)
    got = {r.run_day.day: (r.runs, r.failures) for r in run_stream.run_daily_trend_with_lateness(
        spark, landing, f"{base}/ck", f"{base}/out").collect()}
    assert got == {1: (1, 1), 5: (2, 1)}


def test_failure_counts_update_old_windows_after_restart(spark):
    base = new_output_dir(spark, "test-counts")
    landing = f"{base}/landing"
    _runs(spark, [(1, 7, datetime(2026, 10, 1, 8, 5), "Failed"), (2, 7, datetime(2026, 10, 9, 8), "Succeeded")]).write.parquet(landing)
    run_stream.run_failure_counts(spark, landing, f"{base}/ck", f"{base}/out")
    _runs(spark, [(3, 7, datetime(2026, 10, 1, 8, 50), "Succeeded")]).write.mode("append").parquet(landing)
    got = {(r.job_id, r.window_start): (r.runs, r.failures)
           for r in run_stream.run_failure_counts(spark, landing, f"{base}/ck", f"{base}/out").collect()}
    assert got == {(7, datetime(2026, 10, 1, 8)): (2, 1), (7, datetime(2026, 10, 9, 8)): (1, 0)}


def test_dedup_stream_emits_each_run_once_across_restarts(spark):
    base = new_output_dir(spark, "test-dedup")
    landing = f"{base}/landing"
    _runs(spark, [(1, 1, datetime(2026, 10, 1), "Failed")] * 2).write.parquet(landing)
    run_stream.run_dedup(spark, landing, f"{base}/ck", f"{base}/out")
    _runs(spark, [(1, 1, datetime(2026, 10, 1), "Failed"), (2, 1, datetime(2026, 10, 2), "Failed")]).write.mode("append").parquet(landing)
    out = run_stream.run_dedup(spark, landing, f"{base}/ck", f"{base}/out")
    assert sorted(r.run_id for r in out.collect()) == [1, 2]


def test_seen_run_ids_are_kept_on_disk(spark):
    base = new_output_dir(spark, "test-dedupstate")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    _runs(spark, [(1, 1, datetime(2026, 10, 1), "Failed")] * 2).write.parquet(f"{base}/landing")
    assert run_stream.run_dedup(spark, f"{base}/landing", f"{base}/ck", f"{base}/out").count() == 1
    assert "RocksDBStateStoreProvider" in "".join(r.value for r in spark.read.text(f"{base}/ck/offsets/0").collect())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_upsert_batch_replay_changes_nothing(spark):
    root = new_output_dir(spark, "test-upsert")
    merge = lot_stream.upsert_writer(root)
    t1, t2 = datetime(2026, 10, 1), datetime(2026, 10, 2)
    first = spark.createDataFrame([(1, "A", "Good", Decimal("10.00"), None, None, t1)], schemas.LOTS)
    second = spark.createDataFrame([(1, "A", "Good", Decimal("12.00"), None, None, t2),
                                    (1, "A", "Good", Decimal("10.00"), None, None, t1)], schemas.LOTS)
    merge(first, 0)
    merge(second, 1)
    merge(second, 1)
    rows = lot_stream.current_lots(spark, root).collect()
    assert [(r.auction_id, r.bid_amount, r.received_at) for r in rows] == [(1, Decimal("12.00"), t2)]


def test_lot_pricing_stream_prices_each_row_once(spark):
    from yardstick.operators import pricing
    from yardstick.streaming import lots as lots_stream

    base = new_output_dir(spark, "test-lotpricing")
    landing = f"{base}/landing"
    catalog = spark.createDataFrame([("M", Decimal("1000.00"))], schemas.VEHICLE_CATALOG)
    factors = spark.createDataFrame([("Good", Decimal("0.85"))], schemas.CONDITION_FACTORS)
    first = spark.createDataFrame([(1, "M", "Good", Decimal("500.00"), Decimal("10.00"), Decimal("5.00"), datetime(2026, 10, 1))], schemas.LOTS)
    second = spark.createDataFrame([(2, "X", "Good", Decimal("100.00"), Decimal("1.00"), Decimal("1.00"), datetime(2026, 10, 2))], schemas.LOTS)
    first.write.parquet(landing)
    lots_stream.run_lot_pricing(spark, landing, catalog, factors, f"{base}/ck", f"{base}/out")
    second.write.mode("append").parquet(landing)
    out = lots_stream.run_lot_pricing(spark, landing, catalog, factors, f"{base}/ck", f"{base}/out")
    want = pricing.price_lots(first.unionByName(second), catalog, factors)
    assert sorted(out.collect()) == sorted(want.collect())


def test_lot_totals_stream(spark):
    from yardstick.streaming import lots as lots_stream

    base = new_output_dir(spark, "test-lottotals")
    landing = f"{base}/landing"
    rows = [(1, "A", "Good", Decimal("5.00"), None, None, datetime(2026, 10, 1)),
            (2, None, "Good", None, None, None, datetime(2026, 10, 3))]
    spark.createDataFrame(rows, schemas.LOTS).write.parquet(landing)
    lots_stream.run_lot_totals(spark, landing, f"{base}/ck", f"{base}/out")
    spark.createDataFrame([(3, "A", "Poor", Decimal("2.50"), None, None, datetime(2026, 10, 2))], schemas.LOTS) \
        .write.mode("append").parquet(landing)
    got = {r.vehicle_type: (r.rows, r.total_bid, r.latest_received_at)
           for r in lots_stream.run_lot_totals(spark, landing, f"{base}/ck", f"{base}/out").collect()}
    assert got == {"A": (2, Decimal("7.50"), datetime(2026, 10, 2)), None: (1, Decimal("0.00"), datetime(2026, 10, 3))}


def test_history_stream_ingest_resumes(spark):
    from yardstick.schemas import HISTORY_HEADER
    from yardstick.streaming import history as history_stream

    base = new_output_dir(spark, "test-historystream")
    landing = f"{base}/landing"

    def lines(name, body):
        rows = [(name, 1, HISTORY_HEADER)] + [(name, i, line) for i, line in enumerate(body, 2)]
        return spark.createDataFrame(rows, schemas.HISTORY_LINES)

    # made-up export lines for the test; "too,few" is malformed on purpose
    lines("f1.csv", ["2026-10-01,10:00:00,2026-10-01 10:00:00,1,a,ETL,Failed,12.7,1,boom", "too,few"]).write.parquet(landing)
    history_stream.run_history_ingest(spark, landing, f"{base}/ck", f"{base}/table")
    lines("f2.csv", ["", '2026-10-02,11:00:00,2026-10-02T11:00:00,2,"b, c",ETL,Succeeded,5,0,ok']).write.mode("append").parquet(landing)
    runs = history_stream.run_history_ingest(spark, landing, f"{base}/ck", f"{base}/table").collect()
    assert sorted((r.file_name, r.line_no, r.job_name, r.duration_seconds) for r in runs) == [
        ("f1.csv", 2, "a", 12), ("f2.csv", 3, "b, c", 5)]
    bad = history_stream.quarantined_lines(spark, f"{base}/table").collect()
    assert [(r.file_name, r.line_no, r.text) for r in bad] == [("f1.csv", 3, "too,few")]
