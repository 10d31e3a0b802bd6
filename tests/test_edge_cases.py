"""Small hand-built inputs with known answers: rounding, thresholds, nulls, ties, time zones."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from yardstick import schemas
from yardstick.operators import deals, job_reports as jr, pricing, run_prep
from yardstick.plans.storage import write_table
from yardstick.plans.workspace import new_output_dir
from yardstick.sources import csv as csv_io

D = Decimal


def runs(spark, rows):
    """Rows of (job_name, status, duration, retries, run_datetime)."""
    full = [
        (i, t.date() if t else None, None, t, i % 3, name, "ETL", status, dur, ret, None, t)
        for i, (name, status, dur, ret, t) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(full, schemas.JOB_RUNS)


T0 = datetime(2024, 1, 1, 10, 0)


def test_profile_counts_null_name_once(spark):
    r = jr.job_profile(runs(spark, [("a", "Succeeded", 1, 0, T0), ("a", "Failed", 1, 0, T0), (None, "Failed", 1, 0, T0)]))
    assert r.first().unique_jobs == 2


def test_quality_verdict(spark):
    rows = [("a", "Succeeded", 0, 0, T0), ("a", "Failed", -1, 0, T0), ("a", "failed", None, 0, T0), ("a", None, 5, 0, T0)]
    q = jr.job_quality(runs(spark, rows)).first()
    assert (q.valid_statuses, q.null_statuses, q.negative_durations, q.passed) == (2, 1, 1, False)
    assert jr.job_quality(runs(spark, [])).first().passed is True


def test_other_statuses_in_rates(spark):
    rows = [("a", s, 10, 0, T0) for s in ("Succeeded", "Failed", "Cancelled", None)]
    s = jr.job_summary(runs(spark, rows)).first()
    assert (s.success_rate_pct, s.failure_rate_pct) == (25.0, 75.0)
    assert jr.hourly_failures(runs(spark, rows)).first().failure_rate_pct == 25.0


def test_divide_before_multiply(spark):
    rows = [("a", "Succeeded", 1, 0, T0)] * 23 + [("a", "Failed", 1, 0, T0)] * 57
    assert jr.category_performance(runs(spark, rows)).first().success_rate_pct == 28.7


def test_empty_summary(spark):
    s = jr.job_summary(runs(spark, [])).first()
    assert (s.total_runs, s.successful_runs, s.avg_duration_sec, s.max_duration_sec, s.success_rate_pct) == (0, 0, None, None, None)


def test_top_failing_ties_break_by_name(spark):
    rows = [(n, "Failed", 1, 0, T0) for n in "fedcba"]
    assert [r.job_name for r in jr.top_failing_jobs(runs(spark, rows)).collect()] == list("abcde")


def test_volatility_sample_deviation_and_minimum(spark):
    rows = [("steady", "Succeeded", d, 0, T0) for d in range(1, 11)]
    rows += [("short", "Succeeded", 5, 0, T0)] * 9 + [("short", "Failed", 5, 0, T0)] * 3
    got = jr.volatile_jobs(runs(spark, rows)).collect()
    assert [(r.job_name, r.avg_duration, r.std_dev) for r in got] == [("steady", D("5.50"), D("3.03"))]


def test_sample_by_position(spark):
    days = [1, 2, 4, 8, 9, 20, 21]
    rows = [("a", "Succeeded", 1, 0, datetime(2024, 1, d, 9)) for d in days]
    got = [r.run_date.day for r in jr.sample_daily_trend(runs(spark, rows)).collect()]
    assert got == [1, 20]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = datetime(2024, 3, 10, 2, 5)
        df = run_prep.split_run_timestamp(runs(spark, [("a", "Failed", 1, 0, t)]))
        r = df.first()
        assert (r.run_date, r.run_time) == (date(2024, 3, 10), "02:05:00")
        assert jr.hourly_failures(runs(spark, [("a", "Failed", 1, 0, t)])).first().hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def lots(spark, rows):
    """Rows of (auction_id, type, condition, bid, transport, recon)."""
    return spark.createDataFrame(
        [(a, t, c, b, tr, rc, datetime(2026, 10, 1)) for a, t, c, b, tr, rc in rows], schemas.LOTS
    )


def dims(spark):
    catalog = spark.createDataFrame([("Model X", D("20000.00"))], schemas.VEHICLE_CATALOG)
    factors = spark.createDataFrame([(k, v) for k, v in pricing.CONDITION_FACTORS.items()], schemas.CONDITION_FACTORS)
    return catalog, factors


def test_pricing_example(spark):
    catalog, factors = dims(spark)
    p = pricing.price_lots(lots(spark, [(1, "Model X", "Good", D("10000"), D("300"), D("450"))]), catalog, factors).first()
    assert (p.market_value, p.ga_sales_tax, p.auction_fees, p.total_cost, p.profit, p.roi_percent) == (
        D("17000.00"), D("650.00"), D("600.00"), D("12000.00"), D("5000.00"), D("41.67"))


def test_pricing_zero_and_null_cost_and_unknown_keys(spark):
    catalog, factors = dims(spark)
    rows = [
        (1, "Model X", "Good", D("0"), D("0"), D("0")),
        (2, "Model X", "Good", D("100"), None, D("1")),
        (3, "Model X", "Salvage", D("100"), D("1"), D("1")),
        (4, "model x", "Good", D("100"), D("1"), D("1")),
    ]
    got = {r.auction_id: r for r in pricing.price_lots(lots(spark, rows), catalog, factors).collect()}
    assert got[1].roi_percent == D("0.00")
    assert got[2].total_cost is None and got[2].roi_percent is None
    for k in (3, 4):
        assert (got[k].market_value, got[k].profit, got[k].roi_percent) == (None, None, None)
        assert got[k].total_cost is not None


def test_roi_rounds_half_even_from_exact_ratio(spark):
    catalog = spark.createDataFrame([("M", D("1000.00"))], schemas.VEHICLE_CATALOG)
    factors = spark.createDataFrame([("Excellent", D("1.00"))], schemas.CONDITION_FACTORS)
    rows = [(1, "M", "Excellent", D("800") / D("1.125"), D("0"), D("0"))]
    p = pricing.price_lots(lots(spark, [(r[0], r[1], r[2], r[3].quantize(D("0.01")), r[4], r[5]) for r in rows]), catalog, factors)
    r = p.first()
    exact = (D("1000") - (r.bid_amount * D("1.125"))) * 100 / (r.bid_amount * D("1.125"))
    assert r.roi_percent == exact.quantize(D("0.01"), rounding="ROUND_HALF_EVEN")


def results(spark, rows):
    """Rows of (auction_id, type, condition, roi, profit)."""
    full = [(a, t, c, None, None, None, None, None, None, None, p, r) for a, t, c, r, p in rows]
    return spark.createDataFrame(full, schemas.AUCTION_RESULTS)


def test_deal_thresholds(spark):
    rows = [(i, "M", "Good", r, D("1")) for i, r in enumerate([D("15.01"), D("15.00"), D("0.00"), D("-0.01"), None], 1)]
    df = results(spark, rows)
    assert [r.auction_id for r in deals.best_deals(df).collect()] == [1]
    assert [r.auction_id for r in deals.losing_deals(df).collect()] == [4]
    c = deals.deal_counts(df).first()
    assert (c.high_roi_deals, c.losing_deals) == (1, 1)


def test_mean_roi_half_even(spark):
    df = results(spark, [(1, "A", "Good", D("10.00"), D("1")), (2, "A", "Good", D("10.01"), D("1")),
                         (3, "B", "Good", D("10.01"), D("1")), (4, "B", "Good", D("10.02"), D("1"))])
    got = {r.vehicle_type: r.avg_roi_pct for r in deals.roi_by_type(df).collect()}
    assert got == {"A": D("10.00"), "B": D("10.02")}


def test_null_type_and_all_null_profit(spark):
    df = results(spark, [(1, None, "Good", D("1.00"), D("5")), (2, "A", "Good", D("2.00"), None)])
    assert deals.portfolio_summary(df).first().vehicles == 2
    by_type = deals.roi_by_type(df).collect()
    assert [(r.vehicle_type, r.vehicles, r.total_profit) for r in by_type] == [("A", 1, D("0.00"))]


def test_segments(spark):
    df = results(spark, [(1, "A", "Poor", D("1"), D("1")), (2, "A", "Excellent", D("2"), D("1")), (3, "A", "Salvage", D("3"), D("1"))])
    assert deals.segment_summary(df, "absent").count() == 0
    assert deals.segment_summary(df, "A").first().vehicles == 3
    assert [r.condition for r in deals.segment_by_condition(df, "A").collect()] == ["Excellent", "Poor"]


def test_history_csv_reader_cuts_toward_zero(spark):
    out = new_output_dir(spark, "test-csvread")
    # made-up history file for the test, with bad duration and retry values on purpose
    text = (
        "run_date,run_time,run_datetime,job_id,job_name,category,status,duration_seconds,retries,message\n"
        '2024-01-01,10:00:00,2024-01-01 10:00:00.123456,1,"a, b",ETL,Failed,12,1.0,x\n'
        "2024-01-01,10:00:00,2024-01-01 10:00:00,1,a,ETL,Failed,12.7,0,x\n"
        "2024-01-01,10:00:00,2024-01-01T10:00:00.5,1,a,ETL,Failed,x,,x\n"
    )
    spark.sparkContext.parallelize([text], 1).saveAsTextFile(out)
    got = csv_io.read_job_runs(spark, out).collect()
    assert [r.duration_seconds for r in got] == [12, 12, None]
    assert got[0].job_name == "a, b" and got[0].retries == 1
    assert got[0].run_datetime == datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got[2].run_datetime == datetime(2024, 1, 1, 10, 0, 0, 500000)


def test_auction_csv_round_trip(spark):
    df = results(spark, [(1, "A, B", "Good", D("1.25"), D("-3.10")), (2, None, "Poor", None, D("0.00"))])
    out = new_output_dir(spark, "test-auctioncsv")
    csv_io.write_csv(df, out)
    back = csv_io.read_auctions(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())


def test_label_outcome(spark):
    df = spark.createDataFrame([(True, 2), (False, 2), (None, 2)], "ok boolean, retries int")
    got = run_prep.label_outcome(df, "ok").collect()
    assert [(r.status, r.retries) for r in got] == [("Succeeded", 0), ("Failed", 2), (None, 2)]
    assert got[0].message == run_prep.SUCCESS_MESSAGE and got[2].message is None


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"j{i % 7}", "Failed" if i % 3 else "Succeeded", i % 50, i % 3, datetime(2024, 1, 1 + i % 9, i % 24)) for i in range(400)]
    base = runs(spark, rows)
    for n in (1, 7):
        again = base.repartition(n)
        assert jr.category_performance(again).collect() == jr.category_performance(base).collect()
        assert sorted(jr.daily_trend(again).collect()) == sorted(jr.daily_trend(base).collect())
    money = results(spark, [(i, f"t{i % 3}", "Good", D(str(round((i % 97) / 7, 2))), D("1.01")) for i in range(300)])
    assert sorted(deals.roi_by_type(money.repartition(5)).collect()) == sorted(deals.roi_by_type(money).collect())


def test_empty_lookback_rejected(spark):
    from yardstick.operators import schedule

    jobs = spark.createDataFrame([(1, "a", "ETL")], schemas.JOB_CATALOG)
    hours = spark.createDataFrame([("ETL", [1])], schemas.JOB_SCHEDULE)
    with pytest.raises(ValueError):
        schedule.expand_schedule(jobs, hours, date(2024, 1, 1), lookback_days=-1)
    assert schedule.expand_schedule(jobs, hours, date(2024, 1, 1), lookback_days=0).count() == 1


def test_failed_runs_exact_match(spark):
    df = runs(spark, [("a", s, 1, 0, T0) for s in ("Failed", "failed", " Failed", None)])
    assert jr.failed_runs(df).count() == 1
    assert jr.failed_runs(df, "failed").count() == 1


def test_no_python_evaluation_in_plans(spark):
    df = runs(spark, [("a", "Failed", 1, 0, T0)])
    for plan_df in (jr.category_performance(df), jr.top_failing_jobs(df), run_prep.split_run_timestamp(df)):
        text = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text


def test_top_k_is_not_a_full_sort(spark):
    df = results(spark, [(i, "A", "Good", D(i), D("1")) for i in range(20)])
    text = deals.top_deals(df)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_lookups_are_broadcast(spark):
    out = new_output_dir(spark, "test-lookups")
    catalog, factors = (write_table(dim, f"{out}/{i}") for i, dim in enumerate(dims(spark)))
    df = lots(spark, [(1, "Model X", "Good", D("1"), D("1"), D("1"))])
    text = pricing.price_lots(df, catalog, factors)._jdf.queryExecution().executedPlan().toString()
    assert text.count("BroadcastHashJoin") == 2


def test_chronological_runs(spark):
    rows = [("a", "Failed", 1, 0, datetime(2024, 1, d)) for d in (3, 1, 2)]
    df = runs(spark, rows)
    assert [r.run_datetime.day for r in jr.chronological_runs(df).collect()] == [1, 2, 3]
    assert [r.run_datetime.day for r in jr.chronological_runs(df, k=2).collect()] == [1, 2]
