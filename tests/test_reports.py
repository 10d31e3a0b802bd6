from oracle import duck
from yardstick.operators import deals, job_reports as jr
from yardstick.plans import reports
from yardstick.plans.workspace import new_output_dir
from yardstick.sources.tables import read_table


def test_job_monitoring_report_writes_four_reports(spark, tables_dir):
    out = new_output_dir(spark, "test-jobreport")
    run = reports.job_monitoring_report(read_table(spark, tables_dir, "job_runs"), out)
    got = {r.report: (r.header, r.rows) for r in run.written.collect()}
    con = duck(tables_dir)
    counts = {
        "01_job_summary": len(con.execute(jr.TOP_FAILING_JOBS_SQL).fetchall()),
        "02_category_performance": len(con.execute(jr.CATEGORY_PERFORMANCE_SQL).fetchall()),
        "03_hourly_failures": len(con.execute(jr.HOURLY_FAILURES_SQL).fetchall()),
        "04_daily_trend": len(con.execute(jr.DAILY_TREND_SQL).fetchall()),
    }
    for name, header in reports.JOB_REPORT_HEADERS.items():
        assert got[name] == (",".join(header), counts[name])
        assert reports.report_first_lines(spark, f"{out}/{name}") == [",".join(header)]
    assert run.display["job_profile"][0].row_count == read_table(spark, tables_dir, "job_runs").count()
    # a second run replaces the folders instead of adding to them
    again = reports.job_monitoring_report(read_table(spark, tables_dir, "job_runs"), out)
    assert {r.report: r.rows for r in again.written.collect()} == {k: v[1] for k, v in got.items()}


def test_auction_report_writes_four_reports(spark, tables_dir):
    out = new_output_dir(spark, "test-auctionreport")
    run = reports.auction_profitability_report(read_table(spark, tables_dir, "auction_results"), out, "Arden Vista")
    got = {r.report: (r.header, r.rows) for r in run.written.collect()}
    con = duck(tables_dir)
    twelve = ",".join(deals.AUCTION_COLUMNS)
    assert got["01_best_deals"] == (twelve, len(con.execute(deals.BEST_DEALS_SQL).fetchall()))
    assert got["02_all_vehicles_by_roi"] == (twelve, len(con.execute(deals.LOTS_BY_ROI_SQL).fetchall()))
    assert got["03_summary_by_vehicle_type"] == (
        "vehicle_type,Count,Avg ROI %,Max ROI %,Min ROI %,Total Profit", len(con.execute(deals.ROI_BY_TYPE_SQL).fetchall()))
    assert got["04_summary_by_condition"][1] == len(con.execute(deals.ROI_BY_CONDITION_SQL).fetchall())
    assert set(reports.report_first_lines(spark, f"{out}/01_best_deals")) == {twelve}


def test_report_listings_match_sql(spark, tables_dir):
    from oracle import assert_same
    from yardstick.plans import table_jobs

    assert_same(table_jobs.job_monitoring_report(spark, tables_dir), duck(tables_dir), reports.JOB_MONITORING_REPORT_SQL)
    assert_same(table_jobs.auction_profitability_report(spark, tables_dir), duck(tables_dir),
                reports.AUCTION_PROFITABILITY_REPORT_SQL)


def test_overall_figures_equal_the_separate_summaries(spark, tables_dir):
    runs = read_table(spark, tables_dir, "job_runs")
    combined = jr.overall_figures(runs).first()
    assert combined["job_profile"] == jr.job_profile(runs).first()
    assert combined["job_summary"] == jr.job_summary(runs).first()
    assert combined["job_quality"] == jr.job_quality(runs).first()
    lots = read_table(spark, tables_dir, "auction_results")
    figures = deals.portfolio_figures(lots).first()
    assert figures["portfolio_summary"] == deals.portfolio_summary(lots).first()
    assert figures["deal_counts"] == deals.deal_counts(lots).first()
