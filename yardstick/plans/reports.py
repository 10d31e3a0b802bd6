"""The two complete reports: job-run monitoring and auction profitability.

Each computes its display figures, writes four headered CSV reports with their original column
names (each replacing its folder), and returns one row per report written: the folder name, the
exact header line and the number of data rows written. Small aggregated reports
are written as one file; lot-level lists keep their range partitions, one ordered part per range.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from yardstick.operators import deals
from yardstick.schemas import AUCTION_COLUMNS
from yardstick.operators import job_reports as jr
from yardstick.sources.csv import write_csv

REPORT_SCHEMA = "report string, header string, rows bigint"

# Original column headers of the exported job reports.
JOB_REPORT_HEADERS = {
    "01_job_summary": ["job_name", "category", "failure_count", "avg_duration", "avg_retries"],
    "02_category_performance": ["category", "total_runs", "failures", "success_rate_%", "avg_duration_sec"],
    "03_hourly_failures": ["hour", "total_runs", "failures", "failure_rate_%"],
    "04_daily_trend": ["run_date", "runs", "failures", "avg_duration"],
}

# Original column headers of the exported auction summaries.
AUCTION_SUMMARY_HEADERS = {
    "03_summary_by_vehicle_type": ["vehicle_type", "Count", "Avg ROI %", "Max ROI %", "Min ROI %", "Total Profit"],
    "04_summary_by_condition": ["condition", "Count", "Avg ROI %", "Max ROI %", "Min ROI %", "Avg Recon Cost", "Total Profit"],
}


@dataclass
class ReportRun:
    written: DataFrame
    display: dict[str, list[Row]] = field(default_factory=dict)


def _export(df: DataFrame, header: list[str], path: str, single_file: bool) -> tuple[str, int]:
    """Write one report and count its data rows on their way into the files."""
    named = df.toDF(*header)
    count = Observation()
    write_csv((named.coalesce(1) if single_file else named).observe(count, F.count(F.lit(1)).alias("rows")), path)
    return ",".join(header), count.get.get("rows", 0)


def _written(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _figure_rows(figures: DataFrame) -> dict[str, list[Row]]:
    row = figures.first()
    return {name: [row[name]] for name in figures.columns}


def job_monitoring_report(runs: DataFrame, out_dir: str, top_k: int = 5) -> ReportRun:
    """Profile, quality, summary, failures, patterns and volatility of the runs; four CSV reports."""
    display = _figure_rows(jr.overall_figures(runs))
    display["sample_daily_trend"] = jr.sample_daily_trend(runs).collect()
    display["volatile_jobs"] = jr.volatile_jobs(runs).collect()
    reports = {
        "01_job_summary": jr.top_failing_jobs(runs, top_k),
        "02_category_performance": jr.category_performance(runs),
        "03_hourly_failures": jr.hourly_failures(runs),
        "04_daily_trend": jr.daily_trend(runs),
    }
    written = []
    for name, df in reports.items():
        header, rows = _export(df, JOB_REPORT_HEADERS[name], f"{out_dir}/{name}", single_file=True)
        written.append((name, header, rows))
    return ReportRun(_written(runs.sparkSession, written), display)


def auction_profitability_report(lots: DataFrame, out_dir: str, segment: str) -> ReportRun:
    """Portfolio figures, deal lists and segment views of priced lots; four CSV reports."""
    display = _figure_rows(deals.portfolio_figures(lots))
    display.update({
        "top_deals": deals.top_deals(lots).collect(),
        "worst_deals": deals.worst_deals(lots).collect(),
        "segment_summary": deals.segment_summary(lots, segment).collect(),
        "segment_by_condition": deals.segment_by_condition(lots, segment).collect(),
    })
    twelve = list(AUCTION_COLUMNS)
    exports = [
        ("01_best_deals", deals.best_deals(lots).select(*twelve), twelve, False),
        ("02_all_vehicles_by_roi", deals.lots_by_roi(lots).select(*twelve), twelve, False),
        ("03_summary_by_vehicle_type", deals.roi_by_type(lots), AUCTION_SUMMARY_HEADERS["03_summary_by_vehicle_type"], True),
        ("04_summary_by_condition", deals.roi_by_condition(lots), AUCTION_SUMMARY_HEADERS["04_summary_by_condition"], True),
    ]
    written = []
    for name, df, header, single in exports:
        h, rows = _export(df, header, f"{out_dir}/{name}", single_file=single)
        written.append((name, h, rows))
    return ReportRun(_written(lots.sparkSession, written), display)


def report_first_lines(spark: SparkSession, path: str) -> list[str]:
    """The first line of every part file of a written report (each is its header)."""
    text = spark.read.text(path).withColumn("_file", F.input_file_name())
    return [r[0] for r in text.groupBy("_file").agg(F.first("value").alias("h")).select("h").collect()]


def _report_rows_sql(parts: list[tuple[str, str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, '{header}' AS header, (SELECT count(*) FROM ({sql})) AS rows" for name, header, sql in parts
    )


JOB_MONITORING_REPORT_SQL = _report_rows_sql(
    [
        ("01_job_summary", ",".join(JOB_REPORT_HEADERS["01_job_summary"]), jr.TOP_FAILING_JOBS_SQL),
        ("02_category_performance", ",".join(JOB_REPORT_HEADERS["02_category_performance"]), jr.CATEGORY_PERFORMANCE_SQL),
        ("03_hourly_failures", ",".join(JOB_REPORT_HEADERS["03_hourly_failures"]), jr.HOURLY_FAILURES_SQL),
        ("04_daily_trend", ",".join(JOB_REPORT_HEADERS["04_daily_trend"]), jr.DAILY_TREND_SQL),
    ]
)

AUCTION_PROFITABILITY_REPORT_SQL = _report_rows_sql(
    [
        ("01_best_deals", ",".join(AUCTION_COLUMNS), deals.BEST_DEALS_SQL),
        ("02_all_vehicles_by_roi", ",".join(AUCTION_COLUMNS), deals.LOTS_BY_ROI_SQL),
        ("03_summary_by_vehicle_type", ",".join(AUCTION_SUMMARY_HEADERS["03_summary_by_vehicle_type"]), deals.ROI_BY_TYPE_SQL),
        ("04_summary_by_condition", ",".join(AUCTION_SUMMARY_HEADERS["04_summary_by_condition"]), deals.ROI_BY_CONDITION_SQL),
    ]
)
