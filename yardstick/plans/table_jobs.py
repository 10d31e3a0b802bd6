"""Table-writing jobs as runnable entry points over a folder of tables.

Every job takes the folder to write to as ``target``: naming the same one again resumes, merges into
or replaces the tables there. Without it, output goes to a fresh folder below the session's shared
folder (``spark.checkpoint.dir``), so concurrent runs never overwrite each other's tables.
"""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from yardstick.operators import lots as lot_ops
from yardstick.operators import portfolio, pricing
from yardstick.plans import reports, storage, totals
from yardstick.plans.auction_queries import DEFAULT_SEGMENT
from yardstick.plans.workspace import new_output_dir
from yardstick.sources.history import history_file_summary as summarize_files
from yardstick.sources.tables import read_table


LOG = logging.getLogger(__name__)


def dedup_job_runs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "dedup_job_runs")
    return storage.write_dedup_runs(read_table(spark, tables_dir, "job_runs"), f"{out}/runs")


def quarantine_bad_runs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "quarantine_bad_runs")
    result = storage.write_quarantine(read_table(spark, tables_dir, "job_runs"), f"{out}/checked_runs")
    return result.quarantined


def export_runs_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "export_runs_csv")
    return storage.export_runs_csv(read_table(spark, tables_dir, "job_runs"), f"{out}/runs_csv")


def job_runs_partitioned_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "job_runs_by_date")
    return storage.write_runs_by_date(read_table(spark, tables_dir, "job_runs"), f"{out}/runs")


def history_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_files(read_table(spark, tables_dir, "history_lines"))


def job_history_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "job_history_ingest")
    result = storage.ingest_history(read_table(spark, tables_dir, "history_lines"), f"{out}/history")
    if result.quarantined_lines:
        LOG.warning("history ingest into %s: %d lines quarantined", out, result.quarantined_lines)
    return result.runs


def history_files_import(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "history_files_import")
    result = storage.import_history_files(read_table(spark, tables_dir, "history_lines"), out)
    if result.quarantined_lines:
        LOG.warning("run history %s: %d lines in quarantine", out, result.quarantined_lines)
    return result.runs


def priced_lots_import(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "priced_lots_import")
    result = storage.import_lot_files(read_table(spark, tables_dir, "lot_lines"), f"{out}/lots")
    if result.quarantined_lines:
        LOG.warning("priced lots %s: %d lines quarantined", out, result.quarantined_lines)
    return result.runs


def clean_lots(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Repair the spelling of types and conditions, and quarantine lots that can't be valued; returns the repaired lots."""
    out = target or new_output_dir(spark, "clean_lots")
    catalog, factors = (read_table(spark, tables_dir, name) for name in ("vehicle_catalog", "condition_factors"))
    return storage.write_clean_lots(read_table(spark, tables_dir, "lots"), catalog, factors, f"{out}/lots")[0]


def auction_pricing(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Price every raw lot row and write the priced lots table."""
    out = target or new_output_dir(spark, "auction_pricing")
    priced = pricing.price_lots(
        read_table(spark, tables_dir, "lots"),
        read_table(spark, tables_dir, "vehicle_catalog"),
        read_table(spark, tables_dir, "condition_factors"),
    )
    return storage.write_table(priced, f"{out}/priced_lots")


def job_runs_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "job_runs_merge")
    return storage.merge_runs(read_table(spark, tables_dir, "job_runs"), f"{out}/history")


def lot_revision_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "lot_revision_upsert")
    return storage.merge_lots(read_table(spark, tables_dir, "lots"), f"{out}/current_lots").select(*lot_ops.LOT_COLUMNS)


def job_monitoring_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "job_monitoring_report")
    return reports.job_monitoring_report(read_table(spark, tables_dir, "job_runs"), out).written


def auction_profitability_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    out = target or new_output_dir(spark, "auction_profitability_report")
    lots = read_table(spark, tables_dir, "auction_results")
    return reports.auction_profitability_report(lots, out, DEFAULT_SEGMENT).written


def purchase_plan(spark: SparkSession, tables_dir: str, target: str | None = None, share: Decimal = Decimal("0.25")) -> DataFrame:
    """Which lots to buy for ``share`` of what all profitable lots cost together."""
    out = target or new_output_dir(spark, "purchase_plan")
    lots = read_table(spark, tables_dir, "auction_results").select("auction_id", "vehicle_type", "condition", "total_cost", "profit")
    return portfolio.affordable(storage.write_table(portfolio.by_return(lots), f"{out}/lots_by_return"), share)


def report_totals_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply each day's deliveries to the totals behind the reports; name the same ``target`` to go on from its latest day."""
    out = target or new_output_dir(spark, "report_totals")
    return totals.refresh_totals(read_table(spark, tables_dir, "job_runs"), f"{out}/totals")
