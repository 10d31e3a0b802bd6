"""Jobs that write tables: deduplicated and quarantined runs, priced lots, CSV exports,
date-partitioned runs, ingested history, and idempotent merges.

Every job writes below a folder it is given, and returns what it wrote read back from storage,
so the result is what a later reader will see. Writes replace only what the job owns: a folder
it names itself, or the partitions present in its input.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from yardstick import schemas
from yardstick.functions.clock import calendar_day
from yardstick.functions.settings import FEW_PARTITIONS, session_settings
from yardstick.functions.status import count_where, is_failed
from yardstick.operators import job_quality, lots as lot_ops
from yardstick.operators.job_reports import JOB_COLUMNS
from yardstick.plans.snapshots import newest_snapshot, path_exists, snapshot_path
from yardstick.sources import csv as csv_io
from yardstick.sources.history import parsed_lines
from yardstick.sources.lot_files import parsed_lot_lines


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``df`` as Parquet and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_dedup_runs(runs: DataFrame, path: str) -> DataFrame:
    """Write one row per run id to ``path``."""
    return write_table(job_quality.dedup_job_runs(runs), path)


def _write_kinds(rows: DataFrame, kind: str, path: str) -> DataFrame:
    """Replace ``path`` with ``rows``, partitioned by the few values of ``kind``, and return the table read back."""
    with session_settings(rows.sparkSession, FEW_PARTITIONS):
        rows.write.mode("overwrite").partitionBy(kind).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass
class QuarantineResult:
    clean: DataFrame
    quarantined: DataFrame


def write_quarantine(runs: DataFrame, table_path: str) -> QuarantineResult:
    """Check every run once and write all of them to one table partitioned by ``quarantined``.

    ``quarantined=false`` is the clean runs table (the twelve columns unchanged) and
    ``quarantined=true`` the quarantine, which keeps the full rows with their sorted reasons.
    Together they hold every input row exactly once.
    """
    tagged = job_quality.quality_reasons(runs.select(*JOB_COLUMNS)).withColumn("quarantined", F.size("reasons") > 0)
    stored = _write_kinds(tagged, "quarantined", table_path)
    flag = F.col("quarantined")
    clean = stored.filter(~flag).select(*JOB_COLUMNS)
    quarantined = stored.filter(flag).select("run_id", "ingested_at", "reasons")
    return QuarantineResult(clean, quarantined)


def export_runs_csv(runs: DataFrame, path: str) -> DataFrame:
    """Write every run as headered CSV replacing ``path``, and read it back with the fixed schema."""
    csv_io.write_csv(runs.select(*JOB_COLUMNS), path)
    return csv_io.read_csv(runs.sparkSession, path, schemas.JOB_RUNS)


def write_runs_by_date(runs: DataFrame, path: str) -> DataFrame:
    """Store runs partitioned by ``run_date``, replacing only the dates present in ``runs``.

    Dynamic partition overwrite makes a rerun, or a rerun after an interrupted write, leave the
    same table; a null run date is a partition of its own. Rows are range-partitioned by date and
    run id, so each task writes a contiguous span of dates and a busy date is split across tasks.
    Returns rows and failures per date written, read back from the table.
    """
    (
        runs.select(*JOB_COLUMNS)
        .repartitionByRange("run_date", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )
    stored = runs.sparkSession.read.schema(runs.select(*JOB_COLUMNS).schema).parquet(path)
    present = runs.select("run_date").distinct()
    return (
        stored.join(present, stored["run_date"].eqNullSafe(present["run_date"]), "left_semi")
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("rows"), count_where(is_failed()).alias("failures"))
    )


@dataclass
class IngestResult:
    runs: DataFrame
    quarantined: DataFrame
    quarantined_lines: int


def ingest_history(lines: DataFrame, table_path: str) -> IngestResult:
    """Parse history lines into typed runs and quarantine malformed lines in one pass over the lines.

    Both go into one table partitioned by ``kind``: ``kind=data`` is the typed runs table and
    ``kind=malformed`` the quarantine (file name, line number and text).
    """
    runs, quarantined = _store_by_kind(parsed_lines(lines), table_path)
    return IngestResult(runs.select(*schemas.TYPED_HISTORY.names), quarantined, quarantined.count())


def _store_by_kind(parsed: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines once, partitioned by ``kind``; return the data and the malformed lines as stored."""
    stored = _write_kinds(parsed, "kind", table_path)
    return stored.where("kind = 'data'"), stored.where("kind = 'malformed'").select("file_name", "line_no", "text")


def import_lot_files(lines: DataFrame, table_path: str) -> IngestResult:
    """Parse priced-lot files into typed lots and quarantine what has no valid form, in one table partitioned by ``kind``."""
    lots, quarantined = _store_by_kind(parsed_lot_lines(lines), table_path)
    return IngestResult(lots.select(*schemas.TYPED_LOTS.names), quarantined, quarantined.count())


def import_history_files(lines: DataFrame, root: str) -> IngestResult:
    """Add the runs of exported history files to the run history below ``root``, each run once; return the history.

    Exports carry no run id, so runs that are equal in all ten values, nulls included, are one run. The lines are parsed once, into a
    folder of this import. Runs and quarantined lines that are stored already are left out, so an import that stopped half-way, or
    a file that is exported again, adds only what is missing. Imports into one history must follow each other.
    """
    runs, quarantined = _store_by_kind(parsed_lines(lines), f"{root}/imports/{uuid.uuid4().hex[:12]}")
    runs = _add_missing(runs.select(*schemas.HISTORY_COLUMNS), f"{root}/runs")
    quarantined = _add_missing(quarantined, f"{root}/quarantine")
    return IngestResult(runs, quarantined, quarantined.count())


def _add_missing(rows: DataFrame, path: str) -> DataFrame:
    """Append those of ``rows`` that the table at ``path`` does not hold, each once; return the table."""
    spark = rows.sparkSession
    present = spark.read.schema(rows.schema).parquet(path) if path_exists(spark, path) else rows.limit(0)
    rows.subtract(present).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_clean_lots(lots: DataFrame, catalog: DataFrame, factors: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store repaired lots and, unchanged, those that can't be valued, in one table partitioned by ``valued``; return both."""
    repaired = lot_ops.repaired_lots(lots.select(*lot_ops.LOT_COLUMNS), catalog, factors)
    stored = _write_kinds(repaired, "valued", path)
    return stored.where("valued").drop("valued"), stored.where("not valued").drop("valued")


def merge_runs(runs: DataFrame, history_path: str) -> DataFrame:
    """Insert those of ``runs`` whose run id the history table does not hold yet; return the table.

    The table is partitioned by the calendar day on which a run first arrived. One pass merges any
    backlog. Runs that are present are ignored, so a delivery may be merged again, two may share a
    day, and a merge that stopped leaves nothing behind that the next one would not complete.
    """
    spark = runs.sparkSession
    stored = StructType([*runs.select(*JOB_COLUMNS).schema.fields, StructField("batch_day", DateType())])
    fresh = runs.select(*JOB_COLUMNS, calendar_day("ingested_at").alias("batch_day")).dropDuplicates(["run_id"])
    if path_exists(spark, history_path):
        present = spark.read.schema(stored).parquet(history_path).select("run_id").hint("merge")
        fresh = fresh.join(present, "run_id", "left_anti")
    fresh.write.mode("append").partitionBy("batch_day").parquet(history_path)
    return spark.read.schema(stored).parquet(history_path).select(*JOB_COLUMNS)


def merge_lots(lots: DataFrame, snapshot_root: str) -> DataFrame:
    """Merge lot versions into the current-lots table and return it.

    The merge reads the newest committed snapshot and writes the next one as a new folder, so an
    interrupted merge never damages the table it read. The latest version wins in any order of
    arrival, so a backlog takes one pass and a repeated delivery changes nothing.
    """
    spark = lots.sparkSession
    newest = newest_snapshot(spark, snapshot_root)
    if newest is None:
        current = spark.createDataFrame([], schemas.LOTS)
    else:
        current = spark.read.schema(schemas.LOTS).parquet(snapshot_path(snapshot_root, newest))
    merged = lot_ops.merge_latest(current, lots.select(*lot_ops.LOT_COLUMNS))
    return write_table(merged, snapshot_path(snapshot_root, 0 if newest is None else newest + 1))


EXPORT_RUNS_CSV_SQL = f"SELECT {', '.join(JOB_COLUMNS)} FROM job_runs"
JOB_RUNS_PARTITIONED_WRITE_SQL = """
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE status = 'Failed') AS failures FROM job_runs GROUP BY run_date
"""
