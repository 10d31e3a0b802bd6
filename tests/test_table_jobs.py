from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from oracle import assert_same, duck, rows_of
from yardstick import schemas
from yardstick.functions.settings import FEW_PARTITIONS, session_settings
from yardstick.operators import job_quality as jq
from yardstick.operators import lots as lo
from yardstick.operators import pricing as p
from yardstick.plans import storage
from yardstick.plans import table_jobs as t
from yardstick.plans.workspace import new_output_dir
from yardstick.sources.csv import read_csv, write_csv
from yardstick.sources.tables import read_table
from yardstick.streaming.lots import upsert_writer


def test_dedup_matches_sql(spark, tables_dir):
    assert_same(t.dedup_job_runs(spark, tables_dir), duck(tables_dir), jq.DEDUP_JOB_RUNS_SQL)


def test_quarantine_matches_sql_and_partitions_input(spark, tables_dir):
    runs = read_table(spark, tables_dir, "job_runs")
    out = new_output_dir(spark, "test-quarantine")
    result = storage.write_quarantine(runs, f"{out}/checked")
    assert result.clean.count() + result.quarantined.count() == runs.count()
    assert_same(result.quarantined, duck(tables_dir), jq.QUARANTINE_BAD_RUNS_SQL)
    clean, _ = jq.split_quarantine(runs)
    assert result.clean.exceptAll(clean).count() == 0 and clean.exceptAll(result.clean).count() == 0


def test_export_csv_round_trip(spark, tables_dir):
    runs = read_table(spark, tables_dir, "job_runs")
    back = t.export_runs_csv(spark, tables_dir)
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(runs), key=repr)


def test_partitioned_write_is_idempotent(spark, tables_dir):
    runs = read_table(spark, tables_dir, "job_runs")
    out = new_output_dir(spark, "test-bydate")
    first = rows_of(storage.write_runs_by_date(runs, f"{out}/t"))
    second = rows_of(storage.write_runs_by_date(runs, f"{out}/t"))
    assert sorted(first, key=repr) == sorted(second, key=repr)
    sql = ("SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE status = 'Failed') AS failures "
           "FROM job_runs GROUP BY run_date")
    assert_same(storage.write_runs_by_date(runs, f"{out}/t"), duck(tables_dir), sql)
    one_day = runs.filter(F.col("run_date") == F.lit(date(2026, 10, 2)))
    storage.write_runs_by_date(one_day, f"{out}/t")
    assert spark.read.parquet(f"{out}/t").count() == runs.count()


def test_auction_pricing_matches_sql(spark, tables_dir):
    assert_same(t.auction_pricing(spark, tables_dir), duck(tables_dir), p.AUCTION_PRICING_SQL)


def test_job_runs_merge_equals_distinct_runs_and_is_idempotent(spark, tables_dir):
    runs = read_table(spark, tables_dir, "job_runs")
    out = new_output_dir(spark, "test-merge")
    for _ in range(2):
        assert_same(storage.merge_runs(runs, f"{out}/h"), duck(tables_dir), jq.DEDUP_JOB_RUNS_SQL)


def _run(spark, ids, day):
    row = {name: None for name in schemas.JOB_RUNS.names}
    return spark.createDataFrame([{**row, "run_id": i, "ingested_at": datetime(2026, 10, day)} for i in ids], schemas.JOB_RUNS)


def test_later_deliveries_add_only_new_runs(spark):
    out = new_output_dir(spark, "test-merge")
    for ids, day, expected in (((1, 2), 1, [1, 2]), ((2, 3), 2, [1, 2, 3]), ((4,), 2, [1, 2, 3, 4]), ((2, 3), 2, [1, 2, 3, 4]), ((), 3, [1, 2, 3, 4])):
        merged = storage.merge_runs(_run(spark, ids, day), out)
        assert sorted(row.run_id for row in merged.collect()) == expected


def _lot(spark, *versions):
    return spark.createDataFrame([(i, "A", "Good", Decimal(bid), None, None, datetime(2026, 10, day)) for i, bid, day in versions], schemas.LOTS)


def test_later_lot_deliveries_keep_earlier_lots(spark):
    out = new_output_dir(spark, "test-lots")
    storage.merge_lots(_lot(spark, (1, "10.00", 1), (2, "20.00", 1)), out)
    later = _lot(spark, (2, "25.00", 2), (3, "30.00", 2))
    for _ in range(2):
        merged = storage.merge_lots(later, out)
        assert sorted((row.auction_id, row.bid_amount) for row in merged.collect()) == [
            (1, Decimal("10.00")), (2, Decimal("25.00")), (3, Decimal("30.00"))]


def test_a_missing_snapshot_stops_the_stream(spark):
    merge = upsert_writer(new_output_dir(spark, "test-upsert"))
    merge(_lot(spark, (1, "10.00", 1)), 0)
    with pytest.raises(FileNotFoundError):
        merge(_lot(spark, (2, "10.00", 2)), 2)


def test_tables_without_rows(spark):
    out = new_output_dir(spark, "test-empty")
    none = spark.createDataFrame([], schemas.JOB_RUNS)
    result = storage.write_quarantine(none, f"{out}/q")
    assert result.clean.count() == result.quarantined.count() == 0
    assert storage.write_runs_by_date(none, f"{out}/d").count() == storage.merge_runs(none, f"{out}/m").count() == 0
    assert storage.ingest_history(spark.createDataFrame([], schemas.HISTORY_LINES), f"{out}/h").runs.count() == 0


def test_csv_keeps_empty_texts_quotes_and_line_breaks(spark):
    out = new_output_dir(spark, "test-csv")
    texts = ["", '""', None, "a\nb", ' "x", ']
    schema = StructType([StructField("n", LongType()), StructField("text", StringType())])
    write_csv(spark.createDataFrame(list(enumerate(texts)), schema), out)
    assert [row.text for row in read_csv(spark, out, schema).orderBy("n").collect()] == texts


def test_lot_upsert_matches_latest_versions_in_any_order(spark, tables_dir):
    assert_same(t.lot_revision_upsert(spark, tables_dir), duck(tables_dir), lo.LOT_REVISION_UPSERT_SQL)
    lots = read_table(spark, tables_dir, "lots")
    a, b = lots.randomSplit([0.5, 0.5], seed=7)
    reordered = lo.merge_latest(lo.merge_latest(lo.merge_latest(spark.createDataFrame([], lots.schema), b), a), b)
    assert_same(reordered, duck(tables_dir), lo.LOT_REVISION_UPSERT_SQL)


def test_rows_of_few_kinds_are_written_unsorted(spark):
    out, setting = new_output_dir(spark, "test-kinds"), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 2 = 0 AS even")
    stored = storage._write_kinds(rows, "even", out)
    assert [r.id for r in stored.where("even").collect()] == list(range(0, 1000, 2)) and stored.count() == 1000
    assert len(stored.inputFiles()) == 2 and spark.conf.get(setting) == before
    with session_settings(spark, FEW_PARTITIONS):
        assert spark.conf.get(setting) == "8"


def test_csv_files_end_after_a_number_of_rows(spark):
    out = new_output_dir(spark, "test-csv-files")
    write_csv(spark.range(250_000).coalesce(1), out)
    back = read_csv(spark, out, spark.range(1).schema)
    assert back.count() == 250_000 and len(back.inputFiles()) == 3
