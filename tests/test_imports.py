"""Importing exported files and cleaning lots, against plain readings of the same rules."""

import os
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from test_history import split_line
from yardstick import schemas
from yardstick.operators import lots as lot_ops
from yardstick.operators import pricing
from yardstick.plans import storage, table_jobs
from yardstick.plans.workspace import new_output_dir
from yardstick.schemas import AUCTION_COLUMNS
from yardstick.sources.lot_files import parsed_lot_lines
from yardstick.sources.tables import read_table


def _amount(text):
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None
    return value if value is None or abs(value) < 10**12 else None


def _plain(lines):
    """Typed lots by (file, line), and the places of quarantined lines."""
    headers = {row["file_name"]: split_line(row["line"].removeprefix("﻿")) for row in lines if row["line_no"] == 1 and row["line"]}
    headers = {file: names for file, names in headers.items() if all(names.count(name) == 1 for name in AUCTION_COLUMNS)}
    lots, bad = {}, set()
    for row in lines:
        place, names = (row["file_name"], row["line_no"]), headers.get(row["file_name"])
        if row["line"] == "" or names and row["line_no"] == 1:
            continue
        values = split_line(row["line"])
        if not names or len(values) != len(names):
            bad.add(place)
            continue
        own = dict(zip(names, values))
        lots[place] = (int(own["auction_id"]) if re.fullmatch(r"-?\d+", own["auction_id"]) else None, own["vehicle_type"] or None,
                       own["condition"] or None, *(_amount(own[name]) for name in AUCTION_COLUMNS[3:]))
    return lots, bad


def _read(result):
    lots = {(row.file_name, row.line_no): tuple(row)[2:] for row in result.runs.collect()}
    return lots, {(row.file_name, row.line_no) for row in result.quarantined.collect()}


def test_lot_files_equal_a_plain_reading(spark, tables_dir):
    want = _plain(pq.read_table(os.path.join(tables_dir, "lot_lines.parquet")).to_pylist())
    result = storage.import_lot_files(read_table(spark, tables_dir, "lot_lines"), new_output_dir(spark, "lots"))
    assert _read(result) == want and want[0]


def test_odd_lot_files(spark):
    names, values = AUCTION_COLUMNS, ["7", "Van", "Good", *"123456789"]
    odd = ["0.125", "0.135", "-0.12500000000000000001", "1e3", " 1", "NaN", "", "12.", "9999999999999"]
    files = {
        "plain": [",".join(names), ",".join(values), ",".join(values[:3] + odd), ",".join(values[:-1]), "", "﻿" + ",".join(values)],
        "turned": ["﻿," + ",".join(reversed(names)), "0," + ",".join(reversed(values)), "1," + ",".join(reversed(values[:3] + odd))],
        "twice": [",".join([*names, "profit"]), ",".join([*values, "1"])],
        "lacking": [",".join(names[1:]), ",".join(values[1:]), ""],
        "blank": ["", ",".join(values)],
    }
    lines = [(file, number, line) for file, text in files.items() for number, line in enumerate(text, 1)] + [("headless", 2, ",".join(values))]
    rows = [dict(zip(schemas.LOT_LINES.names, line)) for line in lines]
    want = _plain(rows)
    result = storage.import_lot_files(spark.createDataFrame(lines, schemas.LOT_LINES), new_output_dir(spark, "lots"))
    lots, bad = _read(result)
    assert (lots, bad) == want
    assert [lots["plain", n] for n in (2, 3)] == [lots["turned", n] for n in (2, 3)]
    assert lots["plain", 3][3:6] == (Decimal("0.12"), Decimal("0.14"), Decimal("-0.13")) and set(lots["plain", 3][6:]) == {None}
    assert {("twice", 1), ("lacking", 2), ("blank", 2), ("headless", 2), ("plain", 4)} <= bad


def test_no_lot_files(spark):
    assert parsed_lot_lines(spark.createDataFrame([], schemas.LOT_LINES)).collect() == []


def test_history_import_keeps_each_run_once(spark, tables_dir):
    lines = read_table(spark, tables_dir, "history_lines").where("line_no <= 60")
    parsed = storage.ingest_history(lines, new_output_dir(spark, "history"))
    want = parsed.runs.select(*schemas.HISTORY_COLUMNS).distinct()
    files = sorted(row[0] for row in lines.select("file_name").distinct().collect())
    root, half = new_output_dir(spark, "imports"), F.col("file_name").isin(files[len(files) // 2:])
    for part in (lines.where(half), lines.where(~half), lines):
        result = storage.import_history_files(part, root)
    key = lambda row: tuple((value is not None, str(value)) for value in row)
    got = [tuple(row) for row in result.runs.collect()]
    assert sorted(got, key=key) == sorted(map(tuple, want.collect()), key=key) and got
    assert result.quarantined_lines == parsed.quarantined.distinct().count()


def test_clean_lots(spark, tables_dir):
    catalog, factors, lots = (read_table(spark, tables_dir, name) for name in ("vehicle_catalog", "condition_factors", "lots"))
    clean = table_jobs.clean_lots(spark, tables_dir)
    assert_same(clean, duck(tables_dir), lot_ops.CLEAN_LOTS_SQL)
    again, left = storage.write_clean_lots(clean, catalog, factors, new_output_dir(spark, "clean"))
    assert left.count() == 0 and again.exceptAll(clean).count() == 0
    _, quarantine = storage.write_clean_lots(lots, catalog, factors, new_output_dir(spark, "clean"))
    assert quarantine.exceptAll(lots).count() == 0 and quarantine.count() + clean.count() == lots.count()


def test_ambiguous_names_are_not_repaired(spark):
    catalog = spark.createDataFrame([("Van",), ("VAN ",), ("Été x",)], "vehicle_type string")
    factors = spark.createDataFrame([("Good",)], "condition string")
    texts = {"Van": "Van", "VAN ": "VAN ", "van": None, " ÉTÉ X": "Été x", "Été  x": None, "Ete x": None, None: None}
    lots = spark.createDataFrame([(i, text, "good ") for i, text in enumerate(texts)], "auction_id long, vehicle_type string, condition string")
    rows = lot_ops.repaired_lots(lots, catalog, factors).orderBy("auction_id").collect()
    assert [(row.vehicle_type, row.condition, row.valued) for row in rows] == [
        (name or text, "Good" if name else "good ", name is not None) for text, name in texts.items()]


@pytest.mark.parametrize("min_roi", ["15", "-3.01", "0.005"])
def test_one_cent_above_the_highest_bid_is_no_best_deal(spark, tables_dir, min_roi):
    catalog, factors = (read_table(spark, tables_dir, name) for name in ("vehicle_catalog", "condition_factors"))
    lots = lot_ops.latest_versions(read_table(spark, tables_dir, "lots"))
    # Made-up lots: exact ties of the ROI, no value left for a bid, and costs below zero.
    ties = spark.createDataFrame([(-i, "Tie", "Good", None, Decimal(i * 7 % 50 - 9), Decimal(i), None) for i in range(1, 400)], lots.schema)
    catalog = catalog.union(spark.createDataFrame([("Tie", Decimal("230.01"))], catalog.schema))
    lots = lots.union(ties)
    found = pricing.max_bid_for_roi(lots, catalog, factors, Decimal(min_roi))

    def deal(bid):
        priced = pricing.price_lots(lots.drop("bid_amount").join(found.select("auction_id", bid.cast("decimal(14,2)").alias("bid_amount")), "auction_id")
                                    .select(*lots.columns), catalog, factors)
        return {row.auction_id: row.roi_percent is not None and row.total_cost > 0 and row.roi_percent > Decimal(min_roi) for row in priced.collect()}

    bids = {row.auction_id: row for row in found.collect()}
    best, above = deal(F.coalesce("max_bid", F.lit(0))), deal(F.coalesce(F.col("max_bid") + Decimal("0.01"), F.lit(0)))
    assert len(bids) == lots.count() and not any(above.values())
    assert all(best[i] == (row.max_bid is not None) for i, row in bids.items()) and any(best.values())
    assert all(row.headroom == (None if None in (row.max_bid, row.bid_amount) else row.max_bid - row.bid_amount) for row in bids.values())
