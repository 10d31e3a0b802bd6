"""Wall-clock helpers on TIMESTAMP_NTZ values, including a daylight-saving day and dates before 1970."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from yardstick.functions import clock


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_helpers_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(datetime(2024, 3, 10, 2, 5, 7, 250000), datetime(2024, 3, 10, 3, 5, 7, 250000)),
             (datetime(1969, 12, 31, 23, 59, 30), datetime(1970, 1, 1, 0, 0, 30))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = df.select(
            clock.calendar_day("a").alias("day"),
            clock.time_text("a").alias("text"),
            clock.hour_of_day("a").alias("hour"),
            clock.micros_between("a", "b").alias("gap"),
            clock.floor_to("a", clock.MICROS_PER_HOUR).alias("hour_start"),
            clock.floor_to("a", clock.MICROS_PER_MINUTE).alias("minute_start"),
            clock.plus_seconds("a", F.lit(90)).alias("later"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first, second = got
    assert (first.day, first.text, first.hour) == (date(2024, 3, 10), "02:05:07", 2)
    assert first.gap == 3600 * 10**6 and second.gap == 60 * 10**6
    assert first.hour_start == datetime(2024, 3, 10, 2) and first.minute_start == datetime(2024, 3, 10, 2, 5)
    assert second.hour_start == datetime(1969, 12, 31, 23) and second.minute_start == datetime(1969, 12, 31, 23, 59)
    assert first.later == datetime(2024, 3, 10, 2, 6, 37, 250000)


def test_week_start_is_monday(spark):
    days = [date(2026, 10, d) for d in range(1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(clock.week_start("d")).collect()]
    for d, w in zip(days, got):
        assert w.weekday() == 0 and 0 <= (d - w).days < 7
