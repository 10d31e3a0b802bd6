"""Expected run slots from the job catalog and the category schedule, and adherence to them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.clock import MICROS_PER_HOUR, calendar_day, floor_to
from yardstick.functions.joins import join_dimension
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs

# Start hours of a category that has no row in the schedule (null category included).
DEFAULT_HOURS = (0, 12)


def job_hours(catalog: DataFrame, schedule: DataFrame, default_hours=DEFAULT_HOURS) -> DataFrame:
    """Catalog jobs with the start hours of their category (exact match, else the default hours)."""
    hours = schedule.select("category", F.col("hours").alias("_hours"))
    fallback = F.array(*[F.lit(int(h)) for h in default_hours])
    return join_dimension(catalog, hours, "category").withColumn("hours", F.coalesce("_hours", fallback)).drop("_hours")


def expand_schedule(catalog: DataFrame, schedule: DataFrame, end: date, lookback_days: int = 30,
                    start: date | None = None, default_hours=DEFAULT_HOURS) -> DataFrame:
    """One row per catalog job, day and scheduled hour from ``end - lookback_days`` (or ``start``) to ``end``.

    Columns: job_id, job_name, category, scheduled_at (that day at that hour, minute 0).
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    first = start if start is not None else end - timedelta(days=lookback_days)
    if first > end:
        raise ValueError("the window starts after it ends")
    days = F.sequence(F.lit(first), F.lit(end))
    return (
        job_hours(catalog, schedule, default_hours)
        .select("job_id", "job_name", "category", F.explode("hours").alias("_hour"))
        .select("job_id", "job_name", "category", "_hour", F.explode(days).alias("_day"))
        .select(
            "job_id",
            "job_name",
            "category",
            F.make_timestamp_ntz(
                F.year("_day"), F.month("_day"), F.dayofmonth("_day"), F.col("_hour"), F.lit(0), F.lit(0)
            ).alias("scheduled_at"),
        )
    )


def schedule_expansion_sql(end: str, lookback_days: int) -> str:
    return f"""
SELECT c.job_id, c.job_name, c.category,
       CAST(d.day AS TIMESTAMP) + to_hours(h.hour) AS scheduled_at
FROM job_catalog c LEFT JOIN job_schedule s ON c.category = s.category,
     unnest(coalesce(s.hours, [0, 12])) AS h(hour),
     unnest(generate_series(DATE '{end}' - INTERVAL {int(lookback_days)} DAY, DATE '{end}', INTERVAL 1 DAY)) AS d(day)
"""


SCHEDULE_EXPANSION_SQL = schedule_expansion_sql("2026-12-31", 30)


def schedule_adherence(runs: DataFrame, catalog: DataFrame, schedule: DataFrame, start: date, end: date) -> DataFrame:
    """Per catalog job: slots from ``start`` to ``end``, slots met by a run starting within their hour,
    missed slots, and distinct runs in the window that started in none of the job's slots.

    Runs are reduced to (job, start hour) counts before meeting the slots, so the join carries
    one row per job and hour whatever the number of runs.
    """
    slots = expand_schedule(catalog, schedule, end, start=start).select(
        "job_id", F.col("scheduled_at").alias("hour_start"), F.lit(1).alias("_slot")
    ).dropDuplicates(["job_id", "hour_start"])
    day = calendar_day("run_datetime")
    run_hours = (
        distinct_runs(runs, ["job_id", "run_datetime"])
        .filter((day >= F.lit(start)) & (day <= F.lit(end)))
        .groupBy("job_id", floor_to("run_datetime", MICROS_PER_HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("_runs"))
    )
    matched = slots.join(run_hours, ["job_id", "hour_start"], "full_outer")
    per_job = matched.groupBy("job_id").agg(
        F.count("_slot").alias("slots"),
        F.count(F.when(F.col("_slot").isNotNull() & F.col("_runs").isNotNull(), 1)).alias("met_slots"),
        F.coalesce(F.sum(F.when(F.col("_slot").isNull(), F.col("_runs"))), F.lit(0)).alias("extra_runs"),
    )
    # From the catalog, so that a job without any slot or run has its row too.
    return (
        catalog.select("job_id").distinct().join(per_job, "job_id", "left")
        .fillna(0, ["slots", "met_slots", "extra_runs"])
        .withColumn("missed_slots", F.col("slots") - F.col("met_slots"))
        .select("job_id", "slots", "met_slots", "missed_slots", "extra_runs")
    )


SCHEDULE_ADHERENCE_SQL = f"""
WITH slots AS (SELECT DISTINCT job_id, scheduled_at FROM ({schedule_expansion_sql('2026-12-31', 91)})),
rh AS (SELECT job_id, date_trunc('hour', run_datetime) AS hour_start, count(*) AS n FROM {DISTINCT_RUNS_SQL}
       WHERE CAST(run_datetime AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' GROUP BY 1, 2),
m AS (SELECT coalesce(s.job_id, rh.job_id) AS job_id, s.scheduled_at, rh.n
      FROM slots s FULL OUTER JOIN rh ON s.job_id = rh.job_id AND s.scheduled_at = rh.hour_start)
SELECT job_id, count(scheduled_at) AS slots, count(*) FILTER (WHERE scheduled_at IS NOT NULL AND n IS NOT NULL) AS met_slots,
       count(scheduled_at) - count(*) FILTER (WHERE scheduled_at IS NOT NULL AND n IS NOT NULL) AS missed_slots,
       coalesce(sum(n) FILTER (WHERE scheduled_at IS NULL), 0) AS extra_runs
FROM m WHERE job_id IN (SELECT job_id FROM job_catalog) GROUP BY job_id
"""
