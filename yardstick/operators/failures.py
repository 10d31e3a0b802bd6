"""When failures are out of the ordinary, how long jobs stay down, and how many failures to expect."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import MICROS_PER_HOUR, calendar_day, hour_of_day, micros_between
from yardstick.functions.ordering import with_previous
from yardstick.functions.status import count_where, is_failed, is_succeeded
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs


def failure_anomalies(runs: DataFrame, z: float = 3, min_runs: int = 10) -> DataFrame:
    """Hours in which a category failed far more often than it usually does at that time of day.

    A category's usual rate is that of the same hour over all days. An hour is listed if it has at least ``min_runs`` distinct
    runs and its failures exceed the expected number by more than ``z`` binomial deviations. The runs are read once; the usual
    rates come from their hourly totals.
    """
    hours = (
        distinct_runs(runs, ["category", "run_datetime", "status"])
        .groupBy("category", calendar_day("run_datetime").alias("run_day"), hour_of_day("run_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("runs"), count_where(is_failed()).alias("failures"))
    )
    usual = Window.partitionBy("category", "hour")
    rate = F.sum("failures").over(usual) / F.sum("runs").over(usual)
    expected = F.col("runs") * F.col("_rate")
    return (
        hours.withColumn("_rate", rate)
        .withColumn("expected_failures", expected)
        .where((F.col("runs") >= min_runs) & (F.col("failures") - F.col("expected_failures") > z * F.sqrt(expected * (1 - F.col("_rate")))))
        .drop("_rate")
    )


FAILURE_ANOMALIES_SQL = f"""
WITH g AS (SELECT category, CAST(run_datetime AS DATE) AS run_day, CAST(hour(run_datetime) AS INTEGER) AS hour, count(*) AS runs,
                  count(*) FILTER (WHERE status = 'Failed') AS failures FROM {DISTINCT_RUNS_SQL} GROUP BY ALL),
u AS (SELECT category, hour, sum(failures) / sum(runs) AS p FROM g GROUP BY ALL)
SELECT g.category, run_day, g.hour, runs, failures, runs * p AS expected_failures
FROM g JOIN u ON g.category IS NOT DISTINCT FROM u.category AND g.hour = u.hour
WHERE runs >= 10 AND failures - runs * p > 3 * sqrt(runs * p * (1 - p))
"""


def job_recovery_times(runs: DataFrame) -> DataFrame:
    """Per job that failed: outages, mean and longest time to recover in hours, and since when it is down, if it is.

    An outage begins with a failure that follows a success or is the job's first finished run, and ends with the next success.
    Only the runs at which a job changes between the two count; each success among them ends the outage before it.
    """
    finished = distinct_runs(runs.where(is_failed() | is_succeeded()), ["job_id", "run_datetime", "status"])
    order, day = ["run_datetime", "run_id"], calendar_day("run_datetime")
    failed = F.struct(is_failed().alias("failed"))
    turns = with_previous(finished, ["job_id"], order, day, failed, "_before").where(
        is_failed() != F.coalesce("_before.failed", F.lit(False)))
    outages = with_previous(turns.select("job_id", "run_id", "run_datetime", "status"), ["job_id"], order, F.trunc(day, "month"),
                            F.struct("run_datetime"), "_began")
    hours = F.when(is_succeeded(), micros_between("_began.run_datetime", "run_datetime") / MICROS_PER_HOUR)
    return outages.withColumn("_hours", hours).groupBy("job_id").agg(
        count_where(is_failed()).alias("outages"),
        F.avg("_hours").alias("mean_recovery_hours"),
        F.max("_hours").alias("max_recovery_hours"),
        F.max_by(F.when(is_failed(), F.col("run_datetime")), F.struct(*order)).alias("down_since"),
    )


JOB_RECOVERY_TIMES_SQL = f"""
WITH r AS (SELECT job_id, run_id, run_datetime, status = 'Failed' AS failed, lag(status) OVER (PARTITION BY job_id ORDER BY run_datetime, run_id) AS was
           FROM {DISTINCT_RUNS_SQL} WHERE status IN ('Succeeded', 'Failed')),
o AS (SELECT f.job_id, f.run_datetime AS began,
             (SELECT min(s.run_datetime) FROM r s WHERE s.job_id = f.job_id AND NOT s.failed AND (s.run_datetime, s.run_id) > (f.run_datetime, f.run_id)) AS ended
      FROM r f WHERE f.failed AND coalesce(f.was, 'Succeeded') = 'Succeeded')
SELECT job_id, count(*) AS outages, avg(epoch_us(ended) - epoch_us(began)) / 3.6e9 AS mean_recovery_hours,
       max(epoch_us(ended) - epoch_us(began)) / 3.6e9 AS max_recovery_hours, max(began) FILTER (WHERE ended IS NULL) AS down_since
FROM o GROUP BY job_id
"""

#: Days over which a job's mean failures are taken; the first is used until earlier days favour another one.
FORECAST_WINDOWS = (28, 14, 56, 90)


def job_failure_forecast(runs: DataFrame, first: date, last: date) -> DataFrame:
    """Each job's expected failures for every day from ``first`` to ``last``, learned from the days before it.

    A forecast is a mean of the job's failures a day over one of ``FORECAST_WINDOWS``, or over the days since its first run if
    there are fewer. Which one is settled for each day: the window whose forecasts for all jobs missed the earlier days' failures
    by the least sum of squares. Only totals per job and day are ever ordered. A job has a row from the day after its first run on.
    """
    daily = (
        distinct_runs(runs, ["job_id", "run_datetime", "status"])
        .where(calendar_day("run_datetime") < F.lit(last))
        .groupBy("job_id", calendar_day("run_datetime").alias("day"))
        .agg(count_where(is_failed()).alias("failures"))
    )
    since = daily.groupBy("job_id").agg(F.min("day").alias("since"))
    days = since.select("job_id", "since", F.explode(F.sequence("since", F.lit(last))).alias("day")).join(daily, ["job_id", "day"], "left")
    days = days.withColumns({"failures": F.coalesce("failures", F.lit(0)), "age": F.datediff("day", "since")}).where("age >= 0")

    def mean(window: int) -> Column:
        earlier = Window.partitionBy("job_id").orderBy("age").rangeBetween(-window, -1)
        return F.sum("failures").over(earlier) / F.least(F.col("age"), F.lit(window))

    forecasts = days.withColumns({f"_{window}": mean(window) for window in FORECAST_WINDOWS}).where("age > 0")
    missed = forecasts.groupBy("day").agg(*[F.sum((F.col(f"_{w}") - F.col("failures"))**2).alias(f"_{w}") for w in FORECAST_WINDOWS])
    # One row per day of the history.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.struct(F.sum(f"_{w}").over(before).alias("missed"), F.lit(i).alias("place")) for i, w in enumerate(FORECAST_WINDOWS)]
    chosen = missed.select("day", F.coalesce(F.array_min(F.array(*totals))["place"], F.lit(0)).alias("_place"))
    expected = F.get(F.array(*[F.col(f"_{w}") for w in FORECAST_WINDOWS]), F.col("_place"))
    return (
        forecasts.where(F.col("day") >= F.lit(first)).join(chosen, "day")
        .select("job_id", F.col("day").alias("forecast_day"), expected.alias("expected_failures"))
    )
