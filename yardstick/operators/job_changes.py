"""What changes in how jobs run: outages of an agent, jobs that fall silent, and runs that take longer since some day."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, calendar_day, micros_between
from yardstick.functions.ordering import with_previous
from yardstick.functions.status import is_failed, is_succeeded
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs


def failure_incidents(runs: DataFrame, plan: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Failures on one agent that follow each other within ``gap_minutes``, as one incident with its first error.

    Failures are ordered within an agent's day only. Those that go on from the day before take the beginning of their incident
    from a table with one row per agent and day. Runs without an agent are left out.
    """
    failed = distinct_runs(runs.where(is_failed()), ["job_id", "run_datetime", "message"]).join(plan.select("run_id", "agent"), "run_id")
    day = calendar_day("run_datetime")
    failed = with_previous(failed, ["agent"], ["run_datetime", "run_id"], day, F.col("run_datetime"), "_previous")
    goes_on = micros_between("_previous", "run_datetime") <= gap_minutes * MICROS_PER_MINUTE
    failed = failed.withColumns({"_day": day, "_begins": F.when(~F.coalesce(goes_on, F.lit(False)), F.col("run_datetime"))})
    days = failed.groupBy("agent", "_day").agg(F.max("_begins").alias("_begins"))
    earlier = Window.partitionBy("agent").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("agent", "_day", F.max("_begins").over(earlier).alias("_carried"))
    so_far = F.max("_begins").over(Window.partitionBy("agent", "_day").orderBy("run_datetime", "run_id"))
    first = F.min_by(F.struct("job_id", "message"), F.struct("run_datetime", "run_id"))
    return (
        failed.withColumn("_started", so_far)
        .join(carried, ["agent", "_day"])
        .groupBy("agent", F.coalesce("_started", "_carried").alias("started_at"))
        .agg(
            F.max("run_datetime").alias("ended_at"),
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("job_id").alias("jobs"),
            first.alias("_first"),
        )
        .select("agent", "started_at", "ended_at", "failures", "jobs", F.col("_first.job_id").alias("first_job_id"),
                F.col("_first.message").alias("first_message"))
    )


FAILURE_INCIDENTS_SQL = f"""
WITH f AS (SELECT p.agent, r.run_id, r.job_id, r.run_datetime, r.message,
                  lag(run_datetime) OVER (PARTITION BY agent ORDER BY run_datetime, r.run_id) AS before
           FROM {DISTINCT_RUNS_SQL} r JOIN run_plan p ON r.run_id = p.run_id WHERE status = 'Failed'),
i AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR run_datetime - before > INTERVAL 15 MINUTE)
                OVER (PARTITION BY agent ORDER BY run_datetime, run_id ROWS UNBOUNDED PRECEDING) AS incident FROM f)
SELECT agent, min(run_datetime) AS started_at, max(run_datetime) AS ended_at, count(*) AS failures, count(DISTINCT job_id) AS jobs,
       first(job_id ORDER BY run_datetime, run_id) AS first_job_id, first(message ORDER BY run_datetime, run_id) AS first_message
FROM i GROUP BY agent, incident
"""


def _usual_gaps(gaps: DataFrame) -> DataFrame:
    """Per job, the least length whose gaps, with all shorter ones, fill at least half of the job's time.

    Lengths are added up by whole minutes first; only those within the minute that reaches the half are then ordered one by one.
    """
    lengths = gaps.groupBy("job_id", "_gap").agg(F.sum("_gap").alias("_time"))
    lengths = lengths.withColumn("_minute", F.call_function("div", "_gap", F.lit(MICROS_PER_MINUTE)))
    job = Window.partitionBy("job_id")
    minutes = (
        lengths.groupBy("job_id", "_minute").agg(F.sum("_time").alias("_time"))
        .withColumns({"_upto": F.sum("_time").over(job.orderBy("_minute")), "_all": F.sum("_time").over(job)})
        .withColumn("_before", F.col("_upto") - F.col("_time"))
        .where("2 * _upto >= _all and 2 * _before < _all")
        .select("job_id", "_minute", "_before", "_all")
    )
    upto = F.col("_before") + F.sum("_time").over(job.orderBy("_gap"))
    return (
        lengths.join(minutes, ["job_id", "_minute"])
        .withColumn("_upto", upto)
        .where("2 * _upto >= _all")
        .groupBy("job_id").agg(F.min("_gap").alias("_usual"))
    )


def job_silences(runs: DataFrame, as_of: datetime, factor: int = 3) -> DataFrame:
    """Times in which a job did not run for more than ``factor`` times its usual gap, up to ``as_of``.

    Runs of any status count. A silence that lasts until ``as_of`` has no end. Jobs with a single run have no usual gap.
    """
    end = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    times = runs.where(F.col("run_datetime") < end).select("job_id", "run_datetime").distinct()
    gaps = (
        with_previous(times, ["job_id"], ["run_datetime"], calendar_day("run_datetime"), F.col("run_datetime"), "silent_from")
        .where("silent_from is not null")
        .select("job_id", "silent_from", F.col("run_datetime").alias("silent_until"),
                micros_between("silent_from", "run_datetime").alias("_gap"))
    )
    last = times.groupBy("job_id").agg(F.max("run_datetime").alias("silent_from")).select(
        "job_id", "silent_from", F.lit(None).cast("timestamp_ntz").alias("silent_until"), micros_between("silent_from", end).alias("_gap"))
    return (
        gaps.union(last).join(_usual_gaps(gaps), "job_id")
        .where(F.col("_gap") > factor * F.col("_usual"))
        .select("job_id", "silent_from", "silent_until", (F.col("_gap") / MICROS_PER_HOUR).alias("silent_hours"),
                (F.col("_usual") / MICROS_PER_HOUR).alias("usual_gap_hours"))
    )


JOB_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT job_id, run_datetime FROM job_runs WHERE run_datetime < TIMESTAMP '2027-01-01'),
g AS (SELECT job_id, run_datetime AS a, lead(run_datetime) OVER (PARTITION BY job_id ORDER BY run_datetime) AS b FROM t),
l AS (SELECT job_id, a, b, epoch_us(coalesce(b, TIMESTAMP '2027-01-01')) - epoch_us(a) AS len FROM g),
s AS (SELECT job_id, len, sum(len) OVER (PARTITION BY job_id ORDER BY len) AS upto, sum(len) OVER (PARTITION BY job_id) AS total
      FROM l WHERE b IS NOT NULL),
u AS (SELECT job_id, min(len) AS usual FROM s WHERE 2 * upto >= total GROUP BY job_id)
SELECT l.job_id, a AS silent_from, b AS silent_until, len / 3.6e9 AS silent_hours, usual / 3.6e9 AS usual_gap_hours
FROM l JOIN u ON l.job_id = u.job_id WHERE len > 3 * usual
"""


def job_duration_shifts(runs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Per job, the day since which its successful runs have most clearly taken longer or shorter than before.

    Durations are compared by their logarithms, so that a few very long runs do not decide. The day is the one that leaves the
    least squared distance from the means before and after it, with at least ``min_runs`` runs on both sides; of equally good
    days the first. Runs are reduced to a count, mean and spread per job and day; only these are ordered.
    """
    timed = distinct_runs(runs.where(is_succeeded() & (F.col("duration_seconds") >= 0)), ["job_id", "run_datetime", "duration_seconds"])
    log = F.log1p("duration_seconds")
    days = timed.groupBy("job_id", calendar_day("run_datetime").alias("changed_on")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(log).alias("_mean"), F.var_pop(log).alias("_spread"),
        F.min("duration_seconds").alias("_least"), F.max("duration_seconds").alias("_most"))
    job = Window.partitionBy("job_id")
    earlier = job.orderBy("changed_on").rowsBetween(Window.unboundedPreceding, -1)
    runs_after, off = F.col("_all") - F.col("runs_before"), F.col("_n") * (F.col("_mean") - F.col("_middle"))
    splits = (
        days.withColumn("_all", F.sum("_n").over(job))
        .withColumn("_middle", F.sum(F.col("_n") * F.col("_mean")).over(job) / F.col("_all"))
        .withColumns({
            "_whole": F.sum(F.col("_n") * F.col("_spread") + off * (F.col("_mean") - F.col("_middle"))).over(job),
            "_differ": F.min("_least").over(job) < F.max("_most").over(job),
            "runs_before": F.sum("_n").over(earlier),
            "_off": F.sum(off).over(earlier),
        })
        .withColumn("runs_after", runs_after)
        .where(F.col("_differ") & (F.col("runs_before") >= min_runs) & (F.col("runs_after") >= min_runs))
        .withColumn("explained", F.col("_off")**2 * (1 / F.col("runs_before") + 1 / F.col("runs_after")) / F.col("_whole"))
        .withColumn("typical_before", F.expm1(F.col("_middle") + F.col("_off") / F.col("runs_before")))
        .withColumn("typical_after", F.expm1(F.col("_middle") - F.col("_off") / F.col("runs_after")))
    )
    shown = ["changed_on", "runs_before", "runs_after", "typical_before", "typical_after", "explained"]
    best = splits.withColumn("_best", F.max("explained").over(job)).where("explained >= _best - 1e-9")
    return best.groupBy("job_id").agg(F.min(F.struct(*shown)).alias("_first")).select("job_id", "_first.*")


JOB_DURATION_SHIFTS_SQL = f"""
WITH r AS (SELECT job_id, CAST(run_datetime AS DATE) AS d, duration_seconds, ln(1 + duration_seconds) AS x
           FROM {DISTINCT_RUNS_SQL} WHERE status = 'Succeeded' AND duration_seconds >= 0),
t AS (SELECT job_id, var_pop(x) * count(*) AS whole FROM r GROUP BY job_id HAVING min(duration_seconds) < max(duration_seconds)),
c AS (SELECT k.job_id, k.d, count(*) FILTER (WHERE r.d < k.d) AS n, count(*) FILTER (WHERE r.d >= k.d) AS m,
             avg(x) FILTER (WHERE r.d < k.d) AS u, avg(x) FILTER (WHERE r.d >= k.d) AS v,
             n * var_pop(x) FILTER (WHERE r.d < k.d) + m * var_pop(x) FILTER (WHERE r.d >= k.d) AS apart
      FROM (SELECT DISTINCT job_id, d FROM r) k JOIN r ON k.job_id = r.job_id GROUP BY k.job_id, k.d HAVING n >= 10 AND m >= 10),
b AS (SELECT c.*, whole, min(apart) OVER (PARTITION BY c.job_id) AS least FROM c JOIN t ON c.job_id = t.job_id)
SELECT job_id, d AS changed_on, n AS runs_before, m AS runs_after, exp(u) - 1 AS typical_before, exp(v) - 1 AS typical_after,
       1 - apart / whole AS explained
FROM b WHERE apart <= least + 1e-9 * whole QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY d) = 1
"""
