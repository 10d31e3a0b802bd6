"""Scheduler agents: runs held up by the one before them, and how busy each agent is."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND, calendar_day, floor_to, micros_between, plus_seconds
from yardstick.functions.ordering import with_previous
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs


def job_dependency_delays(runs: DataFrame, plan: DataFrame) -> DataFrame:
    """Runs that began late because the run planned before them on the same agent and category ended late.

    The run before is the one with the latest earlier planned time; of several with that time, the one that ends last, then the
    lowest run id. A run is held up if that one ended after the run's planned time and the run began no earlier than that end.
    Runs without a plan, planned time or category are left out; a missing or negative duration counts as 0.
    """
    planned = distinct_runs(runs.where("category is not null"), ["job_id", "category", "run_datetime", "duration_seconds"]).join(
        plan.where("scheduled_at is not null").select("run_id", "agent", "scheduled_at"), "run_id")
    ended = plus_seconds("run_datetime", F.greatest(F.coalesce("duration_seconds", F.lit(0)), F.lit(0)))
    planned = planned.select("run_id", "job_id", "agent", "category", "scheduled_at", "run_datetime", ended.alias("ended_at"))
    line = ["agent", "category"]
    # One row per planned time, so that runs planned together all follow the same earlier run.
    slots = planned.groupBy(*line, "scheduled_at").agg(
        F.max(F.struct("ended_at", (-F.col("run_id")).alias("_order"), "run_id", "job_id")).alias("_last"))
    slots = with_previous(slots, line, ["scheduled_at"], calendar_day("scheduled_at"), F.col("_last"), "_previous")
    late = slots.where(F.col("_previous.ended_at") > F.col("scheduled_at")).select(*line, "scheduled_at", "_previous")
    delay = F.call_function("div", micros_between("scheduled_at", "run_datetime"), F.lit(MICROS_PER_SECOND))
    return (
        planned.join(late, [*line, "scheduled_at"])
        .where(F.col("run_datetime") >= F.col("_previous.ended_at"))
        .select(
            "run_id", "job_id", "scheduled_at", F.col("run_datetime").alias("started_at"),
            F.col("_previous.run_id").alias("previous_run_id"), F.col("_previous.job_id").alias("previous_job_id"),
            F.col("_previous.ended_at").alias("previous_ended_at"), delay.alias("delay_seconds"),
        )
    )


JOB_DEPENDENCY_DELAYS_SQL = f"""
WITH r AS (SELECT r.*, p.agent, p.scheduled_at, run_datetime + to_seconds(greatest(coalesce(duration_seconds, 0), 0)) AS ended_at
           FROM {DISTINCT_RUNS_SQL} r JOIN run_plan p ON r.run_id = p.run_id WHERE category IS NOT NULL AND scheduled_at IS NOT NULL),
b AS (SELECT r.run_id, r.job_id, r.scheduled_at, r.run_datetime, e.run_id AS eid, e.job_id AS ejob, e.ended_at AS eend
      FROM r JOIN r e ON r.agent = e.agent AND r.category = e.category AND e.scheduled_at < r.scheduled_at
      QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY e.scheduled_at DESC, e.ended_at DESC, e.run_id) = 1)
SELECT run_id, job_id, scheduled_at, run_datetime AS started_at, eid AS previous_run_id, ejob AS previous_job_id,
       eend AS previous_ended_at, (epoch_us(run_datetime) - epoch_us(scheduled_at)) // 1000000 AS delay_seconds
FROM b WHERE eend > scheduled_at AND run_datetime >= eend
"""


def agent_busy_hours(runs: DataFrame, plan: DataFrame) -> DataFrame:
    """Per agent and clock hour in which it has a run going: runs, their time in the hour, and the time with any run going.

    Runs are cut at the hours first, so that overlaps are only looked for within an hour. Both times are in seconds; time that
    several runs share counts for each of them in ``run_seconds`` and once in ``busy_seconds``.
    """
    spans = distinct_runs(runs.where("duration_seconds > 0"), ["run_datetime", "duration_seconds"]).join(plan.select("run_id", "agent"), "run_id")
    ends = plus_seconds("run_datetime", "duration_seconds")
    hours = F.call_function("div", micros_between(floor_to("run_datetime", MICROS_PER_HOUR), ends) - 1, F.lit(MICROS_PER_HOUR))
    parts = (
        spans.select("agent", F.col("run_datetime").alias("_from"), ends.alias("_to"), F.explode(F.sequence(F.lit(0), hours)).alias("_hour"))
        .withColumn("hour_start", F.timestamp_add("HOUR", F.col("_hour"), floor_to("_from", MICROS_PER_HOUR)))
        .select("agent", "hour_start", F.greatest("_from", "hour_start").alias("_from"),
                F.least("_to", F.timestamp_add("HOUR", F.lit(1), F.col("hour_start"))).alias("_to"))
    )
    earlier = Window.partitionBy("agent", "hour_start").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    added = micros_between(F.greatest("_from", F.coalesce("_covered", "_from")), F.col("_to"))
    return (
        parts.withColumn("_covered", F.max("_to").over(earlier))
        .groupBy("agent", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            (F.sum(micros_between("_from", "_to")) / MICROS_PER_SECOND).alias("run_seconds"),
            (F.sum(F.greatest(added, F.lit(0))) / MICROS_PER_SECOND).alias("busy_seconds"),
        )
    )


# Busy time as the gaps between the instants at which anything begins or ends, where at least one run covers the gap.
AGENT_BUSY_HOURS_SQL = f"""
WITH s AS (SELECT p.agent, r.run_id, run_datetime AS a, run_datetime + to_seconds(duration_seconds) AS b
           FROM {DISTINCT_RUNS_SQL} r JOIN run_plan p ON r.run_id = p.run_id WHERE duration_seconds > 0),
h AS (SELECT agent, run_id, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM s),
c AS (SELECT agent, hour_start, epoch_us(greatest(a, hour_start)) AS a, epoch_us(least(b, hour_start + INTERVAL 1 HOUR)) AS b FROM h),
e AS (SELECT agent, hour_start, a AS t, 1 AS d FROM c UNION ALL SELECT agent, hour_start, b, -1 FROM c),
g AS (SELECT agent, hour_start, lead(t) OVER w - t AS gap, sum(d) OVER w AS going
      FROM e WINDOW w AS (PARTITION BY agent, hour_start ORDER BY t, d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
u AS (SELECT agent, hour_start, sum(gap) FILTER (WHERE going > 0) / 1e6 AS busy FROM g GROUP BY ALL)
SELECT c.agent, c.hour_start, count(*) AS runs, sum(c.b - c.a) / 1e6 AS run_seconds, any_value(u.busy) AS busy_seconds
FROM c JOIN u ON c.agent = u.agent AND c.hour_start = u.hour_start GROUP BY ALL
"""
