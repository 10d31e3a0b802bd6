"""Order-dependent job analytics: failure streaks and the peak number of concurrent runs.

Both need runs in time order, but never a whole job (or a whole day) in one task. The rows are
range-partitioned on their sort key, which Spark balances by sampling, so a job or an hour
holding a third of all runs is split across many tasks like any other range. Each task sorts
its range and summarises its contiguous segments with vectorised numpy; the small summaries
are then combined in key order with Spark expressions.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import calendar_day, plus_seconds
from yardstick.functions.status import is_failed
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs

_SEGMENT_SCHEMA = (
    "job_id long, first_ts timestamp_ntz, first_id long, n long, lead long, lead_end_ts timestamp_ntz, lead_end_id long, "
    "trail long, trail_start_ts timestamp_ntz, trail_start_id long, best_len long, best_start_ts timestamp_ntz, "
    "best_start_id long, best_end_ts timestamp_ntz, best_end_id long"
)


def _summarize(job_id, ts: np.ndarray, ids: np.ndarray, failed: np.ndarray) -> dict:
    """Streak summary of one contiguous, ordered run of a job's rows."""
    n = len(failed)
    ok = ~failed
    if ok.any():
        lead = int(np.argmax(ok))
        trail = int(np.argmax(ok[::-1]))
    else:
        lead = trail = n
    edges = np.diff(np.concatenate(([0], failed.astype(np.int8), [0])))
    starts = np.flatnonzero(edges == 1)
    ends = np.flatnonzero(edges == -1) - 1
    s = {"job_id": job_id, "first": (ts[0], ids[0]), "n": n, "lead": lead, "trail": trail,
         "lead_end": (ts[lead - 1], ids[lead - 1]) if lead else None,
         "trail_start": (ts[n - trail], ids[n - trail]) if trail else None,
         "best_len": 0, "best_start": None, "best_end": None}
    if len(starts):
        k = int(np.argmax(ends - starts))
        s.update(best_len=int(ends[k] - starts[k] + 1), best_start=(ts[starts[k]], ids[starts[k]]),
                 best_end=(ts[ends[k]], ids[ends[k]]))
    return s


def _append(a: dict, b: dict) -> dict:
    """Summary of segment ``a`` followed directly by segment ``b`` of the same job."""
    best = (a["best_len"], a["best_start"], a["best_end"])
    if a["trail"] and b["lead"] and a["trail"] + b["lead"] > best[0]:
        best = (a["trail"] + b["lead"], a["trail_start"], b["lead_end"])
    if b["best_len"] > best[0]:
        best = (b["best_len"], b["best_start"], b["best_end"])
    a_all, b_all = a["lead"] == a["n"], b["lead"] == b["n"]
    return {
        "job_id": a["job_id"], "first": a["first"], "n": a["n"] + b["n"],
        "lead": a["n"] + b["lead"] if a_all else a["lead"],
        "lead_end": (b["lead_end"] if b["lead"] else a["lead_end"]) if a_all else a["lead_end"],
        "trail": a["trail"] + b["n"] if b_all else b["trail"],
        "trail_start": (a["trail_start"] if a["trail"] else b["trail_start"]) if b_all else b["trail_start"],
        "best_len": best[0], "best_start": best[1], "best_end": best[2],
    }


def _flat(s: dict) -> dict:
    out = {"job_id": s["job_id"], "n": s["n"], "lead": s["lead"], "trail": s["trail"], "best_len": s["best_len"]}
    for key in ("first", "lead_end", "trail_start", "best_start", "best_end"):
        pos = s[key]
        out[f"{key}_ts"] = pos[0] if pos else pd.NaT
        out[f"{key}_id"] = pos[1] if pos else None
    return out


def _streak_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: one summary per job segment of its sorted range (a job may span batches)."""
    current = None
    for pdf in batches:
        if pdf.empty:
            continue
        done = []
        jobs = pdf["job_id"].to_numpy()
        ts = pdf["run_datetime"].to_numpy()
        ids = pdf["run_id"].to_numpy()
        failed = pdf["failed"].to_numpy(dtype=bool)
        cuts = np.flatnonzero(jobs[1:] != jobs[:-1]) + 1
        for lo, hi in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(jobs)]))):
            seg = _summarize(int(jobs[lo]), ts[lo:hi], ids[lo:hi], failed[lo:hi])
            if current is not None and current["job_id"] == seg["job_id"]:
                current = _append(current, seg)
            else:
                if current is not None:
                    done.append(_flat(current))
                current = seg
        if done:
            yield pd.DataFrame(done)
    if current is not None:
        yield pd.DataFrame([_flat(current)])


def _pos(prefix: str) -> Column:
    return F.struct(F.col(f"{prefix}_ts").alias("ts"), F.col(f"{prefix}_id").alias("id"))


def _combine(acc: Column, b: Column) -> Column:
    """Append segment ``b`` to the summary ``acc`` of all earlier segments of the same job."""
    bridges = (acc["trail"] > 0) & (b["lead"] > 0)
    bridge_len = acc["trail"] + b["lead"]
    take_bridge = bridges & (bridge_len > acc["best_len"])
    after_acc = F.when(take_bridge, bridge_len).otherwise(acc["best_len"])
    take_b = b["best_len"] > after_acc
    best_len = F.when(take_b, b["best_len"]).otherwise(after_acc)
    best_start = F.when(take_b, b["best_start"]).when(take_bridge, acc["trail_start"]).otherwise(acc["best_start"])
    best_end = F.when(take_b, b["best_end"]).when(take_bridge, b["lead_end"]).otherwise(acc["best_end"])
    b_all_failed = b["lead"] == b["n"]
    trail = F.when(b_all_failed, acc["trail"] + b["n"]).otherwise(b["trail"])
    trail_start = F.when(b_all_failed & (acc["trail"] > 0), acc["trail_start"]).otherwise(b["trail_start"])
    return F.struct(
        (acc["n"] + b["n"]).alias("n"),
        trail.alias("trail"),
        trail_start.alias("trail_start"),
        best_len.alias("best_len"),
        best_start.alias("best_start"),
        best_end.alias("best_end"),
    )


def failure_streaks(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per job: distinct runs and its longest streak of consecutive 'Failed' runs (by time, then run id),
    with the start and end time of the earliest such streak; 0 and nulls when it never failed."""
    marked = distinct_runs(runs, ["job_id", "run_datetime", "status"]).select(
        "job_id", "run_datetime", "run_id", F.coalesce(is_failed(), F.lit(False)).alias("failed")
    )
    order = ["job_id", "run_datetime", "run_id"]
    ranged = (marked.repartitionByRange(partitions, *order) if partitions else marked.repartitionByRange(*order))
    segments = ranged.sortWithinPartitions(*order).mapInPandas(_streak_segments, _SEGMENT_SCHEMA)
    seg = F.struct(
        _pos("first").alias("first"),
        F.col("n"), F.col("lead"), _pos("lead_end").alias("lead_end"), F.col("trail"),
        _pos("trail_start").alias("trail_start"), F.col("best_len"), _pos("best_start").alias("best_start"),
        _pos("best_end").alias("best_end"),
    )
    per_job = segments.groupBy("job_id").agg(F.array_sort(F.collect_list(seg)).alias("_segments"))
    pos_type = "struct<ts:timestamp_ntz,id:bigint>"
    init = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("trail"),
        F.lit(None).cast(pos_type).alias("trail_start"),
        F.lit(0).cast("long").alias("best_len"),
        F.lit(None).cast(pos_type).alias("best_start"),
        F.lit(None).cast(pos_type).alias("best_end"),
    )
    folded = per_job.select("job_id", F.aggregate("_segments", init, _combine).alias("s"))
    has = F.col("s.best_len") > 0
    return folded.select(
        "job_id",
        F.col("s.n").alias("runs"),
        F.col("s.best_len").alias("longest_streak"),
        F.when(has, F.col("s.best_start.ts")).alias("streak_start"),
        F.when(has, F.col("s.best_end.ts")).alias("streak_end"),
    )


FAILURE_STREAKS_SQL = f"""
WITH r AS (SELECT job_id, run_id, run_datetime, coalesce(status = 'Failed', false) AS failed,
                  row_number() OVER (PARTITION BY job_id ORDER BY run_datetime, run_id)
                  - row_number() OVER (PARTITION BY job_id, coalesce(status = 'Failed', false) ORDER BY run_datetime, run_id) AS island
           FROM {DISTINCT_RUNS_SQL}),
s AS (SELECT job_id, count(*) AS len, min(run_datetime) AS start_at, max(run_datetime) AS end_at,
             min(struct_pack(t := run_datetime, i := run_id)) AS first_pos
      FROM r WHERE failed GROUP BY job_id, island),
b AS (SELECT job_id, len, start_at, end_at FROM s
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY len DESC, first_pos) = 1),
j AS (SELECT job_id, count(*) AS runs FROM {DISTINCT_RUNS_SQL} GROUP BY job_id)
SELECT j.job_id, j.runs, coalesce(b.len, 0) AS longest_streak, b.start_at AS streak_start, b.end_at AS streak_end
FROM j LEFT JOIN b ON j.job_id = b.job_id
"""

_DAY_SEGMENT_SCHEMA = "seg_first timestamp_ntz, day date, seg_net long, best long, best_at timestamp_ntz"


def _day_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: for each calendar day in its sorted range of instants, the net change over the
    segment and the highest running count (relative to the segment start) at a candidate instant."""
    seg = None
    for pdf in batches:
        if pdf.empty:
            continue
        done = []
        t = pdf["t"].to_numpy()
        net = pdf["net"].to_numpy(dtype=np.int64)
        cand = pdf["candidate"].to_numpy(dtype=bool)
        days = t.astype("datetime64[D]")
        cuts = np.flatnonzero(days[1:] != days[:-1]) + 1
        for lo, hi in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(t)]))):
            if seg is None or seg["day"] != days[lo]:
                if seg is not None:
                    done.append(seg)
                seg = {"seg_first": t[lo], "day": days[lo], "seg_net": 0, "best": None, "best_at": pd.NaT}
            running = seg["seg_net"] + np.cumsum(net[lo:hi])
            if cand[lo:hi].any():
                values = np.where(cand[lo:hi], running, np.iinfo(np.int64).min)
                k = int(np.argmax(values))
                if seg["best"] is None or values[k] > seg["best"]:
                    seg["best"], seg["best_at"] = int(values[k]), t[lo + k]
            seg["seg_net"] = int(running[-1])
        if done:
            yield _day_frame(done)
    if seg is not None:
        yield _day_frame([seg])


def _day_frame(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows)
    out["day"] = pd.to_datetime(out["day"]).dt.date
    out["best"] = out["best"].astype("Int64")
    return out


def concurrent_runs_peak(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per calendar day with at least one run start: the greatest number of runs executing at one
    instant of that day (runs begun on earlier days included) and the earliest instant it is reached.

    A run with a positive duration occupies [start, start + duration). The running count is a
    prefix sum over instants in time order: each task sums its own range, and each day segment
    then adds the net change of all earlier segments, a table of about one row per task and day.
    """
    spans = (
        distinct_runs(runs.filter(F.col("duration_seconds") > 0), ["run_datetime", "duration_seconds"])
        .select(F.col("run_datetime").alias("_start"), plus_seconds("run_datetime", "duration_seconds").alias("_end"))
    )
    # Each span yields its start (+1, a candidate instant), its end (-1) and the midnight of its
    # start day (0, a candidate); equal instants are merged before they are ordered.
    events = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("_start").alias("t"), F.lit(1).alias("delta"), F.lit(True).alias("candidate")),
                F.struct(F.col("_end").alias("t"), F.lit(-1).alias("delta"), F.lit(False).alias("candidate")),
                F.struct(
                    calendar_day("_start").cast("timestamp_ntz").alias("t"), F.lit(0).alias("delta"), F.lit(True).alias("candidate")
                ),
            )
        ).alias("e")
    ).select("e.*")
    instants = events.groupBy("t").agg(F.sum("delta").cast("long").alias("net"), F.max("candidate").alias("candidate"))
    ranged = instants.repartitionByRange(partitions, "t") if partitions else instants.repartitionByRange("t")
    segments = ranged.sortWithinPartitions("t").mapInPandas(_day_segments, _DAY_SEGMENT_SCHEMA)
    earlier = Window.orderBy("seg_first").rowsBetween(Window.unboundedPreceding, -1)
    valued = segments.withColumn(
        "value", F.coalesce(F.sum("seg_net").over(earlier), F.lit(0)) + F.col("best")
    ).filter(F.col("best").isNotNull())
    return valued.groupBy(F.col("day").alias("run_day")).agg(
        F.max("value").alias("peak_concurrent"),
        F.min_by("best_at", F.struct(-F.col("value"), F.col("best_at"))).alias("peak_at"),
    )


CONCURRENT_RUNS_PEAK_SQL = f"""
WITH s AS (SELECT run_datetime AS st, run_datetime + to_seconds(duration_seconds) AS en FROM {DISTINCT_RUNS_SQL}
           WHERE duration_seconds > 0),
e AS (SELECT st AS t, 1 AS d, true AS c FROM s UNION ALL SELECT en, -1, false FROM s
      UNION ALL SELECT DISTINCT CAST(CAST(st AS DATE) AS TIMESTAMP), 0, true FROM s),
i AS (SELECT t, sum(d) AS net, bool_or(c) AS c FROM e GROUP BY t),
k AS (SELECT t, c, sum(net) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS conc FROM i)
SELECT CAST(t AS DATE) AS run_day, max(conc) AS peak_concurrent, arg_min(t, struct_pack(a := -conc, b := t)) AS peak_at
FROM k WHERE c GROUP BY 1
"""
