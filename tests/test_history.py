"""History-line parsing against a direct, character-by-character reading of the same rules."""

import os
import re
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from yardstick import schemas
from yardstick.schemas import HISTORY_HEADER
from yardstick.sources import history
from yardstick.sources.tables import read_table


def split_line(line: str) -> list[str]:
    """A quote is special only where it opens a field."""
    fields, i = [], 0
    while True:
        value = ""
        if line[i:i + 1] == '"':
            i += 1
            while i < len(line) and (line[i] != '"' or line[i + 1:i + 2] == '"'):
                value += line[i]
                i += 2 if line[i] == '"' else 1
            i += 1
        stop = line.find(",", i)
        fields.append(value + line[i:stop if stop >= 0 else None])
        if stop < 0:
            return fields
        i = stop + 1


def split_outside_quotes(line: str) -> list[str]:
    fields, cur, inside, i = [], [], False, 0
    while i < len(line):
        c = line[i]
        if c == '"':
            if inside and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            inside = not inside
        elif c == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return fields


def _num(v):
    v = v.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v):
        return None
    try:
        n = int(Decimal(v))
    except InvalidOperation:
        return None
    return n if -(2**31) <= n < 2**31 else None


def _date(v):
    v = v.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return date.fromisoformat(v)
    except ValueError:
        return None


def _ts(v):
    v = v.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", v):
        return None
    v = v.replace("T", " ")
    base, _, frac = v.partition(".")
    try:
        t = datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int(frac.ljust(6, "0"))) if frac else t


def expected(path):
    rows = pq.read_table(path).to_pylist()
    typed, bad, summary = {}, set(), {}
    for r in rows:
        f, n, line = r["file_name"], r["line_no"], r["line"]
        s = summary.setdefault(f, {"lines": 0, "header_ok": False, "blank": 0, "data": [], "malformed": 0})
        s["lines"] += 1
        if n == 1:
            s["header_ok"] = line.removeprefix("\ufeff") == HISTORY_HEADER
            continue
        if line == "":
            s["blank"] += 1
            continue
        if len(split_outside_quotes(line)) == 10:
            s["data"].append(line)
        else:
            s["malformed"] += 1
        vals = split_line(line)
        if len(vals) != 10:
            bad.add((f, n))
            continue
        v = [x if x != "" else None for x in vals]
        typed[(f, n)] = (
            _date(v[0]) if v[0] else None, v[1], _ts(v[2]) if v[2] else None,
            int(v[3].strip()) if v[3] and re.fullmatch(r"[+-]?\d+", v[3].strip()) else None,
            v[4], v[5], v[6], _num(v[7]) if v[7] else None, _num(v[8]) if v[8] else None, v[9],
        )
    return typed, bad, summary


def test_split_rules():
    assert split_line('a,"b,c",d') == ["a", "b,c", "d"]
    assert split_line('"x""y",') == ['x"y', ""]
    assert split_line('a,"open, never closed') == ["a", "open, never closed"]
    assert split_line('ab"c,d"e') == ['ab"c', 'd"e'] and split_outside_quotes('ab"c,d"e') == ["abc,de"]


def test_parse_matches_direct_reading(spark, tables_dir):
    path = os.path.join(tables_dir, "history_lines.parquet")
    want_typed, want_bad, _ = expected(path)
    typed, quarantined = history.parse_history(read_table(spark, tables_dir, "history_lines"))
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in typed.collect()}
    assert set(got) == set(want_typed)
    for k, v in want_typed.items():
        assert got[k] == v, (k, got[k], v)
    assert {(r.file_name, r.line_no) for r in quarantined.collect()} == want_bad


def test_file_summary_matches_direct_reading(spark, tables_dir):
    _, _, want = expected(os.path.join(tables_dir, "history_lines.parquet"))
    got = {r.file_name: r for r in history.history_file_summary(read_table(spark, tables_dir, "history_lines")).collect()}
    assert set(got) == set(want)
    for f, s in want.items():
        r = got[f]
        assert (r.lines, r.header_ok, r.blank_lines, r.data_lines, r.malformed_lines) == (
            s["lines"], s["header_ok"], s["blank"], len(s["data"]), s["malformed"])
        assert r.repeated_lines == len(s["data"]) - len(set(s["data"]))


def test_summary_and_ingest_match_sql(spark, tables_dir):
    from oracle import assert_same, duck

    lines = read_table(spark, tables_dir, "history_lines")
    assert_same(history.history_file_summary(lines), duck(tables_dir), history.HISTORY_FILE_SUMMARY_SQL)
    typed, _ = history.parse_history(lines)
    assert_same(typed, duck(tables_dir), history.JOB_HISTORY_INGEST_SQL)


def test_one_pass_ingest_equals_parse(spark, tables_dir):
    from yardstick.plans import storage
    from yardstick.plans.workspace import new_output_dir

    lines = read_table(spark, tables_dir, "history_lines")
    typed, quarantined = history.parse_history(lines)
    result = storage.ingest_history(lines, new_output_dir(spark, "test-ingest"))
    assert result.runs.exceptAll(typed).count() == 0 and typed.exceptAll(result.runs).count() == 0
    assert result.quarantined_lines == quarantined.count()
    assert result.quarantined.exceptAll(quarantined).count() == 0


def test_long_decimals_are_cut_not_rounded(spark):
    values = {"12.9999999999999999999": 12, "-0.7": 0, ".5": 0, "-12.7": -12, "3.": 3, "x": None}
    lines = [("f", i, f"2026-10-01,00:00:00,2026-10-01 00:00:00,1,a,b,Failed,{value},0,m") for i, value in enumerate(values, 2)]
    parsed, _ = history.parse_history(spark.createDataFrame(lines, schemas.HISTORY_LINES))
    assert [row.duration_seconds for row in parsed.orderBy("line_no").collect()] == list(values.values())
