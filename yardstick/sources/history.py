"""Exported job-history files as raw lines: landing-area summary and parsing into typed runs.

Line 1 of each file is its header (a leading byte-order mark is ignored); empty lines are
skipped; a data line must have exactly ten fields. The summary counts fields by the stricter of the
two readings of quotes in ``functions/csvfields.py``, parsing by the one that exporters follow.
Values are parsed under a fixed schema with no inference: an empty field is null, and a value that
does not parse is null while its row is kept. Parsing is row-local, so it runs in the scan's tasks
with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.functions.csvfields import csv_fields, has_fields
from yardstick.schemas import HISTORY_COLUMNS, HISTORY_HEADER

BOM = "\ufeff"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_WHOLE = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _line_kind() -> Column:
    line = F.col("line")
    return (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(line == "", F.lit("blank"))
        .when(has_fields(line, len(HISTORY_COLUMNS)), F.lit("data"))
        .otherwise(F.lit("malformed"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``: header, blank, data or malformed."""
    return lines.withColumn("kind", _line_kind())


def history_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, whether line 1 is the expected header, and blank, data, malformed and repeated lines."""
    kinds = classify_lines(lines)
    kind = F.col("kind")
    header_ok = F.when(kind == "header", F.regexp_replace("line", f"^{BOM}", "") == F.lit(HISTORY_HEADER))
    return (
        kinds.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.max(header_ok), F.lit(False)).alias("header_ok"),
            F.count_if(kind == "blank").alias("blank_lines"),
            F.count_if(kind == "data").alias("data_lines"),
            F.count_if(kind == "malformed").alias("malformed_lines"),
            F.count_distinct(F.when(kind == "data", F.col("line"))).alias("_distinct_data"),
        )
        .withColumn("repeated_lines", F.col("data_lines") - F.col("_distinct_data"))
        .drop("_distinct_data")
    )


def _parsed(value: Column, pattern: str, convert) -> Column:
    text = F.trim(value)
    return F.when(text.rlike(pattern), convert(text))


def split_lines(lines: DataFrame) -> DataFrame:
    """The lines below the header that aren't blank, with their ``fields`` and ``kind``: data or malformed."""
    fields = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).withColumn("fields", csv_fields(F.col("line")))
    return fields.withColumn("kind", F.when(F.size("fields") == len(HISTORY_COLUMNS), "data").otherwise("malformed"))


def _typed_values() -> dict[str, Column]:
    """The ten typed values of a data line's fields, by column name."""
    values = {name: F.nullif(F.get("fields", F.lit(i)), F.lit("")) for i, name in enumerate(HISTORY_COLUMNS)}

    def number(v):
        sign, digits = (F.regexp_extract(F.trim(v), r"^([+-]?)(\d*)", group) for group in (1, 2))
        return F.when(F.trim(v).rlike(_DECIMAL), F.concat(sign, F.lit("0"), digits).try_cast("int"))

    return {
        "run_date": _parsed(values["run_date"], _DATE, lambda t: F.try_to_date(t, "yyyy-MM-dd")),
        "run_time": values["run_time"],
        "run_datetime": _parsed(values["run_datetime"], _DATETIME,
                                lambda t: F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz")),
        "job_id": _parsed(values["job_id"], _WHOLE, lambda t: t.try_cast("bigint")),
        "job_name": values["job_name"],
        "category": values["category"],
        "status": values["status"],
        "duration_seconds": number(values["duration_seconds"]),
        "retries": number(values["retries"]),
        "message": values["message"],
    }


def parse_history(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed runs with file_name and line_no, quarantined lines with file_name, line_no and text)."""
    kinds = split_lines(lines)
    typed = kinds.filter(F.col("kind") == "data").select(
        "file_name", "line_no", *[c.alias(name) for name, c in _typed_values().items()]
    )
    quarantined = kinds.filter(F.col("kind") == "malformed").select("file_name", "line_no", F.col("line").alias("text"))
    return typed, quarantined


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data and malformed lines in one frame, with ``kind``: typed fields for data lines, the raw
    ``text`` for malformed ones. Writing it partitioned by ``kind`` stores both outputs in one pass."""
    kinds = split_lines(lines)
    is_data = F.col("kind") == "data"
    typed = [F.when(is_data, c).alias(name) for name, c in _typed_values().items()]
    return kinds.select("file_name", "line_no", *typed, F.when(~is_data, F.col("line")).alias("text"), "kind")


# The same rules in DuckDB, whose RE2 engine is linear without possessive quantifiers.
_F = '[^,"]*(?:"[^"]*"[^,"]*)*'
_F_LAST = _F + '(?:"[^"]*)?'
_KIND_SQL = f"""CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'blank'
       WHEN regexp_full_match(line, '(?:{_F},){{9}}{_F_LAST}') THEN 'data' ELSE 'malformed' END"""

HISTORY_FILE_SUMMARY_SQL = f"""
WITH k AS (SELECT file_name, line_no, line, {_KIND_SQL} AS kind FROM history_lines)
SELECT file_name, count(*) AS lines,
       coalesce(bool_or(CASE WHEN kind = 'header' THEN
         (CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END) = '{HISTORY_HEADER}' END), false) AS header_ok,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
       count(*) FILTER (WHERE kind = 'data') - count(DISTINCT line) FILTER (WHERE kind = 'data') AS repeated_lines
FROM k GROUP BY file_name
"""


_QUOTED = '"((?:[^"]|"")*)"?'
_FIELDS_SQL = f"regexp_extract_all(concat(',', line), ',((?:{_QUOTED})?[^,]*)', 1)"


def _field_sql(i: int) -> str:
    field = f"fields[{i + 1}]"
    quoted = f"replace(regexp_extract({field}, '^{_QUOTED}', 1), '\"\"', '\"') || regexp_replace({field}, '^{_QUOTED}', '')"
    return f"nullif(CASE WHEN starts_with({field}, '\"') THEN {quoted} ELSE {field} END, '')"


def _typed_sql() -> str:
    v = {name: _field_sql(i) for i, name in enumerate(HISTORY_COLUMNS)}

    def number(x):
        return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
                f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,18))) AS INTEGER) END")

    return f"""
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(trim({v['run_date']}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(trim({v['run_date']}) AS DATE) END AS run_date,
  {v['run_time']} AS run_time,
  CASE WHEN regexp_full_match(trim({v['run_datetime']}), '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
       THEN TRY_CAST(replace(trim({v['run_datetime']}), 'T', ' ') AS TIMESTAMP) END AS run_datetime,
  CASE WHEN regexp_full_match(trim({v['job_id']}), '[+-]?\\d+') THEN TRY_CAST(trim({v['job_id']}) AS BIGINT) END AS job_id,
  {v['job_name']} AS job_name, {v['category']} AS category, {v['status']} AS status,
  {number(v['duration_seconds'])} AS duration_seconds, {number(v['retries'])} AS retries,
  {v['message']} AS message
FROM (SELECT *, {_FIELDS_SQL} AS fields FROM history_lines WHERE line_no <> 1 AND line <> '') WHERE len(fields) = 10
"""


JOB_HISTORY_INGEST_SQL = _typed_sql()
HISTORY_FILES_IMPORT_SQL = f"SELECT DISTINCT {', '.join(HISTORY_COLUMNS)} FROM ({JOB_HISTORY_INGEST_SQL})"
