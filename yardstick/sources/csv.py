"""Headered CSV: the job-history and auction files, and the report writer.

Both readers use a fixed schema and never infer one. Values that do not parse become null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from yardstick import schemas

# Options that make a written CSV folder read back to the same rows: RFC 4180 quoting with doubled
# quotes, white space kept, empty strings distinct from nulls, microsecond timestamps, multi-line texts.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# A file with multi-line texts is read by one task, so files end after this many rows.
ROWS_PER_FILE = 100_000

# What the reader puts for a quoted empty text, which it would otherwise give back as two quotes.
EMPTY = "\0"


def write_csv(df: DataFrame, path: str, options: dict | None = None) -> None:
    """Replace ``path`` with a headered CSV folder of ``df`` (part files of up to ``ROWS_PER_FILE`` rows, no index)."""
    opts = ROUND_TRIP_OPTIONS | {"maxRecordsPerFile": ROWS_PER_FILE}
    opts.update(options or {})
    df.write.mode("overwrite").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, options: dict | None = None) -> DataFrame:
    """Read a headered CSV folder written by :func:`write_csv` with a fixed schema."""
    opts = dict(ROUND_TRIP_OPTIONS)
    opts.update({"multiLine": "true", "mode": "PERMISSIVE", "enforceSchema": "false", "emptyValue": EMPTY})
    opts.update(options or {})
    rows = spark.read.schema(schema).options(**opts).csv(path)
    texts = {f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)) for f in schema if f.dataType == StringType()}
    return rows.withColumns(texts)


def _with_types(schema: StructType, types: dict) -> StructType:
    return StructType([StructField(f.name, types[f.name], True) if f.name in types else f for f in schema.fields])


_HISTORY_FILE = StructType([f for f in schemas.JOB_RUNS.fields if f.name in schemas.HISTORY_COLUMNS])


def normalize_job_runs(raw: DataFrame) -> DataFrame:
    """Type a raw job-history frame: timestamp, date, and whole-number duration and retries.

    Text or double values go through ``try_cast``; integers are cut toward zero, so ``12.7``
    becomes 12 and ``x`` null.
    """
    def as_int(c: str):
        return F.col(c).try_cast("double").try_cast("int")

    return raw.withColumns(
        {
            "run_datetime": F.col("run_datetime").try_cast("timestamp_ntz"),
            "run_date": F.col("run_date").try_cast("date"),
            "duration_seconds": as_int("duration_seconds"),
            "retries": as_int("retries"),
        }
    )


def read_job_runs(spark: SparkSession, path: str) -> DataFrame:
    """Scan exported job-history CSV into the ten history columns.

    Dates and timestamps are read as text and durations and retries as doubles, then typed by
    :func:`normalize_job_runs`, so any fraction of a second and a ``T`` separator are accepted.
    """
    text_and_numbers = {"run_date": StringType(), "run_datetime": StringType(),
                        "duration_seconds": DoubleType(), "retries": DoubleType()}
    raw = (
        spark.read.schema(_with_types(_HISTORY_FILE, text_and_numbers))
        .options(header="true", enforceSchema="false", mode="PERMISSIVE", escape='"', multiLine="true")
        .csv(path)
    )
    return normalize_job_runs(raw)


def read_auctions(spark: SparkSession, path: str) -> DataFrame:
    """Scan a priced-lots CSV into the twelve auction columns, money as DECIMAL(14,2)."""
    return (
        spark.read.schema(schemas.AUCTION_RESULTS)
        .options(header="true", enforceSchema="false", mode="PERMISSIVE", escape='"')
        .csv(path)
    )
