"""Fixed schemas of the tables the library reads and writes.

All fields are nullable; operators that only add or filter columns keep extra input columns.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)

JOB_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_date", DateType()),
        StructField("run_time", StringType()),
        StructField("run_datetime", TimestampNTZType()),
        StructField("job_id", LongType()),
        StructField("job_name", StringType()),
        StructField("category", StringType()),
        StructField("status", StringType()),
        StructField("duration_seconds", IntegerType()),
        StructField("retries", IntegerType()),
        StructField("message", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# Column order of an exported job-history CSV file, which is also its header line.
HISTORY_COLUMNS = [
    "run_date",
    "run_time",
    "run_datetime",
    "job_id",
    "job_name",
    "category",
    "status",
    "duration_seconds",
    "retries",
    "message",
]
HISTORY_HEADER = ",".join(HISTORY_COLUMNS)

HISTORY_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

TYPED_HISTORY = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("run_date", DateType()),
        StructField("run_time", StringType()),
        StructField("run_datetime", TimestampNTZType()),
        StructField("job_id", LongType()),
        StructField("job_name", StringType()),
        StructField("category", StringType()),
        StructField("status", StringType()),
        StructField("duration_seconds", IntegerType()),
        StructField("retries", IntegerType()),
        StructField("message", StringType()),
    ]
)

RUN_PLAN = StructType(
    [
        StructField("run_id", LongType()),
        StructField("agent", StringType()),
        StructField("scheduled_at", TimestampNTZType()),
    ]
)

JOB_CATALOG = StructType(
    [
        StructField("job_id", LongType()),
        StructField("job_name", StringType()),
        StructField("category", StringType()),
    ]
)

JOB_SCHEDULE = StructType(
    [
        StructField("category", StringType()),
        StructField("hours", ArrayType(IntegerType())),
    ]
)

LOTS = StructType(
    [
        StructField("auction_id", LongType()),
        StructField("vehicle_type", StringType()),
        StructField("condition", StringType()),
        StructField("bid_amount", MONEY),
        StructField("transport_cost", MONEY),
        StructField("recon_cost", MONEY),
        StructField("received_at", TimestampNTZType()),
    ]
)

# The twelve columns of a priced lot, in report order.
AUCTION_COLUMNS = [
    "auction_id",
    "vehicle_type",
    "condition",
    "market_value",
    "bid_amount",
    "ga_sales_tax",
    "auction_fees",
    "transport_cost",
    "recon_cost",
    "total_cost",
    "profit",
    "roi_percent",
]

AUCTION_RESULTS = StructType(
    [StructField("auction_id", LongType()), StructField("vehicle_type", StringType()), StructField("condition", StringType())]
    + [StructField(name, MONEY) for name in AUCTION_COLUMNS[3:]]
)

TYPED_LOTS = StructType(HISTORY_LINES.fields[:2] + AUCTION_RESULTS.fields)

# Lines of exported priced-lot files come as those of job histories do.
LOT_LINES = HISTORY_LINES

PRICED_LOTS = StructType(AUCTION_RESULTS.fields + [StructField("received_at", TimestampNTZType())])

VEHICLE_CATALOG = StructType(
    [StructField("vehicle_type", StringType()), StructField("base_value", MONEY)]
)

CONDITION_FACTORS = StructType(
    [StructField("condition", StringType()), StructField("factor", DecimalType(4, 2))]
)
