"""Reading the library's tables from a folder of Parquet files (``<folder>/<table>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardstick import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "job_runs": schemas.JOB_RUNS,
    "run_plan": schemas.RUN_PLAN,
    "job_catalog": schemas.JOB_CATALOG,
    "job_schedule": schemas.JOB_SCHEDULE,
    "history_lines": schemas.HISTORY_LINES,
    "lots": schemas.LOTS,
    "lot_lines": schemas.LOT_LINES,
    "auction_results": schemas.AUCTION_RESULTS,
    "vehicle_catalog": schemas.VEHICLE_CATALOG,
    "condition_factors": schemas.CONDITION_FACTORS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its fixed schema; Spark prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
