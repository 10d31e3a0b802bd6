"""Streams of arriving lot versions: pricing, running totals per vehicle type, and the current-lots table."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick import schemas
from yardstick.operators import lots as lot_ops
from yardstick.operators.pricing import price_lots
from yardstick.plans.snapshots import committed, newest_snapshot, snapshot_path
from yardstick.streaming.sinks import epoch_writer, latest_by_key, run_available


def read_lots_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return spark.readStream.schema(schemas.LOTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)


def run_lot_pricing(spark: SparkSession, landing_dir: str, catalog: DataFrame, factors: DataFrame,
                    checkpoint_dir: str, output_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Price each arriving lot row against the (static) catalog and factors and append it to the
    priced-lots table; the file sink's log keeps every row exactly once across restarts."""
    priced = price_lots(read_lots_stream(spark, landing_dir, max_files_per_trigger), catalog, factors)
    query = (
        priced.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(schemas.PRICED_LOTS).parquet(output_dir)


def lot_totals(lots: DataFrame) -> DataFrame:
    """Per vehicle type as written (null a group): rows, total bid (0 if none), latest arrival."""
    return lots.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("bid_amount"), F.lit(Decimal("0.00"))).alias("total_bid"),
        F.max("received_at").alias("latest_received_at"),
    )


def run_lot_totals(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    totals = lot_totals(read_lots_stream(spark, landing_dir, max_files_per_trigger))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_by_key(spark, output_dir, ["vehicle_type"])


def upsert_writer(root: str):
    """A ``foreachBatch`` function merging each batch into the current-lots table.

    Batch ``n`` reads snapshot ``n - 1`` and writes snapshot ``n`` as a new folder, so a replayed
    batch rewrites the same snapshot from the same inputs and re-applying it changes nothing. If
    snapshot ``n - 1`` is missing or incomplete, the batch fails: the lots it held can't be guessed.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        previous = snapshot_path(root, epoch_id - 1)
        if epoch_id == 0:
            current = spark.createDataFrame([], schemas.LOTS)
        elif committed(spark, previous):
            current = spark.read.schema(schemas.LOTS).parquet(previous)
        else:
            raise FileNotFoundError(f"batch {epoch_id} needs the committed snapshot {previous}")
        merged = lot_ops.merge_latest(current, batch.select(*lot_ops.LOT_COLUMNS))
        merged.write.mode("overwrite").parquet(snapshot_path(root, epoch_id))

    return merge


def run_lot_upsert(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_root: str,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """Merge the landed lot versions into the current-lots table batch by batch; return the table."""
    query = (
        read_lots_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(upsert_writer(table_root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return current_lots(spark, table_root)


def current_lots(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed snapshot of the current-lots table."""
    newest = newest_snapshot(spark, table_root)
    if newest is None:
        raise FileNotFoundError(f"no committed snapshot below {table_root}")
    return spark.read.schema(schemas.LOTS).parquet(snapshot_path(table_root, newest))
