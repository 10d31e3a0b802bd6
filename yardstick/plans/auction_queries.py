"""Auction queries as runnable jobs: each reads its tables from ``tables_dir`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from yardstick.operators import deals
from yardstick.operators import lots as lot_ops
from yardstick.operators import portfolio, pricing
from yardstick.operators import sketches
from yardstick.sources.tables import read_table

# Vehicle type studied by the segment reports unless another is given.
DEFAULT_SEGMENT = "Arden Vista"


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auction_results")


def _dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "vehicle_catalog"), read_table(spark, tables_dir, "condition_factors")


def market_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, factors = _dims(spark, tables_dir)
    lots = read_table(spark, tables_dir, "lots")
    return pricing.market_valuation(lots, catalog, factors).select(
        "auction_id", "received_at", "vehicle_type", "condition", "market_value"
    )


def acquisition_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lots = read_table(spark, tables_dir, "lots")
    return pricing.acquisition_costs(lots).select("auction_id", "received_at", "ga_sales_tax", "auction_fees", "total_cost")


def priced_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw lot row priced (revisions and copies included)."""
    catalog, factors = _dims(spark, tables_dir)
    return pricing.price_lots(read_table(spark, tables_dir, "lots"), catalog, factors)


def priced_current_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each lot, priced: one row per auction."""
    catalog, factors = _dims(spark, tables_dir)
    current = lot_ops.latest_versions(read_table(spark, tables_dir, "lots"))
    return pricing.price_lots(current, catalog, factors)


def lot_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lot_ops.lot_revision_history(read_table(spark, tables_dir, "lots"))


def select_segment(spark: SparkSession, tables_dir: str, vehicle_type: str = DEFAULT_SEGMENT) -> DataFrame:
    return deals.select_segment(_results(spark, tables_dir), vehicle_type)


def segment_summary(spark: SparkSession, tables_dir: str, vehicle_type: str = DEFAULT_SEGMENT) -> DataFrame:
    return deals.segment_summary(_results(spark, tables_dir), vehicle_type)


def segment_by_condition(spark: SparkSession, tables_dir: str, vehicle_type: str = DEFAULT_SEGMENT) -> DataFrame:
    return deals.segment_by_condition(_results(spark, tables_dir), vehicle_type)


def portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.portfolio_summary(_results(spark, tables_dir))


def deal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.deal_counts(_results(spark, tables_dir))


def best_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.best_deals(_results(spark, tables_dir))


def top_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.top_deals(_results(spark, tables_dir))


def losing_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.losing_deals(_results(spark, tables_dir))


def worst_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.worst_deals(_results(spark, tables_dir))


def lots_by_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.lots_by_roi(_results(spark, tables_dir))


def deal_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.deal_preview(_results(spark, tables_dir))


def roi_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.roi_by_type(_results(spark, tables_dir))


def roi_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.roi_by_condition(_results(spark, tables_dir))


def type_condition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.type_condition_matrix(_results(spark, tables_dir))


def best_deals_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.best_deals_per_type(_results(spark, tables_dir))


def roi_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.roi_bands(_results(spark, tables_dir))


def profit_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.profit_share_by_type(_results(spark, tables_dir))


def auction_results_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, factors = _dims(spark, tables_dir)
    return deals.auction_results_validation(_results(spark, tables_dir), catalog, factors)


def roi_median_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.roi_median_by_type(_results(spark, tables_dir))


def lot_intake_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lot_ops.lot_intake_by_month(read_table(spark, tables_dir, "lots"))


def lot_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lot_ops.lot_price_drift(read_table(spark, tables_dir, "lots"))


def max_bid_for_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest bid at which the latest version of each lot would still be a best deal."""
    catalog, factors = _dims(spark, tables_dir)
    return pricing.max_bid_for_roi(lot_ops.latest_versions(read_table(spark, tables_dir, "lots")), catalog, factors)


def portfolio_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The portfolio of lots as known at the end of each day."""
    return portfolio.portfolio_by_day(read_table(spark, tables_dir, "lots"), *_dims(spark, tables_dir))
