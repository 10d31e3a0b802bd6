"""Deal reports over priced lots: portfolio figures, deal lists, type and condition summaries, segments.

Stored values are used as they are and never recomputed. Means are exact over the non-null
decimals and rounded half to even to cents; sums add non-null values and are 0 when there are
none. Summaries are single aggregations with partial combining before the shuffle, which
absorbs the skew of the most common vehicle type. Deal lists are range-partitioned global sorts;
the first-k previews are top-k selections that never sort the whole table.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.joins import join_dimension
from yardstick.functions.rounding import exact_mean, money_sum
from yardstick.functions.status import count_where
from yardstick.operators.sqltext import exact_mean_cents as _mean
from yardstick.schemas import AUCTION_COLUMNS

_COLS = ", ".join(AUCTION_COLUMNS)
KEY_FIGURES = ["auction_id", "vehicle_type", "condition", "bid_amount", "roi_percent", "profit"]
# Conditions of a segment study, in display order.
CONDITION_ORDER = ["Excellent", "Good", "Fair", "Poor"]


def _threshold(value):
    return F.lit(value if isinstance(value, Decimal) else Decimal(str(value)))


def select_segment(lots: DataFrame, vehicle_type: str) -> DataFrame:
    """Lots of one vehicle type, matched exactly; a null type never matches."""
    return lots.filter(F.col("vehicle_type") == F.lit(vehicle_type))


SELECT_SEGMENT_SQL = f"SELECT {_COLS} FROM auction_results WHERE vehicle_type = 'Arden Vista'"


def _portfolio_parts():
    aggs = [
        F.count(F.lit(1)).alias("vehicles"),
        money_sum("bid_amount").alias("total_bid"),
        money_sum("market_value").alias("total_market_value"),
        money_sum("total_cost").alias("total_cost"),
        money_sum("profit").alias("total_profit"),
        exact_mean("roi_percent").alias("avg_roi_pct"),
        F.max("roi_percent").alias("max_roi_pct"),
        F.min("roi_percent").alias("min_roi_pct"),
    ]
    names = ["vehicles", "total_bid", "total_market_value", "total_cost", "total_profit", "avg_roi_pct", "max_roi_pct", "min_roi_pct"]
    return aggs, [F.col(n) for n in names]


def portfolio_summary(lots: DataFrame) -> DataFrame:
    """One row: lots, total bid, value, cost and profit, and mean (unweighted), best and worst ROI."""
    aggs, post = _portfolio_parts()
    return lots.agg(*aggs).select(*post)


PORTFOLIO_SUMMARY_SQL = f"""
SELECT count(*) AS vehicles, coalesce(sum(bid_amount), 0) AS total_bid, coalesce(sum(market_value), 0) AS total_market_value,
       coalesce(sum(total_cost), 0) AS total_cost, coalesce(sum(profit), 0) AS total_profit,
       {_mean('roi_percent')} AS avg_roi_pct, max(roi_percent) AS max_roi_pct, min(roi_percent) AS min_roi_pct
FROM auction_results
"""


def _deal_count_parts(min_roi=15, loss_roi=0):
    roi = F.col("roi_percent")
    aggs = [
        count_where(roi > _threshold(min_roi)).alias("high_roi_deals"),
        count_where(roi < _threshold(loss_roi)).alias("losing_deals"),
    ]
    return aggs, [F.col("high_roi_deals"), F.col("losing_deals")]


def deal_counts(lots: DataFrame, min_roi=15, loss_roi=0) -> DataFrame:
    """One row: lots with ROI strictly above ``min_roi`` and strictly below ``loss_roi``."""
    aggs, post = _deal_count_parts(min_roi, loss_roi)
    return lots.agg(*aggs).select(*post)


def portfolio_figures(lots: DataFrame, min_roi=15, loss_roi=0) -> DataFrame:
    """Portfolio summary and deal counts as one aggregation: one row with a struct per figure set."""
    parts = {"portfolio_summary": _portfolio_parts(), "deal_counts": _deal_count_parts(min_roi, loss_roi)}
    aggs = [a for agg_list, _ in parts.values() for a in agg_list]
    return lots.agg(*aggs).select(*[F.struct(*post).alias(name) for name, (_, post) in parts.items()])


DEAL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE roi_percent > 15) AS high_roi_deals, count(*) FILTER (WHERE roi_percent < 0) AS losing_deals
FROM auction_results
"""


def best_deals(lots: DataFrame, min_roi=15) -> DataFrame:
    """All lots with ROI strictly above ``min_roi``, best first, then by id."""
    return lots.filter(F.col("roi_percent") > _threshold(min_roi)).orderBy(F.desc("roi_percent"), F.asc("auction_id"))


BEST_DEALS_SQL = f"SELECT {_COLS} FROM auction_results WHERE roi_percent > 15 ORDER BY roi_percent DESC, auction_id"


def top_deals(lots: DataFrame, k: int = 10, min_roi=15) -> DataFrame:
    """The first ``k`` best deals with their key figures."""
    return best_deals(lots, min_roi).limit(k).select(*KEY_FIGURES)


TOP_DEALS_SQL = f"SELECT {', '.join(KEY_FIGURES)} FROM auction_results WHERE roi_percent > 15 ORDER BY roi_percent DESC, auction_id LIMIT 10"


def losing_deals(lots: DataFrame, loss_roi=0) -> DataFrame:
    """All lots with ROI strictly below ``loss_roi``, worst first, then by id."""
    return lots.filter(F.col("roi_percent") < _threshold(loss_roi)).orderBy(F.asc("roi_percent"), F.asc("auction_id"))


LOSING_DEALS_SQL = f"SELECT {_COLS} FROM auction_results WHERE roi_percent < 0 ORDER BY roi_percent, auction_id"


def worst_deals(lots: DataFrame, k: int = 5, loss_roi=0) -> DataFrame:
    """The first ``k`` losing deals with their key figures (may be empty)."""
    return losing_deals(lots, loss_roi).limit(k).select(*KEY_FIGURES)


WORST_DEALS_SQL = f"SELECT {', '.join(KEY_FIGURES)} FROM auction_results WHERE roi_percent < 0 ORDER BY roi_percent, auction_id LIMIT 5"


def lots_by_roi(lots: DataFrame) -> DataFrame:
    """Every lot by ROI, best first, missing ROI last, then by id."""
    return lots.orderBy(F.desc_nulls_last("roi_percent"), F.asc("auction_id"))


LOTS_BY_ROI_SQL = f"SELECT {_COLS} FROM auction_results ORDER BY roi_percent DESC NULLS LAST, auction_id"


def deal_preview(lots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lots with the smallest ids: type, condition, bid, value and ROI."""
    return lots.orderBy("auction_id").limit(k).select(
        "auction_id", "vehicle_type", "condition", "bid_amount", "market_value", "roi_percent"
    )


DEAL_PREVIEW_SQL = """
SELECT auction_id, vehicle_type, condition, bid_amount, market_value, roi_percent FROM auction_results ORDER BY auction_id LIMIT 10
"""


def _roi_figures():
    return [
        exact_mean("roi_percent").alias("avg_roi_pct"),
        F.max("roi_percent").alias("max_roi_pct"),
        F.min("roi_percent").alias("min_roi_pct"),
    ]


def roi_by_type(lots: DataFrame) -> DataFrame:
    """Per vehicle type (null left out): lots, mean, best and worst ROI, total profit; best mean first."""
    return (
        lots.filter(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(F.count("auction_id").alias("vehicles"), *_roi_figures(), money_sum("profit").alias("total_profit"))
        .orderBy(F.desc_nulls_last("avg_roi_pct"), F.asc("vehicle_type"))
    )


ROI_BY_TYPE_SQL = f"""
SELECT vehicle_type, count(auction_id) AS vehicles, {_mean('roi_percent')} AS avg_roi_pct,
       max(roi_percent) AS max_roi_pct, min(roi_percent) AS min_roi_pct, coalesce(sum(profit), 0) AS total_profit
FROM auction_results WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
ORDER BY avg_roi_pct DESC NULLS LAST, vehicle_type
"""


def roi_by_condition(lots: DataFrame) -> DataFrame:
    """Per condition (null left out): lots, ROI figures, mean reconditioning cost, total profit; best mean first."""
    return (
        lots.filter(F.col("condition").isNotNull())
        .groupBy("condition")
        .agg(
            F.count("auction_id").alias("vehicles"),
            *_roi_figures(),
            exact_mean("recon_cost").alias("avg_recon_cost"),
            money_sum("profit").alias("total_profit"),
        )
        .orderBy(F.desc_nulls_last("avg_roi_pct"), F.asc("condition"))
    )


ROI_BY_CONDITION_SQL = f"""
SELECT condition, count(auction_id) AS vehicles, {_mean('roi_percent')} AS avg_roi_pct,
       max(roi_percent) AS max_roi_pct, min(roi_percent) AS min_roi_pct, {_mean('recon_cost')} AS avg_recon_cost,
       coalesce(sum(profit), 0) AS total_profit
FROM auction_results WHERE condition IS NOT NULL GROUP BY condition
ORDER BY avg_roi_pct DESC NULLS LAST, condition
"""


def segment_summary(lots: DataFrame, vehicle_type: str) -> DataFrame:
    """For one vehicle type: lots, mean bid, value and ROI, total profit; no row if the type is absent."""
    return (
        select_segment(lots, vehicle_type)
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            exact_mean("bid_amount").alias("avg_bid"),
            exact_mean("market_value").alias("avg_market_value"),
            exact_mean("roi_percent").alias("avg_roi_pct"),
            money_sum("profit").alias("total_profit"),
        )
    )


SEGMENT_SUMMARY_SQL = f"""
SELECT vehicle_type, count(*) AS vehicles, {_mean('bid_amount')} AS avg_bid, {_mean('market_value')} AS avg_market_value,
       {_mean('roi_percent')} AS avg_roi_pct, coalesce(sum(profit), 0) AS total_profit
FROM auction_results WHERE vehicle_type = 'Arden Vista' GROUP BY vehicle_type
"""


def segment_by_condition(lots: DataFrame, vehicle_type: str, conditions=tuple(CONDITION_ORDER)) -> DataFrame:
    """Within one vehicle type, per listed condition with lots: count, mean ROI, total profit, in list order."""
    order = F.array(*[F.lit(c) for c in conditions])
    return (
        select_segment(lots, vehicle_type)
        .filter(F.col("condition").isin(*conditions))
        .groupBy("condition")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            exact_mean("roi_percent").alias("avg_roi_pct"),
            money_sum("profit").alias("total_profit"),
        )
        .orderBy(F.array_position(order, F.col("condition")))
    )


SEGMENT_BY_CONDITION_SQL = f"""
SELECT condition, count(*) AS vehicles, {_mean('roi_percent')} AS avg_roi_pct, coalesce(sum(profit), 0) AS total_profit
FROM auction_results WHERE vehicle_type = 'Arden Vista' AND condition IN ('Excellent', 'Good', 'Fair', 'Poor')
GROUP BY condition ORDER BY list_position(['Excellent', 'Good', 'Fair', 'Poor'], condition)
"""


def type_condition_matrix(lots: DataFrame) -> DataFrame:
    """Per (vehicle type, condition), both non-null: lots, mean ROI, total profit."""
    return (
        lots.filter(F.col("vehicle_type").isNotNull() & F.col("condition").isNotNull())
        .groupBy("vehicle_type", "condition")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            exact_mean("roi_percent").alias("avg_roi_pct"),
            money_sum("profit").alias("total_profit"),
        )
    )


TYPE_CONDITION_MATRIX_SQL = f"""
SELECT vehicle_type, condition, count(*) AS vehicles, {_mean('roi_percent')} AS avg_roi_pct,
       coalesce(sum(profit), 0) AS total_profit
FROM auction_results WHERE vehicle_type IS NOT NULL AND condition IS NOT NULL GROUP BY vehicle_type, condition
"""


def best_deals_per_type(lots: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` lots by ROI within each vehicle type (ties by id), ranked 1 to ``k``.

    Spark keeps the top ``k`` rows of each type on every partition before the shuffle, so a type
    holding most of the lots sends only ``k`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy("vehicle_type").orderBy(F.desc("roi_percent"), F.asc("auction_id")))
    return (
        lots.filter(F.col("vehicle_type").isNotNull() & F.col("roi_percent").isNotNull())
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("vehicle_type", "rank", "auction_id", "condition", "roi_percent", "profit")
    )


BEST_DEALS_PER_TYPE_SQL = """
SELECT vehicle_type, CAST(rank AS INTEGER) AS rank, auction_id, condition, roi_percent, profit FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY roi_percent DESC, auction_id) AS rank
  FROM auction_results WHERE vehicle_type IS NOT NULL AND roi_percent IS NOT NULL) WHERE rank <= 3
"""


def roi_bands(lots: DataFrame, width: int = 10) -> DataFrame:
    """Lots per ``width``-point ROI band (band start = greatest multiple not above the ROI), with profit."""
    band = (F.floor(F.col("roi_percent") / F.lit(width)) * width).cast("int")
    return (
        lots.filter(F.col("roi_percent").isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(
            F.count(F.lit(1)).alias("lots"),
            money_sum("profit").alias("total_profit"),
            F.min("roi_percent").alias("min_roi_pct"),
            F.max("roi_percent").alias("max_roi_pct"),
        )
    )


ROI_BANDS_SQL = """
SELECT CAST(floor(roi_percent / 10) * 10 AS INTEGER) AS band_start, count(*) AS lots, coalesce(sum(profit), 0) AS total_profit,
       min(roi_percent) AS min_roi_pct, max(roi_percent) AS max_roi_pct
FROM auction_results WHERE roi_percent IS NOT NULL GROUP BY 1
"""


def profit_share_by_type(lots: DataFrame) -> DataFrame:
    """Each vehicle type's total profit and its share of the profit of all typed lots."""
    typed = lots.filter(F.col("vehicle_type").isNotNull())
    grand = typed.select(money_sum("profit")).scalar()
    return (
        typed.groupBy("vehicle_type")
        .agg(money_sum("profit").alias("total_profit"))
        .withColumn(
            "share_pct",
            F.when(grand != 0, F.col("total_profit").cast("double") / grand.cast("double") * 100),
        )
    )


PROFIT_SHARE_BY_TYPE_SQL = """
WITH t AS (SELECT vehicle_type, coalesce(sum(profit), 0) AS total_profit FROM auction_results
           WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type)
SELECT vehicle_type, total_profit,
       CASE WHEN sum(total_profit) OVER () <> 0 THEN CAST(total_profit AS DOUBLE) / CAST(sum(total_profit) OVER () AS DOUBLE) * 100 END AS share_pct
FROM t
"""


def auction_results_validation(lots: DataFrame, catalog: DataFrame, factors: DataFrame) -> DataFrame:
    """Priced lots with an unknown key, stored parts that miss their totals beyond rounding, or no ROI."""
    types = catalog.select("vehicle_type", F.lit(True).alias("_known_type"))
    conditions = factors.select("condition", F.lit(True).alias("_known_condition"))
    joined = join_dimension(join_dimension(lots, types, "vehicle_type"), conditions, "condition")
    parts = (F.col("bid_amount") + F.col("ga_sales_tax") + F.col("auction_fees") + F.col("transport_cost")
             + F.col("recon_cost") - F.col("total_cost"))
    profit_gap = F.col("market_value") - F.col("total_cost") - F.col("profit")
    flags = {
        "unknown_type": F.col("_known_type").isNull(),
        "unknown_condition": F.col("_known_condition").isNull(),
        "cost_mismatch": F.coalesce(F.abs(parts) > F.lit(Decimal("0.03")), F.lit(False)),
        "profit_mismatch": F.coalesce(F.abs(profit_gap) > F.lit(Decimal("0.01")), F.lit(False)),
        "missing_roi": F.col("roi_percent").isNull(),
    }
    any_flag = F.col("unknown_type") | F.col("unknown_condition") | F.col("cost_mismatch") | F.col("profit_mismatch") | F.col("missing_roi")
    return joined.withColumns(flags).filter(any_flag).select("auction_id", *flags)


AUCTION_RESULTS_VALIDATION_SQL = """
WITH f AS (
  SELECT a.auction_id, v.vehicle_type IS NULL AS unknown_type, c.condition IS NULL AS unknown_condition,
         coalesce(abs(a.bid_amount + a.ga_sales_tax + a.auction_fees + a.transport_cost + a.recon_cost - a.total_cost) > 0.03, false) AS cost_mismatch,
         coalesce(abs(a.market_value - a.total_cost - a.profit) > 0.01, false) AS profit_mismatch,
         a.roi_percent IS NULL AS missing_roi
  FROM auction_results a LEFT JOIN vehicle_catalog v ON a.vehicle_type = v.vehicle_type
  LEFT JOIN condition_factors c ON a.condition = c.condition)
SELECT * FROM f WHERE unknown_type OR unknown_condition OR cost_mismatch OR profit_mismatch OR missing_roi
"""
