"""The portfolio of lots over time, and which lots to buy for a limited budget."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from yardstick.functions.clock import calendar_day
from yardstick.operators.lots import LOT_COLUMNS
from yardstick.operators.pricing import AUCTION_PRICING_SQL, price_lots

TOTALS = {"total_bid": "bid_amount", "total_market_value": "market_value", "total_cost": "total_cost", "total_profit": "profit"}


def portfolio_by_day(lots: DataFrame, catalog: DataFrame, factors: DataFrame) -> DataFrame:
    """Per calendar day, from the first arrival to the last: lots held and their totals as known at the day's end.

    Each lot counts with the last version received by then. A day's arrivals are reduced to one version per lot and to what it
    changes in the totals; the totals are then summed up over a table with one row per day.
    """
    others = [name for name in LOT_COLUMNS if name != "auction_id"]
    last = (
        lots.groupBy("auction_id", calendar_day("received_at").alias("day"))
        .agg(F.max_by(F.struct(*others), "received_at").alias("_last")).select("auction_id", "day", "_last.*")
    )
    held = price_lots(last, catalog, factors).select(
        "auction_id", "day", F.lit(1).alias("lots"), *[F.coalesce(F.col(of), F.lit(0)).alias(name) for name, of in TOTALS.items()])
    names = ["lots", *TOTALS]
    before = F.lag(F.struct(*names)).over(Window.partitionBy("auction_id").orderBy("day"))
    changes = held.withColumn("_before", before).groupBy("day").agg(
        *[F.sum(F.col(name) - F.coalesce(F.col(f"_before.{name}"), F.lit(0))).alias(name) for name in names])
    days = changes.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.orderBy("day")
    return days.join(changes, "day", "left").select(
        "day", F.sum("lots").over(so_far).alias("lots"), *[F.sum(name).over(so_far).cast(DecimalType(24, 2)).alias(name) for name in TOTALS])


PORTFOLIO_BY_DAY_SQL = f"""
WITH p AS ({AUCTION_PRICING_SQL}),
d AS (SELECT CAST(unnest(generate_series(CAST(min(received_at) AS DATE), CAST(max(received_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM lots),
v AS (SELECT d.day, p.* FROM d JOIN p ON CAST(p.received_at AS DATE) <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.day, auction_id ORDER BY received_at DESC) = 1)
SELECT day, count(*) AS lots, {', '.join(f"CAST(coalesce(sum({of}), 0) AS DECIMAL(24,2)) AS {name}" for name, of in TOTALS.items())}
FROM v GROUP BY day
"""


def by_return(lots: DataFrame) -> DataFrame:
    """Lots (auction_id, total_cost, profit and more) that earn a profit, in slices of falling profit per cost.

    ``slice`` numbers them in that order; a slice is one task's share, so its size is bounded however many lots earn alike. Store
    the result before use, as Spark may draw other bounds when it computes it again.
    """
    earning = lots.where("total_cost > 0 and profit > 0").withColumn("_return", F.col("profit") / F.col("total_cost"))
    return earning.repartitionByRange(F.desc("_return"), "auction_id").withColumn("slice", F.spark_partition_id())


def affordable(sliced: DataFrame, share: Decimal) -> DataFrame:
    """The lots to buy for ``share`` of what all lots of ``by_return`` cost: those of highest return that fit one after another.

    They earn at most the profit of one lot less than the best that the budget could earn if lots could be bought in part.
    Only the slice in which the budget runs out is looked at lot by lot.
    """
    slices = sliced.groupBy("slice").agg(F.sum("total_cost").alias("_cost"))
    in_order = Window.orderBy("slice")
    slices = slices.select("slice", F.sum("_cost").over(in_order).alias("_upto"), "_cost",
                           (F.sum("_cost").over(Window.partitionBy()) * F.lit(share)).alias("_budget"))
    whole = sliced.join(slices.where("_upto <= _budget").select("slice"), "slice", "left_semi").drop("slice", "_return")
    cut = sliced.join(slices.where("_upto > _budget and _upto - _cost < _budget"), "slice")
    spent = F.sum("total_cost").over(Window.partitionBy("slice").orderBy(F.desc("_return"), "auction_id"))
    cut = cut.withColumn("_spent", F.col("_upto") - F.col("_cost") + spent).where("_spent <= _budget")
    return whole.unionByName(cut.select(*whole.columns))
