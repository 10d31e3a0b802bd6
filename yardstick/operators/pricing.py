"""Pricing auction lots: market value, acquisition costs, profit and ROI.

Everything is exact decimal arithmetic on the unrounded parts; only the final nine money and
ROI values are rounded, half to even, to cents. The two lookups are joins to small dimensions.
"""

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from yardstick.functions.joins import join_dimension
from yardstick.functions.rounding import half_even_ratio, to_money
from yardstick.operators.lots import LATEST_LOTS_SQL

# Georgia sales tax and auction fee rates, both charged on the winning bid.
TAX_RATE = Decimal("0.065")
FEE_RATE = Decimal("0.06")

# Value factor of each vehicle condition relative to Excellent.
CONDITION_FACTORS = {"Excellent": Decimal("1.00"), "Good": Decimal("0.85"), "Fair": Decimal("0.70"), "Poor": Decimal("0.50")}

EXACT = DecimalType(20, 5)
PRICED_COLUMNS = [
    "auction_id", "vehicle_type", "condition", "market_value", "bid_amount", "ga_sales_tax", "auction_fees",
    "transport_cost", "recon_cost", "total_cost", "profit", "roi_percent", "received_at",
]


def _rate(rate) -> Column:
    return F.lit(rate if isinstance(rate, Decimal) else Decimal(str(rate)))


def market_valuation(lots: DataFrame, catalog: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``market_value`` = base value of the type × factor of the condition, exact (DECIMAL(19,4)).

    Both keys match exactly; an unknown or null type or condition keeps the lot with a null value.
    """
    base = catalog.select("vehicle_type", F.col("base_value").alias("_base_value"))
    factor = factors.select("condition", F.col("factor").alias("_factor"))
    valued = join_dimension(join_dimension(lots, base, "vehicle_type"), factor, "condition")
    return valued.withColumn("market_value", (F.col("_base_value") * F.col("_factor")).cast(DecimalType(19, 4))).drop(
        "_base_value", "_factor"
    )


def acquisition_costs(lots: DataFrame, tax_rate=TAX_RATE, fee_rate=FEE_RATE) -> DataFrame:
    """Add sales tax and auction fees on the bid, and the total acquisition cost, all unrounded."""
    bid = F.col("bid_amount")
    tax = (bid * _rate(tax_rate)).cast(EXACT)
    fees = (bid * _rate(fee_rate)).cast(EXACT)
    total = (bid + tax + fees + F.col("transport_cost") + F.col("recon_cost")).cast(EXACT)
    return lots.withColumns({"ga_sales_tax": tax, "auction_fees": fees, "total_cost": total})


def profit_and_roi(costed: DataFrame) -> DataFrame:
    """Add ``profit`` and ``roi_percent`` from the exact parts, then round all nine measures to cents.

    ROI is 100 × profit / total cost when the cost is positive and 0 when it is not; it is rounded
    from the exact ratio, never from a rounded profit or cost.
    """
    profit = F.col("market_value") - F.col("total_cost")
    cost = F.col("total_cost")
    roi = (
        F.when(profit.isNull() | cost.isNull(), F.lit(None))
        .when(cost > 0, half_even_ratio(profit * 100, cost, 2))
        .otherwise(F.lit(Decimal("0.00")))
    )
    return costed.withColumns(
        {
            "roi_percent": roi.cast(DecimalType(14, 2)),
            "profit": to_money(profit),
            "market_value": to_money(F.col("market_value")),
            "bid_amount": to_money(F.col("bid_amount")),
            "ga_sales_tax": to_money(F.col("ga_sales_tax")),
            "auction_fees": to_money(F.col("auction_fees")),
            "transport_cost": to_money(F.col("transport_cost")),
            "recon_cost": to_money(F.col("recon_cost")),
            "total_cost": to_money(F.col("total_cost")),
        }
    )


def price_lots(lots: DataFrame, catalog: DataFrame, factors: DataFrame, tax_rate=TAX_RATE, fee_rate=FEE_RATE) -> DataFrame:
    """Price raw lots into the priced-lots table: one row per input row, in priced-lots column order."""
    priced = profit_and_roi(acquisition_costs(market_valuation(lots, catalog, factors), tax_rate, fee_rate))
    ordered = [c for c in PRICED_COLUMNS if c in priced.columns]
    extra = [c for c in lots.columns if c not in PRICED_COLUMNS]
    return priced.select(*ordered, *extra)


def max_bid_for_roi(lots: DataFrame, catalog: DataFrame, factors: DataFrame, min_roi: Decimal = Decimal(15), tax_rate=TAX_RATE,
                    fee_rate=FEE_RATE) -> DataFrame:
    """The highest bid at which each lot's rounded ROI is still above ``min_roi``, and the room it leaves above the present bid.

    The pricing formula is turned round in whole numbers. A rounded ROI is above ``min_roi`` from the middle between two
    hundredths on; the middle itself rounds to the even one. The bid is null if none will do, or if a part is unknown.
    """
    places = 10**5
    hundredths = int((min_roi * 100).to_integral_value(ROUND_FLOOR))
    # ROI > T in hundredths: value * 20000 > cost * (20001 + 2T), or equal to it where T is odd and the middle is rounded up.
    ratio, spare = 20001 + 2 * hundredths, 1 - hundredths % 2
    bid_cost = (1 + Decimal(str(tax_rate)) + Decimal(str(fee_rate))) * places / 100
    if ratio <= 0 or bid_cost % 1:
        raise ValueError("the ROI must be above -100 and the rates must have at most three decimal places")
    whole = lambda amount: (amount * F.lit(places)).cast(DecimalType(30, 0))
    other_costs = whole(F.col("transport_cost") + F.col("recon_cost"))
    room = (whole(F.col("market_value")) * F.lit(20000) - F.lit(spare)).cast(DecimalType(38, 0)) - other_costs * F.lit(ratio)
    cents = F.call_function("div", room.cast(DecimalType(38, 0)), F.lit(int(bid_cost) * ratio).cast(DecimalType(20, 0)))
    good = (room >= 0) & (cents * F.lit(int(bid_cost)) + other_costs > 0)
    bid = F.when(good, (cents.cast(DecimalType(20, 0)) * F.lit(Decimal("0.01"))).try_cast(DecimalType(14, 2)))
    return market_valuation(lots, catalog, factors).withColumn("max_bid", bid).select(
        "auction_id", "bid_amount", "max_bid", (F.col("max_bid") - F.col("bid_amount")).cast(DecimalType(15, 2)).alias("headroom"))


MARKET_VALUATION_SQL = """
SELECT l.auction_id, l.received_at, l.vehicle_type, l.condition, CAST(v.base_value * f.factor AS DECIMAL(19,4)) AS market_value
FROM lots l LEFT JOIN vehicle_catalog v ON l.vehicle_type = v.vehicle_type LEFT JOIN condition_factors f ON l.condition = f.condition
"""

ACQUISITION_COSTS_SQL = """
SELECT auction_id, received_at,
       CAST(bid_amount * 0.065 AS DECIMAL(20,5)) AS ga_sales_tax,
       CAST(bid_amount * 0.06 AS DECIMAL(20,5)) AS auction_fees,
       CAST(bid_amount + bid_amount * 0.065 + bid_amount * 0.06 + transport_cost + recon_cost AS DECIMAL(20,5)) AS total_cost
FROM lots
"""


def _half_even_sql(num: str, den: str) -> str:
    q = f"(abs({num}) // ({den}))"
    r = f"(abs({num}) % ({den}))"
    return (f"(sign({num}) * ({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) "
            f"THEN 1 ELSE 0 END))")


# Exact pricing in DuckDB with integer arithmetic in units of 1e-5 (the scale of the exact tax).
_UNITS = """
  SELECT l.*, CAST(round(v.base_value * f.factor * 100000) AS HUGEINT) AS mv_u,
         CAST(bid_amount * 100000 AS HUGEINT) AS bid_u,
         CAST(bid_amount * 6500 AS HUGEINT) AS tax_u,
         CAST(bid_amount * 6000 AS HUGEINT) AS fee_u,
         CAST(bid_amount * 100000 AS HUGEINT) + CAST(bid_amount * 6500 AS HUGEINT) + CAST(bid_amount * 6000 AS HUGEINT)
           + CAST(transport_cost * 100000 AS HUGEINT) + CAST(recon_cost * 100000 AS HUGEINT) AS tot_u
  FROM {source} l LEFT JOIN vehicle_catalog v ON l.vehicle_type = v.vehicle_type
  LEFT JOIN condition_factors f ON l.condition = f.condition
"""


def _cents(units: str) -> str:
    return f"CAST(CAST({_half_even_sql(units, '1000')} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(14,2))"


def pricing_sql(source: str) -> str:
    """DuckDB statement that prices the rows of ``source`` (a lots-shaped relation) exactly."""
    roi_units = _half_even_sql("(mv_u - tot_u) * 10000", "tot_u")
    return f"""
WITH u AS ({_UNITS.format(source=source)})
SELECT auction_id, vehicle_type, condition, {_cents('mv_u')} AS market_value, bid_amount,
       {_cents('tax_u')} AS ga_sales_tax, {_cents('fee_u')} AS auction_fees, transport_cost, recon_cost,
       {_cents('tot_u')} AS total_cost, {_cents('mv_u - tot_u')} AS profit,
       CASE WHEN mv_u IS NULL OR tot_u IS NULL THEN NULL
            WHEN tot_u > 0 THEN CAST(CAST({roi_units} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(14,2))
            ELSE CAST(0 AS DECIMAL(14,2)) END AS roi_percent,
       received_at
FROM u
"""


AUCTION_PRICING_SQL = pricing_sql("lots")
PRICED_CURRENT_LOTS_SQL = pricing_sql(LATEST_LOTS_SQL)
