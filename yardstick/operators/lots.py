"""Lot revisions: the current version of each lot, revision histories, and merging arrivals.

The latest version per lot is a ``max_by`` aggregation, which Spark combines partially on each
partition before shuffling, so a lot revised or re-delivered many times is reduced early.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.rounding import exact_mean

LOT_COLUMNS = ["auction_id", "vehicle_type", "condition", "bid_amount", "transport_cost", "recon_cost", "received_at"]


def latest_versions(lots: DataFrame, key: str = "auction_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (rows tying on both are identical)."""
    others = [c for c in lots.columns if c != key]
    latest = lots.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def merge_latest(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge arriving lot versions into a current-lots table: a later version replaces, a new lot is
    inserted, an older or repeated version changes nothing. Merging is order-free and idempotent."""
    return latest_versions(current.unionByName(arriving))


LATEST_LOTS_SQL = """
(SELECT auction_id, vehicle_type, condition, bid_amount, transport_cost, recon_cost, received_at
 FROM lots QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY received_at DESC) = 1)
"""
LOT_REVISION_UPSERT_SQL = f"SELECT * FROM {LATEST_LOTS_SQL}"


def _listed_name(lots: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """Add ``_<column>``: the listed name that the text in ``column`` stands for, null if there is none or more than one.

    An equal name comes first. Otherwise one must be equal once both are in small letters and free of outer spaces.
    """
    plain = lambda name: F.lower(F.trim(name))
    names = listed.groupBy(plain(F.col(column)).alias("_plain")).agg(F.collect_set(column).alias("_names"))
    text = F.col(column)
    name = F.when(F.array_contains("_names", text), text).when(F.size("_names") == 1, F.get("_names", F.lit(0)))
    return (
        lots.join(names, plain(text) == F.col("_plain"), "left").withColumn(f"_{column}", name).drop("_plain", "_names")
    )


def repaired_lots(lots: DataFrame, catalog: DataFrame, factors: DataFrame) -> DataFrame:
    """Every lot row with ``valued``: whether its type and condition both stand for listed ones.

    Those rows get the listed spelling; all others stay as they are. No other column changes.
    """
    matched = _listed_name(_listed_name(lots, catalog, "vehicle_type"), factors, "condition")
    matched = matched.withColumn("valued", F.col("_vehicle_type").isNotNull() & F.col("_condition").isNotNull())
    names = {name: F.when(F.col("valued"), F.col(f"_{name}")).otherwise(F.col(name)) for name in ("vehicle_type", "condition")}
    return matched.withColumns(names).select(*lots.columns, "valued")


# One lookup per text, by its exact spelling or by the only listed name it may stand for.
CLEAN_LOTS_SQL = """
WITH v AS (SELECT t, coalesce((SELECT vehicle_type FROM vehicle_catalog WHERE vehicle_type = t),
             (SELECT CASE WHEN count(*) = 1 THEN min(vehicle_type) END FROM vehicle_catalog WHERE lower(trim(vehicle_type)) = lower(trim(t)))) AS name
           FROM (SELECT DISTINCT vehicle_type AS t FROM lots)),
c AS (SELECT t, coalesce((SELECT condition FROM condition_factors WHERE condition = t),
             (SELECT CASE WHEN count(*) = 1 THEN min(condition) END FROM condition_factors WHERE lower(trim(condition)) = lower(trim(t)))) AS name
           FROM (SELECT DISTINCT condition AS t FROM lots))
SELECT auction_id, v.name AS vehicle_type, c.name AS condition, bid_amount, transport_cost, recon_cost, received_at
FROM lots JOIN v ON lots.vehicle_type = v.t JOIN c ON lots.condition = c.t WHERE v.name IS NOT NULL AND c.name IS NOT NULL
"""


def lot_revision_history(lots: DataFrame) -> DataFrame:
    """Per lot with at least two distinct arrival times: versions, first and last arrival and bid, bid change."""
    versions = lots.select("auction_id", "received_at", "bid_amount").dropDuplicates(["auction_id", "received_at"])
    return (
        versions.groupBy("auction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min_by("bid_amount", "received_at").alias("first_bid"),
            F.max_by("bid_amount", "received_at").alias("last_bid"),
        )
        .filter(F.col("versions") >= 2)
        .withColumn("bid_change", F.col("last_bid") - F.col("first_bid"))
    )


LOT_REVISION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (auction_id, received_at) auction_id, received_at, bid_amount FROM lots)
SELECT auction_id, count(*) AS versions, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_min_null(bid_amount, received_at) AS first_bid, arg_max_null(bid_amount, received_at) AS last_bid,
       CAST(arg_max_null(bid_amount, received_at) - arg_min_null(bid_amount, received_at) AS DECIMAL(15,2)) AS bid_change
FROM v GROUP BY auction_id HAVING count(*) >= 2
"""


def lot_intake_by_month(lots: DataFrame) -> DataFrame:
    """Per calendar month of arrival: lot versions received (copies once), distinct lots, versions
    that revise a lot already seen earlier, and the total bid of the versions received."""
    versions = lots.select("auction_id", "received_at", "bid_amount").dropDuplicates(["auction_id", "received_at"])
    first_seen = versions.groupBy("auction_id").agg(F.min("received_at").alias("_first"))
    month = F.trunc(F.to_date("received_at"), "month")
    return (
        versions.join(first_seen, "auction_id")
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("auction_id").alias("lots"),
            F.count_if(F.col("received_at") > F.col("_first")).alias("revisions"),
            F.coalesce(F.sum("bid_amount"), F.lit(Decimal("0.00"))).alias("total_bid"),
        )
    )


LOT_INTAKE_BY_MONTH_SQL = """
WITH v AS (SELECT DISTINCT ON (auction_id, received_at) auction_id, received_at, bid_amount FROM lots),
f AS (SELECT auction_id, min(received_at) AS first_at FROM v GROUP BY auction_id)
SELECT CAST(date_trunc('month', v.received_at) AS DATE) AS month, count(*) AS versions, count(DISTINCT v.auction_id) AS lots,
       count(*) FILTER (WHERE v.received_at > f.first_at) AS revisions, coalesce(sum(bid_amount), 0) AS total_bid
FROM v JOIN f ON v.auction_id = f.auction_id GROUP BY 1
"""


def lot_price_drift(lots: DataFrame) -> DataFrame:
    """Per vehicle type, condition and month of first arrival: lots, their mean latest bid, and its change
    from the month before. Lots without a type, condition or bid in their latest version are left out."""
    keys = ["vehicle_type", "condition"]
    means = (
        lots.groupBy("auction_id")
        .agg(F.max_by(F.struct(*keys, "bid_amount"), "received_at").alias("_latest"),
             F.trunc(F.min("received_at").cast("date"), "month").alias("month"))
        .select("_latest.*", "month")
        .dropna(subset=[*keys, "bid_amount"])
        .groupBy(*keys, "month")
        .agg(F.count(F.lit(1)).alias("lots"), exact_mean("bid_amount").alias("mean_bid"))
    )
    before = means.select(*keys, F.add_months("month", 1).alias("month"), F.col("mean_bid").alias("previous_mean_bid"))
    change = (F.col("mean_bid") - F.col("previous_mean_bid")).cast("decimal(15,2)")
    return (
        means.join(before, [*keys, "month"], "left")
        .withColumn("bid_change", change)
        .withColumn("change_pct", F.try_divide(100 * F.col("bid_change").cast("double"), F.col("previous_mean_bid").cast("double")))
    )
