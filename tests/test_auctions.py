import pytest

from oracle import assert_same, duck
from yardstick.operators import deals as d
from yardstick.operators import lots as lo
from yardstick.operators import pricing as p
from yardstick.plans import auction_queries as q

CASES = [
    ("market_valuation", p.MARKET_VALUATION_SQL, False),
    ("acquisition_costs", p.ACQUISITION_COSTS_SQL, False),
    ("priced_lots", p.AUCTION_PRICING_SQL, False),
    ("priced_current_lots", p.PRICED_CURRENT_LOTS_SQL, False),
    ("lot_revision_history", lo.LOT_REVISION_HISTORY_SQL, False),
    ("lot_intake_by_month", lo.LOT_INTAKE_BY_MONTH_SQL, False),
    ("select_segment", d.SELECT_SEGMENT_SQL, False),
    ("segment_summary", d.SEGMENT_SUMMARY_SQL, False),
    ("segment_by_condition", d.SEGMENT_BY_CONDITION_SQL, True),
    ("portfolio_summary", d.PORTFOLIO_SUMMARY_SQL, False),
    ("deal_counts", d.DEAL_COUNTS_SQL, False),
    ("best_deals", d.BEST_DEALS_SQL, True),
    ("top_deals", d.TOP_DEALS_SQL, True),
    ("losing_deals", d.LOSING_DEALS_SQL, True),
    ("worst_deals", d.WORST_DEALS_SQL, True),
    ("lots_by_roi", d.LOTS_BY_ROI_SQL, True),
    ("deal_preview", d.DEAL_PREVIEW_SQL, True),
    ("roi_by_type", d.ROI_BY_TYPE_SQL, True),
    ("roi_by_condition", d.ROI_BY_CONDITION_SQL, True),
    ("type_condition_matrix", d.TYPE_CONDITION_MATRIX_SQL, False),
    ("best_deals_per_type", d.BEST_DEALS_PER_TYPE_SQL, False),
    ("roi_bands", d.ROI_BANDS_SQL, False),
    ("profit_share_by_type", d.PROFIT_SHARE_BY_TYPE_SQL, False),
    ("auction_results_validation", d.AUCTION_RESULTS_VALIDATION_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql, ordered):
    df = getattr(q, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql, ordered=ordered)



def test_pricing_equals_decimal_arithmetic(spark, tables_dir):
    """Every priced row against Python's exact decimal arithmetic with half-even rounding."""
    import os
    from decimal import ROUND_HALF_EVEN, Decimal

    import pyarrow.parquet as pq

    def cents(x):
        return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)

    base = {r["vehicle_type"]: r["base_value"] for r in pq.read_table(os.path.join(tables_dir, "vehicle_catalog.parquet")).to_pylist()}
    factor = {r["condition"]: r["factor"] for r in pq.read_table(os.path.join(tables_dir, "condition_factors.parquet")).to_pylist()}
    want = []
    for r in pq.read_table(os.path.join(tables_dir, "lots.parquet")).to_pylist():
        bid, tr, rc = r["bid_amount"], r["transport_cost"], r["recon_cost"]
        mv = base[r["vehicle_type"]] * factor[r["condition"]] if r["vehicle_type"] in base and r["condition"] in factor else None
        tax = bid * Decimal("0.065") if bid is not None else None
        fees = bid * Decimal("0.06") if bid is not None else None
        total = bid + tax + fees + tr + rc if None not in (bid, tr, rc) else None
        profit = mv - total if None not in (mv, total) else None
        if profit is None or total is None:
            roi = None
        elif total > 0:
            roi = cents(Decimal(100) * profit / total)
        else:
            roi = Decimal("0.00")
        want.append((r["auction_id"], cents(mv), cents(tax), cents(fees), cents(total), cents(profit), roi, r["received_at"]))
    got = [(r.auction_id, r.market_value, r.ga_sales_tax, r.auction_fees, r.total_cost, r.profit, r.roi_percent, r.received_at)
           for r in q.priced_lots(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_price_drift_compares_neighbouring_months(spark):
    from datetime import date, datetime
    from decimal import Decimal

    from yardstick import schemas
    from yardstick.operators.lots import lot_price_drift

    versions = [
        (1, "A", "Good", "10.00", datetime(2026, 10, 5)), (1, "A", "Good", "10.01", datetime(2026, 11, 2)),  # stays in October
        (2, "A", "Good", "10.02", datetime(2026, 10, 6)), (2, "A", "Good", "10.02", datetime(2026, 10, 6)),
        (3, "A", "Good", "0.00", datetime(2026, 11, 1)), (4, "A", "Good", "5.00", datetime(2026, 12, 1)),
        (5, "A", None, "7.00", datetime(2026, 12, 1)), (6, "B", "Good", None, datetime(2026, 12, 1)),
    ]
    rows = [(i, kind, condition, bid and Decimal(bid), None, None, at) for i, kind, condition, bid, at in versions]
    found = lot_price_drift(spark.createDataFrame(rows, schemas.LOTS)).orderBy("month").collect()
    assert [(r.month, r.lots, str(r.mean_bid), r.bid_change, r.change_pct) for r in found] == [
        (date(2026, 10, 1), 2, "10.02", None, None), (date(2026, 11, 1), 1, "0.00", Decimal("-10.02"), -100.0),
        (date(2026, 12, 1), 1, "5.00", Decimal("5.00"), None)]
