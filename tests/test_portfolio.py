"""The portfolio over time, and what a budget buys."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from oracle import assert_same, duck
from yardstick.operators import job_changes, portfolio
from yardstick.plans import auction_queries, table_jobs
from yardstick.schemas import JOB_RUNS, RUN_PLAN
from yardstick.sources.tables import read_table


def test_portfolio_by_day_matches_sql(spark, tables_dir):
    assert_same(auction_queries.portfolio_by_day(spark, tables_dir), duck(tables_dir), portfolio.PORTFOLIO_BY_DAY_SQL)


def _best_in_parts(lots, budget):
    """What the budget earns if the last lot may be bought in part."""
    earned = Fraction(0)
    for cost, profit in sorted(lots, key=lambda lot: Fraction(lot[1]) / Fraction(lot[0]), reverse=True):
        part = min(Fraction(1), budget / Fraction(cost))
        earned, budget = earned + part * Fraction(profit), budget - part * Fraction(cost)
    return earned


def _check(lots, bought, share):
    lots = [(row.total_cost, row.profit) for row in lots if row.total_cost and row.profit and row.total_cost > 0 and row.profit > 0]
    budget = Fraction(share) * sum(Fraction(cost) for cost, _ in lots)
    assert sum(row.total_cost for row in bought) <= budget
    assert sum(row.profit for row in bought) >= _best_in_parts(lots, budget) - max((Fraction(profit) for _, profit in lots), default=0)


def test_plan_earns_nearly_the_most(spark, tables_dir):
    lots = {row.auction_id: row for row in read_table(spark, tables_dir, "auction_results").collect()}
    bought = table_jobs.purchase_plan(spark, tables_dir).collect()
    assert bought and len({row.auction_id for row in bought}) == len(bought)
    assert all(row == tuple(lots[row.auction_id][name] for name in row.__fields__) for row in bought)
    _check(lots.values(), bought, "0.25")


@pytest.mark.parametrize("share", ["0", "0.1", "0.5", "1"])
def test_plan_among_lots_of_equal_return(spark, tmp_path, share):
    rows = [(i, Decimal(100), Decimal(10)) for i in range(500)] + [(900, Decimal(0), Decimal(5)), (901, Decimal(5), None), (902, Decimal(5), Decimal(-1))]
    lots = spark.createDataFrame(rows, "auction_id long, total_cost decimal(14,2), profit decimal(14,2)")
    portfolio.by_return(lots).write.parquet(f"{tmp_path}/lots")
    bought = portfolio.affordable(spark.read.parquet(f"{tmp_path}/lots"), Decimal(share)).collect()
    assert len(bought) == int(500 * Decimal(share))
    _check(lots.collect(), bought, share)


def test_incident_goes_on_past_midnight_until_the_gap_is_longer(spark):
    times = [(1, 23, 50), (2, 0, 5), (2, 0, 20), (2, 0, 36), (4, 12, 0)]
    rows = [(i, None, None, datetime(2026, 10, day, hour, minute), i % 2, None, None, "Failed", 1, 0, f"error {i}", datetime(2026, 10, 9))
            for i, (day, hour, minute) in enumerate(times)]
    plan = spark.createDataFrame([(i, "a", None) for i in range(5)], RUN_PLAN)
    found = job_changes.failure_incidents(spark.createDataFrame(rows + rows[:2], JOB_RUNS), plan).orderBy("started_at").collect()
    assert [(row.started_at, row.failures, row.jobs, row.first_message) for row in found] == [
        (rows[0][3], 3, 2, "error 0"), (rows[3][3], 1, 1, "error 3"), (rows[4][3], 1, 1, "error 4")]
