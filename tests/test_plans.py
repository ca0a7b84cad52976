"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, and
no single-partition exchange except over bounded tables."""

import os
import re

import pytest

from hisaab.plans import budget, ledger, market, portfolio, splits

REPORTS = [
    ledger.period_ledger, ledger.fiscal_year_totals, ledger.monthly_type_totals,
    ledger.ledger_validation, ledger.category_totals, ledger.category_shares,
    ledger.category_breakdown, ledger.dashboard_breakdowns, ledger.dashboard_kpis,
    ledger.month_across_years_totals, ledger.categories_by_type, ledger.fiscal_year_list,
    ledger.format_money_report, ledger.platform_category_mix, ledger.back_dated_restatements,
    ledger.expense_percentiles, ledger.duplicate_submission_flags,
    splits.pending_debts, splits.amount_owed, splits.owed_by_counterparty, splits.counterparties,
    budget.budget_matrix_typed, budget.budget_month_view, budget.filter_budget_month,
    budget.budget_duplicate_keys, budget.budget_vs_actual,
    portfolio.portfolio_trades, portfolio.portfolio_holdings, portfolio.trade_tag_rejects,
    portfolio.base_symbols, portfolio.quote_symbols, portfolio.resolve_names,
    portfolio.resolve_prices, portfolio.holdings_valuation, portfolio.portfolio_value_history,
    market.fund_feed_rejects, market.fund_directory, market.equity_directory,
    market.feed_key_conflicts, market.price_day_conflicts, market.latest_close,
    market.daily_price_calendar, market.benchmark_daily_series,
]
# Reports whose only single-partition exchange is over one row per output
# partition (global positions of picker labels).
BOUNDED_SINGLE_PARTITION = {"fund_directory", "equity_directory"}


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_plan_shape(spark, data_dir, report):
    plan = report(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad
    if report.__name__ not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan


def test_ledger_scan_reads_only_needed_columns(spark, data_dir):
    df = ledger.fiscal_year_totals(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == [
        "amount", "owner_id", "seq", "txn_date", "type"]


def test_period_filter_reaches_the_scan_side(spark, data_dir):
    df = ledger.dashboard_breakdowns(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The fiscal-year filter is applied before the de-duplication aggregate.
    lowest_aggregate = plan.rindex("Aggregate [")
    assert "FY 2025-26" in plan[lowest_aggregate:]
