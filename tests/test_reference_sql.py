"""Every report with reference SQL returns the same rows as that SQL in DuckDB,
on the sf0.01 tables and on the small tables with nulls and repeated keys."""

import os

import pytest

from hisaab.plans import (budget, budget_sql, ledger, ledger_sql, market, market_sql, portfolio,
                          portfolio_sql, registers, registers_sql, splits, splits_sql)
from tests.compare import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql

CASES = {
    "clean_ledger": (ledger.clean_ledger_table, ledger_sql.CLEAN_LEDGER),
    "period_ledger": (ledger.period_ledger, ledger_sql.PERIOD_LEDGER),
    "fiscal_year_totals": (ledger.fiscal_year_totals, ledger_sql.FISCAL_YEAR_TOTALS),
    "monthly_type_totals": (ledger.monthly_type_totals, ledger_sql.MONTHLY_TYPE_TOTALS),
    "ledger_validation": (ledger.ledger_validation, ledger_sql.LEDGER_VALIDATION),
    "category_totals": (ledger.category_totals, ledger_sql.CATEGORY_TOTALS),
    "category_shares": (ledger.category_shares, ledger_sql.CATEGORY_SHARES),
    "category_breakdown": (ledger.category_breakdown, ledger_sql.CATEGORY_BREAKDOWN),
    "dashboard_breakdowns": (ledger.dashboard_breakdowns, ledger_sql.DASHBOARD_BREAKDOWNS),
    "dashboard_kpis": (ledger.dashboard_kpis, ledger_sql.DASHBOARD_KPIS),
    "month_across_years_totals": (ledger.month_across_years_totals,
                                  ledger_sql.MONTH_ACROSS_YEARS_TOTALS),
    "categories_by_type": (ledger.categories_by_type, ledger_sql.CATEGORIES_BY_TYPE),
    "fiscal_year_list": (ledger.fiscal_year_list, ledger_sql.FISCAL_YEAR_LIST),
    "format_money_report": (ledger.format_money_report, ledger_sql.FORMAT_MONEY_REPORT),
    "back_dated_restatements": (ledger.back_dated_restatements,
                                ledger_sql.BACK_DATED_RESTATEMENTS),
    "platform_category_mix": (ledger.platform_category_mix, ledger_sql.PLATFORM_CATEGORY_MIX),
    "clean_splits": (splits.clean_splits_table, splits_sql.CLEAN_SPLITS),
    "pending_debts": (splits.pending_debts, splits_sql.PENDING_DEBTS),
    "amount_owed": (splits.amount_owed, splits_sql.AMOUNT_OWED),
    "owed_by_counterparty": (splits.owed_by_counterparty, splits_sql.OWED_BY_COUNTERPARTY),
    "counterparties": (splits.counterparties, splits_sql.COUNTERPARTIES),
    "add_splits": (splits.add_splits, splits_sql.ADD_SPLITS),
    "budget_matrix_typed": (budget.budget_matrix_typed, budget_sql.BUDGET_MATRIX_TYPED),
    "budget_long_form": (budget.budget_long_form, budget_sql.BUDGET_LONG_FORM),
    "budget_month_view": (budget.budget_month_view, budget_sql.BUDGET_MONTH_VIEW),
    "filter_budget_month": (budget.filter_budget_month, budget_sql.FILTER_BUDGET_MONTH),
    "budget_duplicate_keys": (budget.budget_duplicate_keys, budget_sql.BUDGET_DUPLICATE_KEYS),
    "budget_vs_actual": (budget.budget_vs_actual, budget_sql.BUDGET_VS_ACTUAL),
    "budget_upsert": (budget.budget_upsert, budget_sql.BUDGET_UPSERT),
    "portfolio_trades": (portfolio.portfolio_trades, portfolio_sql.PORTFOLIO_TRADES),
    "portfolio_holdings": (portfolio.portfolio_holdings, portfolio_sql.PORTFOLIO_HOLDINGS),
    "trade_tag_rejects": (portfolio.trade_tag_rejects, portfolio_sql.TRADE_TAG_REJECTS),
    "base_symbols": (portfolio.base_symbols, portfolio_sql.BASE_SYMBOLS),
    "quote_symbols": (portfolio.quote_symbols, portfolio_sql.QUOTE_SYMBOLS),
    "record_sales": (portfolio.record_sales, portfolio_sql.RECORD_SALES),
    "resolve_names": (portfolio.resolve_names, portfolio_sql.RESOLVE_NAMES),
    "resolve_prices": (portfolio.resolve_prices, portfolio_sql.RESOLVE_PRICES),
    "holdings_valuation": (portfolio.holdings_valuation, portfolio_sql.HOLDINGS_VALUATION),
    "fund_nav_ingest": (market.fund_nav_ingest, market_sql.FUND_NAV_INGEST),
    "fund_feed_rejects": (market.fund_feed_rejects, market_sql.FUND_FEED_REJECTS),
    "fund_directory": (market.fund_directory, market_sql.FUND_DIRECTORY),
    "equity_master_ingest": (market.equity_master_ingest, market_sql.EQUITY_MASTER_INGEST),
    "equity_directory": (market.equity_directory, market_sql.EQUITY_DIRECTORY),
    "feed_key_conflicts": (market.feed_key_conflicts, market_sql.FEED_KEY_CONFLICTS),
    "price_history_ingest": (market.price_history_ingest, market_sql.PRICE_HISTORY_INGEST),
    "price_day_conflicts": (market.price_day_conflicts, market_sql.PRICE_DAY_CONFLICTS),
    "latest_close": (market.latest_close, market_sql.LATEST_CLOSE),
    "daily_price_calendar": (market.daily_price_calendar, market_sql.DAILY_PRICE_CALENDAR),
    "benchmark_daily_series": (market.benchmark_daily_series, market_sql.BENCHMARK_DAILY_SERIES),
    "append_transactions": (registers.append_transactions, registers_sql.APPEND_TRANSACTIONS),
    "add_goals": (registers.add_goals, registers_sql.ADD_GOALS),
    "replace_cards": (registers.replace_cards, registers_sql.REPLACE_CARDS),
    "replace_subscriptions": (registers.replace_subscriptions, registers_sql.REPLACE_SUBSCRIPTIONS),
    "load_workbook_counts": (registers.load_workbook_counts, registers_sql.LOAD_WORKBOOK_COUNTS),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duckdb_over(folder)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_sql(con, sql))
