"""Investment reports: trades, holdings, sales and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisaab.operators import market as market_ops
from hisaab.operators import gains, performance
from hisaab.operators import portfolio as ops
from hisaab.plans.common import (BENCHMARK_SYMBOL, HISTORY_START, REPORT_AS_OF, clean_ledger,
                                 daily_prices, equity_lookup, fund_lookup, held_tickers, trades)
from hisaab.plans.stored import save_form_rows
from hisaab.session import fresh_dir
from hisaab.sources import read_table


def portfolio_trades(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Trades extracted from tagged ledger notes."""
    return trades(spark, root, store)


def portfolio_holdings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Net quantity per household and ticker."""
    return ops.holdings(trades(spark, root, store))


def trade_tag_rejects(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Notes that look like trade tags but give no trade or no usable quantity."""
    return ops.trade_tag_rejects(clean_ledger(spark, root, ["details"], store))


def base_symbols(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Exchange-free base symbol per held ticker."""
    return ops.base_symbols(held_tickers(spark, root, store))


def quote_symbols(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quote-lookup symbol per held ticker."""
    return ops.quote_symbols(held_tickers(spark, root, store))


def record_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn sale forms into tagged income rows and append them to the ledger
    table ``target`` (skipping rows already stored); returns the submissions' rows."""
    rows = ops.record_sales(read_table(spark, root, "form_submissions"))
    return save_form_rows(spark, rows, target or fresh_dir(spark, "ledger"), "fy")


def capital_gains(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Realised gains of every sale, by the purchases it uses up, oldest first."""
    return gains.capital_gains(trades(spark, root, store))


def oversized_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale forms that are stored without an amount or note, as their figures are too large."""
    return ops.oversized_sales(read_table(spark, root, "form_submissions"))


def resolve_names(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Display name per held ticker."""
    return ops.resolve_names(held_tickers(spark, root, store), fund_lookup(spark, root),
                             equity_lookup(spark, root))


def resolve_prices(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF,
                   store: str | None = None) -> DataFrame:
    """Unit price per held ticker."""
    closes = market_ops.latest_close(daily_prices(spark, root), as_of)
    return ops.resolve_prices(held_tickers(spark, root, store), fund_lookup(spark, root), closes)


def holdings_valuation(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Every household's holdings with name, unit price and market value."""
    positions = ops.holdings(trades(spark, root, store))
    tickers = positions.select("ticker").distinct()
    closes = market_ops.latest_close(daily_prices(spark, root), as_of)
    funds = fund_lookup(spark, root)
    names = ops.resolve_names(tickers, funds, equity_lookup(spark, root))
    prices = ops.resolve_prices(tickers, funds, closes)
    return ops.holdings_valuation(positions, names, prices)


def portfolio_value_history(spark: SparkSession, root: str, start: str = HISTORY_START,
                            as_of: str = REPORT_AS_OF, store: str | None = None) -> DataFrame:
    """Daily market value of each household's holdings."""
    calendar = market_ops.daily_calendar(daily_prices(spark, root), as_of)
    return ops.portfolio_value_history(trades(spark, root, store), calendar, start, as_of)


def portfolio_performance(spark: SparkSession, root: str, start: str = HISTORY_START,
                          as_of: str = REPORT_AS_OF, store: str | None = None) -> DataFrame:
    """Each household's return on investments since ``start``, and what the same money
    would be worth in the market index."""
    index = market_ops.benchmark_series(daily_prices(spark, root), BENCHMARK_SYMBOL, start, as_of)
    return performance.portfolio_performance(
        trades(spark, root, store), resolve_prices(spark, root, as_of, store), index, start, as_of)
