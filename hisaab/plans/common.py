"""Shared inputs of the named reports: cleaned tables read from a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.functions import parse_ledger_date, tag_ticker
from hisaab.operators import ledger as ledger_ops
from hisaab.operators import market as market_ops
from hisaab.operators import portfolio as portfolio_ops
from hisaab.operators import splits as split_ops
from hisaab.plans.stored import stored_ledger, stored_splits
from hisaab.sources import read_table

# Report defaults: the period and dates the standard reports are run for.
REPORT_FY = "FY 2025-26"
REPORT_AS_OF = "2026-12-31"
HISTORY_START = "2024-04-01"
PRICE_FEED_START = "2023-01-01"
BENCHMARK_SYMBOL = "^IDX50"


def clean_ledger(spark: SparkSession, root: str, keep: list[str] | None = None,
                 store: str | None = None) -> DataFrame:
    """The clean ledger, passing through only the raw columns in ``keep``.

    With a ``store`` (see ``plans.stored``), its rows are read instead of the raw
    table: they include saved form entries, and need no cleaning.
    """
    if store is not None:
        return stored_ledger(spark, store)
    return ledger_ops.clean_ledger(read_table(spark, root, "ledger_entries"), keep)


# Raw columns each family of reports needs from the clean ledger.
TOTALS_KEEP = ["type"]
CATEGORY_KEEP = ["type", "category"]
TRADE_KEEP = ["category", "details"]


def households(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "households")


def clean_splits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    if store is not None:
        return stored_splits(spark, store)
    return split_ops.clean_splits(read_table(spark, root, "split_entries"))


def trades(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return portfolio_ops.portfolio_trades(clean_ledger(spark, root, TRADE_KEEP, store))


def held_tickers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct tickers in the ledger's notes. Copies of a row need no removal first."""
    if store is not None:
        return portfolio_ops.held_tickers(trades(spark, root, store))
    dated = read_table(spark, root, "ledger_entries").filter(
        parse_ledger_date(F.col("txn_date")).isNotNull())
    return dated.select(tag_ticker(F.col("details")).alias("ticker")).filter(
        F.col("ticker").isNotNull()).distinct()


def fund_lookup(spark: SparkSession, root: str) -> DataFrame:
    return market_ops.fund_lookup(read_table(spark, root, "fund_nav_lines"))


def equity_lookup(spark: SparkSession, root: str) -> DataFrame:
    return market_ops.equity_lookup(read_table(spark, root, "equity_listing"))


def daily_prices(spark: SparkSession, root: str, start: str = PRICE_FEED_START,
                 zone: str = market_ops.EXCHANGE_ZONE) -> DataFrame:
    return market_ops.price_history(read_table(spark, root, "price_bars"), start, zone=zone)
