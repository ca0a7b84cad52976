"""Market-data reports: feed lookups, pickers and daily price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisaab.operators import market as ops
from hisaab.plans.common import (BENCHMARK_SYMBOL, HISTORY_START, PRICE_FEED_START,
                                 REPORT_AS_OF, daily_prices, equity_lookup, fund_lookup)
from hisaab.session import fresh_dir
from hisaab.sources import read_table, table_path, write_snapshot


def fund_nav_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse the fund feed into a code lookup and store it; returns the table."""
    target = target or fresh_dir(spark, "funds")
    write_snapshot(fund_lookup(spark, root), target, [table_path(root, "fund_nav_lines")])
    return spark.read.parquet(target).select("code", "name", "nav", "seq")


def fund_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines the lookup ignores, with the reason."""
    return ops.fund_feed_rejects(read_table(spark, root, "fund_nav_lines"))


def fund_directory(spark: SparkSession, root: str) -> DataFrame:
    """Sorted fund picker labels."""
    return ops.fund_directory(read_table(spark, root, "fund_nav_lines"))


def equity_master_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the equity lookup with the fixed ETFs and store it; returns the table."""
    target = target or fresh_dir(spark, "equities")
    write_snapshot(equity_lookup(spark, root), target, [table_path(root, "equity_listing")])
    return spark.read.parquet(target).select("symbol", "name", "is_etf")


def equity_directory(spark: SparkSession, root: str) -> DataFrame:
    """Sorted equity picker labels."""
    return ops.equity_directory(read_table(spark, root, "equity_listing"))


def feed_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Feed keys listed more than once."""
    return ops.feed_key_conflicts(read_table(spark, root, "fund_nav_lines"),
                                  read_table(spark, root, "equity_listing"))


def price_history_ingest(spark: SparkSession, root: str, start: str = PRICE_FEED_START,
                         target: str | None = None, zone: str = ops.EXCHANGE_ZONE) -> DataFrame:
    """One close per symbol and exchange-local day, stored as a table. ``zone`` is the
    exchange's time zone, such as ``America/New_York``."""
    target = target or fresh_dir(spark, "prices")
    write_snapshot(daily_prices(spark, root, start, zone), target, [table_path(root, "price_bars")])
    return spark.read.parquet(target).select("symbol", "price_date", "close")


def price_day_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days with several bars and the close kept."""
    return ops.price_day_conflicts(read_table(spark, root, "price_bars"))


def latest_close(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Last known close per symbol on or before ``as_of``."""
    return ops.latest_close(daily_prices(spark, root), as_of)


def daily_price_calendar(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Gap-free daily closes per symbol."""
    return ops.daily_calendar(daily_prices(spark, root), as_of)


def benchmark_daily_series(spark: SparkSession, root: str, symbol: str = BENCHMARK_SYMBOL,
                           start: str = HISTORY_START, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Gap-filled daily series of the market index."""
    return ops.benchmark_series(daily_prices(spark, root), symbol, start, as_of)
