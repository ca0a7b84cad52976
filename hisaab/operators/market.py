"""Market data: the fund NAV feed, the equity listing and daily price series.

Market tables grow with the market universe, not with households. Lookups
keep one row per instrument; latest-entry-wins rules use ``max_by`` (a
partial aggregate) instead of a sort per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisaab.functions import local_date, strip_outer, title_case, to_decimal
from hisaab.functions.text import PLAIN_DECIMAL
from hisaab.operators.ordering import global_positions, spread

# Local time of the exchange whose quotes the feed has.
EXCHANGE_ZONE = "+05:30"

# Two exchange-traded funds always present in the equity lookup; they win over
# any listing row with the same symbol.
FIXED_ETFS = [("NIFTYBEES", "Nippon India Nifty 50 ETF"),
              ("BANKBEES", "Nippon India Bank ETF")]
ETF_MARK = "⭐ "


def parse_fund_lines(lines: DataFrame) -> DataFrame:
    """Split ``code;isin1;isin2;name;nav;date`` feed lines and check them.

    ``reason`` is null for a valid line, else the first failing check:
    ``few_fields`` (under 5 fields), ``bad_code`` (field 1 not all ASCII
    digits) or ``bad_nav`` (field 5, trimmed, not a plain numeral).
    """
    parts = F.split(F.col("line"), ";", -1)
    code = F.get(parts, 0)
    nav_text = strip_outer(F.get(parts, 4))
    reason = (F.when(F.size(parts) < 5, F.lit("few_fields"))
              .when(~F.coalesce(code.rlike(r"^[0-9]+\z"), F.lit(False)), F.lit("bad_code"))
              .when(~F.coalesce(nav_text.rlike(PLAIN_DECIMAL), F.lit(False)), F.lit("bad_nav")))
    return lines.select("seq", "line", code.alias("code"), F.get(parts, 3).alias("name"),
                        nav_text.try_cast("decimal(18,4)").alias("nav"), reason.alias("reason"))


def valid_fund_lines(lines: DataFrame) -> DataFrame:
    return parse_fund_lines(lines).filter(F.col("reason").isNull())


def fund_feed_rejects(lines: DataFrame) -> DataFrame:
    return (parse_fund_lines(lines).filter(F.col("reason").isNotNull())
            .select("seq", "line", "reason"))


def latest_per_key(feed: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (later feed lines win).

    A ``max_by`` aggregate: partial results are combined map-side, so a key
    listed many times never gathers its rows in one task.
    """
    others = [c for c in feed.columns if c != key]
    latest = F.max_by(F.struct(*others), F.col(order))
    return feed.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def fund_lookup(lines: DataFrame) -> DataFrame:
    """Fund code to name and NAV; of lines listing a code twice the later wins."""
    return latest_per_key(valid_fund_lines(lines).select("code", "name", "nav", "seq"), "code")


def fund_directory(lines: DataFrame) -> DataFrame:
    """Picker labels ``name [code]`` for every valid line, numbered in code-point
    order (ties by ``seq``); a code listed twice gives two labels."""
    labels = valid_fund_lines(lines).select(
        "seq", F.concat(F.col("name"), F.lit(" ["), F.col("code"), F.lit("]")).alias("label"))
    return global_positions(labels, ["label", "seq"]).select("seq", "label", "position")


def listed_equities(listing: DataFrame) -> DataFrame:
    """Listing rows with the symbol stripped and the company name stripped and
    title-cased."""
    return listing.select("seq", strip_outer(F.col("symbol")).alias("symbol"),
                          title_case(strip_outer(F.col("company_name"))).alias("name"))


def fixed_etfs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FIXED_ETFS, "symbol string, name string")


def with_etf_overrides(equities: DataFrame, etfs: DataFrame) -> DataFrame:
    """Add fixed ETFs to a symbol -> name lookup; they replace listing rows of
    the same symbol and exist even when the listing is empty. ``etfs`` is a
    fixed, tiny table and is broadcast."""
    etfs = F.broadcast(etfs.select("symbol", "name"))
    listed = (equities.select("symbol", "name").join(etfs, "symbol", "left_anti")
              .withColumn("is_etf", F.lit(False)))
    return listed.unionByName(etfs.withColumn("is_etf", F.lit(True)))


def equity_lookup(listing: DataFrame) -> DataFrame:
    """Symbol to clean company name, one row per symbol (greatest ``seq``
    wins), with the fixed ETFs overriding."""
    latest = latest_per_key(listed_equities(listing), "symbol").select("symbol", "name")
    return with_etf_overrides(latest, fixed_etfs(listing.sparkSession))


def equity_directory(listing: DataFrame) -> DataFrame:
    """Picker labels ``name [symbol]`` for every listing row plus starred
    fixed ETFs, numbered in code-point order."""
    listed = listed_equities(listing).select(
        F.concat(F.col("name"), F.lit(" ["), F.col("symbol"), F.lit("]")).alias("label"))
    etfs = fixed_etfs(listing.sparkSession).select(
        F.concat(F.lit(ETF_MARK), F.col("name"), F.lit(" ["), F.col("symbol"), F.lit("]"))
        .alias("label"))
    return global_positions(listed.unionByName(etfs), ["label"]).select("label", "position")


def feed_key_conflicts(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Fund codes and equity symbols listed more than once, and the ``seq`` kept."""
    def repeated(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy("key").agg(F.count(F.lit(1)).alias("rows"),
                                      F.max("seq").alias("kept_seq"))
                .filter(F.col("rows") >= 2)
                .select(F.lit(source).alias("source"), "key", "rows", "kept_seq"))

    funds = valid_fund_lines(lines).select(F.col("code").alias("key"), "seq")
    equities = listing.select(strip_outer(F.col("symbol")).alias("key"), "seq")
    return repeated(funds, "fund").unionByName(repeated(equities, "equity"))


def bar_local_date(bars: DataFrame, zone: str | Column = EXCHANGE_ZONE) -> Column:
    return local_date(F.col("bar_ts"), zone)


def _kept_close() -> Column:
    # Close of the latest bar of the day among bars with a close.
    return F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col("bar_ts")))


def price_history(bars: DataFrame, start: str, symbols: list[str] | None = None,
                  zone: str | Column = EXCHANGE_ZONE) -> DataFrame:
    """One close per (symbol, exchange-local date) from ``start`` on.

    ``zone`` is the exchange's time zone (see ``local_date``), or a column with the
    zone of each bar, if the feed has several exchanges. ``symbols``
    optionally restricts the symbols (pushed to the scan). Of several bars in
    a day the latest with a close wins; a day whose bars all lack a close keeps
    a row with a null close.
    """
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin(symbols))
    day = bar_local_date(bars, zone)
    return (bars.withColumn("price_date", day)
            .filter(F.col("price_date") >= F.to_date(F.lit(start)))
            .groupBy("symbol", "price_date")
            .agg(to_decimal(_kept_close(), 18, 4).alias("close")))


def price_day_conflicts(bars: DataFrame) -> DataFrame:
    """Symbol-days with two or more bars, their distinct closes and the kept close."""
    return (bars.withColumn("price_date", bar_local_date(bars))
            .groupBy("symbol", "price_date")
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count_distinct("close").alias("distinct_closes"),
                 to_decimal(_kept_close(), 18, 4).alias("kept_close"))
            .filter(F.col("bars") >= 2))


def latest_close(daily: DataFrame, as_of: str) -> DataFrame:
    """Last non-null close per symbol on or before ``as_of``."""
    return (daily.filter(F.col("close").isNotNull()
                         & (F.col("price_date") <= F.to_date(F.lit(as_of))))
            .groupBy("symbol")
            .agg(F.max("price_date").alias("price_date"),
                 F.max_by("close", "price_date").alias("close")))


def daily_calendar(daily: DataFrame, as_of: str) -> DataFrame:
    """Gap-free daily closes per symbol from its first date through ``as_of``.

    Missing days carry the last earlier close; a leading gap takes the first
    later close. ``observed`` marks days with their own close. The window runs
    per symbol over at most one row per calendar day.
    """
    as_of_d = F.to_date(F.lit(as_of))
    in_range = daily.filter(F.col("price_date") <= as_of_d)
    spans = in_range.groupBy("symbol").agg(F.min("price_date").alias("_first"))
    days = spread(spans).select(
        "symbol", F.explode(F.sequence("_first", as_of_d)).alias("price_date"))
    seen = in_range.filter(F.col("close").isNotNull()).select(
        "symbol", "price_date", F.col("close").alias("_obs"))
    # Forward fill: a running frame, computed incrementally. Backward fill of
    # a leading gap: the earliest observed close, one aggregate over the whole
    # symbol (an "unbounded following" frame would be recomputed per row).
    running = (Window.partitionBy("symbol").orderBy("price_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("symbol")
    filled = F.coalesce(F.last("_obs", ignorenulls=True).over(running),
                        F.min_by("_obs", F.when(F.col("_obs").isNotNull(), F.col("price_date")))
                        .over(whole))
    return (days.join(seen, ["symbol", "price_date"], "left")
            .select("symbol", "price_date", filled.cast("decimal(18,4)").alias("close"),
                    F.col("_obs").isNotNull().alias("observed")))


def benchmark_series(daily: DataFrame, symbol: str, start: str, as_of: str) -> DataFrame:
    """Gap-filled series of one index from its first close on or after ``start``."""
    chosen = daily.filter((F.col("symbol") == symbol)
                          & (F.col("price_date") >= F.to_date(F.lit(start))))
    return daily_calendar(chosen, as_of).select("price_date", "close", "observed")
