"""Investments: trades from ledger notes, holdings, sales and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hisaab.functions import (base_symbol, date_part, fiscal_year, month_name, quote_symbol,
                              sale_note, tag_asset_class, tag_qty, tag_qty_text, tag_ticker)
from hisaab.operators.ordering import spread

SALE_CATEGORY = "Investment Payout"
QTY_SUM = "decimal(28,6)"


def portfolio_trades(ledger: DataFrame) -> DataFrame:
    """One trade per clean ledger row whose note carries a ``[Ticker:`` tag."""
    d = F.col("details")
    return (ledger.select("seq", "owner_id", "txn_date", "category", "amount",
                          tag_ticker(d).alias("ticker"), tag_qty(d).alias("qty"),
                          tag_asset_class(d).alias("asset_class"))
            .filter(F.col("ticker").isNotNull()))


def holdings(trades: DataFrame) -> DataFrame:
    """Net quantity and trade count per (owner, ticker); zero and negative
    positions stay. Tickers are exact text."""
    return (trades.groupBy("owner_id", "ticker")
            .agg(F.sum("qty").cast(QTY_SUM).alias("qty"), F.count(F.lit(1)).alias("trades")))


def trade_tag_rejects(ledger: DataFrame) -> DataFrame:
    """Notes mentioning ``Ticker`` that yield no trade (``no_ticker``) or a trade
    with a missing or unreadable quantity (``bad_qty``)."""
    d = F.col("details")
    qty_text = tag_qty_text(d)
    reason = (F.when(tag_ticker(d).isNull(), F.lit("no_ticker"))
              .when(qty_text.isNull() | qty_text.try_cast("decimal(18,6)").isNull(),
                    F.lit("bad_qty")))
    return (ledger.filter(d.contains("Ticker"))
            .select("seq", "owner_id", "details", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def held_tickers(trades: DataFrame) -> DataFrame:
    """Distinct tickers across all households."""
    return trades.select("ticker").distinct()


def base_symbols(tickers: DataFrame) -> DataFrame:
    return tickers.select("ticker", base_symbol(F.col("ticker")).alias("base_symbol"))


def quote_symbols(tickers: DataFrame) -> DataFrame:
    return tickers.select("ticker", quote_symbol(F.col("ticker")).alias("quote_symbol"))


def record_sales(forms: DataFrame) -> DataFrame:
    """Income ledger rows for sale forms, tagged with the negated quantity.

    Nothing is checked against holdings. The amount is quantity x price,
    computed in decimals and rounded half up to 2 places. An amount or quantity
    too large for its column is null (see ``oversized_sales``), and the row stays.
    """
    s = F.col("sale")
    sales = forms.filter(F.col("form") == "sale")
    txn_date = date_part(F.col("submitted_at"))
    amount = F.try_multiply(s.qty.try_cast("decimal(20,8)"),
                            s.price.try_cast("decimal(18,8)")).try_cast("decimal(18,2)")
    return sales.select(
        "seq", "owner_id", F.col("seq").cast("string").alias("id"), txn_date.alias("txn_date"),
        F.lit("Income").alias("type"), F.lit(SALE_CATEGORY).alias("category"),
        amount.alias("amount"), sale_note(s.ticker, s.qty).alias("details"),
        F.year(txn_date).alias("year"), fiscal_year(txn_date).alias("fy"),
        month_name(txn_date).alias("month"))


def oversized_sales(forms: DataFrame) -> DataFrame:
    """Sale forms whose quantity and price are given, but whose amount or quantity is too
    large to be stored: someone must correct them."""
    s = F.col("sale")
    stored = record_sales(forms.filter(s.qty.isNotNull() & s.price.isNotNull() & s.ticker.isNotNull()))
    return (stored.filter(F.col("amount").isNull() | F.col("details").isNull()).select("seq")
            .join(forms, "seq").select("seq", "owner_id", "submitted_at", s.ticker.alias("ticker"),
                                       s.qty.alias("qty"), s.price.alias("price")))


def resolve_names(tickers: DataFrame, funds: DataFrame, equities: DataFrame) -> DataFrame:
    """Display name per ticker: fund name by exact code, else equity name by
    base symbol, else the ticker itself; ``name_source`` says which."""
    t = tickers.select("ticker", base_symbol(F.col("ticker")).alias("_base"))
    f = funds.select(F.col("code").alias("ticker"), F.col("name").alias("_fund_name"),
                     F.lit(True).alias("_is_fund"))
    e = equities.select(F.col("symbol").alias("_base"), F.col("name").alias("_eq_name"),
                        F.lit(True).alias("_is_eq"))
    joined = t.join(f, "ticker", "left").join(e, "_base", "left")
    return joined.select(
        "ticker",
        F.when(F.col("_is_fund"), F.col("_fund_name"))
         .when(F.col("_is_eq"), F.col("_eq_name")).otherwise(F.col("ticker")).alias("name"),
        F.when(F.col("_is_fund"), F.lit("fund")).when(F.col("_is_eq"), F.lit("equity"))
         .otherwise(F.lit("none")).alias("name_source"))


def resolve_prices(tickers: DataFrame, funds: DataFrame, closes: DataFrame) -> DataFrame:
    """Unit price per ticker: fund NAV, else the latest close of its quote
    symbol, else 0; ``price_source`` says which."""
    t = tickers.select("ticker", quote_symbol(F.col("ticker")).alias("_quote"))
    f = funds.select(F.col("code").alias("ticker"), F.col("nav").alias("_nav"),
                     F.lit(True).alias("_is_fund"))
    q = closes.select(F.col("symbol").alias("_quote"), F.col("close").alias("_close"),
                      F.col("price_date").alias("_date"), F.lit(True).alias("_is_quote"))
    joined = t.join(f, "ticker", "left").join(q, "_quote", "left")
    is_fund = F.coalesce(F.col("_is_fund"), F.lit(False))
    is_quote = F.coalesce(F.col("_is_quote"), F.lit(False))
    return joined.select(
        "ticker",
        F.when(is_fund, F.col("_nav")).when(is_quote, F.col("_close"))
         .otherwise(F.lit(0)).cast("decimal(18,4)").alias("price"),
        F.when(~is_fund & is_quote, F.col("_date")).alias("price_date"),
        F.when(is_fund, F.lit("fund")).when(is_quote, F.lit("quote"))
         .otherwise(F.lit("none")).alias("price_source"))


def exact_value(qty, price):
    """qty x price in decimals; null if one of them has too many digits for that."""
    return F.try_multiply(qty.try_cast("decimal(20,6)"), price.try_cast("decimal(17,4)"))


def value_position(qty, price):
    """qty x price rounded half up to 2 places; null beyond what decimals hold."""
    return exact_value(qty, price).try_cast("decimal(28,2)")


def value_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Market value per household: quantities times prices, summed exactly and then
    rounded half up to 2 places. Positions beyond what decimals hold don't count."""
    exact = exact_value(F.col("qty"), F.col("price"))
    return (positions.select("owner_id", "ticker", "qty")
            .join(prices.select("ticker", "price"), "ticker", "left")
            .groupBy("owner_id")
            .agg(F.coalesce(F.sum(exact), F.lit(0)).try_cast("decimal(28,2)").alias("value")))


def holdings_valuation(positions: DataFrame, names: DataFrame, prices: DataFrame) -> DataFrame:
    """Quantity, display name, unit price and market value per (owner, ticker)."""
    return (positions.select("owner_id", "ticker", "qty")
            .join(names, "ticker", "left").join(prices.drop("price_date"), "ticker", "left")
            .select("owner_id", "ticker", "qty", "name", "name_source", "price", "price_source",
                    value_position(F.col("qty"), F.col("price")).alias("value")))


def portfolio_value_history(trades: DataFrame, calendar: DataFrame, start: str,
                            as_of: str) -> DataFrame:
    """Daily market value of every household's holdings.

    Per (owner, ticker) the held quantity is a running sum of daily quantity
    changes, cut into constant segments between trade dates. Each segment is
    joined to the closes of its quote symbol, one array per symbol, and only
    then expanded to its days within ``[start, as_of]``, which are summed per
    (owner, day) before any shuffle and rounded once. Segments without a price
    or a holding count as 0 and keep their days, so every household has all days
    from its first trade on.

    Expansion happens by household, so its days are summed where they arise. That is
    one row per held ticker and day at most, however often the household trades.

    ``calendar`` has every day of a symbol from its first to its last.
    """
    start_d, as_of_d = F.to_date(F.lit(start)), F.to_date(F.lit(as_of))
    changes = (trades.groupBy("owner_id", "ticker", "txn_date")
               .agg(F.sum("qty").alias("_delta")))
    per_pair = Window.partitionBy("owner_id", "ticker").orderBy("txn_date")
    held = F.sum("_delta").over(per_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.date_sub(F.lead("txn_date").over(per_pair), 1)
    segments = (changes
                .select("owner_id", quote_symbol(F.col("ticker")).alias("quote_symbol"),
                        held.try_cast("decimal(20,6)").alias("_held"),
                        F.greatest("txn_date", start_d).alias("_from"),
                        F.least(until, as_of_d).alias("_to"))
                .filter(F.col("_from") <= F.col("_to")))
    closes = (calendar.groupBy(F.col("symbol").alias("quote_symbol"))
              .agg(F.min("price_date").alias("_priced_from"),
                   F.array_sort(F.collect_list(F.struct("price_date", "close"))).alias("_days"))
              .select("quote_symbol", "_priced_from", F.col("_days.close").alias("_closes")))
    days = (spread(segments, "owner_id").join(closes, "quote_symbol", "left")
            .select("owner_id", "_held", "_priced_from", "_closes",
                    F.explode(F.sequence("_from", "_to")).alias("price_date")))
    at = F.date_diff("price_date", "_priced_from")
    priced = (F.col("_held") != 0) & (at >= 0) & (at < F.size("_closes"))
    value = exact_value(F.col("_held"), F.get("_closes", at))
    return (days.groupBy("owner_id", "price_date")
            .agg(F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).try_cast("decimal(28,2)").alias("value"),
                 F.count_if(priced).alias("priced_tickers")))
