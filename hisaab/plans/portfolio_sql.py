"""Reference SQL (DuckDB dialect) for the investment reports."""

from hisaab.plans.ledger_sql import CLEAN_LEDGER_CTE
from hisaab.plans.market_sql import EQUITY_LOOKUP_CTE, FUND_LOOKUP_CTE, LATEST_CLOSE_CTE

_TICKER = r"NULLIF(regexp_extract(details, '\[Ticker:\s*([^,\]]+)', 1), '')"
_QTY_TEXT = r"NULLIF(regexp_extract(details, 'Qty:\s*([0-9.-]+)', 1), '')"
_CLASS = r"NULLIF(regexp_extract(details, 'Class:\s*([^,\]]+)', 1), '')"

TRADES_CTE = f"""{CLEAN_LEDGER_CTE},
trades AS (
  SELECT seq, owner_id, txn_date, category, amount, {_TICKER} AS ticker,
         COALESCE(TRY_CAST({_QTY_TEXT} AS DECIMAL(18,6)), 0)::DECIMAL(18,6) AS qty,
         {_CLASS} AS asset_class
  FROM clean_ledger WHERE {_TICKER} IS NOT NULL)"""

PORTFOLIO_TRADES = f"WITH {TRADES_CTE} SELECT * FROM trades"

PORTFOLIO_HOLDINGS = f"""WITH {TRADES_CTE}
SELECT owner_id, ticker, SUM(qty)::DECIMAL(28,6) AS qty, COUNT(*) AS trades
FROM trades GROUP BY owner_id, ticker"""

TRADE_TAG_REJECTS = f"""WITH {CLEAN_LEDGER_CTE}
SELECT seq, owner_id, details,
       CASE WHEN {_TICKER} IS NULL THEN 'no_ticker' ELSE 'bad_qty' END AS reason
FROM clean_ledger
WHERE details LIKE '%Ticker%'
  AND ({_TICKER} IS NULL OR TRY_CAST({_QTY_TEXT} AS DECIMAL(18,6)) IS NULL)"""

_BASE = "replace(replace(ticker, '.NS', ''), '.BO', '')"
_QUOTE = ("CASE WHEN contains(ticker, '.') OR contains(ticker, '-') "
          "OR regexp_matches(ticker, '^[0-9]+$') THEN ticker ELSE ticker || '.NS' END")

BASE_SYMBOLS = f"""WITH {TRADES_CTE}
SELECT ticker, {_BASE} AS base_symbol FROM (SELECT DISTINCT ticker FROM trades)"""

QUOTE_SYMBOLS = f"""WITH {TRADES_CTE}
SELECT ticker, {_QUOTE} AS quote_symbol FROM (SELECT DISTINCT ticker FROM trades)"""

RECORD_SALES = """
SELECT seq, owner_id, seq::VARCHAR AS id, submitted_at::DATE AS txn_date, 'Income' AS type,
       'Investment Payout' AS category,
       (sale.qty::DECIMAL(20,8)::DECIMAL(38,8) * sale.price::DECIMAL(18,8)::DECIMAL(38,8))::DECIMAL(18,2) AS amount,
       '[Ticker: ' || sale.ticker || ', Qty: ' || (-(sale.qty::DECIMAL(24,6)))::VARCHAR
         || '] Sold Asset' AS details,
       year(submitted_at)::INT AS year,
       'FY ' || (CASE WHEN month(submitted_at) >= 4 THEN year(submitted_at)
                      ELSE year(submitted_at) - 1 END)::VARCHAR || '-'
         || lpad(((CASE WHEN month(submitted_at) >= 4 THEN year(submitted_at)
                        ELSE year(submitted_at) - 1 END + 1) % 100)::VARCHAR, 2, '0') AS fy,
       strftime(submitted_at, '%B') AS month
FROM form_submissions WHERE form = 'sale'"""

_NAMES = f"""
names AS (
  SELECT t.ticker,
         CASE WHEN f.code IS NOT NULL THEN f.name WHEN e.symbol IS NOT NULL THEN e.name
              ELSE t.ticker END AS name,
         CASE WHEN f.code IS NOT NULL THEN 'fund' WHEN e.symbol IS NOT NULL THEN 'equity'
              ELSE 'none' END AS name_source
  FROM tickers t LEFT JOIN funds f ON f.code = t.ticker
  LEFT JOIN equities e ON e.symbol = replace(replace(t.ticker, '.NS', ''), '.BO', ''))"""

_PRICES = f"""
prices AS (
  SELECT t.ticker,
         (CASE WHEN f.code IS NOT NULL THEN f.nav WHEN q.symbol IS NOT NULL THEN q.close
               ELSE 0 END)::DECIMAL(18,4) AS price,
         CASE WHEN f.code IS NULL AND q.symbol IS NOT NULL THEN q.price_date END AS price_date,
         CASE WHEN f.code IS NOT NULL THEN 'fund' WHEN q.symbol IS NOT NULL THEN 'quote'
              ELSE 'none' END AS price_source
  FROM tickers t LEFT JOIN funds f ON f.code = t.ticker
  LEFT JOIN latest_close q ON q.symbol = (CASE WHEN contains(t.ticker, '.') OR contains(t.ticker, '-')
        OR regexp_matches(t.ticker, '^[0-9]+$') THEN t.ticker ELSE t.ticker || '.NS' END))"""

RESOLVE_NAMES = f"""WITH {TRADES_CTE}, {FUND_LOOKUP_CTE}, {EQUITY_LOOKUP_CTE},
tickers AS (SELECT DISTINCT ticker FROM trades), {_NAMES}
SELECT * FROM names"""

# Checked with as_of 2026-12-31.
RESOLVE_PRICES = f"""WITH {TRADES_CTE}, {FUND_LOOKUP_CTE}, {LATEST_CLOSE_CTE},
tickers AS (SELECT DISTINCT ticker FROM trades), {_PRICES}
SELECT * FROM prices"""

HOLDINGS_VALUATION = f"""WITH {TRADES_CTE}, {FUND_LOOKUP_CTE}, {EQUITY_LOOKUP_CTE}, {LATEST_CLOSE_CTE},
tickers AS (SELECT DISTINCT ticker FROM trades), {_NAMES}, {_PRICES},
h AS (SELECT owner_id, ticker, SUM(qty)::DECIMAL(28,6) AS qty FROM trades GROUP BY ALL)
SELECT h.owner_id, h.ticker, h.qty, n.name, n.name_source, p.price, p.price_source,
       (h.qty::DECIMAL(20,6) * p.price::DECIMAL(17,4))::DECIMAL(28,2) AS value
FROM h JOIN names n USING (ticker) JOIN prices p USING (ticker)"""
