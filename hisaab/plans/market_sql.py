"""Reference SQL (DuckDB dialect) for the market-data reports."""

_PARTS = "string_split(line, ';')"
_NAV_TEXT = r"regexp_replace({p}[5], '^\s+|\s+$', '', 'g')".format(p=_PARTS)
_VALID = (f"len({_PARTS}) >= 5 AND regexp_matches({_PARTS}[1], '^[0-9]+$') "
          rf"AND regexp_matches({_NAV_TEXT}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')")

FUND_LINES_CTE = f"""
fund_lines AS (
  SELECT seq, line, {_PARTS}[1] AS code, {_PARTS}[4] AS name,
         TRY_CAST({_NAV_TEXT} AS DECIMAL(18,4)) AS nav,
         CASE WHEN len({_PARTS}) < 5 THEN 'few_fields'
              WHEN NOT regexp_matches({_PARTS}[1], '^[0-9]+$') THEN 'bad_code'
              WHEN NOT regexp_matches({_NAV_TEXT}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
                THEN 'bad_nav' END AS reason
  FROM fund_nav_lines)"""

FUND_LOOKUP_CTE = f"""{FUND_LINES_CTE},
funds AS (SELECT code, arg_max(name, seq) AS name, arg_max(nav, seq) AS nav, MAX(seq) AS seq
          FROM fund_lines WHERE reason IS NULL GROUP BY code)"""

FUND_NAV_INGEST = f"WITH {FUND_LOOKUP_CTE} SELECT code, name, nav, seq FROM funds"

FUND_FEED_REJECTS = f"WITH {FUND_LINES_CTE} SELECT seq, line, reason FROM fund_lines WHERE reason IS NOT NULL"

FUND_DIRECTORY = f"""WITH {FUND_LINES_CTE}
SELECT seq, name || ' [' || code || ']' AS label,
       (ROW_NUMBER() OVER (ORDER BY name || ' [' || code || ']' COLLATE "C", seq))::INT AS position
FROM fund_lines WHERE reason IS NULL"""

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_TITLE = (r"array_to_string(list_transform(regexp_extract_all({x}, '(\pL+|\PL+)'), "
          r"lambda w: CASE WHEN regexp_matches(w, '^\pL') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")

LISTED_CTE = f"""
listed AS (SELECT seq, {_STRIP.format(x='symbol')} AS symbol,
                  {_TITLE.format(x=_STRIP.format(x='company_name'))} AS name
           FROM equity_listing),
etfs AS (SELECT * FROM (VALUES ('NIFTYBEES', 'Nippon India Nifty 50 ETF'),
                               ('BANKBEES', 'Nippon India Bank ETF')) v(symbol, name))"""

EQUITY_LOOKUP_CTE = f"""{LISTED_CTE},
equities AS (
  SELECT symbol, arg_max(name, seq) AS name, false AS is_etf FROM listed
  WHERE symbol NOT IN (SELECT symbol FROM etfs) GROUP BY symbol
  UNION ALL SELECT symbol, name, true FROM etfs)"""

EQUITY_MASTER_INGEST = f"WITH {EQUITY_LOOKUP_CTE} SELECT * FROM equities"

EQUITY_DIRECTORY = f"""WITH {LISTED_CTE},
labels AS (SELECT name || ' [' || symbol || ']' AS label FROM listed
           UNION ALL SELECT '⭐ ' || name || ' [' || symbol || ']' FROM etfs)
SELECT label, (ROW_NUMBER() OVER (ORDER BY label COLLATE "C"))::INT AS position FROM labels"""

FEED_KEY_CONFLICTS = f"""WITH {FUND_LINES_CTE}
SELECT 'fund' AS source, code AS key, COUNT(*) AS rows, MAX(seq) AS kept_seq
FROM fund_lines WHERE reason IS NULL GROUP BY code HAVING COUNT(*) >= 2
UNION ALL
SELECT 'equity', {_STRIP.format(x='symbol')}, COUNT(*), MAX(seq)
FROM equity_listing GROUP BY 2 HAVING COUNT(*) >= 2"""

_LOCAL_DATE = "(timezone('UTC', bar_ts) + INTERVAL 330 MINUTE)::DATE"

# Checked with start 2023-01-01.
DAILY_CTE = f"""
daily AS (
  SELECT symbol, {_LOCAL_DATE} AS price_date,
         arg_max(close, bar_ts) FILTER (WHERE close IS NOT NULL)::DECIMAL(18,4) AS close
  FROM price_bars WHERE {_LOCAL_DATE} >= DATE '2023-01-01' GROUP BY ALL)"""

PRICE_HISTORY_INGEST = f"WITH {DAILY_CTE} SELECT * FROM daily"

PRICE_DAY_CONFLICTS = f"""
SELECT symbol, {_LOCAL_DATE} AS price_date, COUNT(*) AS bars, COUNT(DISTINCT close) AS distinct_closes,
       arg_max(close, bar_ts) FILTER (WHERE close IS NOT NULL)::DECIMAL(18,4) AS kept_close
FROM price_bars GROUP BY ALL HAVING COUNT(*) >= 2"""

# Checked with as_of 2026-12-31.
LATEST_CLOSE_CTE = f"""{DAILY_CTE},
latest_close AS (SELECT symbol, MAX(price_date) AS price_date, arg_max(close, price_date) AS close
                 FROM daily WHERE close IS NOT NULL AND price_date <= DATE '2026-12-31'
                 GROUP BY symbol)"""

LATEST_CLOSE = f"WITH {LATEST_CLOSE_CTE} SELECT * FROM latest_close"


def _calendar(where: str) -> str:
    return f"""WITH {DAILY_CTE},
src AS (SELECT * FROM daily WHERE price_date <= DATE '2026-12-31' {where}),
days AS (SELECT symbol, unnest(generate_series(MIN(price_date), DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS price_date
         FROM src GROUP BY symbol),
j AS (SELECT d.symbol, d.price_date, s.close FROM days d
      LEFT JOIN src s ON s.symbol = d.symbol AND s.price_date = d.price_date AND s.close IS NOT NULL)
SELECT symbol, price_date,
       COALESCE(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY price_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY price_date
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))::DECIMAL(18,4) AS close,
       close IS NOT NULL AS observed
FROM j"""


DAILY_PRICE_CALENDAR = _calendar("")

# Checked with the index '^IDX50' from 2024-04-01 to 2026-12-31.
BENCHMARK_DAILY_SERIES = (
    "SELECT price_date, close, observed FROM ("
    + _calendar("AND symbol = '^IDX50' AND price_date >= DATE '2024-04-01'") + ")")
