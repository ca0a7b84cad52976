"""Reference SQL (DuckDB dialect) for the ledger reports.

Each constant states, over the stored tables registered as views under their
names, what the report of the same name returns; tests run them in DuckDB and
compare with the Spark jobs. They are independent restatements, not used by
the jobs.
"""

# Strip outer white space (ASCII, as DuckDB's regular expressions see it).
_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_DATE_ISO = r"'^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})(?:[ T]([0-9]{{1,2}}):([0-9]{{2}}):([0-9]{{2}}))?$'"
_DATE_US = r"'^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$'"
_NUMERAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def _date(x: str) -> str:
    s = _STRIP.format(x=x)
    iso = f"regexp_extract({s}, {_DATE_ISO.format()}, ['y','m','d','hh','mi','ss'])"
    us = f"regexp_extract({s}, {_DATE_US.format()}, ['m','d','y'])"
    return f"""(CASE
      WHEN {iso}.y <> '' AND ({iso}.hh = '' OR (TRY_CAST({iso}.hh AS INT) <= 23
                                               AND TRY_CAST({iso}.mi AS INT) <= 59
                                               AND TRY_CAST({iso}.ss AS INT) <= 59))
        THEN try_strptime({iso}.y || '-' || lpad({iso}.m, 2, '0') || '-' || lpad({iso}.d, 2, '0'),
                          '%Y-%m-%d')::DATE
      WHEN {us}.y <> ''
        THEN try_strptime({us}.y || '-' || lpad({us}.m, 2, '0') || '-' || lpad({us}.d, 2, '0'),
                          '%Y-%m-%d')::DATE
    END)"""


def _decimal(x: str, p: int, s: int, default: str) -> str:
    c = _STRIP.format(x=f"replace({x}, ',', '')")
    return (f"(CASE WHEN regexp_matches({c}, {_NUMERAL.format()}) "
            f"THEN TRY_CAST({c} AS DECIMAL({p},{s})) ELSE {default} END)")


def _fy(d: str) -> str:
    y = f"(CASE WHEN month({d}) >= 4 THEN year({d}) ELSE year({d}) - 1 END)"
    return f"('FY ' || {y}::VARCHAR || '-' || lpad((({y} + 1) % 100)::VARCHAR, 2, '0'))"


# The clean ledger as a CTE named clean_ledger.
CLEAN_LEDGER_CTE = f"""
clean_ledger AS (
  SELECT seq, owner_id, id, txn_date, type, category, amount, details, bank, arrived_at,
         year(txn_date)::INT AS year, {_fy('txn_date')} AS fy, strftime(txn_date, '%B') AS month
  FROM (
    SELECT seq, owner_id, id, {_date('txn_date')} AS txn_date, type, category,
           {_decimal('amount', 18, 2, '0')}::DECIMAL(18,2) AS amount, details, bank, arrived_at
    FROM (SELECT DISTINCT ON (seq) * FROM ledger_entries)
  ) WHERE txn_date IS NOT NULL
)"""

CLEAN_LEDGER = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean_ledger"

# Checked with the report default: fiscal year 'FY 2025-26', all months.
PERIOD_LEDGER = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM clean_ledger WHERE fy = 'FY 2025-26'"

_TOTALS = """
  COALESCE(SUM(CASE WHEN type = 'Income' THEN amount END), 0)::DECIMAL(28,2) AS income,
  COALESCE(SUM(CASE WHEN type = 'Expenses' THEN amount END), 0)::DECIMAL(28,2) AS expenses,
  COALESCE(SUM(CASE WHEN type = 'Savings' THEN amount END), 0)::DECIMAL(28,2) AS savings"""
_NET = "(income - expenses - savings)::DECIMAL(28,2) AS net_balance"

FISCAL_YEAR_TOTALS = f"""WITH {CLEAN_LEDGER_CTE}
SELECT owner_id, fy, income, expenses, savings, {_NET}
FROM (SELECT owner_id, fy, {_TOTALS} FROM clean_ledger GROUP BY owner_id, fy)"""

def _rupees(x: str) -> str:
    return f"('₹' || format('{{:,}}', round_even({x}, 0)::BIGINT))"


FORMAT_MONEY_REPORT = f"""WITH {CLEAN_LEDGER_CTE}
SELECT owner_id, fy, {_rupees('income')} AS income, {_rupees('expenses')} AS expenses,
       {_rupees('savings')} AS savings, {_rupees('income - expenses - savings')} AS net_balance
FROM (SELECT owner_id, fy, {_TOTALS} FROM clean_ledger GROUP BY owner_id, fy)"""

MONTHLY_TYPE_TOTALS = f"""WITH {CLEAN_LEDGER_CTE}
SELECT owner_id, fy, month, income, expenses, savings, {_NET}
FROM (SELECT owner_id, fy, month, {_TOTALS} FROM clean_ledger GROUP BY owner_id, fy, month)"""

LEDGER_VALIDATION = f"""
SELECT owner_id, COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE {_date('txn_date')} IS NULL) AS bad_date_rows,
  COUNT(*) FILTER (WHERE NOT COALESCE(regexp_matches({_STRIP.format(x="replace(amount, ',', '')")},
                                                     {_NUMERAL.format()}), false)) AS bad_amount_rows,
  COUNT(*) FILTER (WHERE type IS NULL OR type NOT IN ('Income', 'Expenses', 'Savings'))
    AS unknown_type_rows
FROM (SELECT DISTINCT ON (seq) * FROM ledger_entries) GROUP BY owner_id"""

CATEGORY_TOTALS = f"""WITH {CLEAN_LEDGER_CTE}
SELECT owner_id, fy, type, category, SUM(amount)::DECIMAL(28,2) AS amount, COUNT(*) AS rows
FROM clean_ledger GROUP BY owner_id, fy, type, category"""

_POSITIVE = "type IN ('Income', 'Expenses', 'Savings') AND amount > 0"

CATEGORY_SHARES = f"""WITH {CLEAN_LEDGER_CTE},
sums AS (SELECT owner_id, fy, type, category, SUM(amount)::DECIMAL(28,2) AS amount
         FROM clean_ledger WHERE {_POSITIVE} GROUP BY ALL)
SELECT owner_id, fy, type, category, amount,
       amount::DOUBLE / SUM(amount) OVER (PARTITION BY owner_id, fy, type)::DOUBLE AS share
FROM sums"""


def _breakdown(keys: str, where: str) -> str:
    return f"""WITH {CLEAN_LEDGER_CTE},
sums AS (SELECT {keys}, type, category, SUM(amount)::DECIMAL(28,2) AS amount
         FROM clean_ledger WHERE {_POSITIVE} {where} GROUP BY ALL),
shares AS (SELECT *, SUM(amount) OVER (PARTITION BY {keys}, type) AS total FROM sums)
SELECT {keys}, type, category, false AS is_other, amount, amount::DOUBLE / total::DOUBLE AS share
FROM shares WHERE amount * 20 >= total
UNION ALL
SELECT {keys}, type, 'Others', true, SUM(amount)::DECIMAL(28,2),
       SUM(amount::DOUBLE / total::DOUBLE)
FROM shares WHERE amount * 20 < total GROUP BY {keys}, type"""


CATEGORY_BREAKDOWN = _breakdown("owner_id, fy", "")

# Checked with the report defaults: fiscal year 'FY 2025-26', all months.
DASHBOARD_BREAKDOWNS = _breakdown("owner_id", "AND fy = 'FY 2025-26'")

_PENDING_CTE = f"""
pending AS (
  SELECT s.owner_id, {_decimal('s.split_amount', 19, 3, '0')}::DECIMAL(19,3) AS split_amount
  FROM split_entries s JOIN households h ON s.owner_id = h.owner_id AND s.debtor = h.self_name
  WHERE s.status = 'Pending')"""

DASHBOARD_KPIS = f"""WITH {CLEAN_LEDGER_CTE}, {_PENDING_CTE},
t AS (SELECT owner_id, {_TOTALS} FROM clean_ledger WHERE fy = 'FY 2025-26' GROUP BY owner_id),
o AS (SELECT owner_id, SUM(split_amount)::DECIMAL(29,3) AS owed FROM pending GROUP BY owner_id)
SELECT h.owner_id,
  COALESCE(t.income, 0)::DECIMAL(28,2) AS income, COALESCE(t.expenses, 0)::DECIMAL(28,2) AS expenses,
  COALESCE(t.savings, 0)::DECIMAL(28,2) AS savings,
  COALESCE(t.income - t.expenses - t.savings, 0)::DECIMAL(28,2) AS net_balance,
  o.owed AS owed_pending
FROM households h LEFT JOIN t USING (owner_id) LEFT JOIN o USING (owner_id)"""

MONTH_ACROSS_YEARS_TOTALS = f"""WITH {CLEAN_LEDGER_CTE},
t AS (SELECT owner_id, {_TOTALS} FROM clean_ledger WHERE month = 'March' GROUP BY owner_id)
SELECT h.owner_id,
  COALESCE(t.income, 0)::DECIMAL(28,2) AS income, COALESCE(t.expenses, 0)::DECIMAL(28,2) AS expenses,
  COALESCE(t.savings, 0)::DECIMAL(28,2) AS savings,
  COALESCE(t.income - t.expenses - t.savings, 0)::DECIMAL(28,2) AS net_balance
FROM households h LEFT JOIN t USING (owner_id)"""

CATEGORIES_BY_TYPE = f"""WITH {CLEAN_LEDGER_CTE}
SELECT owner_id, type, category,
       (ROW_NUMBER() OVER (PARTITION BY owner_id, type ORDER BY first_seq))::INT AS position
FROM (SELECT owner_id, type, category, MIN(seq) AS first_seq FROM clean_ledger
      WHERE type IN ('Income', 'Expenses', 'Savings') GROUP BY ALL)"""

# Checked with as_of 2026-12-31, whose fiscal year is FY 2026-27.
FISCAL_YEAR_LIST = f"""WITH {CLEAN_LEDGER_CTE},
years AS (SELECT DISTINCT owner_id, fy FROM clean_ledger WHERE owner_id IN (SELECT owner_id FROM households)
          UNION SELECT owner_id, 'FY 2026-27' FROM households)
SELECT owner_id, fy, (ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY fy DESC))::INT AS position
FROM years"""

BACK_DATED_RESTATEMENTS = f"""WITH {CLEAN_LEDGER_CTE}
SELECT owner_id, fy, COUNT(*) AS rows, SUM(amount)::DECIMAL(28,2) AS amount
FROM clean_ledger
WHERE (CASE WHEN month(arrived_at) >= 4 THEN year(arrived_at) ELSE year(arrived_at) - 1 END)
    > (CASE WHEN month(txn_date) >= 4 THEN year(txn_date) ELSE year(txn_date) - 1 END)
GROUP BY owner_id, fy"""

PLATFORM_CATEGORY_MIX = f"""WITH {CLEAN_LEDGER_CTE},
mix AS (SELECT fy, type, category, SUM(amount)::DECIMAL(28,2) AS amount,
               COUNT(DISTINCT owner_id) AS households
        FROM clean_ledger WHERE {_POSITIVE} GROUP BY ALL)
SELECT fy, type, category, amount, households,
       amount::DOUBLE / SUM(amount) OVER (PARTITION BY fy, type)::DOUBLE AS share
FROM mix"""
