"""Reference SQL (DuckDB dialect) for the budget reports."""

from hisaab.functions.dates import FY_MONTHS
from hisaab.plans.ledger_sql import CLEAN_LEDGER_CTE, _decimal

_MONTH_LIST = ", ".join(f"'{m}'" for m in FY_MONTHS)
_TYPED_MONTHS = ", ".join(f"{_decimal(m, 18, 2, '0')}::DECIMAL(18,2) AS {m}" for m in FY_MONTHS)

BUDGET_MATRIX_TYPED = f"""
SELECT seq, owner_id, type, category, {_TYPED_MONTHS}, notes FROM budget_matrix"""

_LONG_CTE = f"""
long AS (
  SELECT seq, owner_id, type, category, month, amount
  FROM (SELECT seq, owner_id, type, category, {', '.join(FY_MONTHS)} FROM ({BUDGET_MATRIX_TYPED}))
  UNPIVOT INCLUDE NULLS (amount FOR month IN ({', '.join(FY_MONTHS)})))"""

BUDGET_LONG_FORM = f"WITH {_LONG_CTE} SELECT * FROM long"

# Checked with month 'May'.
BUDGET_MONTH_VIEW = f"WITH {_LONG_CTE} SELECT * FROM long WHERE month = 'May' AND amount > 0"

# Checked with month 'March'.
FILTER_BUDGET_MONTH = f"WITH {_LONG_CTE} SELECT * FROM long WHERE month = 'March'"

BUDGET_DUPLICATE_KEYS = """
SELECT owner_id, type, category, COUNT(*) AS rows, MIN(seq) AS first_seq
FROM budget_matrix GROUP BY owner_id, type, category HAVING COUNT(*) >= 2"""

# Checked with fiscal year 'FY 2025-26'.
BUDGET_VS_ACTUAL = f"""WITH {CLEAN_LEDGER_CTE}, {_LONG_CTE},
b AS (SELECT owner_id, type, category, month, SUM(amount) AS budget FROM long
      WHERE type IN ('Income', 'Expenses', 'Savings') GROUP BY ALL),
a AS (SELECT owner_id, type, category, month, SUM(amount) AS actual FROM clean_ledger
      WHERE fy = 'FY 2025-26' AND type IN ('Income', 'Expenses', 'Savings') GROUP BY ALL),
k AS (SELECT owner_id, type, category, month FROM b UNION SELECT owner_id, type, category, month FROM a)
SELECT k.owner_id, k.type, k.category, k.month,
       COALESCE(b.budget, 0)::DECIMAL(28,2) AS budget, COALESCE(a.actual, 0)::DECIMAL(28,2) AS actual,
       (COALESCE(b.budget, 0) - COALESCE(a.actual, 0))::DECIMAL(28,2) AS variance
FROM k
LEFT JOIN b ON k.owner_id = b.owner_id AND k.type IS NOT DISTINCT FROM b.type
           AND k.category IS NOT DISTINCT FROM b.category AND k.month = b.month
LEFT JOIN a ON k.owner_id = a.owner_id AND k.type IS NOT DISTINCT FROM a.type
           AND k.category IS NOT DISTINCT FROM a.category AND k.month = a.month"""

_KEY_EQ = ("{l}.owner_id = {r}.owner_id AND {l}.type IS NOT DISTINCT FROM {r}.type "
           "AND {l}.category IS NOT DISTINCT FROM {r}.category")

BUDGET_UPSERT = f"""
WITH typed AS ({BUDGET_MATRIX_TYPED}),
edits AS (
  SELECT owner_id, budget.type AS type, budget.category AS category, seq,
         budget.amount::DECIMAL(18,2) AS amount,
         CASE WHEN budget.frequency = 'Entire Year (Apr-Mar)' THEN [{_MONTH_LIST}]
              WHEN budget.month IN ({_MONTH_LIST}) THEN [budget.month]
              ELSE []::VARCHAR[] END AS months
  FROM form_submissions
  WHERE form = 'budget' AND budget.category IS NOT NULL AND budget.category <> ''
    AND budget.amount IS NOT NULL AND budget.amount >= 0),
cells AS (SELECT owner_id, type, category, seq, amount, unnest(months) AS month FROM edits),
latest AS (SELECT owner_id, type, category, month, arg_max(amount, seq) AS amount
           FROM cells GROUP BY ALL),
wide AS (SELECT owner_id, type, category,
         {', '.join(f"max(amount) FILTER (WHERE month = '{m}') AS {m}" for m in FY_MONTHS)}
         FROM latest GROUP BY ALL),
firsts AS (SELECT owner_id, type, category, MIN(seq) AS first_seq FROM typed GROUP BY ALL),
matched AS (SELECT w.*, f.first_seq FROM wide w JOIN firsts f ON {_KEY_EQ.format(l='w', r='f')})
SELECT t.owner_id, t.seq, t.type, t.category,
       {', '.join(f"COALESCE(m.{x}, t.{x})::DECIMAL(18,2) AS {x}" for x in FY_MONTHS)},
       false AS is_new
FROM typed t LEFT JOIN matched m ON t.seq = m.first_seq AND {_KEY_EQ.format(l='t', r='m')}
UNION ALL
SELECT w.owner_id, NULL::BIGINT, w.type, w.category,
       {', '.join(f"COALESCE(w.{x}, 0)::DECIMAL(18,2)" for x in FY_MONTHS)}, true
FROM wide w WHERE NOT EXISTS (SELECT 1 FROM firsts f WHERE {_KEY_EQ.format(l='w', r='f')})"""
