"""Reference SQL (DuckDB dialect) for forms, registers and workbook loading."""

from hisaab.plans.budget_sql import BUDGET_MATRIX_TYPED
from hisaab.plans.ledger_sql import CLEAN_LEDGER_CTE, _decimal, _fy
from hisaab.plans.splits_sql import CLEAN_SPLITS

APPEND_TRANSACTIONS = f"""
SELECT seq, owner_id, seq::VARCHAR AS id, txn.txn_date AS txn_date, txn.type AS type,
       txn.category AS category, txn.amount::DECIMAL(18,2) AS amount, txn.notes AS details,
       year(txn.txn_date)::INT AS year, {_fy('txn.txn_date')} AS fy,
       strftime(txn.txn_date, '%B') AS month
FROM form_submissions WHERE form = 'transaction' AND txn.amount > 0"""

ADD_GOALS = """
SELECT seq, owner_id, goal.goal_name AS goal_name, goal.target_amount::DECIMAL(18,2) AS target_amount,
       submitted_at::DATE AS target_date, 5 AS priority, 'Active' AS status
FROM form_submissions WHERE form = 'goal'"""

REPLACE_CARDS = f"""
SELECT seq, owner_id, card_name, {_decimal('total_limit', 18, 2, 'NULL')}::DECIMAL(18,2) AS total_limit,
       statement_date, {_decimal('target_spend', 18, 2, 'NULL')}::DECIMAL(18,2) AS target_spend
FROM card_wallet"""

REPLACE_SUBSCRIPTIONS = f"""
SELECT seq, owner_id, service_name, category, billing_cycle,
       {_decimal('amount', 18, 2, 'NULL')}::DECIMAL(18,2) AS amount, next_due_date
FROM subscription_register"""

LOAD_WORKBOOK_COUNTS = f"""WITH {CLEAN_LEDGER_CTE}
SELECT 'ledger' AS table_name, (SELECT COUNT(*) FROM clean_ledger) AS rows
UNION ALL SELECT 'budget', (SELECT COUNT(*) FROM budget_matrix)
UNION ALL SELECT 'budget_long', (SELECT 12 * COUNT(*) FROM ({BUDGET_MATRIX_TYPED}))
UNION ALL SELECT 'splits', (SELECT COUNT(*) FROM ({CLEAN_SPLITS}))
UNION ALL SELECT 'cards', (SELECT COUNT(*) FROM card_wallet)
UNION ALL SELECT 'loans', 0
UNION ALL SELECT 'assets', 0
UNION ALL SELECT 'subscriptions', (SELECT COUNT(*) FROM subscription_register)
UNION ALL SELECT 'goals', 0"""
