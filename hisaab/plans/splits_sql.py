"""Reference SQL (DuckDB dialect) for the shared-expense reports."""

from hisaab.plans.ledger_sql import _date, _decimal

CLEAN_SPLITS = f"""
SELECT seq, owner_id, id, {_date('split_date')} AS split_date, payer, debtor,
       {_decimal('total_amount', 18, 2, 'NULL')}::DECIMAL(18,2) AS total_amount,
       {_decimal('split_amount', 19, 3, '0')}::DECIMAL(19,3) AS split_amount,
       description, status
FROM split_entries"""

_PENDING = f"""WITH clean AS ({CLEAN_SPLITS}),
pending AS (SELECT c.* FROM clean c JOIN households h
            ON c.owner_id = h.owner_id AND c.debtor = h.self_name WHERE c.status = 'Pending')"""

PENDING_DEBTS = f"""{_PENDING}
SELECT seq, owner_id, id, split_date, payer, split_amount FROM pending"""

AMOUNT_OWED = f"""{_PENDING}
SELECT owner_id, SUM(split_amount)::DECIMAL(29,3) AS owed, COUNT(*) AS rows
FROM pending GROUP BY owner_id"""

OWED_BY_COUNTERPARTY = f"""{_PENDING}
SELECT owner_id, payer, SUM(split_amount)::DECIMAL(29,3) AS owed, COUNT(*) AS rows
FROM pending GROUP BY owner_id, payer"""

COUNTERPARTIES = """
WITH members AS (
  SELECT owner_id, COALESCE(partner_name, 'Partner') AS name FROM households
  UNION SELECT s.owner_id, s.payer FROM split_entries s JOIN households h USING (owner_id)
        WHERE s.payer IS NOT NULL
  UNION SELECT s.owner_id, s.debtor FROM split_entries s JOIN households h USING (owner_id)
        WHERE s.debtor IS NOT NULL),
kept AS (SELECT m.* FROM members m JOIN households h USING (owner_id) WHERE m.name <> h.self_name)
SELECT owner_id, name,
       (ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY name COLLATE "C"))::INT AS position
FROM kept"""

ADD_SPLITS = """
SELECT f.seq, f.owner_id, f.seq::VARCHAR AS id, f.submitted_at::DATE AS split_date,
       f.split.payer AS payer,
       CASE WHEN f.split.payer = h.self_name THEN COALESCE(h.partner_name, 'Partner')
            ELSE h.self_name END AS debtor,
       f.split.amount::DECIMAL(18,2) AS total_amount,
       (f.split.amount::DECIMAL(18,2) / 2)::DECIMAL(19,3) AS split_amount,
       f.split.description AS description, 'Pending' AS status
FROM form_submissions f LEFT JOIN households h USING (owner_id)
WHERE f.form = 'split'"""
