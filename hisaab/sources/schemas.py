"""Declared schemas of the stored tables.

Raw household tables land as text exactly as users typed it; cleaning casts
them. Every table carries ``owner_id`` (the household) and ``seq`` (landing
order), which stand in for the row order a spreadsheet would give.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

from hisaab.functions.dates import FY_MONTHS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

HOUSEHOLDS = _schema(("owner_id", L), ("self_name", S), ("partner_name", S),
                     ("joined_at", TimestampNTZType()))

LEDGER_ENTRIES = _schema(("seq", L), ("owner_id", L), ("id", S), ("txn_date", S), ("type", S),
                         ("category", S), ("amount", S), ("details", S), ("bank", S),
                         ("arrived_at", TimestampNTZType()))

BUDGET_MATRIX = _schema(("seq", L), ("owner_id", L), ("type", S), ("category", S),
                        *[(m, S) for m in FY_MONTHS], ("notes", S))

SPLIT_ENTRIES = _schema(("seq", L), ("owner_id", L), ("id", S), ("split_date", S), ("payer", S),
                        ("debtor", S), ("total_amount", S), ("split_amount", S),
                        ("description", S), ("status", S))

FORM_SUBMISSIONS = _schema(
    ("seq", L), ("owner_id", L), ("submitted_at", TimestampNTZType()), ("form", S),
    ("txn", _schema(("txn_date", DateType()), ("type", S), ("category", S),
                    ("amount", DoubleType()), ("notes", S))),
    ("budget", _schema(("type", S), ("category", S), ("frequency", S), ("month", S),
                       ("amount", DoubleType()))),
    ("sale", _schema(("ticker", S), ("qty", DoubleType()), ("price", DoubleType()))),
    ("split", _schema(("description", S), ("amount", DoubleType()), ("payer", S))),
    ("goal", _schema(("goal_name", S), ("target_amount", DoubleType()))),
)

CARD_WALLET = _schema(("seq", L), ("owner_id", L), ("card_name", S), ("total_limit", S),
                      ("statement_date", S), ("target_spend", S))

# Which card paid which ledger entry.
CARD_CHARGES = _schema(("ledger_seq", L), ("card_seq", L))

SUBSCRIPTION_REGISTER = _schema(("seq", L), ("owner_id", L), ("service_name", S),
                                ("category", S), ("billing_cycle", S), ("amount", S),
                                ("next_due_date", S))

LOANS = _schema(("seq", L), ("owner_id", L), ("loan_name", S), ("principal", S),
                ("interest_rate", S), ("tenure", S), ("start_date", S), ("type", S))

ASSETS = _schema(("seq", L), ("owner_id", L), ("asset_name", S), ("category", S),
                 ("estimated_value", S))

GOALS = _schema(("seq", L), ("owner_id", L), ("goal_name", S),
                ("target_amount", DecimalType(18, 2)), ("target_date", DateType()),
                ("priority", IntegerType()), ("status", S))

FUND_NAV_LINES = _schema(("seq", L), ("line", S))

EQUITY_LISTING = _schema(("seq", L), ("symbol", S), ("company_name", S), ("series", S),
                         ("listing_date", S), ("face_value", S))

PRICE_BARS = _schema(("symbol", S), ("bar_ts", TimestampType()), ("close", DoubleType()),
                     ("volume", L))

# Every stored table by name.
TABLES: dict[str, StructType] = {
    "households": HOUSEHOLDS,
    "ledger_entries": LEDGER_ENTRIES,
    "budget_matrix": BUDGET_MATRIX,
    "split_entries": SPLIT_ENTRIES,
    "form_submissions": FORM_SUBMISSIONS,
    "card_wallet": CARD_WALLET,
    "card_charges": CARD_CHARGES,
    "subscription_register": SUBSCRIPTION_REGISTER,
    "loans": LOANS,
    "assets": ASSETS,
    "goals": GOALS,
    "fund_nav_lines": FUND_NAV_LINES,
    "equity_listing": EQUITY_LISTING,
    "price_bars": PRICE_BARS,
}
