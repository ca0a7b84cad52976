"""Skewed inputs: one re-delivered row making up a third of the ledger, and one
household writing a third of the rest. Results stay exact, and the
de-duplication combines copies before its shuffle."""

import datetime
from decimal import Decimal

from hisaab.operators import ledger
from hisaab.sources.schemas import LEDGER_ENTRIES

T0 = datetime.datetime(2024, 5, 1, 10, 0, 0)


def _skewed(spark, copies=3000, others=6000):
    hot = [(1, 7, "1", "2024-05-01", "Expenses", "Rent", "100.00", None, None, T0)] * copies
    rest = [(i, 7 if i % 3 == 0 else i % 50 + 100, str(i), "2024-06-01", "Income", "Pay", "1.00",
             None, None, T0) for i in range(2, others + 2)]
    return spark.createDataFrame(hot + rest, LEDGER_ENTRIES).repartition(8)


def test_totals_exact_under_skew(spark):
    raw = _skewed(spark)
    totals = {r.owner_id: (r.income, r.expenses)
              for r in ledger.type_totals(ledger.clean_ledger(raw), ["owner_id"]).collect()}
    hot_income = sum(1 for i in range(2, 6002) if i % 3 == 0)
    assert totals[7] == (Decimal(hot_income), Decimal("100.00"))
    assert sum(v[0] for v in totals.values()) == Decimal(6000)


def test_copies_collapse_before_the_shuffle(spark):
    clean = ledger.clean_ledger(_skewed(spark), ["type"])
    plan = clean._jdf.queryExecution().executedPlan().toString()
    # A partial hash aggregate runs below the exchange that de-duplicates.
    exchange_at = plan.index("Exchange hashpartitioning(")
    assert "HashAggregate" in plan[exchange_at:]
    assert clean.count() == 6001
