"""Renewals, card spending, settling up and returns, against results worked out by hand."""

import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hisaab.operators import budget, ordering, performance, registers, splits
from hisaab.sources.schemas import TABLES


def day(text):
    return datetime.date.fromisoformat(text)


def test_renewals(spark):
    subs = spark.createDataFrame([
        (1, 7, "Films", "", " monthly ", "1,00", "2026-10-31"),
        (2, 7, "Music", "", "Quarterly", "₹5", "1999-12-31"),
        (3, 7, "News", "", "Yearly", "9", "2/28/2027"),
        (4, 7, "Once", "", None, None, "2027-01-05"),
        (5, 7, "Past", "", "weekly", "1", "2026-12-30"),
        (6, 7, "Never", "", "Monthly", "1", "NaT"),
        (7, 7, "Later", "", "Monthly", "1", "2027-03-02"),
    ], TABLES["subscription_register"])
    rows = registers.renewals(subs, "2026-12-31", 60).collect()   # through 2027-03-01
    assert sorted((r.seq, r.due_date, r.amount) for r in rows if r.seq != 4) == [
        (1, day("2026-12-31"), 100), (1, day("2027-01-31"), 100), (1, day("2027-02-28"), 100),
        (2, day("2026-12-31"), None), (3, day("2027-02-28"), 9)]
    assert [(r.due_date, r.amount) for r in rows if r.seq == 4] == [(day("2027-01-05"), None)]


def test_credit_utilisation(spark):
    wallet = spark.createDataFrame([
        (1, 7, "Gold", "1,000", "Every 30th", "50"), (2, 7, "Blue", "0", "soon", None),
        (3, 8, "Other", "10", "5", "1")], TABLES["card_wallet"])
    ledger = spark.createDataFrame([
        (1, 7, day("2025-01-30"), "Expenses", Decimal("40.00")),
        (2, 7, day("2025-01-31"), "Expenses", Decimal("70.00")),
        (3, 7, day("2025-02-28"), "Expenses", Decimal("-20.00")),
        (4, 7, day("2025-02-01"), "Expenses", Decimal("5.00")),
        (5, 7, day("2025-02-01"), "Income", Decimal("500.00")),
        (6, 7, day("2025-02-01"), "Expenses", Decimal("9.00")),
    ], "seq long, owner_id long, txn_date date, type string, amount decimal(18,2)")
    charges = spark.createDataFrame([(1, 1), (2, 1), (2, 1), (3, 1), (4, 2), (5, 1), (6, 3)],
                                    TABLES["card_charges"])
    rows = registers.credit_utilisation(ledger, charges, wallet).collect()
    assert sorted((r.card_seq, r.cycle_end, r.spend, r.utilisation, r.over_target)
                  for r in rows) == [
        (1, day("2025-01-30"), 40, 0.04, False), (1, day("2025-02-28"), 50, 0.05, False),
        (2, day("2025-02-28"), 5, None, None)]


def settled(balances):
    """The same payments by walking both lines of people."""
    owe = sorted(([-b, n] for n, b in balances.items() if b < 0), key=lambda x: (-x[0], x[1]))
    due = sorted(([b, n] for n, b in balances.items() if b > 0), key=lambda x: (-x[0], x[1]))
    paid = []
    while owe and due:
        amount = min(owe[0][0], due[0][0])
        paid.append((owe[0][1], due[0][1], amount))
        for line in (owe, due):
            line[0][0] -= amount
            if not line[0][0]:
                line.pop(0)
    return sorted(paid)


def test_settle_up_matches_walking_the_lines(spark):
    rng = np.random.default_rng(3)
    names = ["", "a", "A", "b ", "é", "z", None]
    rows = [(int(rng.integers(12)), names[rng.integers(7)], names[rng.integers(7)],
             Decimal(int(rng.integers(-2, 9))), ["Pending", "Settled"][int(rng.random() < .1)])
            for _ in range(150)]
    df = spark.createDataFrame(
        rows, "owner_id long, payer string, debtor string, split_amount decimal(19,3), status string")
    found, balances = {}, {}
    for r in splits.settle_up(df).collect():
        found.setdefault(r.owner_id, []).append((r.from_name, r.to_name, r.amount))
    for owner, payer, debtor, amount, status in rows:
        if status == "Pending" and payer is not None and debtor is not None:
            person = balances.setdefault(owner, {})
            person[payer] = person.get(payer, 0) + amount
            person[debtor] = person.get(debtor, 0) - amount
    expected = {o: settled(b) for o, b in balances.items() if settled(b)}
    assert {o: sorted(p) for o, p in found.items()} == expected


@pytest.mark.parametrize("years, cash, value, rate", [
    ([1.0], [100.0], 110.0, 0.1), ([2.0], [100.0], 25.0, -0.5), ([0.0], [100.0], 120.0, None),
    ([0.0], [100.0], 100.0, 0.0), ([1.0], [100.0], -5.0, None), ([1.0], [100.0], 1200.0, None),
    # Growth of 1.1 or 1.5 solves x^2 - 2.6 x + 1.65 = 0.
    ([2.0, 1.0], [100.0, -260.0], -165.0, 0.1)])
def test_yearly_rate(years, cash, value, rate):
    found = performance.yearly_rate(np.array(years), np.array(cash), value)
    assert found is None if rate is None else found == pytest.approx(rate, abs=1e-9)


def test_portfolio_performance(spark):
    trades = spark.createDataFrame([
        (7, day("2024-01-02"), "A", Decimal(10), Decimal(100)),
        (7, day("2025-01-01"), "A", Decimal(-5), Decimal(60)),
        (7, day("2023-12-31"), "A", Decimal(1), Decimal(999)),
        (7, day("2024-05-01"), "A", None, Decimal(999)),
        (8, day("2024-05-01"), "A", Decimal(0), Decimal(999)),
    ], "owner_id long, txn_date date, ticker string, qty decimal(18,6), amount decimal(18,2)")
    prices = spark.createDataFrame([("A", Decimal("8.0000"))], "ticker string, price decimal(18,4)")
    index = (spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit("2024-01-05")), F.to_date(F.lit("2025-01-01")))).alias("price_date"))
        .withColumn("close", F.when(F.col("price_date") < "2025-01-01", 50).otherwise(75)))
    rows = performance.portfolio_performance(trades, prices, index, "2024-01-01", "2025-01-01").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.owner_id, r.invested, r.value, r.benchmark_value) == (7, 40, 40, 90.0)
    assert r.annual_return == pytest.approx(0.0)


def test_positions_do_not_depend_on_shuffle_reuse(spark):
    df = spark.range(1_200_000).select(F.hash("id").alias("k"), F.lit("x").alias("extra"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            out = ordering.global_positions(df, ["k"])
            found = out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert tuple(found) == (1, 1_200_000, 1_200_000)


def test_long_budget_without_months_is_empty(spark):
    typed = budget.budget_matrix_typed(spark.createDataFrame(
        [(1, 7, "Expenses", "Food", *["1"] * 12, None)], TABLES["budget_matrix"]))
    assert budget.budget_long_form(typed, []).count() == 0
    assert budget.budget_long_form(typed, ["April", "May"]).count() == 2
