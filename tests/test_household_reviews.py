"""Gains, goals, repairs and recurring charges against plain versions over the same rows."""

import datetime
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from hisaab.operators import market, portfolio
from hisaab.operators.goals import goal_progress
from hisaab.operators.repairs import list_repairs, repaired_ledger
from hisaab.plans import ledger, registers
from hisaab.plans import portfolio as portfolio_plans
from hisaab.plans.common import trades
from hisaab.sources.schemas import FORM_SUBMISSIONS, LEDGER_ENTRIES, PRICE_BARS

DAY = datetime.date
CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_gains_take_the_oldest_purchases_first(spark, root):
    held, expected = defaultdict(list), []
    share = lambda amount, part, whole: (amount * part / whole).quantize(CENT, ROUND_HALF_UP)
    for t in sorted(trades(spark, root).collect(), key=lambda t: (t.txn_date, t.seq)):
        lots = held[t.owner_id, t.ticker]
        if t.qty > 0:
            lots.append([t.qty, t])
        left = -t.qty
        while left > 0:
            part = min(left, lots[0][0]) if lots else left
            buy, proceeds = lots[0][1] if lots else None, share(t.amount, part, -t.qty)
            cost = share(buy.amount, part, buy.qty) if buy else None
            expected.append((t.owner_id, t.ticker, t.seq, buy and buy.seq, t.txn_date, buy and buy.txn_date, part,
                             cost, proceeds, buy and proceeds - cost))
            left -= part
            if lots:
                lots[0][0] -= part
                if not lots[0][0]:
                    lots.pop(0)
    rows = portfolio_plans.capital_gains(spark, root)
    assert order(rows.drop("fy").collect()) == order(expected) and expected


def test_goal_progress(spark, root):
    day, year = DAY(2026, 12, 31), DAY(2026, 1, 1)
    saved = defaultdict(lambda: defaultdict(Decimal))
    for r in ledger.clean_ledger(spark, root).filter("type = 'Savings'").collect():
        if r.txn_date <= day:
            saved[r.owner_id][r.txn_date] += r.amount
    level, expected = defaultdict(Decimal), {}
    for g in sorted(registers.add_goals(spark, root).collect(), key=lambda g: g.seq):
        if not g.target_amount or g.target_amount <= 0:
            continue
        own, level[g.owner_id] = saved[g.owner_id], level[g.owner_id] + g.target_amount
        total, need, sums, reached = sum(own.values()), level[g.owner_id], Decimal(0), None
        for d in sorted(own):
            sums += own[d]
            reached = reached or (d if sums >= need else None)
        pace = sum(v for d, v in own.items() if d >= year)
        months = 0 if total >= need else float(need - total) * 12 / float(pace) if pace > 0 else None
        expected[g.seq] = (max(0, min(g.target_amount, total - need + g.target_amount)),
                           reached if total >= need else None, months)
    got = {r.seq: r for r in registers.goal_progress(spark, root).collect()}
    assert got.keys() == expected.keys()
    for seq, (funded, reached, months) in expected.items():
        assert (got[seq].funded, got[seq].reached_on) == (funded, reached)
        assert got[seq].months_left == (None if months is None else pytest.approx(months))


def test_savings_that_were_withdrawn_again(spark):
    rows = [(1, DAY(2026, 1, 5), "Savings", Decimal(100)), (1, DAY(2026, 2, 5), "Savings", Decimal(-60)),
            (1, DAY(2026, 3, 5), "Savings", Decimal(20)), (1, DAY(2027, 1, 1), "Savings", Decimal(500))]
    saved = spark.createDataFrame(rows, "owner_id long, txn_date date, type string, amount decimal(18,2)")
    goals = spark.createDataFrame([(2, 1, "b", Decimal(40)), (1, 1, "a", Decimal(50)), (3, 9, "c", Decimal(1))],
                                  "seq long, owner_id long, goal_name string, target_amount decimal(18,2)")
    got = {r.seq: (r.funded, r.reached_on, r.months_left) for r in goal_progress(goals, saved, "2026-12-31").collect()}
    assert got == {1: (50, DAY(2026, 1, 5), 0), 2: (10, None, 6), 3: (0, None, None)}


def test_recurring_charges(spark, root):
    months, expected = defaultdict(set), []
    for r in ledger.clean_ledger(spark, root).filter("type = 'Expenses' and amount > 0").collect():
        months[r.owner_id, r.category, r.amount].add((r.txn_date.year * 12 + r.txn_date.month, r.txn_date))
    known = {(r.owner_id, r.amount) for r in registers.replace_subscriptions(spark, root).collect()}
    for (owner, category, amount), days in months.items():
        own = {m for m, _ in days}
        for start in (m for m in own if m - 1 not in own):
            n = next(n for n in range(1, 999) if start + n not in own)
            dates = [d for m, d in days if start <= m < start + n]
            if n >= 3:
                expected.append((owner, category, amount, min(dates), max(dates), n, (owner, amount) in known))
    assert order(registers.recurring_charges(spark, root).collect()) == order(expected)


def test_repairs_change_nothing_when_repeated(spark, root, tmp_path):
    raw = spark.read.parquet(f"{root}/ledger_entries.parquet")
    changes = ledger.ledger_repairs(spark, root, f"{tmp_path}/ledger_entries.parquet")
    assert {r.field for r in changes.select("field").distinct().collect()} >= {"type", "category"}
    assert changes.count() == changes.select("seq", "field").distinct().count()
    repaired = spark.read.parquet(f"{tmp_path}/ledger_entries.parquet")
    assert repaired.count() == raw.count()
    assert ledger.ledger_repairs(spark, str(tmp_path)).count() == 0
    spellings = Counter((r.owner_id, r.category.strip().lower()) for r in
                        repaired.filter("trim(category) != ''").select("owner_id", "category").distinct().collect())
    assert max(spellings.values()) == 1


def test_repaired_cells(spark):
    rows = [(1, "13/2/2025", "income ", "₹1,200", " food"), (1, "13/2/2025", "income ", "₹1,200", " food"),
            (2, "2/3/2025", "Income", "5", "Food"), (3, "31/2/2025", "Gift", "₹", "food"), (4, None, None, None, "food"),
            (5, "n/a", "SAVINGS", "₹-3.5₹", " "), (6, "", "", "", None)]
    raw = spark.createDataFrame([(s, 7, None, d, t, c, a, None, None, None) for s, d, t, a, c in rows], LEDGER_ENTRIES)
    got = {(r.seq, r.field): r.new_value for r in list_repairs(repaired_ledger(raw)).collect()}
    assert got == {(1, "txn_date"): "2025-02-13", (1, "type"): "Income", (1, "amount"): "1200.00",
                   (1, "category"): "food", (2, "category"): "food", (5, "type"): "Savings", (5, "amount"): "-3.50"}


def test_one_absurd_sale_does_not_stop_the_others(spark):
    at = datetime.datetime(2025, 6, 1)
    sales = [("ABC", 4.0, 70.0), ("ABC", 1e9, 1e9), ("ABC", 1e30, 1.0), ("ABC", None, 5.0), ("ABC", 0.00001, 0.0)]
    forms = spark.createDataFrame([(i, 7, at, "sale", None, None, s, None, None) for i, s in enumerate(sales)],
                                  FORM_SUBMISSIONS)
    got = {r.seq: r.amount for r in portfolio.record_sales(forms).collect()}
    assert got == {0: 280, 1: None, 2: None, 3: None, 4: 0}
    assert sorted(r.seq for r in portfolio.oversized_sales(forms).collect()) == [1, 2]


def test_positions_beyond_decimals_have_no_value(spark):
    held = spark.createDataFrame([(7, "A", Decimal(3)), (7, "B", Decimal(10) ** 15), (8, "C", Decimal(2))],
                                 "owner_id long, ticker string, qty decimal(28,6)")
    prices = spark.createDataFrame([("A", Decimal(5)), ("B", Decimal(5)), ("C", Decimal(2 * 10 ** 13))],
                                   "ticker string, price decimal(18,4)")
    got = {r.owner_id: r.value for r in portfolio.value_positions(held, prices).collect()}
    assert got == {7: 15, 8: 0}


def test_days_are_local_on_both_sides_of_a_clock_change(spark):
    """New York is 5 hours behind UTC in winter and 4 in summer, from 9 March 2025 on."""
    utc = lambda *at: datetime.datetime(*at, tzinfo=datetime.timezone.utc)
    bars = spark.createDataFrame([("X", utc(2025, 3, 8, 4, 30), 1.0, 1), ("X", utc(2025, 3, 11, 4, 30), 2.0, 1)], PRICE_BARS)
    days = lambda df: sorted(r.price_date for r in df.collect())
    assert days(market.price_history(bars, "2025-01-01", zone="America/New_York")) == [DAY(2025, 3, 7), DAY(2025, 3, 11)]
    each = bars.withColumn("zone", F.when(F.col("close") == 1, "Asia/Kolkata").otherwise("America/Los_Angeles"))
    assert days(market.price_history(each, "2025-01-01", zone=F.col("zone"))) == [DAY(2025, 3, 8), DAY(2025, 3, 10)]
