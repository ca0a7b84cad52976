"""Operators on small rows built here: golden cases, odd rows and laws."""

import datetime
from decimal import Decimal

import pytest

from hisaab.functions import FY_MONTHS
from hisaab.operators import budget, ledger, market, ordering, portfolio, splits
from hisaab.sources.schemas import BUDGET_MATRIX, FORM_SUBMISSIONS, LEDGER_ENTRIES, SPLIT_ENTRIES

D = Decimal
T0 = datetime.datetime(2024, 5, 1, 10, 0, 0)


def ledger_rows(spark, rows):
    """rows: (seq, owner, txn_date, type, category, amount, details[, arrived_at])."""
    full = []
    for r in rows:
        seq, owner, date, typ, cat, amt, details = r[:7]
        arrived = r[7] if len(r) > 7 else T0
        full.append((seq, owner, str(seq), date, typ, cat, amt, details, None, arrived))
    return spark.createDataFrame(full, LEDGER_ENTRIES)


def test_clean_ledger_dedupes_copies_keeps_double_submissions(spark):
    raw = ledger_rows(spark, [
        (1, 7, "2024-04-01", "Income", "Salary", "1,000.00", None),
        (1, 7, "2024-04-01", "Income", "Salary", "1,000.00", None),     # re-delivered copy
        (2, 7, "2024-04-01", "Income", "Salary", "1,000.00", None),     # double submission
        (3, 7, "n/a", "Income", "Salary", "5", None),                   # bad date: dropped
        (4, 7, "3/31/2024", "Expenses", "Food", "₹50", None),            # bad amount: 0
    ])
    out = ledger.clean_ledger(raw).orderBy("seq").collect()
    assert [(r.seq, r.amount, r.fy, r.month, r.year) for r in out] == [
        (1, D("1000.00"), "FY 2024-25", "April", 2024), (2, D("1000.00"), "FY 2024-25", "April", 2024),
        (4, D("0.00"), "FY 2023-24", "March", 2024)]


def test_type_totals_golden(spark):
    raw = ledger_rows(spark, [
        (1, 1, "2024-05-01", "Income", "A", "1000", None),
        (2, 1, "2024-05-01", "Expenses", "B", "300", None),
        (3, 1, "2024-05-01", "Expenses", "B", "-50", None),
        (4, 1, "2024-05-01", "Savings", "C", "200", None),
        (5, 1, "2024-05-01", "income", "A", "99", None),
        (6, 2, "2024-05-01", "Transfer", "X", "10", None),
    ])
    got = {r.owner_id: (r.income, r.expenses, r.savings, r.net_balance)
           for r in ledger.type_totals(ledger.clean_ledger(raw), ["owner_id"]).collect()}
    assert got == {1: (D("1000.00"), D("250.00"), D("200.00"), D("550.00")),
                   2: (D("0.00"), D("0.00"), D("0.00"), D("0.00"))}


def _breakdown(spark, amounts):
    rows = [(i, 1, "2024-05-01", "Expenses", c, a, None) for i, (c, a) in enumerate(amounts)]
    out = ledger.category_breakdown(ledger.clean_ledger(ledger_rows(spark, rows)), ["owner_id"])
    return sorted(((r.category, r.is_other, r.amount, round(r.share, 6)) for r in out.collect()),
                  key=lambda t: (t[0] is None, t[0] or "", t[1]))


def test_breakdown_folds_small_categories(spark):
    assert _breakdown(spark, [("Rent", "90"), ("Food", "5"), ("Tea", "3"), ("Bus", "2")]) == [
        ("Food", False, D("5.00"), 0.05), ("Others", True, D("5.00"), 0.05),
        ("Rent", False, D("90.00"), 0.9)]


def test_breakdown_keeps_real_others_apart(spark):
    assert _breakdown(spark, [("Rent", "80"), ("Others", "19"), ("Tea", "1")]) == [
        ("Others", False, D("19.00"), 0.19), ("Others", True, D("1.00"), 0.01),
        ("Rent", False, D("80.00"), 0.8)]


def test_breakdown_amounts_add_up_and_null_category(spark):
    got = _breakdown(spark, [(None, "50"), ("", "30"), ("x", "1"), ("y", "-5")])
    assert sum(g[2] for g in got) == D("81.00")
    assert (None, False, D("50.00"), round(50 / 81, 6)) in got


def test_categories_by_type_first_appearance(spark):
    raw = ledger_rows(spark, [(5, 1, "2024-05-01", "Expenses", "B", "1", None),
                              (3, 1, "2024-05-01", "Expenses", "A", "1", None),
                              (9, 1, "2024-05-01", "Expenses", None, "1", None),
                              (4, 1, "2024-05-01", "Expenses", "B", "1", None)])
    out = ledger.categories_by_type(ledger.clean_ledger(raw)).orderBy("position").collect()
    assert [(r.category, r.position) for r in out] == [("A", 1), ("B", 2), (None, 3)]


def test_duplicate_flags_split_hot_groups_without_loss(spark):
    base = datetime.datetime(2024, 5, 1, 10, 1, 50)
    rows = [(i, 1, "2024-05-01", "Expenses", "Tea", "10", "x", base + datetime.timedelta(seconds=s))
            for i, s in enumerate([0, 5, 20, 600, 601, 2000])]
    out = {r.seq: (r.is_double_submission, r.original_seq)
           for r in ledger.duplicate_submission_flags(ledger_rows(spark, rows), 30).collect()}
    assert out == {0: (False, None), 1: (True, 0), 2: (True, 1), 3: (False, None),
                   4: (True, 3), 5: (False, None)}


def split_rows(spark, rows):
    """rows: (seq, owner, payer, debtor, split_amount, status)."""
    return spark.createDataFrame(
        [(s, o, str(s), "2024-05-01", p, d, "10.00", a, "x", st) for s, o, p, d, a, st in rows],
        SPLIT_ENTRIES)


def test_amount_owed_is_gross(spark):
    hh = spark.createDataFrame([(1, "Me", None, T0), (2, "Ann", "Bo", T0)],
                               "owner_id long, self_name string, partner_name string, joined_at timestamp_ntz")
    raw = split_rows(spark, [(1, 1, "Partner", "Me", "50", "Pending"),
                             (2, 1, "Partner", "Me", "20", "Settled"),
                             (3, 1, "Me", "Partner", "30", "Pending"),
                             (4, 1, "Partner", "Me", "1", "pending"),
                             (5, 1, "Partner", "Me ", "1", "Pending")])
    owed = splits.amount_owed(splits.pending_debts(splits.clean_splits(raw), hh), ["owner_id"])
    assert [(r.owner_id, r.owed, r.rows) for r in owed.collect()] == [(1, D("50.000"), 1)]
    people = splits.counterparties(raw, hh).orderBy("owner_id", "position").collect()
    assert [(r.owner_id, r.name, r.position) for r in people] == [
        (1, "Me ", 1), (1, "Partner", 2), (2, "Bo", 1)]


def test_add_splits_half_share(spark):
    hh = spark.createDataFrame([(1, "Me", None, T0)],
                               "owner_id long, self_name string, partner_name string, joined_at timestamp_ntz")
    forms = spark.createDataFrame(
        [(10, 1, T0, "split", None, None, None, ("dinner", 100.01, "Me"), None),
         (11, 1, T0, "split", None, None, None, ("cab", 0.0, "Partner"), None)], FORM_SUBMISSIONS)
    out = splits.add_splits(forms, hh).orderBy("seq").collect()
    assert [(r.debtor, r.total_amount, r.split_amount, r.status) for r in out] == [
        ("Partner", D("100.01"), D("50.005"), "Pending"), ("Me", D("0.00"), D("0.000"), "Pending")]


def matrix(spark, rows):
    """rows: (seq, owner, type, category, {month: text})."""
    out = []
    for seq, owner, typ, cat, cells in rows:
        out.append((seq, owner, typ, cat, *[cells.get(m, "0") for m in FY_MONTHS], "note"))
    return spark.createDataFrame(out, BUDGET_MATRIX)


def budget_forms(spark, edits):
    """edits: (seq, owner, type, category, frequency, month, amount)."""
    return spark.createDataFrame(
        [(s, o, T0, "budget", None, (t, c, f, m, a), None, None, None) for s, o, t, c, f, m, a in edits],
        FORM_SUBMISSIONS)


def test_unpivot_golden(spark):
    typed = budget.budget_matrix_typed(matrix(spark, [(1, 1, "Expenses", "Rent", {"April": "100", "May": None})]))
    long = {r.month: r.amount for r in budget.budget_long_form(typed).collect()}
    assert long["April"] == D("100.00") and long["May"] == D("0.00") and len(long) == 12


def test_upsert_order_and_first_row(spark):
    typed = budget.budget_matrix_typed(matrix(spark, [
        (1, 1, "Expenses", "Rent", {m: "1" for m in FY_MONTHS}),
        (2, 1, "Expenses", "Rent", {m: "1" for m in FY_MONTHS})]))
    forms = budget_forms(spark, [
        (10, 1, "Expenses", "Rent", "Specific Month", "May", 50.0),
        (11, 1, "Savings", "Gold", "Specific Month", "May", 50.0),
        (12, 1, "Income", "Pay", "Specific Month", "May", 50.0),
        (13, 1, "Income", "Pay", "Entire Year (Apr-Mar)", "April", 10.0),
        (14, 1, "Income", "Pay", "Specific Month", "June", 70.0),
        (15, 1, "Income", "", "Specific Month", "June", 70.0),
        (16, 1, "Income", "Bad", "Specific Month", "June", -1.0),
    ])
    out = {(r.type, r.category, r.seq): r for r in budget.budget_upsert(typed, forms).collect()}
    assert out[("Expenses", "Rent", 1)].May == D("50.00")
    assert out[("Expenses", "Rent", 2)].May == D("1.00")
    gold = out[("Savings", "Gold", None)]
    assert gold.is_new and gold.May == D("50.00") and gold.April == D("0.00")
    pay = out[("Income", "Pay", None)]
    assert pay.June == D("70.00") and pay.May == D("10.00") and pay.March == D("10.00")
    assert len(out) == 4


def test_trades_and_rejects(spark):
    raw = ledger_rows(spark, [
        (1, 1, "2024-05-01", "Savings", "Stocks", "10", "[Ticker: ABC, Qty: 2.5, Class: Equity]"),
        (2, 1, "2024-05-01", "Income", "Sale", "10", "[Ticker: ABC, Qty: -4] Sold Asset"),
        (3, 1, "2024-05-01", "Savings", "Stocks", "10", "Ticker: ABC, Qty: 3"),
        (4, 1, "2024-05-01", "Savings", "Coin", "10", "[Ticker: COIN-USD, Qty: 1.2.3]"),
        (5, 1, "2024-05-01", "Savings", "Stocks", "10", "[Ticker: abc, Qty: 1]"),
    ])
    clean = ledger.clean_ledger(raw)
    held = {(r.ticker): (r.qty, r.trades) for r in portfolio.holdings(portfolio.portfolio_trades(clean)).collect()}
    assert held == {"ABC": (D("-1.5"), 2), "COIN-USD": (D("0"), 1), "abc": (D("1"), 1)}
    rejects = {r.seq: r.reason for r in portfolio.trade_tag_rejects(clean).collect()}
    assert rejects == {3: "no_ticker", 4: "bad_qty"}


def test_fund_feed_latest_wins(spark):
    lines = spark.createDataFrame(
        [(1, "1;a;b;Old;10"), (2, "1;a;b;New;11"), (3, "1;a;b;Bad;N.A."), (4, "X;a;b;N;5"),
         (5, "Heading"), (6, ""), (7, " 2;a;b;Sp;5")], "seq long, line string")
    looked = [tuple(r) for r in market.fund_lookup(lines).collect()]
    assert looked == [("1", "New", D("11.0000"), 2)]
    reasons = {r.seq: r.reason for r in market.fund_feed_rejects(lines).collect()}
    assert reasons == {3: "bad_nav", 4: "bad_code", 5: "few_fields", 6: "few_fields", 7: "bad_code"}
    labels = [(r.label, r.position) for r in market.fund_directory(lines).orderBy("position").collect()]
    assert labels == [("New [1]", 1), ("Old [1]", 2)]


def test_equity_lookup_etfs_win(spark):
    listing = spark.createDataFrame(
        [(1, " NIFTYBEES\t", "SOMETHING ELSE", "EQ", "", ""), (2, "ABC", "ALPHA-BETA (INDIA) LTD", "EQ", "", ""),
         (3, "ABC", "NEW NAME LTD", "EQ", "", "")],
        "seq long, symbol string, company_name string, series string, listing_date string, face_value string")
    got = {r.symbol: (r.name, r.is_etf) for r in market.equity_lookup(listing).collect()}
    assert got == {"ABC": ("New Name Ltd", False), "NIFTYBEES": ("Nippon India Nifty 50 ETF", True),
                   "BANKBEES": ("Nippon India Bank ETF", True)}


def test_calendar_fill_golden(spark):
    daily = spark.createDataFrame(
        [("S", datetime.date(2024, 1, 4), None), ("S", datetime.date(2024, 1, 5), D("10")),
         ("S", datetime.date(2024, 1, 8), D("12"))], "symbol string, price_date date, close decimal(18,4)")
    out = {r.price_date.day: (r.close, r.observed)
           for r in market.daily_calendar(daily, "2024-01-09").collect()}
    assert out == {4: (D("10"), False), 5: (D("10"), True), 6: (D("10"), False), 7: (D("10"), False),
                   8: (D("12"), True), 9: (D("12"), False)}


def test_price_history_latest_bar_of_local_day(spark):
    utc = datetime.timezone.utc
    bars = spark.createDataFrame([
        ("S", datetime.datetime(2024, 1, 4, 10, 0, tzinfo=utc), 1.0, 1),
        ("S", datetime.datetime(2024, 1, 4, 12, 0, tzinfo=utc), 2.0, 1),
        ("S", datetime.datetime(2024, 1, 4, 13, 0, tzinfo=utc), None, 1),
        ("S", datetime.datetime(2024, 1, 4, 18, 45, tzinfo=utc), 9.0, 1),   # next local day
    ], "symbol string, bar_ts timestamp, close double, volume long")
    out = {r.price_date.day: r.close for r in market.price_history(bars, "2023-01-01").collect()}
    assert out == {4: D("2.0000"), 5: D("9.0000")}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_positions_are_consecutive(spark, parts):
    df = spark.createDataFrame([(f"k{i % 37:02d}", i) for i in range(500)], "k string, i long")
    out = ordering.global_positions(df, ["k", "i"], partitions=parts).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 501))
    assert [(r.k, r.i) for r in out] == sorted((r.k, r.i) for r in df.collect())
