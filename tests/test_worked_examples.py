"""Reports over a few small tables, with rows worked out by hand.

The tables hold a re-delivered row, null and blank categories, limits of fiscal years,
amounts that can't be read, repeated keys and an idle household.
"""

import datetime
from decimal import Decimal as D

import pytest

from hisaab.functions import FY_MONTHS
from hisaab.plans import budget, ledger, market, portfolio, registers, splits

LAST_YEAR, THIS_YEAR, NEXT_YEAR = "FY 2023-24", "FY 2025-26", "FY 2026-27"

LEDGER = ("seq long, owner_id long, id string, txn_date string, type string, category string, "
          "amount string, details string, bank string, arrived_at timestamp_ntz")
LEDGER_ROWS = [
    (1, 1, "2025-04-01", "Income", "Salary", "1,000.00", None, "2025-04-01 09:00:00"),
    (1, 1, "2025-04-01", "Income", "Salary", "1,000.00", None, "2025-04-01 09:00:00"),
    (2, 1, "2026-03-31", "Expenses", "Food", "300.50", None, "2026-03-31 23:59:59"),
    (3, 1, "2026-03-31", "Expenses", None, "-50", None, "2026-04-01 00:00:00"),
    (4, 1, "2024-03-05", "Savings", "Gold", "200", "[Ticker: ABC, Qty: 2.5, Class: Equity]",
     "2024-03-05 09:00:00"),
    (5, 1, "n/a", "Expenses", "Food", "10", None, "2025-05-01 09:00:00"),
    (6, 1, "2025-05-01", "Expenses ", "Food", "tbd", None, "2025-05-01 09:00:00"),
    (7, 2, "2025-05-02", "Expenses", "Food", "99.50", "[Ticker: 1001, Qty: 3]", "2025-05-02 09:00:00"),
    (8, 2, "2025-05-02", "Expenses", None, "₹5", None, "2025-05-02 09:00:00"),
    (9, 2, "2025-06-01", "Expenses", "", "100", "[Ticker: XYZ, Qty: -1.5]", "2025-06-01 09:00:00"),
]
SPLITS = ("seq long, owner_id long, id string, split_date string, payer string, debtor string, "
          "total_amount string, split_amount string, description string, status string")
SPLIT_ROWS = [
    (1, 1, "Pat", "Me", "50.125", "Pending"), (2, 1, "", "Me", "20", "Pending"),
    (3, 1, None, "Me", "1", "Pending"), (4, 1, "Pat", "Me", "9", "pending"),
    (5, 1, "Pat", "Me", "2", "Pending"), (6, 2, "Bo", "Ann", "5", "Settled"),
]
BUDGET = ("seq long, owner_id long, type string, category string, "
          + ", ".join(f"{m} string" for m in FY_MONTHS) + ", notes string")
BUDGET_ROWS = [
    (1, 1, "Expenses", "Food", {"May": "100"}), (2, 1, "Expenses", "Food", {"May": "25.5", "March": "7"}),
    (3, 1, "Expenses", None, {"May": "tbd", "March": "1,200"}), (4, 1, "Expenses", None, {}),
    (5, 2, "Transfer", "X", {"May": "5"}),
]


def _utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    time = datetime.datetime.fromisoformat
    tables = {
        "households": ("owner_id long, self_name string, partner_name string, joined_at timestamp_ntz",
                       [(i, name, None, time("2024-01-01")) for i, name in ((1, "Me"), (2, "Ann"), (3, "Cy"))]),
        "ledger_entries": (LEDGER, [(s, o, None, d, t, c, a, n, None, time(at))
                                    for s, o, d, t, c, a, n, at in LEDGER_ROWS]),
        "split_entries": (SPLITS, [(s, o, None, "", p, d, "", a, "", status)
                                   for s, o, p, d, a, status in SPLIT_ROWS]),
        "budget_matrix": (BUDGET, [(s, o, t, c, *[cells.get(m, "0") for m in FY_MONTHS], None)
                                   for s, o, t, c, cells in BUDGET_ROWS]),
        "fund_nav_lines": ("seq long, line string", [
            (1, "1001;a;b;Fund One;12.5;x"), (2, "1001;a;b;Fund Uno;13.25;x"), (3, "7;a;b;Seven;1;x")]),
        "equity_listing": ("seq long, symbol string, company_name string, series string, "
                           "listing_date string, face_value string",
                           [(1, "ABC", "ALPHA LTD", "EQ", "", ""), (2, " ABC\t", "BETA LTD.", "EQ", "", "")]),
        "price_bars": ("symbol string, bar_ts timestamp, close double, volume long", [
            ("ABC.NS", _utc("2025-01-01 10:00:00"), 10.0, 1), ("ABC.NS", _utc("2025-01-01 11:00:00"), 10.0, 1),
            ("ABC.NS", _utc("2025-01-01 18:30:00"), 11.5, 1),           # midnight, local time
            ("ABC.NS", _utc("2025-01-03 10:00:00"), None, None), ("ABC.NS", _utc("2027-01-01 10:00:00"), 99.0, 1),
            ("^IDX50", _utc("2024-03-29 10:00:00"), 5.0, 1), ("^IDX50", _utc("2024-04-02 10:00:00"), None, 1),
            ("^IDX50", _utc("2024-04-04 10:00:00"), 7.25, 1)]),
        "subscription_register": ("seq long, owner_id long, service_name string, category string, "
                                  "billing_cycle string, amount string, next_due_date string",
                                  [(1, 1, "TV", "Fun", "Monthly", " 1,299.005 ", "NaT"),
                                   (2, 1, "Gym", None, "Yearly", "tbd", "")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    """Rows as tuples, in an order that nulls don't disturb."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def expect(df, expected, *columns):
    assert rows(df, *columns) == sorted(expected, key=repr)


def test_period_ledger(spark, root):
    expect(ledger.period_ledger(spark, root, THIS_YEAR), [(s,) for s in (1, 2, 3, 6, 7, 8, 9)], "seq")
    expect(ledger.period_ledger(spark, root, None, "March"), [(2,), (3,), (4,)], "seq")


def test_fiscal_year_list(spark, root):
    expect(ledger.fiscal_year_list(spark, root), [
        (1, NEXT_YEAR, 1), (1, THIS_YEAR, 2), (1, LAST_YEAR, 3), (2, NEXT_YEAR, 1), (2, THIS_YEAR, 2),
        (3, NEXT_YEAR, 1)], "owner_id", "fy", "position")


def test_back_dated_restatements(spark, root):
    expect(ledger.back_dated_restatements(spark, root), [(1, THIS_YEAR, 1, D("-50.00"))],
           "owner_id", "fy", "rows", "amount")


def test_ledger_validation(spark, root):
    expect(ledger.ledger_validation(spark, root), [(1, 6, 1, 1, 1), (2, 3, 0, 1, 0)], "owner_id",
           "total_rows", "bad_date_rows", "bad_amount_rows", "unknown_type_rows")


def test_platform_category_mix(spark, root):
    expect(ledger.platform_category_mix(spark, root), [
        (THIS_YEAR, "Income", "Salary", D("1000.00"), 1, 1.0), (THIS_YEAR, "Expenses", "Food", D("400.00"), 2, 0.8),
        (THIS_YEAR, "Expenses", "", D("100.00"), 1, 0.2), (LAST_YEAR, "Savings", "Gold", D("200.00"), 1, 1.0)])


def test_dashboard_kpis(spark, root):
    zero = D("0.00")
    expect(ledger.dashboard_kpis(spark, root, THIS_YEAR), [
        (1, D("1000.00"), D("250.50"), zero, D("749.50"), D("73.125")),
        (2, zero, D("199.50"), zero, D("-199.50"), None), (3, zero, zero, zero, zero, None)],
        "owner_id", "income", "expenses", "savings", "net_balance", "owed_pending")


def test_month_across_years(spark, root):
    zero = D("0.00")
    expect(ledger.month_across_years_totals(spark, root, "March"), [
        (1, zero, D("250.50"), D("200.00"), D("-450.50")), (2, *[zero] * 4), (3, *[zero] * 4)])


def test_owed_by_counterparty(spark, root):
    expect(splits.owed_by_counterparty(spark, root), [
        (1, "Pat", D("52.125"), 2), (1, "", D("20.000"), 1), (1, None, D("1.000"), 1)],
        "owner_id", "payer", "owed", "rows")


def test_budget_views(spark, root):
    expect(budget.budget_duplicate_keys(spark, root), [
        (1, "Expenses", "Food", 2, 1), (1, "Expenses", None, 2, 3)])
    expect(budget.budget_month_view(spark, root, "May"),
           [(1, D("100.00")), (2, D("25.50")), (5, D("5.00"))], "seq", "amount")
    expect(budget.filter_budget_month(spark, root, "March"),
           [(1, D("0.00")), (2, D("7.00")), (3, D("1200.00")), (4, D("0.00")), (5, D("0.00"))], "seq", "amount")


def test_budget_vs_actual(spark, root):
    got = {r[:4]: r[4:] for r in rows(budget.budget_vs_actual(spark, root, THIS_YEAR), "owner_id", "type",
                                      "category", "month", "budget", "actual", "variance")}
    assert len(got) == 28
    assert got[1, "Expenses", "Food", "May"] == (D("125.50"), D("0.00"), D("125.50"))
    assert got[1, "Expenses", "Food", "March"] == (D("7.00"), D("300.50"), D("-293.50"))
    assert got[1, "Expenses", None, "March"] == (D("1200.00"), D("-50.00"), D("1250.00"))
    assert got[2, "Expenses", "", "June"] == (D("0.00"), D("100.00"), D("-100.00"))


def test_feeds(spark, root):
    expect(market.feed_key_conflicts(spark, root), [("fund", "1001", 2, 2), ("equity", "ABC", 2, 2)])
    expect(market.equity_directory(spark, root), [
        ("Alpha Ltd [ABC]", 1), ("Beta Ltd. [ABC]", 2), ("⭐ Nippon India Bank ETF [BANKBEES]", 3),
        ("⭐ Nippon India Nifty 50 ETF [NIFTYBEES]", 4)])


def test_prices(spark, root):
    day = datetime.date
    expect(market.price_day_conflicts(spark, root), [("ABC.NS", day(2025, 1, 1), 2, 1, D("10.0000"))])
    expect(market.latest_close(spark, root), [
        ("ABC.NS", day(2025, 1, 2), D("11.5000")), ("^IDX50", day(2024, 4, 4), D("7.2500"))])
    expect(market.benchmark_daily_series(spark, root, as_of="2024-04-05"),
           [(day(2024, 4, n), D("7.2500"), n == 4) for n in (2, 3, 4, 5)])


def test_holdings(spark, root):
    expect(portfolio.resolve_names(spark, root), [
        ("ABC", "Beta Ltd.", "equity"), ("1001", "Fund Uno", "fund"), ("XYZ", "XYZ", "none")])
    expect(portfolio.resolve_prices(spark, root), [
        ("ABC", D("11.5000"), datetime.date(2025, 1, 2), "quote"), ("1001", D("13.2500"), None, "fund"),
        ("XYZ", D("0.0000"), None, "none")])
    expect(portfolio.holdings_valuation(spark, root), [
        (1, "ABC", D("28.75")), (2, "1001", D("39.75")), (2, "XYZ", D("0.00"))], "owner_id", "ticker", "value")


def test_subscriptions(spark, root):
    expect(registers.replace_subscriptions(spark, root), [
        (1, "TV", D("1299.01"), "NaT"), (2, "Gym", None, "")], "seq", "service_name", "amount", "next_due_date")
