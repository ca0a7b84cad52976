"""Reports without reference SQL, checked against brute-force computations."""

import datetime
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hisaab.plans import ledger, market, portfolio


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_value_history_matches_day_by_day_sum(spark, folder):
    start, as_of = datetime.date(2024, 4, 1), datetime.date(2026, 12, 31)
    trades = portfolio.portfolio_trades(spark, folder).toPandas()
    quotes = {r.ticker: r.quote_symbol for r in portfolio.quote_symbols(spark, folder).collect()}
    closes = {(r.symbol, r.price_date): r.close
              for r in market.daily_price_calendar(spark, folder, as_of.isoformat()).collect()}
    got = {(r.owner_id, r.price_date): (r.value, r.priced_tickers)
           for r in portfolio.portfolio_value_history(spark, folder).collect()}
    expected = {}
    for owner, rows in trades.groupby("owner_id"):
        day = max(start, min(rows["txn_date"]))
        by_ticker = {t: list(zip(g["txn_date"], g["qty"])) for t, g in rows.groupby("ticker")}
        while day <= as_of:
            value, priced = Decimal(0), 0
            for ticker, items in by_ticker.items():
                held = sum((q for d, q in items if d <= day), Decimal(0))
                key = (quotes[ticker], day)
                if held != 0 and key in closes:
                    priced += 1
                    value += held * (closes[key] or Decimal(0))
            expected[(owner, day)] = (value.quantize(Decimal("0.01"), ROUND_HALF_UP), priced)
            day += datetime.timedelta(days=1)
    assert got == expected


def test_percentiles_within_rank_error(spark, folder):
    clean = ledger.clean_ledger_table(spark, folder).filter("type = 'Expenses' AND amount > 0")
    groups = {}
    for r in clean.select("fy", "category", "amount").collect():
        groups.setdefault((r.fy, r.category), []).append(float(r.amount))
    for r in ledger.expense_percentiles(spark, folder).collect():
        values = sorted(groups[(r.fy, r.category)])
        n = len(values)
        assert r.n == n
        for p, got in [(0.5, r.p50), (0.9, r.p90)]:
            assert got in values
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            slack = max(1, 0.01 * n)
            assert any(abs(k - p * n) <= slack + 1 for k in ranks), (r, p)
