"""Property tests over generated small inputs."""

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hisaab.functions import FY_MONTHS
from hisaab.operators import budget, ledger, market, portfolio
from hisaab.sources.schemas import BUDGET_MATRIX, FORM_SUBMISSIONS, LEDGER_ENTRIES

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = datetime.datetime(2024, 5, 1, 10, 0, 0)

categories = st.sampled_from(["Rent", "Food", "Tea", "Others", "", None, "rent ", "Bus"])
types = st.sampled_from(["Income", "Expenses", "Savings", "income", None])
amounts = st.decimals(min_value=-500, max_value=5000, places=2, allow_nan=False,
                      allow_infinity=False)
owners = st.integers(min_value=1, max_value=3)
entries = st.lists(st.tuples(owners, types, categories, amounts), min_size=1, max_size=30)


def _ledger(spark, rows, first_seq=1):
    return spark.createDataFrame(
        [(first_seq + i, o, str(i), "2024-05-01", t, c, str(a), None, None, T0)
         for i, (o, t, c, a) in enumerate(rows)], LEDGER_ENTRIES)


@SETTINGS
@given(rows=entries)
def test_folding_preserves_group_totals(spark, rows):
    clean = ledger.clean_ledger(_ledger(spark, rows))
    out = ledger.category_breakdown(clean, ["owner_id"]).groupBy("owner_id", "type").agg(
        F.sum("amount").alias("a"), F.sum("share").alias("s")).collect()
    expected = {}
    for o, t, c, a in rows:
        if t in ("Income", "Expenses", "Savings") and a > 0:
            expected[(o, t)] = expected.get((o, t), Decimal(0)) + a
    assert {(r.owner_id, r.type): r.a for r in out} == expected
    assert all(abs(r.s - 1.0) < 1e-9 for r in out)


@SETTINGS
@given(rows=entries, others=entries, parts=st.integers(min_value=1, max_value=5))
def test_totals_ignore_partitioning_and_other_households(spark, rows, others, parts):
    mine = [(1, t, c, a) for _, t, c, a in rows]
    theirs = [(2, t, c, a) for _, t, c, a in others]
    alone = ledger.type_totals(ledger.clean_ledger(_ledger(spark, mine)), ["owner_id"]).collect()
    mixed_raw = _ledger(spark, mine + theirs).repartition(parts)
    mixed = ledger.type_totals(ledger.clean_ledger(mixed_raw), ["owner_id"]) \
        .filter("owner_id = 1").collect()
    assert [tuple(r) for r in alone] == [tuple(r) for r in mixed]


edits = st.lists(st.tuples(st.sampled_from(["Rent", "Food", "Gym"]),
                           st.sampled_from(["Entire Year (Apr-Mar)", "Specific Month"]),
                           st.sampled_from(FY_MONTHS),
                           st.integers(min_value=0, max_value=900)), min_size=1, max_size=8)


def _forms(spark, rows, first_seq):
    return spark.createDataFrame(
        [(first_seq + i, 1, T0, "budget", None, ("Expenses", c, f, m, float(a)), None, None, None)
         for i, (c, f, m, a) in enumerate(rows)], FORM_SUBMISSIONS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (str(t[2]), str(t[3]), str(t[1])))


@SETTINGS
@given(batch=edits)
def test_batch_upsert_equals_edits_in_order(spark, batch):
    matrix = spark.createDataFrame(
        [(1, 1, "Expenses", "Rent", *["5"] * 12, None), (2, 1, "Expenses", "Rent", *["7"] * 12, None)],
        BUDGET_MATRIX)
    typed = budget.budget_matrix_typed(matrix).drop("notes")
    at_once = budget.budget_upsert(typed, _forms(spark, batch, 100))
    one_by_one = typed
    for i, edit in enumerate(batch):
        step = budget.budget_upsert(one_by_one, _forms(spark, [edit], 100 + i))
        # Rebuild from the (tiny) result so the plan does not nest every step.
        one_by_one = spark.createDataFrame(step.collect(), step.schema)
    assert _rows(at_once) == _rows(one_by_one)
    again = budget.budget_upsert(at_once, _forms(spark, batch, 100))
    assert _rows(again) == _rows(at_once)


@SETTINGS
@given(qty=st.decimals(min_value=Decimal("0.000001"), max_value=10_000, places=6),
       bought=st.decimals(min_value=0, max_value=10_000, places=6))
def test_sale_lowers_holdings_by_its_quantity(spark, qty, bought):
    buy = _ledger(spark, [(1, "Savings", "Stocks", Decimal("10"))]).withColumn(
        "details", F.lit(f"[Ticker: ABC, Qty: {bought}, Class: Equity]"))
    sale_form = spark.createDataFrame(
        [(50, 1, T0, "sale", None, None, ("ABC", float(qty), 12.5), None, None)], FORM_SUBMISSIONS)
    sale = portfolio.record_sales(sale_form)
    sold_row = sale.select(
        F.col("seq"), F.col("owner_id"), F.col("id"), F.col("txn_date").cast("string").alias("txn_date"),
        "type", "category", F.col("amount").cast("string").alias("amount"), "details",
        F.lit(None).cast("string").alias("bank"), F.lit(T0).alias("arrived_at"))
    both = ledger.clean_ledger(buy.unionByName(sold_row))
    held = portfolio.holdings(portfolio.portfolio_trades(both)).first()
    assert held.qty == bought - Decimal(repr(float(qty))).quantize(Decimal("0.000001"))


closes = st.lists(st.one_of(st.none(), st.decimals(min_value=1, max_value=999, places=2)),
                  min_size=1, max_size=20)


@SETTINGS
@given(series=closes, gaps=st.lists(st.booleans(), min_size=20, max_size=20))
def test_filling_keeps_observed_closes(spark, series, gaps):
    day0 = datetime.date(2024, 1, 1)
    rows = [("S", day0 + datetime.timedelta(days=2 * i + (1 if gaps[i] else 0)), c)
            for i, c in enumerate(series)]
    daily = spark.createDataFrame(rows, "symbol string, price_date date, close decimal(18,4)")
    last = max(r[1] for r in rows)
    cal = {r.price_date: (r.close, r.observed)
           for r in market.daily_calendar(daily, last.isoformat()).collect()}
    assert len(cal) == (last - rows[0][1]).days + 1
    for _, d, c in rows:
        if c is not None:
            assert cal[d] == (Decimal(c), True)
