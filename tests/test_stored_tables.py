"""Stored household tables: cleaning again keeps what forms added, and reports show it."""

from decimal import Decimal

from pyspark.sql import functions as F

from hisaab.plans import budget, dashboard, ledger, portfolio, registers, splits
from hisaab.plans.stored import stored_budget, stored_ledger
from hisaab.sources import latest_version, next_version
from hisaab.sources.schemas import TABLES


def write(spark, root, name, rows):
    spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def household(spark, root):
    """One household. Its forms reuse the ``seq`` of its ledger rows. All made up."""
    import datetime
    at = datetime.datetime(2025, 6, 1, 9, 0)
    buy = "[Ticker: ABC, Qty: 10, Class: Equity]"
    write(spark, root, "households", [(7, "Me", "You", at)])
    write(spark, root, "ledger_entries", [
        (1, 7, "a", "2025-05-01", "Income", "Pay", "1,000", "", "B", at),
        (2, 7, "b", "2024-05-01", "Savings", "Shares", "500", buy, "B", at)])
    write(spark, root, "split_entries",
          [(1, 7, "a", "2025-05-01", "You", "Me", "20", "10", "tea", "Pending")])
    write(spark, root, "budget_matrix",
          [(1, 7, "Expenses", "Food", *["100"] * 12, None)])
    none = dict.fromkeys(["txn", "budget", "sale", "split", "goal"])
    forms = [
        {"form": "transaction", "txn": (at.date(), "Expenses", "Food", 40.0, "lunch")},
        {"form": "sale", "sale": ("ABC", 4.0, 70.0)},
        {"form": "split", "split": ("taxi", 30.0, "You")},
        {"form": "budget", "budget": ("Expenses", "Food", "Monthly", "May", 250.0)}]
    write(spark, root, "form_submissions",
          [(i, 7, at, *({**none, **f}[k] for k in ["form", *none])) for i, f in enumerate(forms, 1)])
    write(spark, root, "fund_nav_lines", [])
    write(spark, root, "price_bars", [("ABC.NS", at, 60.0, 1)])


def test_saved_entries_survive_cleaning_and_show_in_reports(spark, scratch):
    root, store = f"{scratch}/raw", f"{scratch}/store"
    household(spark, root)
    for _ in range(2):
        dashboard.save_household_tables(spark, root, store)
    table = f"{store}/ledger"
    assert registers.append_transactions(spark, root, table).count() == 1
    assert portfolio.record_sales(spark, root, table).count() == 1
    assert ledger.clean_ledger_table(spark, root, table).count() == 2
    assert sorted(r.seq for r in stored_ledger(spark, store).collect()) == [1, 1, 2, 2]

    before = portfolio.portfolio_holdings(spark, root).first()
    after = portfolio.portfolio_holdings(spark, root, store=store).first()
    assert (before.qty, after.qty) == (10, 6)
    assert splits.amount_owed(spark, root).first().owed == 10
    assert splits.amount_owed(spark, root, store=store).first().owed == 25

    row = dashboard.household_dashboard(spark, root, store).first()
    assert row.asDict() == {
        "owner_id": 7, "income": Decimal("1280.00"), "expenses": Decimal("40.00"),
        "savings": Decimal("0.00"), "net_balance": Decimal("1240.00"),
        "owed_pending": Decimal("25.000"), "budget_expenses": Decimal("1350.00"),
        "portfolio_value": Decimal("360.00")}
    may = budget.budget_vs_actual(spark, root, store=store).filter(F.col("month") == "May").collect()
    assert {(r.type, r.budget) for r in may} == {("Expenses", 250), ("Income", 0)}


def test_one_year_of_a_stored_ledger_reads_one_partition(spark, scratch):
    root, store = f"{scratch}/raw", f"{scratch}/store"
    household(spark, root)
    ledger.clean_ledger_table(spark, root, f"{store}/ledger")
    df = ledger.period_ledger(spark, root, fy="FY 2024-25", store=store)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fy" in plan
    assert [r.seq for r in df.collect()] == [2]


def test_readers_ignore_an_unfinished_version(spark, scratch):
    table = f"{scratch}/table"
    assert latest_version(spark, table) is None
    first = next_version(spark, table)
    spark.range(3).write.parquet(first)
    second = next_version(spark, table)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(second)
    assert latest_version(spark, table) == first
    assert next_version(spark, table) not in (first, second)


def test_saved_budget_edits_stay_when_only_newer_forms_come(spark, scratch):
    """All forms are made up."""
    root, newer, store = f"{scratch}/raw", f"{scratch}/newer", f"{scratch}/store"
    household(spark, root)
    dashboard.save_household_tables(spark, root, store)
    forms = spark.read.parquet(f"{root}/form_submissions.parquet").filter("form = 'budget'")
    edit = F.struct(F.lit("Expenses").alias("type"), F.lit("Toys").alias("category"), F.lit("Monthly").alias("frequency"),
                    F.lit("June").alias("month"), F.lit(30.0).alias("amount"))
    for name in ("households", "ledger_entries", "split_entries", "budget_matrix"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{newer}/{name}.parquet")
    forms.withColumns({"seq": F.lit(9).cast("long"), "budget": edit}).write.parquet(f"{newer}/form_submissions.parquet")
    for _ in range(2):
        dashboard.save_household_tables(spark, newer, store)
    saved = {r.category: (r.May, r.June) for r in stored_budget(spark, store).collect()}
    assert saved == {"Food": (250, 100), "Toys": (0, 30)}
