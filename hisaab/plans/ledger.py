"""Ledger reports: cleaning, period totals, category breakdowns and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.functions import fiscal_year, format_rupees
from hisaab.operators import ledger as ops
from hisaab.operators import repairs
from hisaab.operators.splits import amount_owed, pending_debts
from hisaab.plans.common import (CATEGORY_KEEP, REPORT_AS_OF, REPORT_FY, TOTALS_KEEP,
                                 clean_ledger, clean_splits, households)
from hisaab.plans.stored import save_feed
from hisaab.session import fresh_dir
from hisaab.sources import read_table, table_path, write_snapshot


def clean_ledger_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the raw ledger and store it, partitioned by ``fy``, in the ledger table
    ``target``. A rerun stores a new version, so each ``seq`` counts once; rows saved
    from forms stay. Returns the cleaned rows as stored."""
    clean = clean_ledger(spark, root).select(*ops.CLEAN_COLUMNS)
    return save_feed(spark, clean, target or fresh_dir(spark, "ledger"),
                     [table_path(root, "ledger_entries")], "fy")


def ledger_repairs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store a copy of the raw ledger with repaired cells in ``target``; returns every change."""
    raw = read_table(spark, root, "ledger_entries")
    repaired = repairs.repaired_ledger(raw)
    target = write_snapshot(repaired, target or fresh_dir(spark, "repaired_ledger"),
                            [table_path(root, "ledger_entries")])
    return repairs.list_repairs(spark.read.schema(repaired.schema).parquet(target))


def period_ledger(spark: SparkSession, root: str, fy: str | None = REPORT_FY,
                  month: str | None = None, store: str | None = None) -> DataFrame:
    """Clean ledger rows of one period (optional fiscal year and month name):
    the transactions list behind the dashboard's period filter. The filter
    runs on the typed rows before the de-duplication shuffle."""
    ledger = clean_ledger(spark, root, store=store)
    return ops.filter_period(ledger, fy, month).select(*ops.CLEAN_COLUMNS)


def fiscal_year_totals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Income, expenses, savings and net balance per household and fiscal year."""
    return ops.type_totals(clean_ledger(spark, root, TOTALS_KEEP, store), ["owner_id", "fy"])


def monthly_type_totals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Income, expenses, savings and net balance per household, fiscal year and month."""
    return ops.type_totals(clean_ledger(spark, root, TOTALS_KEEP, store),
                           ["owner_id", "fy", "month"])


def ledger_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per household that cleaning drops or repairs."""
    return ops.ledger_validation(read_table(spark, root, "ledger_entries"))


def category_totals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Sum and count per household, fiscal year, type and category."""
    return ops.category_totals(clean_ledger(spark, root, CATEGORY_KEEP, store))


def category_shares(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Category fractions of each household's positive type totals per fiscal year."""
    ledger = clean_ledger(spark, root, CATEGORY_KEEP, store)
    return ops.category_shares(ledger, ["owner_id", "fy"]).select(
        "owner_id", "fy", "type", "category", "amount", "share")


def category_breakdown(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Donut slices per household, fiscal year and type, small categories folded."""
    ledger = clean_ledger(spark, root, CATEGORY_KEEP, store)
    return ops.category_breakdown(ledger, ["owner_id", "fy"]).select(
        "owner_id", "fy", "type", "category", "is_other", "amount", "share")


def dashboard_breakdowns(spark: SparkSession, root: str, fy: str | None = REPORT_FY,
                         month: str | None = None, store: str | None = None) -> DataFrame:
    """The dashboard's three donut charts for every household and one period."""
    period = ops.filter_period(clean_ledger(spark, root, CATEGORY_KEEP, store), fy, month)
    return ops.category_breakdown(period, ["owner_id"]).select(
        "owner_id", "type", "category", "is_other", "amount", "share")


def dashboard_kpis(spark: SparkSession, root: str, fy: str | None = REPORT_FY,
                   month: str | None = None, store: str | None = None) -> DataFrame:
    """Headline figures per household for one period, plus gross pending debt
    over all dates. Every household gets a row; idle ones show zeros."""
    owners = households(spark, root)
    period = ops.filter_period(clean_ledger(spark, root, TOTALS_KEEP, store), fy, month)
    owed = amount_owed(pending_debts(clean_splits(spark, root, store), owners), ["owner_id"])
    return (ops.zero_filled_totals(owners, period)
            .join(owed.select("owner_id", F.col("owed").alias("owed_pending")), "owner_id", "left"))


def month_across_years_totals(spark: SparkSession, root: str, month: str = "March",
                              store: str | None = None) -> DataFrame:
    """Totals per household for one month name summed across all years."""
    owners = households(spark, root)
    return ops.zero_filled_totals(
        owners, ops.filter_period(clean_ledger(spark, root, TOTALS_KEEP, store), None, month))


def categories_by_type(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each household's categories per type in order of first appearance."""
    return ops.categories_by_type(clean_ledger(spark, root, CATEGORY_KEEP, store))


def fiscal_year_list(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF,
                     store: str | None = None) -> DataFrame:
    """Fiscal years per household for the period filter, newest first."""
    current = fiscal_year(F.to_date(F.lit(as_of)))
    return ops.fiscal_year_list(clean_ledger(spark, root, [], store), households(spark, root),
                                current)


def format_money_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fiscal-year totals with money as whole-rupee text."""
    totals = fiscal_year_totals(spark, root, store=store)
    return totals.select("owner_id", "fy", *[format_rupees(F.col(c)).alias(c)
                                             for c in ["income", "expenses", "savings",
                                                       "net_balance"]])


def platform_category_mix(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Positive amounts, household counts and shares per fy, type and category."""
    return ops.platform_category_mix(clean_ledger(spark, root, CATEGORY_KEEP, store))


def back_dated_restatements(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rows that landed after their fiscal year closed, per household and year."""
    return ops.back_dated_restatements(clean_ledger(spark, root, ["arrived_at"], store))


def expense_percentiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of expenses per fy and category."""
    return ops.expense_percentiles(clean_ledger(spark, root, CATEGORY_KEEP, store))


def duplicate_submission_flags(spark: SparkSession, root: str,
                               window_seconds: int = 120) -> DataFrame:
    """Ledger rows repeating an earlier row's content within seconds of landing."""
    return ops.duplicate_submission_flags(read_table(spark, root, "ledger_entries"),
                                          window_seconds)
