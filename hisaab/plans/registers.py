"""Registers, goal and transaction forms, and whole-workbook loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.functions import FY_MONTHS
from hisaab.operators import budget as budget_ops
from hisaab.operators import forms as form_ops
from hisaab.operators import goals as goal_ops
from hisaab.operators import ledger as ledger_ops
from hisaab.operators import registers as ops
from hisaab.operators import splits as split_ops
from hisaab.plans.common import CATEGORY_KEEP, REPORT_AS_OF, TOTALS_KEEP, clean_ledger
from hisaab.plans.stored import save_form_rows
from hisaab.session import fresh_dir
from hisaab.sources import (append_new_rows, read_stored, read_table, stored_columns, table_path,
                            write_snapshot)

CARD_COLUMNS = ["seq", "owner_id", "card_name", "total_limit", "statement_date", "target_spend"]
SUBSCRIPTION_COLUMNS = ["seq", "owner_id", "service_name", "category", "billing_cycle", "amount",
                        "next_due_date"]
GOAL_COLUMNS = ["seq", "owner_id", "goal_name", "target_amount", "target_date", "priority",
                "status"]


def append_transactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn quick-add forms into ledger rows and append them to the ledger table
    ``target`` (partitioned by ``fy``); stored rows are skipped, so a rerun appends
    nothing twice. Returns the submissions' rows."""
    rows = form_ops.append_transactions(read_table(spark, root, "form_submissions"))
    return save_form_rows(spark, rows, target or fresh_dir(spark, "ledger"), "fy")


def add_goals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn goal forms into active goals appended to the goals table at ``target``."""
    rows = form_ops.add_goals(read_table(spark, root, "form_submissions"))
    target = target or fresh_dir(spark, "goals")
    append_new_rows(spark, rows, target, ["seq"])
    return read_stored(spark, target, rows.schema).select(*GOAL_COLUMNS)


def replace_cards(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the edited card wallet as a new register snapshot."""
    target = target or fresh_dir(spark, "cards")
    write_snapshot(ops.card_register(read_table(spark, root, "card_wallet")), target,
                   [table_path(root, "card_wallet")])
    return spark.read.parquet(target).select(*CARD_COLUMNS)


def replace_subscriptions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the edited subscriptions as a new register snapshot."""
    target = target or fresh_dir(spark, "subscriptions")
    write_snapshot(ops.subscription_register(read_table(spark, root, "subscription_register")),
                   target, [table_path(root, "subscription_register")])
    return spark.read.parquet(target).select(*SUBSCRIPTION_COLUMNS)


def subscription_due_calendar(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF,
                              days: int = 365) -> DataFrame:
    """Every subscription renewal from ``as_of`` through ``days`` later, with its amount."""
    return ops.renewals(read_table(spark, root, "subscription_register"), as_of, days)


def credit_utilisation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each card's spend per statement cycle against its limit and spending target."""
    return ops.credit_utilisation(clean_ledger(spark, root, TOTALS_KEEP, store),
                                  read_table(spark, root, "card_charges"),
                                  read_table(spark, root, "card_wallet"))


def recurring_charges(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Charges that return every month, and whether the register has a subscription of that amount."""
    return ops.recurring_charges(clean_ledger(spark, root, CATEGORY_KEEP, store),
                                 read_table(spark, root, "subscription_register"))


def goal_progress(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF,
                  store: str | None = None) -> DataFrame:
    """How far each household's savings cover its goals, and when they did or will."""
    return goal_ops.goal_progress(form_ops.add_goals(read_table(spark, root, "form_submissions")),
                                  clean_ledger(spark, root, TOTALS_KEEP, store), as_of)


def load_workbook(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Every household table, read by header name with its declared schema and
    cleaned: the ledger, the budget matrix (typed) and its long form, splits,
    cards, loans, assets, subscriptions and goals. A missing table is its
    declared empty table; other read errors fail. Nothing is computed until a
    result is used. A table that lacks a column its rows are useless without
    counts as empty; the long budget has only the months that are stored."""
    budget = read_table(spark, root, "budget_matrix", fmt)
    stored = stored_columns(spark, root, "budget_matrix", fmt)
    months = [m for m in FY_MONTHS if m in stored]
    typed = budget_ops.budget_matrix_typed(budget)
    return {
        "ledger": ledger_ops.clean_ledger(read_table(spark, root, "ledger_entries", fmt)),
        "budget": typed,
        "budget_long": budget_ops.budget_long_form(typed, months),
        "splits": split_ops.clean_splits(read_table(spark, root, "split_entries", fmt)),
        "cards": read_table(spark, root, "card_wallet", fmt),
        "loans": read_table(spark, root, "loans", fmt),
        "assets": ops.asset_register(read_table(spark, root, "assets", fmt)),
        "subscriptions": read_table(spark, root, "subscription_register", fmt),
        "goals": read_table(spark, root, "goals", fmt),
    }


def load_workbook_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load and conform every household table and count its rows.

    Tables without a stored copy (loans, assets, goals here) read as their
    declared empty table and count 0; other read errors fail the job. The ledger
    is counted by ``seq`` and date alone, so removing its copies shuffles no text.
    """
    tables = load_workbook(spark, root) | {"ledger": clean_ledger(spark, root, [])}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
