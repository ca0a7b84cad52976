"""Budget reports and the budget upsert job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisaab.functions import FY_MONTHS
from hisaab.operators import budget as ops
from hisaab.plans.common import CATEGORY_KEEP, REPORT_FY, clean_ledger
from hisaab.plans.stored import stored_budget
from hisaab.session import fresh_dir
from hisaab.sources import (append_new_rows, next_version, read_stored, read_table, table_path,
                            write_snapshot)

UPSERT_COLUMNS = ["owner_id", "seq", "type", "category", *FY_MONTHS, "is_new"]


def budget_matrix_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every household's budget matrix with typed month amounts."""
    return ops.budget_matrix_typed(read_table(spark, root, "budget_matrix"))


def budget_long(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    if store is not None:
        return ops.budget_long_form(stored_budget(spark, store))
    return ops.budget_long_form(budget_matrix_typed(spark, root))


def budget_long_form(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reshape the matrix to one row per line and month and store it; returns the table."""
    target = target or fresh_dir(spark, "budget_long")
    write_snapshot(budget_long(spark, root), target, [table_path(root, "budget_matrix")])
    return spark.read.parquet(target).select("seq", "owner_id", "type", "category", "month",
                                             "amount")


def budget_month_view(spark: SparkSession, root: str, month: str = "May") -> DataFrame:
    """One month's non-zero budget lines (reads only that month's column)."""
    lines = ops.budget_month_lines(read_table(spark, root, "budget_matrix"), month)
    return ops.budget_month_view(lines, month)


def filter_budget_month(spark: SparkSession, root: str, month: str | None = "March") -> DataFrame:
    """Budget lines of one month, zeros kept; ``None`` keeps all twelve."""
    if month is None:
        return budget_long(spark, root)
    return ops.budget_month_lines(read_table(spark, root, "budget_matrix"), month)


def budget_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Budget keys repeated on several matrix rows."""
    return ops.budget_duplicate_keys(read_table(spark, root, "budget_matrix"))


def budget_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply all budget-form edits to the matrix and store the new matrix as a
    snapshot (a target that is one of the inputs is refused)."""
    new_matrix = ops.budget_upsert(budget_matrix_typed(spark, root),
                                   read_table(spark, root, "form_submissions"))
    target = target or fresh_dir(spark, "budget_matrix")
    write_snapshot(new_matrix, target, [table_path(root, "budget_matrix"),
                                        table_path(root, "form_submissions")])
    return spark.read.parquet(target).select(*UPSERT_COLUMNS)


def save_budget(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Save the budget-form edits to ``table``, and as its next version the raw matrix with
    all edits saved so far; returns that version."""
    edits = ops.budget_edits(read_table(spark, root, "form_submissions"))
    append_new_rows(spark, edits, f"{table}/forms", ["seq", "month"])
    saved = read_stored(spark, f"{table}/forms", edits.schema)
    target = next_version(spark, table)
    write_snapshot(ops.apply_budget_edits(budget_matrix_typed(spark, root), ops.latest_edits_wide(saved)),
                   target, [table_path(root, "budget_matrix"), table_path(root, "form_submissions")])
    return spark.read.parquet(target).select(*UPSERT_COLUMNS)


def budget_vs_actual(spark: SparkSession, root: str, fy: str = REPORT_FY,
                     store: str | None = None) -> DataFrame:
    """Monthly budget against actual ledger amounts for one fiscal year."""
    return ops.budget_vs_actual(budget_long(spark, root, store),
                                clean_ledger(spark, root, CATEGORY_KEEP, store), fy)
