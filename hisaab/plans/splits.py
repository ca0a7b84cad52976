"""Shared-expense reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisaab.operators import splits as ops
from hisaab.plans.common import clean_splits, households
from hisaab.plans.stored import save_feed, save_form_rows
from hisaab.session import fresh_dir
from hisaab.sources import read_table, table_path


def clean_splits_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the split log and store it in the split table ``target``, where rows
    saved from forms stay; returns the cleaned rows as stored."""
    return save_feed(spark, clean_splits(spark, root), target or fresh_dir(spark, "splits"),
                     [table_path(root, "split_entries")])


def pending_debts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every pending shared expense a household owes."""
    return ops.pending_debts(clean_splits(spark, root, store), households(spark, root)).select(
        "seq", "owner_id", "id", "split_date", "payer", "split_amount")


def amount_owed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Gross pending debt per household."""
    pending = ops.pending_debts(clean_splits(spark, root, store), households(spark, root))
    return ops.amount_owed(pending, ["owner_id"])


def owed_by_counterparty(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Pending debt per household and payer."""
    pending = ops.pending_debts(clean_splits(spark, root, store), households(spark, root))
    return ops.amount_owed(pending, ["owner_id", "payer"])


def counterparties(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The people each household shares expenses with, sorted."""
    return ops.counterparties(clean_splits(spark, root, store), households(spark, root))


def add_splits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn split forms into pending split rows and append them to the split
    table ``target``; rows whose ``seq`` is stored already are skipped, so a
    rerun appends nothing twice. Returns the submissions' rows."""
    rows = ops.add_splits(read_table(spark, root, "form_submissions"), households(spark, root))
    return save_form_rows(spark, rows, target or fresh_dir(spark, "splits"))


def settle_up(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The few payments between people that clear a household's pending expenses."""
    return ops.settle_up(clean_splits(spark, root, store))
