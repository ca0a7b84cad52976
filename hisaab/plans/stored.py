"""Stored household tables: clean rows, kept together with what forms added.

A store is a folder with the tables ``ledger``, ``splits`` and ``budget``. The
ledger and the splits each have two parts:

* ``feed/version=N``: the cleaned raw table, written anew by each run. Readers
  take the newest complete version.
* ``forms``: rows saved from forms. They are only ever appended, so cleaning the
  raw table again keeps them.

A feed row and a form row with equal ``seq`` are different rows. The budget's
``version=N`` is the raw matrix with all edits from forms merged in; ``forms`` keeps the
edits themselves, one row for each month edited, so a later version has them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisaab.operators import budget as budget_ops
from hisaab.operators import forms as form_ops
from hisaab.operators import ledger as ledger_ops
from hisaab.operators import splits as split_ops
from hisaab.sources import (append_new_rows, empty_table, latest_version, next_version, read_stored,
                            write_snapshot)


def save_feed(spark: SparkSession, rows: DataFrame, table: str, inputs: list[str],
              partition_by: str | None = None) -> DataFrame:
    """Store the cleaned raw rows as the next version of ``table``; returns them as stored.

    Rows are dealt by ``partition_by`` before writing, large values over several
    tasks, so that each value gets few files.
    """
    target = next_version(spark, f"{table}/feed")
    dealt = rows.hint("rebalance", partition_by) if partition_by else rows
    write_snapshot(dealt, target, inputs, [partition_by] if partition_by else None)
    return read_stored(spark, target, rows.schema).select(*rows.columns)


def save_form_rows(spark: SparkSession, rows: DataFrame, table: str,
                   partition_by: str | None = None) -> DataFrame:
    """Append rows made from forms to ``table``, skipping those it has already;
    returns these submissions' rows as stored."""
    target = f"{table}/forms"
    append_new_rows(spark, rows, target, ["seq"], [partition_by] if partition_by else None)
    return (read_stored(spark, target, rows.schema)
            .join(rows.select("seq"), "seq", "left_semi").select(*rows.columns))


def _both_parts(spark: SparkSession, table: str, feed: DataFrame, forms: DataFrame) -> DataFrame:
    """Feed and form rows of ``table``; ``feed`` and ``forms`` give their columns."""
    newest = latest_version(spark, f"{table}/feed")
    if newest is not None:
        feed = read_stored(spark, newest, feed.schema).select(*feed.columns)
    saved = read_stored(spark, f"{table}/forms", forms.schema).select(*forms.columns)
    return feed.unionByName(saved, allowMissingColumns=True)


def stored_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The clean ledger of a store, form entries included, partitioned by ``fy``."""
    return _both_parts(
        spark, f"{store}/ledger",
        ledger_ops.clean_ledger(empty_table(spark, "ledger_entries"))
        .select(*ledger_ops.CLEAN_COLUMNS),
        form_ops.append_transactions(empty_table(spark, "form_submissions")))


def stored_splits(spark: SparkSession, store: str) -> DataFrame:
    """The clean split log of a store, form entries included."""
    none = split_ops.clean_splits(empty_table(spark, "split_entries"))
    return _both_parts(spark, f"{store}/splits", none, none)


def stored_budget(spark: SparkSession, store: str) -> DataFrame:
    """The typed budget matrix of a store, with the form edits."""
    newest = latest_version(spark, f"{store}/budget")
    if newest is None:
        return budget_ops.budget_matrix_typed(empty_table(spark, "budget_matrix"))
    return spark.read.parquet(newest)
