"""Form submissions turned into new table rows (ledger entries, goals)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisaab.functions import date_part, fiscal_year, month_name, to_decimal

GOAL_PRIORITY = 5
GOAL_STATUS = "Active"

LEDGER_ROW_COLUMNS = ["seq", "owner_id", "id", "txn_date", "type", "category", "amount",
                      "details", "year", "fy", "month"]


def append_transactions(forms: DataFrame) -> DataFrame:
    """Ledger rows for quick-add transaction forms with amount greater than 0.

    Blank or null categories are allowed and repeated submissions stay.
    """
    t = F.col("txn")
    rows = forms.filter((F.col("form") == "transaction") & (t.amount > 0))
    return rows.select(
        "seq", "owner_id", F.col("seq").cast("string").alias("id"),
        t.txn_date.alias("txn_date"), t.type.alias("type"), t.category.alias("category"),
        to_decimal(t.amount, 18, 2).alias("amount"), t.notes.alias("details"),
        F.year(t.txn_date).alias("year"), fiscal_year(t.txn_date).alias("fy"),
        month_name(t.txn_date).alias("month"))


def add_goals(forms: DataFrame) -> DataFrame:
    """Active goals with default priority, one per goal form, unvalidated."""
    g = F.col("goal")
    return forms.filter(F.col("form") == "goal").select(
        "seq", "owner_id", g.goal_name.alias("goal_name"),
        to_decimal(g.target_amount, 18, 2).alias("target_amount"),
        date_part(F.col("submitted_at")).alias("target_date"),
        F.lit(GOAL_PRIORITY).cast("int").alias("priority"), F.lit(GOAL_STATUS).alias("status"))
