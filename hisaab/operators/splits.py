"""Shared expenses: cleaning the split log, pending debt and counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hisaab.functions import date_part, parse_decimal, parse_ledger_date, to_decimal

PENDING = "Pending"
# Name used for the partner when a household names none.
DEFAULT_PARTNER = "Partner"
SHARE = "decimal(19,3)"

CLEAN_SPLIT_COLUMNS = ["seq", "owner_id", "id", "split_date", "payer", "debtor",
                       "total_amount", "split_amount", "description", "status"]


def clean_splits(entries: DataFrame) -> DataFrame:
    """Typed split log: one row per entry.

    Dates parse like ledger dates (failure gives null, the row stays); the
    total becomes DECIMAL(18,2) or null; the split share DECIMAL(19,3) or 0.
    Names, description and status pass through exactly.
    """
    return entries.select(
        "seq", "owner_id", "id",
        parse_ledger_date(F.col("split_date")).alias("split_date"),
        "payer", "debtor",
        parse_decimal(F.col("total_amount"), 18, 2).alias("total_amount"),
        parse_decimal(F.col("split_amount"), 19, 3, 0).alias("split_amount"),
        "description", "status")


def pending_debts(splits: DataFrame, households: DataFrame) -> DataFrame:
    """Clean split rows a household still owes: debtor is exactly its own name
    and status exactly ``Pending`` (dates play no part).

    The status filter runs first; the join is an equi-join on both the
    household and the name, which spreads a busy household's rows over many
    join keys.
    """
    me = households.select("owner_id", F.col("self_name").alias("debtor"))
    return (splits.filter(F.col("status") == PENDING)
            .join(me, ["owner_id", "debtor"], "left_semi"))


def amount_owed(pending: DataFrame, by: list[str]) -> DataFrame:
    """Gross pending debt and its row count per ``by`` group."""
    return (pending.groupBy(*by)
            .agg(F.sum("split_amount").cast("decimal(29,3)").alias("owed"),
                 F.count(F.lit(1)).alias("rows")))


def counterparties(split_entries: DataFrame, households: DataFrame) -> DataFrame:
    """People each household shares expenses with, numbered in code-point order.

    The set is the partner (``Partner`` when unnamed), every non-null payer
    and debtor, minus the household's own name. Names are exact text.
    """
    partner = households.select(
        "owner_id", F.coalesce("partner_name", F.lit(DEFAULT_PARTNER)).alias("name"))
    people = (split_entries
              .select("owner_id", F.explode(F.array("payer", "debtor")).alias("name"))
              .filter(F.col("name").isNotNull())
              .join(households.select("owner_id"), "owner_id", "left_semi"))
    members = (partner.unionByName(people).distinct()
               .join(households.select("owner_id", F.col("self_name").alias("name")),
                     ["owner_id", "name"], "left_anti"))
    order = Window.partitionBy("owner_id").orderBy("name")
    return members.withColumn("position", F.row_number().over(order).cast("int"))


def add_splits(forms: DataFrame, households: DataFrame) -> DataFrame:
    """New pending split rows from split-form submissions.

    Half of the amount is owed by the other person: the partner when the
    household itself paid, otherwise the household. Zero amounts and repeated
    submissions stay.
    """
    people = households.select(
        "owner_id", "self_name",
        F.coalesce("partner_name", F.lit(DEFAULT_PARTNER)).alias("_partner"))
    split = forms.filter(F.col("form") == "split").join(people, "owner_id", "left")
    total = to_decimal(F.col("split.amount"), 18, 2)
    return split.select(
        "seq", "owner_id", F.col("seq").cast("string").alias("id"),
        date_part(F.col("submitted_at")).alias("split_date"),
        F.col("split.payer").alias("payer"),
        F.when(F.col("split.payer") == F.col("self_name"), F.col("_partner"))
         .otherwise(F.col("self_name")).alias("debtor"),
        total.alias("total_amount"),
        (total / 2).cast(SHARE).alias("split_amount"),
        F.col("split.description").alias("description"),
        F.lit(PENDING).alias("status"))


def settle_up(splits: DataFrame) -> DataFrame:
    """Payments that clear every household's pending shared expenses.

    Those who owe and those who are owed stand in two lines, largest balance first
    (ties by name), and pay off one another in that order. Laid end to end, the
    balances of either line cut the same total into pieces; each piece between two
    neighbouring cuts is one payment. So the cuts of both lines, sorted together, give
    all payments in one pass over a household's people.
    """
    people = F.array(
        F.struct(F.col("payer").alias("name"), F.col("split_amount").alias("amount")),
        F.struct(F.col("debtor").alias("name"), (-F.col("split_amount")).alias("amount")))
    balances = (splits.filter((F.col("status") == PENDING) & F.col("payer").isNotNull()
                              & F.col("debtor").isNotNull())
                .select("owner_id", F.inline(people))
                .groupBy("owner_id", "name").agg(F.sum("amount").alias("balance"))
                .filter(F.col("balance") != 0))
    owes = F.col("balance") < 0
    line = (Window.partitionBy("owner_id", owes).orderBy(F.abs("balance").desc(), "name")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = (balances.withColumn("_cut", F.sum(F.abs("balance")).over(line))
            .groupBy("owner_id", "_cut")
            .agg(F.max(F.when(owes, F.col("name"))).alias("_from"),
                 F.max(F.when(~owes, F.col("name"))).alias("_to")))
    # From the last cut back: whoever's piece a cut lies in is the latest one seen.
    back = Window.partitionBy("owner_id").orderBy(F.desc("_cut"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cuts.select(
        "owner_id", F.last("_from", ignorenulls=True).over(seen).alias("from_name"),
        F.last("_to", ignorenulls=True).over(seen).alias("to_name"),
        (F.col("_cut") - F.coalesce(F.lead("_cut").over(back), F.lit(0)))
        .cast("decimal(29,3)").alias("amount"))
