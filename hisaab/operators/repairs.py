"""Repairing ledger cells that reports would drop, miscount or split by spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hisaab.functions import parse_decimal, parse_ledger_date, strip_outer
from hisaab.operators.ledger import LEDGER_TYPES

DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _date(text: Column) -> Column:
    """An unreadable date that is one with the day first, as ``yyyy-MM-dd``."""
    trimmed = strip_outer(text)
    day_first = F.when(trimmed.rlike(DAY_FIRST), F.try_to_date(trimmed, "d/M/yyyy"))
    return F.when(parse_ledger_date(text).isNull(), F.date_format(day_first, "yyyy-MM-dd"))


def _type(text: Column) -> Column:
    """A type that only differs from a known one in case and outer white space."""
    plain, found = F.lower(strip_outer(text)), F.lit(None).cast("string")
    for name in LEDGER_TYPES:
        found = F.when(plain == name.lower(), F.lit(name)).otherwise(found)
    return found


def _amount(text: Column) -> Column:
    """An amount that is unreadable only for its rupee signs."""
    return F.when(parse_decimal(text, 18, 2).isNull(),
                  parse_decimal(F.replace(text, F.lit("₹"), F.lit("")), 18, 2).cast("string"))


def category_spellings(entries: DataFrame) -> DataFrame:
    """owner_id, category, usual: spellings that aren't the household's most used one of
    those that are equal in lower case and without outer white space."""
    plain = F.lower(strip_outer(F.col("category")))
    # Copies of a row count once. Ties go to the first in code-point order.
    counts = (entries.filter(plain != "").select("seq", "owner_id", "category").distinct()
              .groupBy("owner_id", "category").agg(F.count(F.lit(1)).alias("n")))
    usual = (counts.groupBy("owner_id", plain.alias("plain"))
             .agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("usual"),
                  F.collect_set("category").alias("spellings")).filter(F.size("spellings") > 1))
    return (usual.select("owner_id", "usual", F.explode("spellings").alias("category"))
            .filter(F.col("category") != F.col("usual")))


def repaired_ledger(entries: DataFrame) -> DataFrame:
    """The raw rows with repaired cells, and ``repairs``: each change's field, old_value and new_value."""
    spellings = category_spellings(entries)
    new = {"txn_date": _date(F.col("txn_date")), "type": _type(F.col("type")), "amount": _amount(F.col("amount")),
           "category": F.col("usual")}
    changes = F.filter(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("old_value"), v.alias("new_value"))
                  for c, v in new.items()]),
        lambda change: change["new_value"].isNotNull() & (change["new_value"] != change["old_value"]))
    return (entries.join(spellings, ["owner_id", "category"], "left").withColumn("repairs", changes)
            .select(*[F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c) for c in entries.columns],
                    "repairs"))


def list_repairs(repaired: DataFrame) -> DataFrame:
    """One row per changed cell; copies of a ledger row count once."""
    return repaired.select("seq", "owner_id", F.explode("repairs").alias("r")).select(
        "seq", "owner_id", "r.field", "r.old_value", "r.new_value").distinct()
