"""Registers users edit whole: cards and subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hisaab.functions import parse_decimal, parse_ledger_date, strip_outer

# Months from one renewal to the next; any other cycle renews once.
MONTHS_PER_CYCLE = {"monthly": 1, "quarterly": 3, "yearly": 12}
DEFAULT_STATEMENT_DAY = 31
SPEND = "decimal(28,2)"
# Successive months from which a charge counts as recurring.
LEAST_MONTHS = 3


def card_register(wallet: DataFrame) -> DataFrame:
    """Edited card wallet as the new register; money columns typed or null."""
    return wallet.select(
        "seq", "owner_id", "card_name",
        parse_decimal(F.col("total_limit"), 18, 2).alias("total_limit"),
        "statement_date", parse_decimal(F.col("target_spend"), 18, 2).alias("target_spend"))


def asset_register(assets: DataFrame) -> DataFrame:
    """Physical assets with the estimated value as DECIMAL(18,2); an
    unreadable value counts as 0, as the net-worth view sums it."""
    return assets.select("seq", "owner_id", "asset_name", "category",
                         parse_decimal(F.col("estimated_value"), 18, 2, 0).alias("estimated_value"))


def subscription_register(subs: DataFrame) -> DataFrame:
    """Edited subscriptions as the new register; due dates stay text."""
    return subs.select(
        "seq", "owner_id", "service_name", "category", "billing_cycle",
        parse_decimal(F.col("amount"), 18, 2).alias("amount"),
        F.col("next_due_date").cast("string").alias("next_due_date"))


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def renewals(subs: DataFrame, as_of: str, days: int) -> DataFrame:
    """One row per subscription and renewal from ``as_of`` through ``days`` later.

    Renewals are counted in whole months from the stored due date, so one due on the
    31st comes on the last day of shorter months and on the 31st again after them.
    Only renewals near the period are generated, however old the due date is.
    """
    start = F.to_date(F.lit(as_of))
    end = F.date_add(start, int(days))
    cycle = F.lower(strip_outer(F.col("billing_cycle")))
    step = F.coalesce(*[F.when(cycle == name, F.lit(months))
                        for name, months in MONTHS_PER_CYCLE.items()])
    dated = subs.select(
        "seq", "owner_id", "service_name", parse_decimal(F.col("amount"), 18, 2).alias("amount"),
        parse_ledger_date(F.col("next_due_date")).alias("_first"), step.alias("_step"),
    ).filter(F.col("_first") <= end)

    def count(until: Column) -> Column:
        elapsed = F.floor((_months(until) - _months(F.col("_first"))) / F.col("_step"))
        return F.greatest(F.coalesce(elapsed, F.lit(0)), F.lit(0)).cast("int")

    due = F.add_months("_first", F.col("_n") * F.coalesce("_step", F.lit(0)))
    return (dated.withColumn("_n", F.explode(F.sequence(count(start), count(end))))
            .select("seq", "owner_id", "service_name", due.alias("due_date"), "amount")
            .filter(F.col("due_date").between(start, end)))


def _cycle_end(day: Column, statement_day: Column) -> Column:
    """First statement day on or after ``day``; short months end on their last day."""
    def in_month(first: Column) -> Column:
        return F.least(F.last_day(first), F.date_add(first, statement_day - 1))
    month = F.trunc(day, "month")
    return F.when(in_month(month) >= day, in_month(month)).otherwise(
        in_month(F.add_months(month, 1)))


def credit_utilisation(ledger: DataFrame, charges: DataFrame, wallet: DataFrame) -> DataFrame:
    """Spend per card and statement cycle against the card's limit and target.

    ``charges`` links expenses to cards; links to another household's card are ignored.
    Spend is summed per card and day before cards are joined, so a busy card sends at
    most one row a day from each task.
    """
    number = F.regexp_extract("statement_date", "([0-9]+)", 1).try_cast("int")
    cards = card_register(wallet).distinct().select(
        F.col("seq").alias("card_seq"), "owner_id", "card_name", "total_limit", "target_spend",
        F.when(number.between(1, 31), number).otherwise(DEFAULT_STATEMENT_DAY).alias("_day"))
    daily = (ledger.filter(F.col("type") == "Expenses")
             .join(charges.distinct(), F.col("seq") == F.col("ledger_seq"))
             .groupBy("owner_id", "card_seq", "txn_date").agg(F.sum("amount").alias("_spend")))
    keys = ["owner_id", "card_seq", "card_name", "cycle_end", "total_limit", "target_spend"]
    cycles = (daily.join(cards, ["owner_id", "card_seq"])
              .withColumn("cycle_end", _cycle_end(F.col("txn_date"), F.col("_day")))
              .groupBy(*keys).agg(F.sum("_spend").cast(SPEND).alias("spend")))
    return cycles.select(
        "owner_id", "card_seq", "card_name", "cycle_end", "spend", "total_limit", "target_spend",
        F.when(F.col("total_limit") > 0, F.col("spend").cast("double")
               / F.col("total_limit").cast("double")).alias("utilisation"),
        (F.col("spend") > F.col("target_spend")).alias("over_target"))


def recurring_charges(ledger: DataFrame, register: DataFrame) -> DataFrame:
    """Expenses of one household, category and amount that return in at least
    ``LEAST_MONTHS`` successive months, one row per unbroken run, and whether the household
    has a subscription of that amount.

    Rows are first reduced to one per month, so the window that finds the runs has a
    household's months, however many charges these hold.
    """
    keys = ["owner_id", "category", "amount"]
    months = (ledger.filter((F.col("type") == "Expenses") & (F.col("amount") > 0))
              .groupBy(*keys, _months(F.col("txn_date")).alias("month"))
              .agg(F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date")))
    # Successive months keep their distance from their rank.
    run = F.col("month") - F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    runs = (months.withColumn("run", run).groupBy(*keys, "run")
            .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.count(F.lit(1)).alias("months"))
            .filter(F.col("months") >= LEAST_MONTHS))
    known = (subscription_register(register).select("owner_id", "amount").distinct()
             .withColumn("registered", F.lit(True)))
    return runs.join(known, ["owner_id", "amount"], "left").select(
        *keys, "first_date", "last_date", "months",
        F.coalesce("registered", F.lit(False)).alias("registered"))
