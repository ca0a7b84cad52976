"""How far savings go towards a household's goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hisaab.operators.ledger import MONEY


def goal_progress(goals: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """Per goal with a target above 0: the part of it that savings up to ``as_of`` pay for,
    the day that they first did, and the months it will take at the pace of the last year.

    Savings pay for a household's goals one after another, in the order of ``seq``. So a
    goal is reached once all savings reach the sum of the targets up to its own. That day
    is found by sorting these sums among the household's highest savings so far.
    """
    zero, as_of_d = F.lit(0).cast(MONEY), F.to_date(F.lit(as_of))
    days = (ledger.filter((F.col("type") == "Savings") & (F.col("txn_date") <= as_of_d))
            .groupBy("owner_id", "txn_date").agg(F.sum("amount").cast(MONEY).alias("saved")))
    last_year = F.col("txn_date") > F.add_months(as_of_d, -12)
    saved = days.groupBy("owner_id").agg(
        F.sum("saved").cast(MONEY).alias("all_saved"),
        F.coalesce(F.sum(F.when(last_year, F.col("saved"))), zero).cast(MONEY).alias("year_saved"))
    running = (Window.partitionBy("owner_id").orderBy("txn_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = (days.withColumn("level", F.sum("saved").over(running).cast(MONEY))
              .groupBy("owner_id", "level").agg(F.min("txn_date").alias("day")))
    in_turn = (Window.partitionBy("owner_id").orderBy("seq")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wanted = goals.filter(F.col("target_amount") > 0).select(
        "seq", "owner_id", "goal_name", "target_amount",
        F.sum("target_amount").over(in_turn).cast(MONEY).alias("level"))
    # Of all days with savings of at least a goal's level, the first.
    above = (Window.partitionBy("owner_id").orderBy(F.desc("level"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (wanted.unionByName(levels, allowMissingColumns=True)
              .withColumn("reached", F.min("day").over(above)).filter(F.col("seq").isNotNull()))
    total = F.coalesce("all_saved", zero)
    lacking, funded = F.col("level") - total, total - (F.col("level") - F.col("target_amount"))
    full = lacking <= 0
    return placed.join(saved, "owner_id", "left").select(
        "seq", "owner_id", "goal_name", "target_amount",
        F.greatest(zero, F.least(funded, F.col("target_amount"))).cast(MONEY).alias("funded"),
        F.when(full, F.col("reached")).alias("reached_on"),
        F.when(full, 0.0).when(F.col("year_saved") > 0, lacking.cast("double")
                               / (F.col("year_saved").cast("double") / 12)).alias("months_left"))
