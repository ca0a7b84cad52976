"""Realised gains: sales of investments matched with the purchases they use up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hisaab.functions import fiscal_year

UNITS = "decimal(28,6)"
GAIN_COLUMNS = ["owner_id", "ticker", "sale_seq", "buy_seq", "sold_on", "bought_on", "fy", "qty", "cost",
                "proceeds", "gain"]


def _share(amount: Column, part: Column, whole: Column) -> Column:
    """amount x part / whole, rounded half up to 2 places. In whole cents and millionths
    of a unit, so that nothing is rounded before."""
    cents = (F.abs(amount) * 100).cast("decimal(20,0)") * (part * 1_000_000).cast("decimal(18,0)")
    units = (whole * 1_000_000).cast("decimal(18,0)")
    rounded = F.floor((cents * 2 + units).cast("decimal(38,0)") / (units * 2))
    return (F.sign(amount).cast("decimal(1,0)") * rounded.cast("decimal(24,0)") / 100).cast("decimal(28,2)")


def capital_gains(trades: DataFrame) -> DataFrame:
    """One row per sale and purchase that it draws on, earliest purchases first.

    Every unit bought gets a position in its household's row of units of that ticker.
    Sales use the positions up in order, so a sale and a purchase belong together where
    their stretches overlap. Sorting the ends of all stretches gives the overlaps without
    comparing each sale with each purchase. Units sold beyond those held form a row of
    their own; they have no position, and later purchases don't cover them.
    """
    zero = F.lit(0).cast(UNITS)
    pair = Window.partitionBy("owner_id", "ticker")
    so_far = pair.orderBy("txn_date", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = pair.orderBy("txn_date", "seq")
    is_sale = F.col("qty") < 0
    moved = (trades.filter(F.col("qty") != 0)
             .withColumn("_bought", F.sum(F.when(is_sale, zero).otherwise(F.col("qty"))).over(so_far).cast(UNITS))
             .withColumn("_sold", F.sum(F.when(is_sale, -F.col("qty")).otherwise(zero)).over(so_far).cast(UNITS))
             # Units sold beyond those held, so far.
             .withColumn("_short", F.greatest(zero, F.max(F.col("_sold") - F.col("_bought")).over(so_far)).cast(UNITS))
             .withColumn("_covered", (F.col("_sold") - F.col("_short")).cast(UNITS))
             .withColumn("_short_before", F.coalesce(F.lag("_short").over(in_order), zero))
             .withColumn("_covered_before", F.coalesce(F.lag("_covered").over(in_order), zero)))
    trade = F.struct("seq", "txn_date", "qty", "amount")
    ends = moved.filter(~is_sale | (F.col("_covered") > F.col("_covered_before"))).select(
        "owner_id", "ticker", F.when(is_sale, F.col("_covered")).otherwise(F.col("_bought")).alias("_end"),
        F.when(~is_sale, trade).alias("_buy"), F.when(is_sale, trade).alias("_sale"))
    # From the last position back, the stretch that an end lies in is the one seen last.
    back = pair.orderBy(F.desc("_end"))
    nearest = back.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (ends.select("owner_id", "ticker",
                           F.last("_buy", ignorenulls=True).over(nearest).alias("buy"),
                           F.last("_sale", ignorenulls=True).over(nearest).alias("sale"),
                           (F.col("_end") - F.coalesce(F.lead("_end").over(back), zero)).alias("qty"))
               .filter(F.col("sale").isNotNull() & (F.col("qty") > 0)))
    beyond = moved.filter(is_sale & (F.col("_short") > F.col("_short_before"))).select(
        "owner_id", "ticker", F.lit(None).cast(moved.select(trade).schema[0].dataType).alias("buy"),
        trade.alias("sale"), (F.col("_short") - F.col("_short_before")).alias("qty"))
    rows = matched.unionByName(beyond).withColumn("qty", F.col("qty").cast("decimal(18,6)"))
    cost = _share(F.col("buy.amount"), F.col("qty"), F.col("buy.qty"))
    proceeds = _share(F.col("sale.amount"), F.col("qty"), -F.col("sale.qty"))
    return rows.select(
        "owner_id", "ticker", F.col("sale.seq").alias("sale_seq"), F.col("buy.seq").alias("buy_seq"),
        F.col("sale.txn_date").alias("sold_on"), F.col("buy.txn_date").alias("bought_on"),
        fiscal_year(F.col("sale.txn_date")).alias("fy"), "qty", cost.alias("cost"), proceeds.alias("proceeds"),
        (proceeds - cost).cast("decimal(28,2)").alias("gain"))
