"""Returns on investments: money-weighted yearly rate and comparison with an index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hisaab.operators.portfolio import holdings, value_positions

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
# Points at which the search for a rate looks for a change of sign, evenly spaced in
# the logarithm of growth, and halvings of the interval found.
GRID_POINTS, HALVINGS = 1401, 60


def yearly_rate(years: np.ndarray, cash: np.ndarray, value: float) -> float | None:
    """The rate at which ``cash``, invested ``years`` ago, has grown to ``value``.

    Of several rates the one nearest 0; ``None`` if none lies within the limits.
    """
    def excess(log_growth):
        return np.exp(np.outer(log_growth, years)) @ cash - value

    tiny = 1e-9 * max(np.abs(cash).sum(), abs(value), 1e-9)
    if abs(cash.sum() - value) <= tiny:
        return 0.0
    grid = np.linspace(np.log1p(LOWEST_RATE), np.log1p(HIGHEST_RATE), GRID_POINTS)
    signs = excess(grid)
    signs[np.abs(signs) <= tiny * 1e-3] = 0
    roots = list(grid[signs == 0])
    crossed = np.flatnonzero(signs[:-1] * signs[1:] < 0)
    low, high, at_low = grid[crossed], grid[crossed + 1], np.sign(signs[crossed])
    for _ in range(HALVINGS if len(crossed) else 0):
        middle = (low + high) / 2
        same = np.sign(excess(middle)) == at_low
        low, high = np.where(same, middle, low), np.where(same, high, middle)
    rates = np.expm1(np.array(roots + list((low + high) / 2)))
    return float(rates[np.argmin(np.abs(rates))]) if len(rates) else None


@F.pandas_udf(DoubleType())
def _yearly_rates(days: pd.Series, cash: pd.Series, value: pd.Series) -> pd.Series:
    return pd.Series([yearly_rate(np.asarray(d, float) / 365, np.asarray(c, float), v)
                      for d, c, v in zip(days, cash, value)], dtype="float64")


def portfolio_performance(trades: DataFrame, prices: DataFrame, index: DataFrame, start: str,
                          as_of: str) -> DataFrame:
    """What each household put into investments, what that is worth, and its return.

    Buying puts cash in and selling takes it out. ``index`` is a gap-free daily series
    through ``as_of``; trades before its first day take that day's close. Cash is summed
    per household and day first, so a household's list of flows has at most one entry
    per day of the period.
    """
    start_d, as_of_d = F.to_date(F.lit(start)), F.to_date(F.lit(as_of))
    chosen = trades.filter(F.col("txn_date").between(start_d, as_of_d) & (F.col("qty") != 0))
    cash = F.when(F.col("qty") > 0, F.col("amount")).otherwise(-F.col("amount"))
    flows = chosen.groupBy("owner_id", "txn_date").agg(F.sum(cash).alias("_cash"))
    value = value_positions(holdings(chosen), prices)
    closes = index.select(F.col("price_date").alias("txn_date"),
                          F.col("close").cast("double").alias("_close"))
    ends = index.agg(F.min_by("close", "price_date").cast("double").alias("_first_close"),
                     F.max_by("close", "price_date").cast("double").alias("_last_close"))
    grown = (F.col("_cash").cast("double") * F.col("_last_close")
             / F.coalesce("_close", "_first_close"))
    totals = (flows.join(closes, "txn_date", "left")
              .crossJoin(F.broadcast(ends))  # one row
              .groupBy("owner_id")
              .agg(F.sum("_cash").cast("decimal(28,2)").alias("invested"),
                   F.sum(grown).alias("benchmark_value"),
                   F.collect_list(F.struct(
                       F.date_diff(as_of_d, "txn_date").cast("double").alias("days"),
                       F.col("_cash").cast("double").alias("cash"))).alias("_flows")))
    rate = _yearly_rates(F.col("_flows.days"), F.col("_flows.cash"), F.col("value").cast("double"))
    return totals.join(value, "owner_id").select(
        "owner_id", "invested", "value", "benchmark_value", rate.alias("annual_return"))
