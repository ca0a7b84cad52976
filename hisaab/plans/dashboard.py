"""The household dashboard over stored tables, so that saved entries show up."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.functions import FY_MONTHS
from hisaab.operators.portfolio import holdings, value_positions
from hisaab.plans import budget, ledger, portfolio, registers, splits
from hisaab.plans.common import REPORT_AS_OF, REPORT_FY, households, trades
from hisaab.plans.stored import stored_budget
from hisaab.session import fresh_dir

MONEY = "decimal(28,2)"


def save_household_tables(spark: SparkSession, root: str, store: str) -> None:
    """Bring the stored ledger, splits and budget up to date with the raw tables and
    the submitted forms. Form rows saved earlier stay, and none is stored twice."""
    ledger.clean_ledger_table(spark, root, f"{store}/ledger")
    registers.append_transactions(spark, root, f"{store}/ledger")
    portfolio.record_sales(spark, root, f"{store}/ledger")
    splits.clean_splits_table(spark, root, f"{store}/splits")
    splits.add_splits(spark, root, f"{store}/splits")
    budget.save_budget(spark, root, f"{store}/budget")


def household_dashboard(spark: SparkSession, root: str, store: str, fy: str = REPORT_FY,
                        as_of: str = REPORT_AS_OF) -> DataFrame:
    """Headline figures, budgeted expenses and portfolio value of every household, from
    the tables in ``store``. Idle households have zeros."""
    zero = F.lit(0).cast(MONEY)
    year = reduce(add, [F.col(m).cast(MONEY) for m in FY_MONTHS])
    budgeted = (stored_budget(spark, store).filter(F.col("type") == "Expenses")
                .groupBy("owner_id").agg(F.sum(year).cast(MONEY).alias("budget_expenses")))
    value = value_positions(holdings(trades(spark, root, store)),
                            portfolio.resolve_prices(spark, root, as_of, store))
    return (ledger.dashboard_kpis(spark, root, fy, store=store)
            .join(budgeted, "owner_id", "left").join(value, "owner_id", "left")
            .select("owner_id", "income", "expenses", "savings", "net_balance", "owed_pending",
                    F.coalesce("budget_expenses", zero).alias("budget_expenses"),
                    F.coalesce("value", zero).alias("portfolio_value")))


def refresh_household_dashboard(spark: SparkSession, root: str, fy: str = REPORT_FY,
                                as_of: str = REPORT_AS_OF, store: str | None = None) -> DataFrame:
    """Save all tables and form entries to ``store``, then report from there."""
    store = store or fresh_dir(spark, "household-tables")
    save_household_tables(spark, root, store)
    return household_dashboard(spark, root, store, fy, as_of)
