"""Ledger cleaning and the dashboard's aggregates.

All functions are ``DataFrame -> DataFrame`` and work on every household at
once: aggregates group by ``owner_id`` (plus period keys) with map-side
partial aggregation, so one very active household never lands whole in one
task; windows run after aggregation, over a handful of rows per group. The one
window over raw rows (double-submission flags) is split by content and by
landing-time bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hisaab.functions import (fiscal_year, fiscal_year_start, is_plain_decimal, month_name,
                              parse_decimal, parse_ledger_date)

# Transaction types the dashboard totals; matched exactly (case and spaces).
LEDGER_TYPES = ["Income", "Expenses", "Savings"]
# Share below which a category folds into one "Others" slice (5%).
FOLD_DIVISOR = 20
OTHERS = "Others"

MONEY = "decimal(28,2)"

CLEAN_COLUMNS = ["seq", "owner_id", "id", "txn_date", "type", "category", "amount",
                 "details", "bank", "arrived_at", "year", "fy", "month"]


# Raw columns the clean ledger passes through unchanged.
PASS_THROUGH = ["id", "type", "category", "details", "bank", "arrived_at"]


def typed_entries(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ledger rows with a readable date, typed; copies of a row stay.

    Dates are parsed leniently (see ``parse_ledger_date``) and rows whose date
    fails are dropped; amounts lose commas and outer space and become
    DECIMAL(18,2), unreadable ones 0. ``keep`` names the raw columns to pass
    through (default: all of ``PASS_THROUGH``).
    """
    keep = PASS_THROUGH if keep is None else [c for c in PASS_THROUGH if c in keep]
    return entries.select(
        "seq", "owner_id", *[c for c in keep if c in ("id",)],
        parse_ledger_date(F.col("txn_date")).alias("txn_date"),
        *[c for c in keep if c in ("type", "category")],
        parse_decimal(F.col("amount"), 18, 2, 0).alias("amount"),
        *[c for c in keep if c in ("details", "bank", "arrived_at")],
    ).filter(F.col("txn_date").isNotNull())


def clean_ledger(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, cleaned ledger (see ``typed_entries``): one row per distinct ``seq``, with
    calendar ``year``, month name and April-March ``fy``.

    Re-delivered copies (same ``seq``) count once, while double submissions (new
    ``seq``) both stay. Reports keep only the columns they use, so the
    de-duplication shuffle carries typed, narrow rows.

    Copies are removed with ``distinct()`` over the kept columns: rows with one
    ``seq`` are identical copies, so this equals de-duplication by ``seq``, and as
    a hash aggregate it collapses copies map-side, so even a row re-delivered
    millions of times never reaches one task in bulk. Streams have a way of their
    own (``streaming.copies``).
    """
    return with_calendar(typed_entries(entries, keep).distinct(), "txn_date")


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add calendar ``year``, full English ``month`` name and April-March ``fy``."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "fy": fiscal_year(d), "month": month_name(d)})


def filter_period(ledger: DataFrame, fy: str | None = None, month: str | None = None) -> DataFrame:
    """Optional equality filters on fiscal year and month name.

    A month alone spans all years; ``None`` leaves that filter out.
    """
    if fy is not None:
        ledger = ledger.filter(F.col("fy") == fy)
    if month is not None:
        ledger = ledger.filter(F.col("month") == month)
    return ledger


def _type_sum(type_name: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("type") == type_name, F.col("amount"))),
                      F.lit(0).cast(MONEY)).cast(MONEY)


def type_total_columns() -> list[Column]:
    """Income, expenses and savings sums (negatives count, none gives 0)."""
    return [_type_sum("Income").alias("income"), _type_sum("Expenses").alias("expenses"),
            _type_sum("Savings").alias("savings")]


def with_net_balance(totals: DataFrame) -> DataFrame:
    """Add ``net_balance = income - expenses - savings``."""
    return totals.withColumn(
        "net_balance", (F.col("income") - F.col("expenses") - F.col("savings")).cast(MONEY))


def type_totals(ledger: DataFrame, by: list[str]) -> DataFrame:
    """Income, expenses, savings and net balance per ``by`` group.

    Types match exactly; other types count toward nothing. One aggregate
    computes all three sums in a single scan.
    """
    return with_net_balance(ledger.groupBy(*by).agg(*type_total_columns()))


def zero_filled_totals(owners: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per-household totals for every household in ``owners``, idle ones at 0."""
    totals = type_totals(ledger, ["owner_id"])
    zero = F.lit(0).cast(MONEY)
    return (owners.select("owner_id")
            .join(totals, "owner_id", "left")
            .select("owner_id",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ["income", "expenses", "savings", "net_balance"]]))


def category_totals(ledger: DataFrame) -> DataFrame:
    """Sum and row count per (owner, fy, type, category), all types and signs."""
    return (ledger.groupBy("owner_id", "fy", "type", "category")
            .agg(F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("rows")))


def positive_entries(ledger: DataFrame) -> DataFrame:
    """Rows of the three dashboard types with amount greater than 0."""
    return ledger.filter(F.col("type").isin(LEDGER_TYPES) & (F.col("amount") > 0))


def category_shares(ledger: DataFrame, by: list[str]) -> DataFrame:
    """Each category's positive amount and its fraction of the ``by`` + type total.

    The window runs over the aggregated categories of one group, never over
    raw ledger rows.
    """
    keys = [*by, "type"]
    sums = (positive_entries(ledger).groupBy(*keys, "category")
            .agg(F.sum("amount").cast(MONEY).alias("amount")))
    total = F.sum("amount").over(Window.partitionBy(*keys))
    return (sums.withColumn("_total", total)
            .withColumn("share", F.col("amount").cast("double") / F.col("_total").cast("double"))
            .drop("_total"))


def category_breakdown(ledger: DataFrame, by: list[str]) -> DataFrame:
    """Donut-chart slices per ``by`` + type group.

    Categories with at least 5% of the group total keep their own row
    (compared exactly in decimals: ``amount * 20 >= total``); the rest fold
    into one ``Others`` row with ``is_other`` true, summing amounts and
    shares. A real category named Others at or above 5% stays separate.
    Keeping and folding are one aggregate over a computed label.
    """
    keys = [*by, "type"]
    sums = (positive_entries(ledger).groupBy(*keys, "category")
            .agg(F.sum("amount").cast(MONEY).alias("amount")))
    total = F.sum("amount").over(Window.partitionBy(*keys))
    shares = (sums.withColumn("_total", total)
              .withColumn("share", F.col("amount").cast("double") / F.col("_total").cast("double"))
              .withColumn("is_other", ~(F.col("amount") * FOLD_DIVISOR >= F.col("_total"))))
    label = F.when(F.col("is_other"), F.lit(OTHERS)).otherwise(F.col("category"))
    return (shares.groupBy(*keys, label.alias("category"), "is_other")
            .agg(F.sum("amount").cast(MONEY).alias("amount"), F.sum("share").alias("share")))


def categories_by_type(ledger: DataFrame) -> DataFrame:
    """Distinct categories per (owner, type) numbered by first appearance."""
    first = (ledger.filter(F.col("type").isin(LEDGER_TYPES))
             .groupBy("owner_id", "type", "category").agg(F.min("seq").alias("_first")))
    order = Window.partitionBy("owner_id", "type").orderBy("_first")
    return (first.withColumn("position", F.row_number().over(order).cast("int"))
            .select("owner_id", "type", "category", "position"))


def fiscal_year_list(ledger: DataFrame, owners: DataFrame, current_fy: Column | str) -> DataFrame:
    """Fiscal years per household (its ledger's plus the current), newest first."""
    if isinstance(current_fy, str):
        current_fy = F.lit(current_fy)
    seen = ledger.select("owner_id", "fy").distinct().join(
        owners.select("owner_id"), "owner_id", "left_semi")
    current = owners.select("owner_id", current_fy.alias("fy"))
    years = seen.unionByName(current).distinct()
    order = Window.partitionBy("owner_id").orderBy(F.col("fy").desc())
    return years.withColumn("position", F.row_number().over(order).cast("int"))


def back_dated_restatements(ledger: DataFrame) -> DataFrame:
    """Rows that landed after their fiscal year ended, per (owner, fy)."""
    landed_fy = fiscal_year_start(F.to_date("arrived_at"))
    late = ledger.filter(landed_fy > fiscal_year_start(F.col("txn_date")))
    return (late.groupBy("owner_id", "fy")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(MONEY).alias("amount")))


def platform_category_mix(ledger: DataFrame) -> DataFrame:
    """All households together: positive amount, household count and share per
    (fy, type, category).

    Households are counted by first collapsing to one row per household and
    category (a partial-aggregatable step), so no distinct set is built per
    category. Group totals come from a second, tiny aggregate with one row per
    (fy, type); that side is bounded by years x 3 types and is broadcast.
    """
    per_owner = (positive_entries(ledger)
                 .groupBy("fy", "type", "category", "owner_id")
                 .agg(F.sum("amount").alias("amount")))
    mix = (per_owner.groupBy("fy", "type", "category")
           .agg(F.sum("amount").cast(MONEY).alias("amount"),
                F.count(F.lit(1)).alias("households")))
    totals = mix.groupBy("fy", "type").agg(F.sum("amount").alias("_total"))
    return (mix.join(F.broadcast(totals), ["fy", "type"])
            .withColumn("share", F.col("amount").cast("double") / F.col("_total").cast("double"))
            .select("fy", "type", "category", "amount", "households", "share"))


def expense_percentiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive expenses per
    (fy, category), with the exact row count.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    map-side and merged, so a very large category is never sorted in one task.
    Its rank error is at most ``n / accuracy``.
    """
    expenses = ledger.filter((F.col("type") == "Expenses") & (F.col("amount") > 0))
    pct = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return (expenses.groupBy("fy", "category")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("fy", "category", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))


def ledger_validation(entries: DataFrame) -> DataFrame:
    """Per household, raw rows that cleaning drops or silently repairs."""
    distinct = entries.select("seq", "owner_id", "txn_date", "amount", "type").distinct()
    bad_date = parse_ledger_date(F.col("txn_date")).isNull()
    bad_amount = ~is_plain_decimal(F.col("amount"))
    unknown = ~F.coalesce(F.col("type").isin(LEDGER_TYPES), F.lit(False))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return (distinct.groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("total_rows"), count_if(bad_date).alias("bad_date_rows"),
                 count_if(bad_amount).alias("bad_amount_rows"),
                 count_if(unknown).alias("unknown_type_rows")))


def _ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no time zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


# Fields that make two ledger rows "the same entry" for double-submission checks.
CONTENT_COLUMNS = ["owner_id", "txn_date", "type", "category", "amount", "details", "bank"]


def duplicate_submission_flags(entries: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Flag rows that repeat an earlier row's content within ``window_seconds``
    of its landing: a double-clicked form rather than a repeated purchase.

    Rows with identical owner, date, type, category, amount, note and bank
    form a content group; a row is a double submission when the previous row
    of its group (by landing time, then ``seq``) landed at most
    ``window_seconds`` earlier. ``original_seq`` names that previous row.

    To keep a huge content group out of one task, rows are bucketed by landing
    time into buckets of ``window_seconds`` and each row is also copied into
    the next bucket as a look-back row. The previous row within the window of
    any row is therefore in its own bucket, so the window runs per
    (content, bucket) with no loss.
    """
    width = int(window_seconds)
    rows = (entries.distinct()
            .withColumn("_t", _ntz_micros(F.col("arrived_at")))
            # Each row once in its own bucket and once, as a look-back row, in
            # the next: one scan, two output rows per input row.
            .withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("_bucket", F.floor(F.col("_t") / F.lit(width * 1_000_000))
                        + F.when(F.col("_own"), 0).otherwise(1)))
    order = Window.partitionBy(*CONTENT_COLUMNS, "_bucket").orderBy("_t", "seq")
    flagged = (rows.withColumn("_prev_t", F.lag("_t").over(order))
               .withColumn("_prev_seq", F.lag("seq").over(order))
               .filter("_own"))
    gap = (F.col("_t") - F.col("_prev_t")) / F.lit(1_000_000)
    is_dup = F.coalesce(gap <= F.lit(width), F.lit(False))
    return flagged.select(
        "seq", "owner_id", "id", "txn_date", "amount", "arrived_at",
        is_dup.alias("is_double_submission"),
        F.when(is_dup, F.col("_prev_seq")).alias("original_seq"),
        F.when(is_dup, gap.cast("double")).alias("seconds_after"),
    )
