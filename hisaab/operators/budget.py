"""Budget matrix: typed view, long form, month views and keyed upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisaab.functions import FY_MONTHS, parse_decimal, to_decimal
from hisaab.operators.ledger import LEDGER_TYPES, MONEY

# Budget-form frequency that writes all twelve months.
WHOLE_YEAR = "Entire Year (Apr-Mar)"
BUDGET_KEY = ["owner_id", "type", "category"]
CELL = "decimal(18,2)"


def budget_matrix_typed(matrix: DataFrame) -> DataFrame:
    """Every matrix row with the twelve month cells as DECIMAL(18,2).

    A cell loses commas and outer space and must be a plain numeral; blank,
    null or anything else is 0. Repeated keys stay as separate rows.
    """
    months = [parse_decimal(F.col(m), 18, 2, 0).alias(m) for m in FY_MONTHS]
    return matrix.select("seq", "owner_id", "type", "category", *months, "notes")


def budget_long_form(typed: DataFrame, months: list[str] = FY_MONTHS) -> DataFrame:
    """One row per matrix row and month, by default April to March (a narrow Expand,
    no shuffle). No months give no rows."""
    keys = ["seq", "owner_id", "type", "category"]
    rows = typed if months else typed.limit(0)
    months = months or FY_MONTHS
    return rows.select(*keys, *months).unpivot(keys, months, "month", "amount")


def budget_month_lines(matrix: DataFrame, month: str) -> DataFrame:
    """One month's budget lines straight from the raw matrix.

    Same rows as filtering the long form to ``month``, but only that month's
    column is read from storage.
    """
    if month not in FY_MONTHS:
        raise ValueError(f"not a month name: {month!r}")
    return matrix.select("seq", "owner_id", "type", "category", F.lit(month).alias("month"),
                         parse_decimal(F.col(month), 18, 2, 0).alias("amount"))


def filter_budget_month(long_form: DataFrame, month: str | None = None) -> DataFrame:
    """Lines of one month, zeros kept; ``None`` keeps all twelve."""
    return long_form if month is None else long_form.filter(F.col("month") == month)


def budget_month_view(long_form: DataFrame, month: str) -> DataFrame:
    """One month's lines with amount greater than 0."""
    return long_form.filter((F.col("month") == month) & (F.col("amount") > 0))


def budget_duplicate_keys(matrix: DataFrame) -> DataFrame:
    """Keys on two or more matrix rows, with the first row (the one upserts change)."""
    return (matrix.groupBy(*BUDGET_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"))
            .filter(F.col("rows") >= 2))


def budget_edits(forms: DataFrame) -> DataFrame:
    """Valid budget-form edits expanded to one row per edited month cell.

    Valid: a non-empty category and an amount of at least 0. A whole-year edit
    writes all twelve months; otherwise only ``month``, if it is a month name.
    """
    b = F.col("budget")
    valid = forms.filter((F.col("form") == "budget") & b.category.isNotNull()
                         & (b.category != "") & b.amount.isNotNull() & (b.amount >= 0))
    months = (F.when(b.frequency == WHOLE_YEAR, F.array(*[F.lit(m) for m in FY_MONTHS]))
              .when(b.month.isin(FY_MONTHS), F.array(b.month))
              .otherwise(F.array().cast("array<string>")))
    return valid.select("owner_id", b.type.alias("type"), b.category.alias("category"), "seq",
                        F.explode(months).alias("month"),
                        to_decimal(b.amount, 18, 2).alias("amount"))


def latest_edits_wide(cells: DataFrame) -> DataFrame:
    """Per key, the last edit (greatest ``seq``) of each month, one column per
    month (null when not edited). One partial-aggregatable aggregate."""
    return cells.groupBy(*BUDGET_KEY).agg(*[
        F.max_by("amount", F.when(F.col("month") == m, F.col("seq"))).alias(m)
        for m in FY_MONTHS])


def _key_match(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in BUDGET_KEY])


# Rows added by an upsert have no seq; they sort after every stored row.
_LAST = (1 << 63) - 1


def apply_budget_edits(matrix: DataFrame, wide: DataFrame) -> DataFrame:
    """Keyed upsert of per-key month edits into a typed matrix.

    An existing key changes only its row with the smallest ``seq`` (a row an
    earlier upsert added, with null ``seq``, counts as the last); later rows
    with that key stay as they are. Keys absent from the matrix become new
    rows (``seq`` null, ``is_new`` true) whose unedited months are 0. The first
    row per key comes from an aggregate, not a window, so a key repeated on
    many rows stays spread out.
    """
    typed = matrix.withColumn("_rid", F.coalesce(F.col("seq"), F.lit(_LAST)))
    if "is_new" not in typed.columns:
        typed = typed.withColumn("is_new", F.lit(False))
    firsts = typed.groupBy(*BUDGET_KEY).agg(F.min("_rid").alias("_first"))
    matched = wide.join(firsts, _key_match(wide, firsts), "inner").select(
        *[firsts[k].alias(f"_k_{k}") for k in BUDGET_KEY], "_first",
        *[wide[m].alias(f"_e_{m}") for m in FY_MONTHS])
    new_keys = wide.join(firsts, _key_match(wide, firsts), "left_anti")
    on = reduce(lambda a, b: a & b,
                [typed[k].eqNullSafe(matched[f"_k_{k}"]) for k in BUDGET_KEY]
                + [typed["_rid"] == matched["_first"]])
    updated = typed.join(matched, on, "left").select(
        "owner_id", "seq", "type", "category",
        *[F.coalesce(F.col(f"_e_{m}"), F.col(m)).cast(CELL).alias(m) for m in FY_MONTHS],
        "is_new")
    zero = F.lit(0).cast(CELL)
    added = new_keys.select(
        "owner_id", F.lit(None).cast("bigint").alias("seq"), "type", "category",
        *[F.coalesce(F.col(m), zero).cast(CELL).alias(m) for m in FY_MONTHS],
        F.lit(True).alias("is_new"))
    return updated.unionByName(added)


def edited_rows(matrix: DataFrame, wide: DataFrame) -> DataFrame:
    """The rows that ``apply_budget_edits`` gives for the keys in ``wide`` alone."""
    return apply_budget_edits(matrix.join(wide, _key_match(matrix, wide), "left_semi"), wide)


def budget_upsert(typed: DataFrame, forms: DataFrame) -> DataFrame:
    """Apply every valid budget-form edit in ``forms`` to the typed matrix."""
    return apply_budget_edits(typed, latest_edits_wide(budget_edits(forms)))


def budget_vs_actual(long_form: DataFrame, ledger: DataFrame, fy: str) -> DataFrame:
    """Budget against actual ledger amounts per (owner, type, category, month).

    Both sides are aggregated and stacked, then summed per key, so a key on
    either side appears once (a missing side is 0) and null categories match
    null categories, without a full outer join.
    """
    zero = F.lit(0).cast(MONEY)
    keys = ["owner_id", "type", "category", "month"]
    budget = (long_form.filter(F.col("type").isin(LEDGER_TYPES))
              .select(*keys, F.col("amount").cast(MONEY).alias("budget"), zero.alias("actual")))
    actual = (ledger.filter((F.col("fy") == fy) & F.col("type").isin(LEDGER_TYPES))
              .select(*keys, zero.alias("budget"), F.col("amount").cast(MONEY).alias("actual")))
    return (budget.unionByName(actual).groupBy(*keys)
            .agg(F.sum("budget").cast(MONEY).alias("budget"),
                 F.sum("actual").cast(MONEY).alias("actual"))
            .withColumn("variance", (F.col("budget") - F.col("actual")).cast(MONEY)))
