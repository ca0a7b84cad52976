"""Structured Streaming jobs that keep household results current.

Each job reads a table as a file stream, applies the same operators as the
batch reports, and keeps its state and progress in a checkpoint under its
work folder (by default a new folder under ``spark.checkpoint.dir``). A
restart from the checkpoint resumes without loss or double counting. Ledger
rows are de-duplicated by ``seq`` exactly (no watermark, see ``copies``), so a copy
re-delivered at any later time counts once and a back-dated row always
updates its own period. Each micro-batch stores what it adds to the result, so
nothing else is kept in state.

``start_*`` functions start a job with any trigger (default: every minute)
and return its ``StreamingQuery``; ``read_*`` functions read a job's current
result; ``run_*`` functions process what is available (``availableNow``),
wait, and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hisaab.functions import tag_ticker
from hisaab.operators import budget as budget_ops
from hisaab.operators import forms as form_ops
from hisaab.operators import ledger as ledger_ops
from hisaab.operators import portfolio as portfolio_ops
from hisaab.operators import splits as split_ops
from hisaab.plans.stored import save_form_rows
from hisaab.session import fresh_dir
from hisaab.sources import empty_table, latest_version, read_stored, read_stream, read_table
from hisaab.streaming.changelog import current_values, merged_path, store_batch
from hisaab.streaming.copies import first_copies, keyed_state

TOTAL_COLUMNS = ["income", "expenses", "savings", "net_balance"]
DEFAULT_TRIGGER = {"processingTime": "1 minute"}
ONCE = {"availableNow": True}


def _paths(work: str) -> tuple[str, str]:
    return f"{work}/output", f"{work}/checkpoint"


def _stream_rows(spark: SparkSession, root: str, max_files: int | None, columns: list[str],
                 trades: bool = False) -> DataFrame:
    """Raw ledger rows as a stream, each ``seq`` once. For ``trades``, notes without one are left out."""
    rows = read_stream(spark, root, "ledger_entries", max_files)
    if trades:
        rows = rows.withColumn("details", F.when(tag_ticker(F.col("details")).isNotNull(), F.col("details")))
    return first_copies(rows.select("seq", "owner_id", "txn_date", "amount", *columns))


def _ledger(rows: DataFrame, keep: list[str]) -> DataFrame:
    return ledger_ops.with_calendar(ledger_ops.typed_entries(rows, keep), "txn_date")


# Aggregating jobs: name -> (keys, summed columns, builder of the stream, report on a batch).
def _ledger_totals(spark, root, max_files):
    return _stream_rows(spark, root, max_files, ["type"])


def _category_totals(spark, root, max_files):
    return _stream_rows(spark, root, max_files, ["type", "category"])


def _holdings(spark, root, max_files):
    return _stream_rows(spark, root, max_files, ["category", "details"], trades=True)


def _pending_debt(spark, root, max_files):
    splits = split_ops.clean_splits(read_stream(spark, root, "split_entries", max_files))
    me = read_table(spark, root, "households").select("owner_id", F.col("self_name").alias("debtor"))
    return (splits.filter(F.col("status") == split_ops.PENDING)
            .join(me, ["owner_id", "debtor"], "inner"))


AGGREGATES = {
    "ledger_live_totals": (
        ["owner_id", "fy", "month"], TOTAL_COLUMNS, _ledger_totals,
        lambda rows: ledger_ops.type_totals(_ledger(rows, ["type"]), ["owner_id", "fy", "month"])),
    "live_category_totals": (
        ["owner_id", "fy", "type", "category"], ["amount", "rows"], _category_totals,
        lambda rows: ledger_ops.category_totals(_ledger(rows, ["type", "category"]))),
    "live_holdings": (
        ["owner_id", "ticker"], ["qty", "trades"], _holdings,
        lambda rows: portfolio_ops.holdings(
            portfolio_ops.portfolio_trades(_ledger(rows, ["category", "details"])))),
    "live_pending_debt": (
        ["owner_id"], ["owed", "rows"], _pending_debt,
        lambda rows: split_ops.amount_owed(rows, ["owner_id"])),
}


def start_aggregate(spark: SparkSession, root: str, job: str, work: str,
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Start one of the aggregating jobs (see ``AGGREGATES``) into ``work``."""
    keys, values, build, report = AGGREGATES[job]
    out, ckpt = _paths(work)

    def add(batch: DataFrame, batch_id: int) -> None:
        store_batch(report(batch), batch_id, out, keys, values, sums=True)

    with keyed_state(spark):
        return (build(spark, root, max_files).writeStream.queryName(job).foreachBatch(add)
                .option("checkpointLocation", ckpt).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_aggregate(spark: SparkSession, job: str, work: str) -> DataFrame:
    """Current result of an aggregating job: what its batches add up to."""
    keys, values, _, _ = AGGREGATES[job]
    return current_values(spark, _paths(work)[0], keys, values, sums=True)


def _run_aggregate(spark: SparkSession, root: str, job: str, work: str | None) -> DataFrame:
    work = work or fresh_dir(spark, job)
    start_aggregate(spark, root, job, work, ONCE).awaitTermination()
    return read_aggregate(spark, job, work)


def run_ledger_live_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Monthly income, expenses, savings and net balance per household."""
    return _run_aggregate(spark, root, "ledger_live_totals", work)


def run_live_category_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-category sums per household, fiscal year and type."""
    return _run_aggregate(spark, root, "live_category_totals", work)


def run_live_holdings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Net holdings per household and ticker from trade-tagged ledger rows."""
    return _run_aggregate(spark, root, "live_holdings", work)


def run_live_pending_debt(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Gross pending debt per household as split rows land (households static)."""
    return _run_aggregate(spark, root, "live_pending_debt", work)


def start_form_stream_to_ledger(spark: SparkSession, root: str, work: str,
                                trigger: dict | None = None, max_files: int | None = None,
                                ledger: str | None = None) -> StreamingQuery:
    """Append ledger rows for arriving transaction and sale forms.

    Each micro-batch is appended to the ledger table ``ledger`` (by default one in
    ``work``) skipping rows already stored, so a batch replayed after a restart
    writes nothing twice.
    """
    out, ckpt = _paths(work)
    ledger = ledger or out
    forms = read_stream(spark, root, "form_submissions", max_files)
    rows = form_ops.append_transactions(forms).unionByName(portfolio_ops.record_sales(forms))

    def append(batch: DataFrame, batch_id: int) -> None:
        save_form_rows(batch.sparkSession, batch, ledger, "fy")

    return (rows.writeStream.queryName("form_stream_to_ledger").foreachBatch(append)
            .option("checkpointLocation", ckpt).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def run_form_stream_to_ledger(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append all available form rows to the ledger table and return its rows."""
    work = work or fresh_dir(spark, "form_stream_to_ledger")
    start_form_stream_to_ledger(spark, root, work, ONCE).awaitTermination()
    schema = form_ops.append_transactions(empty_table(spark, "form_submissions")).schema
    return read_stored(spark, f"{_paths(work)[0]}/forms", schema).select(*form_ops.LEDGER_ROW_COLUMNS)


MATRIX_KEYS = ["owner_id", "seq", "type", "category"]
MATRIX_VALUES = [*budget_ops.FY_MONTHS, "is_new"]


def _starting_matrix(spark: SparkSession, root: str) -> DataFrame:
    return (budget_ops.budget_matrix_typed(read_table(spark, root, "budget_matrix"))
            .select(*MATRIX_KEYS, *budget_ops.FY_MONTHS, F.lit(False).alias("is_new")))


def start_budget_edit_stream(spark: SparkSession, root: str, work: str,
                             trigger: dict | None = None,
                             max_files: int | None = None) -> StreamingQuery:
    """Keep an upserted budget matrix current as budget forms arrive.

    A streaming aggregate keeps, per budget key, the latest edit of each month
    (greatest ``seq``) in its state; each micro-batch emits the keys it
    changed with their full set of edits, which are merged into the rows of
    those keys. Only these rows are written. A replayed batch writes the same
    rows again, so edits are never lost or applied twice, whatever the batching.
    """
    out, ckpt = _paths(work)
    forms = read_stream(spark, root, "form_submissions", max_files)
    edits = budget_ops.latest_edits_wide(budget_ops.budget_edits(forms))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if latest_version(session, merged_path(out)) is None:
            _starting_matrix(session, root).write.mode("overwrite").parquet(
                f"{merged_path(out)}/version=0")
        batch = batch.persist()
        try:
            matrix = current_values(session, out, MATRIX_KEYS, MATRIX_VALUES, before=batch_id)
            store_batch(budget_ops.edited_rows(matrix, batch), batch_id, out, MATRIX_KEYS,
                        MATRIX_VALUES)
        finally:
            batch.unpersist()

    return (edits.writeStream.queryName("budget_edit_stream").outputMode("update")
            .foreachBatch(upsert).option("checkpointLocation", ckpt)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_budget_matrix(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The current upserted matrix (the starting matrix before any edit)."""
    out, _ = _paths(work)
    if latest_version(spark, merged_path(out)) is None:
        return _starting_matrix(spark, root)
    return current_values(spark, out, MATRIX_KEYS, MATRIX_VALUES)


def run_budget_edit_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply all available budget forms and return the current matrix."""
    work = work or fresh_dir(spark, "budget_edit_stream")
    start_budget_edit_stream(spark, root, work, ONCE).awaitTermination()
    return read_budget_matrix(spark, root, work)
