"""Streaming jobs equal their batch reports, whatever the batching, across a
restart from the checkpoint, with re-delivered copies landing later."""

import os
import random
import subprocess
import sys

import numpy as np
import pyarrow.parquet as pq
import pytest

from hisaab.plans import budget, ledger, portfolio, registers, splits
from hisaab.sources import append_new_rows
from hisaab.streaming import live
from hisaab.streaming.changelog import MERGE_EVERY, current_values, store_batch
from hisaab.streaming.copies import SLOTS, add_to_runs, first_copies, in_runs
from tests.compare import assert_same_rows, rows_of_spark


CHUNKS = 5


def _land(table, folder, name, parts):
    """Write chunks ``parts`` (of ``CHUNKS`` equal slices, in row order) as new
    files of a table folder; chunks already landed are left alone."""
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    n = table.num_rows
    bounds = [round(n * i / CHUNKS) for i in range(CHUNKS + 1)]
    for i in parts:
        target = os.path.join(path, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), target)


@pytest.fixture()
def landing(tmp_path, data_dir):
    """A table root whose stream tables arrive in two steps."""
    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "tables")
    os.makedirs(root)
    for name in ["households", "budget_matrix"]:
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    ledger_tbl = pq.read_table(os.path.join(src, "ledger_entries.parquet"))
    # Re-deliver the first 40 rows verbatim at the end of the log.
    import pyarrow as pa
    ledger_tbl = pa.concat_tables([ledger_tbl, ledger_tbl.slice(0, 40)])
    tables = {"ledger_entries": ledger_tbl,
              "split_entries": pq.read_table(os.path.join(src, "split_entries.parquet")),
              "form_submissions": pq.read_table(os.path.join(src, "form_submissions.parquet"))}

    def arrive(parts):
        for name, tbl in tables.items():
            _land(tbl, root, name, parts)
    return root, arrive


CASES = [
    (live.run_ledger_live_totals, ledger.monthly_type_totals),
    (live.run_live_category_totals, ledger.category_totals),
    (live.run_live_holdings, portfolio.portfolio_holdings),
    (live.run_live_pending_debt, splits.amount_owed),
]


@pytest.mark.parametrize("job,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_across_restart(spark, landing, tmp_path, job, batch):
    root, arrive = landing
    work = str(tmp_path / "work")
    arrive([0, 1])
    job(spark, root, work)
    arrive([2, 3, 4])                         # restart: three more files have landed
    streamed = job(spark, root, work)
    again = job(spark, root, work)            # a rerun with nothing new changes nothing
    expected = rows_of_spark(batch(spark, root))
    assert_same_rows(rows_of_spark(streamed), expected)
    assert_same_rows(rows_of_spark(again), expected)


def test_form_stream_appends_each_submission_once(spark, landing, tmp_path):
    root, arrive = landing
    work = str(tmp_path / "work")
    arrive([0])
    live.run_form_stream_to_ledger(spark, root, work)
    arrive([1, 2, 3, 4])
    streamed = live.run_form_stream_to_ledger(spark, root, work)
    expected = registers.append_transactions(spark, root).unionByName(
        portfolio.record_sales(spark, root))
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(expected))


def test_budget_stream_equals_upsert(spark, landing, tmp_path):
    root, arrive = landing
    work = str(tmp_path / "work")
    arrive([0, 1])
    live.run_budget_edit_stream(spark, root, work)
    arrive([2, 3, 4])
    streamed = live.run_budget_edit_stream(spark, root, work)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(budget.budget_upsert(spark, root)))


def test_small_micro_batches_match_one_batch(spark, landing, tmp_path):
    """One file per micro-batch gives the same holdings and matrix as batch."""
    root, arrive = landing
    arrive([0, 1, 2, 3, 4])
    work = str(tmp_path / "holdings")
    live.start_aggregate(spark, root, "live_holdings", work, live.ONCE, max_files=1).awaitTermination()
    assert_same_rows(rows_of_spark(live.read_aggregate(spark, "live_holdings", work)),
                     rows_of_spark(portfolio.portfolio_holdings(spark, root)))
    work = str(tmp_path / "budget")
    live.start_budget_edit_stream(spark, root, work, live.ONCE, max_files=1).awaitTermination()
    assert_same_rows(rows_of_spark(live.read_budget_matrix(spark, root, work)),
                     rows_of_spark(budget.budget_upsert(spark, root)))


def test_replayed_micro_batch_writes_nothing_twice(spark, tmp_path):
    """A batch replayed after a failure (same batch id) leaves the same result."""
    out = str(tmp_path / "changelog")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    second = spark.createDataFrame([(1, 15)], "k long, v long")
    store_batch(first, 0, out, ["k"], ["v"])
    store_batch(second, 1, out, ["k"], ["v"])
    store_batch(second, 1, out, ["k"], ["v"])         # replay of batch 1
    assert sorted(tuple(r) for r in current_values(spark, out, ["k"], ["v"]).collect()) == \
        [(1, 15), (2, 20)]

    table = str(tmp_path / "ledger")
    rows = spark.createDataFrame([(5, "5", "FY 2024-25"), (6, "6", "FY 2024-25")],
                                 "seq long, id string, fy string")
    assert append_new_rows(spark, rows, table, ["seq", "id"], partition_by=["fy"]) == 2
    assert append_new_rows(spark, rows, table, ["seq", "id"], partition_by=["fy"]) == 0
    assert spark.read.parquet(table).count() == 2


def test_long_running_table_reads_a_bounded_number_of_files(spark, tmp_path):
    out, expected, most = str(tmp_path / "changelog"), {}, 0
    for batch in range(2 * MERGE_EVERY + 3):
        rows = {batch % 7: batch, None: -batch}
        expected |= rows
        for _ in range(2 if batch % MERGE_EVERY < 2 else 1):     # some batches are replayed
            store_batch(spark.createDataFrame(list(rows.items()), "k long, v long").coalesce(1),
                        batch, out, ["k"], ["v"])
        if batch % 10 < 3:
            current = current_values(spark, out, ["k"], ["v"])
            assert {r.k: r.v for r in current.collect()} == expected
            most = max(most, len(current.inputFiles()))
    assert most <= MERGE_EVERY + 1


def test_runs_of_numbers_seen():
    rng, runs, seen = np.random.default_rng(1), np.empty((0, 2), np.int64), set()
    for _ in range(40):
        numbers = np.unique(rng.integers(-50, 200, 12))
        assert in_runs(runs, numbers).tolist() == [n in seen for n in numbers.tolist()]
        runs = add_to_runs(runs, numbers[~in_runs(runs, numbers)])
        seen.update(numbers.tolist())
        assert [n for a, b in runs.tolist() for n in range(a, b + 1)] == sorted(seen)
        assert (runs[1:, 0] > runs[:-1, 1] + 1).all()


def test_state_does_not_grow_with_the_rows(spark, tmp_path):
    """Rows arrive out of order and some twice; their numbers leave two gaps."""
    folder, seen = str(tmp_path / "rows"), []
    numbers = [n for n in range(20_000) if n not in (77, 15_000)]
    random.Random(3).shuffle(numbers)
    for part in (numbers[:9000], numbers[8000:], numbers[:10]):
        spark.createDataFrame([(n, "x") for n in part], "seq long, note string").coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("seq long, note string").parquet(folder)
        (first_copies(stream).writeStream.foreachBatch(lambda df, _: seen.extend(r.seq for r in df.collect()))
         .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination())
    assert sorted(seen) == sorted(numbers)
    state = (spark.read.format("statestore").option("stateVarName", "runs").load(str(tmp_path / "state")))
    runs = [np.frombuffer(r.value.runs, np.int64).reshape(-1, 2) for r in state.collect()]
    assert len(runs) == SLOTS and sum(map(len, runs)) == SLOTS + 2


PLAIN_SESSION = """
import datetime, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from hisaab.plans import ledger, portfolio
from hisaab.sources.schemas import LEDGER_ENTRIES
from hisaab.streaming import live
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
# Ledger rows made up for this test, every fifth one delivered twice.
rows = [(i, i % 3, str(i), f"2024-0{i % 9 + 1}-15", ("Income", "Expenses", "Savings")[i % 3], "Stocks", f"{i}.50",
         "[Ticker: ABC, Qty: 2, Class: Equity]", None, datetime.datetime(2024, 5, 1)) for i in range(60)]
spark.createDataFrame(rows + rows[::5], LEDGER_ENTRIES).write.parquet(sys.argv[2] + "/ledger_entries.parquet")
result = getattr(live, "run_" + sys.argv[4])(spark, sys.argv[2])
module, report = sys.argv[5].split(".")
expected = getattr(globals()[module], report)(spark, sys.argv[2]).select(*result.columns)
assert result.count() and not result.exceptAll(expected).count() and not expected.exceptAll(result).count()
assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store
spark.stop()
"""


@pytest.mark.parametrize("job, report", [
    ("ledger_live_totals", "ledger.monthly_type_totals"),
    ("live_category_totals", "ledger.category_totals"),
    ("live_holdings", "portfolio.portfolio_holdings"),
])
def test_runs_in_a_session_with_default_settings(tmp_path, job, report):
    """The library is only on the path of the calling program, and the state store is Spark's default."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with open(tmp_path / "log", "w") as log:
        run = subprocess.run([sys.executable, "-c", PLAIN_SESSION, root, str(tmp_path / "tables"),
                              str(tmp_path / "work"), job, report],
                             cwd=tmp_path, env=env, stdin=subprocess.DEVNULL, stdout=log, stderr=log, timeout=300)
    assert run.returncode == 0, (tmp_path / "log").read_text()[-3000:]
