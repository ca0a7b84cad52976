"""Readers and writers: declared schemas, missing tables, snapshots and
idempotent appends, through real files in a fresh folder."""

import os

import pytest
from pyspark.sql import functions as F

from hisaab.plans import budget, ledger, registers
from hisaab.sources import read_table, table_path, write_snapshot
from hisaab.sources.schemas import TABLES


def test_missing_table_reads_as_declared_empty(spark, tmp_path):
    df = read_table(spark, str(tmp_path), "goals")
    assert df.count() == 0 and df.schema == TABLES["goals"]


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "card_wallet.csv"
    # Columns deliberately out of declared order.
    path.write_text("target_spend,card_name,seq,owner_id,statement_date,total_limit\n"
                    "500,Gold,1,9,Every 5th,\"1,50,000\"\n")
    row = read_table(spark, str(tmp_path), "card_wallet", fmt="csv").first()
    assert (row.seq, row.owner_id, row.card_name, row.total_limit, row.target_spend) == \
        (1, 9, "Gold", "1,50,000", "500")


def test_snapshot_refuses_its_input(spark, tmp_path, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = spark.range(3)
    for bad in [table_path(root, "card_wallet"), root]:
        with pytest.raises(ValueError):
            write_snapshot(df, bad, [table_path(root, "card_wallet")])
    target = str(tmp_path / "snap")
    write_snapshot(df, target, [table_path(root, "card_wallet")])
    with pytest.raises(Exception):
        write_snapshot(df, target, [])                 # an existing snapshot is never replaced


def test_replace_cards_refuses_input_target(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ValueError):
        registers.replace_cards(spark, root, target=table_path(root, "card_wallet"))


def test_clean_ledger_rerun_keeps_each_seq_once(spark, tmp_path, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "clean")
    first = ledger.clean_ledger_table(spark, root, target).count()
    again = ledger.clean_ledger_table(spark, root, target)
    assert again.count() == first == again.select("seq").distinct().count()


@pytest.mark.parametrize("job", [registers.append_transactions, registers.add_goals])
def test_appends_are_idempotent(spark, tmp_path, data_dir, job):
    root = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "table")
    first = job(spark, root, target).count()
    again = job(spark, root, target)
    assert first > 0 and again.count() == first == again.select("seq").distinct().count()


def test_budget_upsert_snapshot(spark, tmp_path, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "matrix")
    out = budget.budget_upsert(spark, root, target)
    matrix_rows = read_table(spark, root, "budget_matrix").count()
    assert out.filter(~F.col("is_new")).count() == matrix_rows
    with pytest.raises(ValueError):
        budget.budget_upsert(spark, root, target=table_path(root, "form_submissions"))


def test_csv_without_required_column_is_empty(spark, tmp_path):
    (tmp_path / "ledger_entries.csv").write_text("seq,owner_id,amount\n1,2,5\n")
    df = read_table(spark, str(tmp_path), "ledger_entries", fmt="csv")
    assert df.count() == 0 and df.schema == TABLES["ledger_entries"]


def test_csv_blank_text_is_empty_string(spark, tmp_path):
    (tmp_path / "split_entries.csv").write_text(
        "seq,owner_id,payer,debtor,split_amount,status\n1,2,,Me,5,Pending\n")
    row = read_table(spark, str(tmp_path), "split_entries", fmt="csv").first()
    assert (row.payer, row.debtor, row.description) == ("", "Me", None)   # absent column: null


def test_load_workbook_counts_missing_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts = {r.table_name: r.rows for r in registers.load_workbook_counts(spark, root).collect()}
    assert counts["loans"] == counts["assets"] == counts["goals"] == 0
    assert counts["budget_long"] == 12 * counts["budget"]


def test_asset_values_coerced(spark, tmp_path):
    (tmp_path / "assets.csv").write_text(
        "seq,owner_id,asset_name,category,estimated_value\n1,2,Car,Vehicle,\"4,50,000\"\n"
        "2,2,Gold,Metal,tbd\n")
    from hisaab.plans.registers import load_workbook
    values = sorted(r.estimated_value for r in load_workbook(spark, str(tmp_path), "csv")["assets"]
                    .collect())
    from decimal import Decimal
    assert values == [Decimal("0.00"), Decimal("450000.00")]
