"""Jobs without matching rows, very large amounts, and streams over any kind of root."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from hisaab.operators.portfolio import record_sales, value_position
from hisaab.plans import ledger, portfolio, registers, splits
from hisaab.sources import TABLES, append_new_rows, read_stream


@pytest.mark.parametrize("job", [
    registers.append_transactions, registers.add_goals, portfolio.record_sales, splits.add_splits,
    ledger.clean_ledger_table])
def test_jobs_without_rows_return_none(spark, scratch, job):
    assert job(spark, scratch).collect() == []


def test_large_sale_and_price(spark):
    # A made-up sale of twenty billion units.
    form = {"seq": 1, "owner_id": 1, "submitted_at": dt.datetime(2026, 1, 2), "form": "sale",
            "sale": {"ticker": "ABC", "qty": 2e10, "price": 1.0}}
    forms = spark.createDataFrame([form], TABLES["form_submissions"])
    assert record_sales(forms).first()["amount"] == Decimal("20000000000.00")
    value = spark.range(1).select(value_position(F.lit(2), F.lit(Decimal("1000000000.5")))).first()[0]
    assert value == Decimal("2000000001.00")


def test_append_needs_the_key_columns(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError, match="lacks the key columns"):
        append_new_rows(spark, spark.createDataFrame([(1,)], "seq long"), f"{scratch}/t", ["seq"])


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_streams_read_folder_tables(spark, scratch, scheme):
    spark.createDataFrame([], TABLES["split_entries"]).union(spark.createDataFrame(
        [tuple([1, 1] + [None] * (len(TABLES["split_entries"]) - 2))], TABLES["split_entries"])).write.parquet(
        f"{scratch}/split_entries.parquet")
    query = (read_stream(spark, scheme + scratch, "split_entries").writeStream.format("memory")
             .queryName("splits_read").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("splits_read").count() == 1
