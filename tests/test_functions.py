"""Column expressions on small rows built here, including odd values."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from hisaab.functions import (fiscal_year, format_rupees, local_date, month_name,
                              parse_decimal, parse_ledger_date, sale_note,
                              strip_outer, tag_asset_class, tag_qty, tag_ticker, title_case)


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_ledger_date(spark):
    values = ["2024-04-01", "2024-4-1 10:00:00", "4/1/2024", "2024-02-30", "", None, "n/a",
              " 2024-04-01 ", "2024-04-01T23:59:59", "31/12/2023", "2024-04-01 25:00:00",
              "2024-4-1\t", "24-04-01", "2024-04-01x"]
    got = [r[0] for r in _one_col(spark, values).select(parse_ledger_date(F.col("v"))).collect()]
    d = datetime.date(2024, 4, 1)
    assert got == [d, d, d, None, None, None, None, d, d, None, None, d, None, None]


def test_parse_decimal(spark):
    values = ["1,23,456.50", "-20", "₹500", "", None, " 300.00 ", "tbd", "1.005", "-1.005", "+5",
              ".5", "1e5", "12,000.00"]
    got = [r[0] for r in _one_col(spark, values)
           .select(parse_decimal(F.col("v"), 18, 2, 0)).collect()]
    assert got == [Decimal("123456.50"), Decimal("-20.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("300.00"), Decimal("0.00"), Decimal("1.01"),
                   Decimal("-1.01"), Decimal("5.00"), Decimal("0.50"), Decimal("0.00"),
                   Decimal("12000.00")]
    nulls = [r[0] for r in _one_col(spark, ["x", "7"]).select(parse_decimal(F.col("v"), 18, 2))
             .collect()]
    assert nulls == [None, Decimal("7.00")]


def test_fiscal_year_and_month(spark):
    dates = [datetime.date(2024, 3, 31), datetime.date(2024, 4, 1), datetime.date(2000, 1, 15),
             None, datetime.date(2099, 12, 1)]
    rows = _one_col(spark, dates, "date").select(fiscal_year(F.col("v")), month_name(F.col("v")))
    assert [tuple(r) for r in rows.collect()] == [
        ("FY 2023-24", "March"), ("FY 2024-25", "April"), ("FY 1999-00", "January"),
        ("Unknown", None), ("FY 2099-00", "December")]


def test_strip_and_title_case(spark):
    values = ["ALPHA-BETA (INDIA) A&B 3M LTD.", " \tabc def\n", None, "", "ÉCOLE d'ART"]
    rows = _one_col(spark, values).select(title_case(strip_outer(F.col("v")))).collect()
    assert [r[0] for r in rows] == ["Alpha-Beta (India) A&B 3M Ltd.", "Abc Def", None, "",
                                    "École D'Art"]


def test_trade_tags(spark):
    notes = ["[Ticker: ABC, Qty: 2.5, Class: Equity]", "[Ticker: ABC , Qty: 1,000]",
             "[Ticker: , Qty: 1.2.3]", "Ticker: ABC, Qty: 3", None, "[Ticker:XYZ,Qty:-4]",
             "[Ticker: ABC, Qty: -4.000000] Sold Asset"]
    rows = _one_col(spark, notes).select(tag_ticker(F.col("v")), tag_qty(F.col("v")),
                                         tag_asset_class(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [
        ("ABC", Decimal("2.5"), "Equity"), ("ABC ", Decimal("1"), None),
        (" ", Decimal("0"), None), (None, Decimal("3"), None), (None, Decimal("0"), None),
        ("XYZ", Decimal("-4"), None), ("ABC", Decimal("-4"), None)]


def test_sale_note_round_trips(spark):
    df = spark.createDataFrame([("ABC", 4.0), ("ABC", 0.00001), ("Z Z", 0.0)], "t string, q double")
    notes = df.select(sale_note(F.col("t"), F.col("q")).alias("n"))
    got = [tuple(r) for r in notes.select("n", tag_ticker(F.col("n")), tag_qty(F.col("n"))).collect()]
    assert got == [
        ("[Ticker: ABC, Qty: -4.000000] Sold Asset", "ABC", Decimal("-4")),
        ("[Ticker: ABC, Qty: -0.000010] Sold Asset", "ABC", Decimal("-0.00001")),
        ("[Ticker: Z Z, Qty: 0.000000] Sold Asset", "Z Z", Decimal("0"))]


def test_format_rupees(spark):
    rows = _one_col(spark, [Decimal("1234567.50"), Decimal("2.50"), Decimal("-1200.00"), None],
                    "decimal(28,2)").select(format_rupees(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["₹1,234,568", "₹2", "₹-1,200", None]


def test_local_date_ignores_session_zone(spark):
    ts = datetime.datetime(2024, 1, 4, 18, 45, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "v timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(local_date(F.col("v"), "+05:30")).first()[0] == datetime.date(2024, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
