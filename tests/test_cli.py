"""The command-line runner."""

import os

import pytest

from hisaab.__main__ import main, reports


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"fiscal_year_totals", "portfolio_value_history", "ledger_live_totals"} <= set(names)
    assert "load_workbook" not in names


def test_writes_a_report(spark, data_dir, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["dashboard_kpis", os.path.join(data_dir, "sf0.001"), "--out", out,
                 "--param", "fy=FY 2024-25"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "households.parquet")).count()


def test_rejects_unknown_parameter(data_dir):
    with pytest.raises(SystemExit):
        main(["fiscal_year_totals", os.path.join(data_dir, "sf0.001"), "--param", "fy=x"])
    assert "fiscal_year_totals" in reports()
