"""The command-line runner writes a report as Parquet."""

from __future__ import annotations

from salesflow.__main__ import main, report_names
from tests.support import data_dir


def test_runner_writes_report(spark, scratch):
    assert "billing_report" in report_names() and "report_as_of" not in report_names()
    out = f"{scratch}/lots"
    assert main(["lot_movements", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
