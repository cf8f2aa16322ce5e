"""The published trace view, snapshots, stored datasets and what must raise an error."""

from __future__ import annotations

from pathlib import Path

import pytest

from salesflow import jobs
from salesflow.sources.tables import Tables
from salesflow.streaming.common import read_batches
from tests.support import data_dir, diff_rows, spark_rows


def test_unreadable_sink_and_bad_recall_entry_are_errors(spark, scratch):
    assert read_batches(spark, f"{scratch}/none-yet", "a long").count() == 0
    # A damaged file, made up for the test.
    Path(scratch, "batch_id=0").mkdir()
    Path(scratch, "batch_id=0", "part-0.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_batches(spark, scratch, "a long").collect()
    spark.conf.set("salesflow.recall_lots", "A:1,B-2,C:3")
    try:
        with pytest.raises(ValueError, match="B-2"):
            jobs.recall_list(spark, Tables(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("salesflow.recall_lots")
