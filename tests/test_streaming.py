"""Streaming jobs: a stream stopped part-way and resumed from its checkpoint ends
with exactly the batch result, nothing lost and nothing repeated."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import os

import pyarrow.parquet as pq
import pytest

from salesflow.operators import checks, lots
from salesflow.sources.tables import Tables
from salesflow.streaming import daily_item_issues, invoice_line_dedup, late_log_quarantine, lot_movements_stream
from salesflow.streaming.common import run_to_end
from tests.support import data_dir, diff_rows, spark_rows

SAMPLE = "odd"


def _split(table: str, root: str, parts: int, shuffle: bool = False) -> list:
    """Cut a table into ``parts`` Parquet pieces (optionally in scrambled order)."""
    t = pq.read_table(os.path.join(data_dir(SAMPLE), f"{table}.parquet"))
    if shuffle:
        import numpy as np

        t = t.take(np.random.default_rng(7).permutation(t.num_rows))
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def _land(piece, folder: str, index: int) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(piece, os.path.join(folder, f"part-{index:03d}.parquet"))


@pytest.fixture()
def landing(scratch):
    """A company root whose streamed table is a folder that receives files."""
    return scratch


def test_lot_movements_stream_resumes_without_loss_or_repeats(spark, landing):
    pieces = _split("stock_log_line", landing, 3, shuffle=True)
    folder = os.path.join(landing, "stock_log_line")
    sink, ckpt = os.path.join(landing, "out"), os.path.join(landing, "ckpt")
    static = Tables(spark, data_dir(SAMPLE))

    def headers():
        return static.stock_log

    _land(pieces[0], folder, 0)
    stream_tables = Tables(spark, landing, layout={"stock_log_line": "stock_log_line"})
    run_to_end(lot_movements_stream.start(stream_tables.stream("stock_log_line"), headers, sink, ckpt))
    for i, piece in enumerate(pieces[1:], start=1):
        _land(piece, folder, i)
    run_to_end(lot_movements_stream.start(stream_tables.stream("stock_log_line"), headers, sink, ckpt))
    run_to_end(lot_movements_stream.start(stream_tables.stream("stock_log_line"), headers, sink, ckpt))
    got = spark_rows(lot_movements_stream.read(spark, sink))
    want = spark_rows(lots.lot_movements(static))
    assert not diff_rows(got, want), diff_rows(got, want)


def test_dedup_stream_keeps_one_row_per_distinct_line(spark, landing):
    pieces = _split("invoice_line", landing, 3, shuffle=True)
    folder = os.path.join(landing, "invoice_line")
    sink, ckpt = os.path.join(landing, "out"), os.path.join(landing, "ckpt")
    stream_tables = Tables(spark, landing, layout={"invoice_line": "invoice_line"})
    for i, piece in enumerate(pieces):
        _land(piece, folder, i)
        run_to_end(invoice_line_dedup.start(stream_tables.stream("invoice_line", max_files_per_trigger=1), sink, ckpt))
    got = spark_rows(invoice_line_dedup.read(spark, sink))
    want = spark_rows(Tables(spark, data_dir(SAMPLE)).invoice_line.distinct())
    assert not diff_rows(got, want), diff_rows(got, want)


def test_daily_issues_upserts_late_postings_without_double_counting(spark, landing):
    pieces = _split("stock_log", landing, 4, shuffle=True)
    folder = os.path.join(landing, "stock_log")
    table, ckpt = os.path.join(landing, "daily"), os.path.join(landing, "ckpt")
    stream_tables = Tables(spark, landing, layout={"stock_log": "stock_log"})
    for i, piece in enumerate(pieces):
        _land(piece, folder, i)
        run_to_end(daily_item_issues.start(stream_tables.stream("stock_log"), table, ckpt))
    got = spark_rows(daily_item_issues.read(spark, table))
    want = spark_rows(daily_item_issues.daily_totals(Tables(spark, data_dir(SAMPLE)).stock_log))
    assert not diff_rows(got, want), diff_rows(got, want)


def test_quarantine_routes_each_log_once(spark, landing):
    pieces = _split("stock_log", landing, 2)
    folder = os.path.join(landing, "stock_log")
    clean, quarantine, ckpt = (os.path.join(landing, n) for n in ("clean", "quarantine", "ckpt"))
    stream_tables = Tables(spark, landing, layout={"stock_log": "stock_log"})
    for i, piece in enumerate(pieces):
        _land(piece, folder, i)
        run_to_end(late_log_quarantine.start(stream_tables.stream("stock_log"), clean, quarantine, ckpt))
    static = Tables(spark, data_dir(SAMPLE))
    late = spark_rows(late_log_quarantine.read_quarantine(spark, quarantine))
    assert not diff_rows(late, spark_rows(checks.late_stock_logs(static, 7)))
    total = late_log_quarantine.read_clean(spark, clean).count() + len(late)
    assert total == static.stock_log.count()


def test_a_stopped_replacement_of_days_is_finished_by_the_replayed_batch(spark, scratch):
    table, columns = f"{scratch}/daily", "item_code string, issued_qty decimal(38,6), transactions long, day date"
    day = dt.date(2026, 1, 5)
    daily_item_issues.upsert(spark.createDataFrame([("A", Decimal(1), 1, day), ("B", Decimal(2), 1, day)], columns), table, 0)
    # As if batch 1 had written the new rows of the day and stopped after the old ones went.
    ready = spark.createDataFrame([("A", Decimal(1), 1, day), ("B", Decimal(9), 3, day)], columns)
    ready.write.parquet(f"{table}_ready/1")
    ready.where("item_code = 'B'").write.mode("overwrite").partitionBy("day").parquet(table)
    daily_item_issues.upsert(ready.where("item_code = 'B'"), table, 1)
    assert {(r.item_code, int(r.issued_qty)) for r in daily_item_issues.read(spark, table).collect()} == {("A", 1), ("B", 9)}
