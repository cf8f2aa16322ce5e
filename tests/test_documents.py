"""Printed positions, invoice documents, order links and month-end stock on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.functions import spread_join
from salesflow.operators.invoices import text_positions
from salesflow.operators.lots import month_end_stock
from salesflow.operators.orders import order_invoice_links
from salesflow.plans.documents import invoice_documents
from tests.builders import make_tables
from tests.support import data_dir


def _invoice_tables(spark):
    """One invoice with texts placed all over it, one without lines, one of a stranger."""
    def line(num, item, **more):
        return dict(invoice_id=1, line_num=num, item_code=item, quantity=1, price=2, line_total=2, warehouse_code="W", **more)

    return make_tables(
        spark,
        business_partner=[dict(customer_code="C", customer_name="n", card_type="C")],
        invoice=[
            dict(invoice_id=1, invoice_number=71, customer_code="C", terms_id=3, text_lines=["first", "last", None, "second", "mid"]),
            dict(invoice_id=2, invoice_number=72, customer_code="C", terms_id=None, text_lines=[]),
            dict(invoice_id=3, invoice_number=73, customer_code="?", text_lines=["unseen"]),
        ],
        # Printed: 1 P1, 4 P2, 5 P2, 5 P2 (a repeated row), then the pallet of line 2; R-O is hidden.
        invoice_line=[line(5, "P2"), line(2, "PAL"), line(1, "P1", base_doc_id=9), line(5, "P2"), line(4, "P2"), line(9, "R-O"), line(8, None)],
        # "last" has no row; line 3 does not exist, so "mid" follows line 2; line_pos 7 is gone.
        invoice_text_place=[dict(invoice_id=1, line_pos=p, after_line_num=a) for p, a in [(0, -1), (2, 5), (3, -1), (4, 3), (7, 1), (2, 5)]],
        stock_log=[dict(log_id=20, doc_id=9, item_code="P1", apply_type=15, stock_effect=1, defined_qty=1)],
        stock_log_line=[dict(log_id=20, item_code="P1", quantity=q, lot_id=lot) for q, lot in [(-1, 7), (-1, 7), (-2, 6), (0, 5), (-1, 8)]],
        lot=[dict(lot_id=k, item_code="P1", lot_number=n, warehouses=[(w, Decimal(1))])
             for k, n, w in [(5, "L5", "W"), (6, "L6", "W"), (7, "L1", "W"), (8, "L8", "X")]],
        code_list=[dict(list_name="payment_terms", code="3", name=n) for n in ("Net 30", "Net 15")],
    )


def test_texts_stand_behind_the_lines_they_were_placed_after(spark):
    got = [tuple(r)[2:] for r in text_positions(_invoice_tables(spark)).orderBy("line_pos").collect()]
    assert got == [(0, "first", -1, 1), (1, "last", None, 9), (2, None, 5, 7), (3, "second", -1, 2), (4, "mid", 3, 10)]


def test_documents_agree_with_the_reports_they_join(spark):
    root = data_dir("sf0.001")
    lots = defaultdict(set)
    for r in jobs.invoice_line_lots(spark, root).where("lot_number IS NOT NULL").collect():
        lots[r.invoice_id, r.line_num, r.item_code].add((r.lot_number, r.expiry_date))
    places = {(r.invoice_id, r.print_pos): r.description for r in jobs.billing_text_positions(spark, root).collect()}
    seen = 0
    for doc in jobs.invoice_documents(spark, root).collect():
        for pos, line in enumerate(doc.lines, 1):
            if (doc.invoice_id, pos) in places:
                assert line.line_num is None and line.description == places[doc.invoice_id, pos]
                seen += 1
            else:
                assert {tuple(lot) for lot in line.lots} <= lots[doc.invoice_id, line.line_num, line.item_code]
    assert seen == len(places) > 0


def test_references_link_only_what_deliveries_do_not(spark):
    tables = make_tables(
        spark,
        sales_order=[dict(order_id=k, customer_code=c, canceled=x, customer_ref=ref) for k, c, x, ref in [
            (1, "A", "N", "R1"), (2, "A", "N", "r2 "), (3, "B", "N", "R2"), (4, "A", "Y", "R3"), (5, "A", None, "R3"), (6, "A", "N", "R4"), (7, "A", "N", " "), (8, "A", "N", "R4")]],
        delivery_line=[dict(delivery_id=50, line_num=n, base_doc_id=o, item_code="P", quantity=1) for n, o in [(0, 1), (1, 1), (2, 99), (3, None)]],
        invoice=[dict(invoice_id=k, customer_code="A", customer_ref=ref) for k, ref in [(10, "R2"), (11, "R2"), (12, "R3"), (13, "R4"), (14, " "), (15, None)]],
        invoice_line=[dict(invoice_id=i, line_num=n, base_doc_id=b) for i, n, b in [(10, 0, 50), (10, 1, 50), (98, 0, 50), (12, 0, None)]],
    )
    assert {tuple(r) for r in order_invoice_links(tables).collect()} == {
        (1, 10, "delivery", False), (2, 11, "reference", False), (6, 13, "reference", True), (8, 13, "reference", True)}


def test_a_crowded_key_gives_all_pairs_over_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keys = F.when(F.col("id") < 2500, "N/A").otherwise(F.concat(F.lit("R"), (F.col("id") % 700).cast("string")))
        left = spark.range(3000).select(F.col("id").alias("a"), keys.alias("ka"))
        right = spark.range(3000).select(F.col("id").alias("b"), F.when(F.col("id") % 11 != 0, keys).alias("kb"))
        pairs = spread_join(left, right, [("ka", "kb")], part_rows=200)
        assert pairs.count() == pairs.distinct().count() == left.join(right, F.col("ka") == F.col("kb")).count()
        tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) < 0.3 * sum(tasks), tasks
        lists = spread_join(left, right, [("ka", "kb")], part_rows=200, listed="found")
        assert lists.select(F.max(F.size("found"))).first()[0] < 400
        unfolded = lists.select("a", F.explode("found.b").alias("b"))
        same = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
        assert unfolded.agg(*same).first() == pairs.agg(*same).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_months_without_movements_and_late_entries(spark):
    def log(log_id, posted, entered, **more):
        return dict(dict(log_id=log_id, warehouse_code="W", stock_effect=1, log_date=posted, created_at=entered), **more)

    tables = make_tables(
        spark,
        stock_log=[log(1, "2026-01-31 23:59:59", "2026-02-01 00:00:00"), log(2, "2026-04-05 00:00:00", "2026-04-05 08:00:00"),
                   log(3, "2026-01-10 00:00:00", "2026-01-10 00:00:00", stock_effect=2), log(4, "2026-06-01 00:00:00", "2026-06-01 00:00:00"),
                   log(5, "2026-06-02 00:00:00", "2026-06-02 00:00:00", warehouse_code="V")],
        stock_log_line=[dict(log_id=k, item_code="P", quantity=q, lot_id=1) for k, q in [(1, 10), (1, 10), (2, -25), (3, 99), (4, 7), (5, 7)]],
    )
    got = {(r.month, int(r.closing_qty), int(r.booked_qty)) for r in month_end_stock(tables, "2026-06-30 23:00:00").collect()}
    day = dt.date
    assert got == {(day(2026, 1, 1), 20, 0), (day(2026, 2, 1), 20, 20), (day(2026, 3, 1), 20, 20), (day(2026, 4, 1), -5, -5), (day(2026, 5, 1), -5, -5)}
    assert month_end_stock(tables, "2026-07-01 00:00:00").where("month = '2026-06-01'").count() == 2


def test_violations_by_day_add_up(spark):
    root = data_dir("sf0.001")
    assert jobs.fefo_violations_by_day(spark, root).agg(F.sum("violations")).first()[0] == jobs.fefo_violations(spark, root).count()
