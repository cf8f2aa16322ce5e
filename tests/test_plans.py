"""Physical plan checks: no cartesian products or Python in the plans, and the
filters that should reach the Parquet scan do."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesflow import jobs
from tests.support import data_dir

BATCH_REPORTS = [
    "billing_report", "billing_delivery_logs_only", "billing_one_invoice", "sales_trace", "trace_open",
    "trace_closed", "invoice_line_lots", "invoice_context", "delivered_lots", "order_fulfillment",
    "lot_customer_exposure", "customer_lot_history", "customer_price_history", "orphan_references",
    "invoice_total_check", "reference_cross_matches", "lot_recall", "item_catalog", "backorders",
    "fefo_violations", "billing_print_order", "input_profile", "chain_sales_by_month",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("report", BATCH_REPORTS)
def test_no_cartesian_product_or_python(spark, report):
    plan = _plan(getattr(jobs, report)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{report} plans {op}"


def test_ship_date_cutoff_reaches_the_scan(spark):
    plan = _plan(jobs.trace_open(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "sales_order_line" in line and "PushedFilters" in line]
    assert scans and all("ship_date" in line for line in scans)


def test_trace_reads_only_the_columns_it_needs(spark):
    plan = _plan(jobs.trace_open(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if "FileScan" in line and "/sales_order.parquet" in line:
            assert "comments" not in line and "updated_at" not in line


def test_sorted_trace_sorts_once(spark):
    plan = _plan(jobs.sales_trace(spark, data_dir("sf0.001")))
    assert plan.count("Sort [order_status") == 1


def test_nothing_is_shuffled_after_closed_orders_met_their_invoices(spark):
    above, met, _ = _plan(jobs.trace_closed(spark, data_dir("sf0.001"))).partition("Generate explode(filter(billed")
    assert met and "Exchange" not in above


def test_billing_looks_up_products_last(spark):
    plan = _plan(jobs.billing_report(spark, data_dir("sf0.001")))
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "cat_item_code" in last_join


@pytest.mark.parametrize("report", ["sales_trace", "sales_trace_audit"])
def test_sorted_trace_shuffles_lists_of_invoices_and_not_pairs(spark, report):
    plan = _plan(getattr(jobs, report)(spark, data_dir("sf0.001")))
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.index("Sort [") < plan.rindex("Generate explode(invoices") < plan.index("Exchange")


def test_stored_snapshot_is_read_without_a_shuffle(spark):
    assert "Exchange" not in _plan(jobs.sales_trace_snapshot(spark, data_dir("sf0.001")))
