"""Reports whose row order is part of their definition deliver rows in that order."""

from __future__ import annotations

from salesflow import jobs
from tests.support import data_dir


def _nulls_first(v):
    return (v is not None, v)


def test_sales_trace_rows_come_sorted(spark):
    rows = jobs.sales_trace(spark, data_dir("sf0.01")).collect()
    keys = [(r.order_status, r.order_number, _nulls_first(r.customer_code)) for r in rows]
    assert keys == sorted(keys)
    statuses = [r.order_status for r in rows]
    assert statuses.index("Open") > statuses.index("Closed")


def test_billing_rows_come_in_print_order(spark):
    root = data_dir("sf0.001")
    documents = {r.invoice_id: [line.description for line in r.lines] for r in jobs.invoice_documents(spark, root).collect()}
    printed: dict[int, list] = {}
    for r in jobs.billing_print_order(spark, root).collect():
        lines = printed.setdefault(r.invoice_id, [])
        # A line is repeated for each of its lots.
        if r.line_source and (not lines or lines[-1] != r.description):
            lines.append(r.description)
    assert len(printed) == len(documents)
    for invoice_id, lines in documents.items():
        assert [d for k, d in enumerate(lines) if not k or d != lines[k - 1]] == printed[invoice_id]
