"""Batch jobs: each runs one report over a company's data root.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the thirteen
extracts, and returns the report as a DataFrame without running it. Report
parameters come from session settings so a scheduler can pin them:

* ``salesflow.as_of`` - the report date and time (default ``DEFAULT_REPORT_DATE``);
* ``salesflow.months`` - look-back of the sales trace in months (default 6);
* ``salesflow.top_k`` - products per month in the revenue ranking (default 20);
* ``salesflow.late_days`` - lag that marks a stock log late (default 2);
* ``salesflow.min_days`` - shelf life that marks a shipment short-dated (default 30);
* ``salesflow.rate_days`` - past days whose shipments set the expiry forecast's rate (default 90);
* ``salesflow.stream.location`` - a stable folder for the streaming jobs' sinks and
  checkpoints, so a rerun resumes where the last one stopped (default: a fresh
  folder per run under the storage root);
* ``salesflow.invoice_ids`` - comma-separated invoices to print (default: the
  weekly print run, every invoice dated in the seven days before the report date);
* ``salesflow.recall_lots`` - comma-separated ``item_code:lot_number`` pairs to
  recall (default: every lot made in the month before the report date).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions import as_of_column
from salesflow.operators import allocation, cases, checks, demand, fefo, invoices, items, lookups, lots, orders, recalls, sales
from salesflow.plans import billing, completeness, documents, trace
from salesflow.session import fresh_location, storage_root
from salesflow.sources.tables import Tables
from salesflow.sources.tables import invoice_headers as _invoice_headers

# Report date used when a run does not set ``salesflow.as_of``.
DEFAULT_REPORT_DATE = "2026-07-01 00:00:00"


def _conf(spark: SparkSession, key: str, default: str) -> str:
    return spark.conf.get(f"salesflow.{key}", None) or default


def report_as_of(spark: SparkSession) -> str:
    """The report date: ``salesflow.as_of`` if set, else ``DEFAULT_REPORT_DATE``."""
    return _conf(spark, "as_of", DEFAULT_REPORT_DATE)


def _months(spark: SparkSession) -> int:
    return int(_conf(spark, "months", str(orders.DEFAULT_MONTHS)))


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Loading and flattening -----------------------------------------------------

def invoice_headers(spark: SparkSession, root: str) -> DataFrame:
    """Invoice headers as stored, every scalar column."""
    return _invoice_headers(_tables(spark, root))


def code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the four lookups, with ``int_code`` for the lists keyed by integers."""
    return lookups.code_lookup(_tables(spark, root))


def partner_contacts(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each customer's contact list."""
    return lookups.partner_contacts(_tables(spark, root))


def lot_warehouse_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each lot's warehouse list."""
    return lookups.lot_warehouse_rows(_tables(spark, root))


def invoice_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per free-text line of each invoice, with its 0-based position."""
    return lookups.invoice_text_rows(_tables(spark, root))


def input_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, repeat and key counts of the thirteen tables, and whether each matches its declared
    schema. A missing table fails the run."""
    return checks.input_profile(spark, root)


# Invoices and products ------------------------------------------------------

def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Printable invoice lines: item lines stacked with the invoice's free-text lines."""
    return invoices.invoice_lines(_tables(spark, root))


def invoice_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Invoice subtotal over every stored item line, hidden and code-less lines included."""
    return invoices.invoice_subtotals(_tables(spark, root))


def invoice_line_sums(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and amount per (invoice, line number), repeated rows each counted."""
    return invoices.invoice_line_sums(_tables(spark, root))


def invoice_context(spark: SparkSession, root: str) -> DataFrame:
    """Invoice header with customer, contact, terms, shipping and route names."""
    return invoices.invoice_context(_tables(spark, root))


def item_base_map(spark: SparkSession, root: str) -> DataFrame:
    """Product to base product, with the base product's dozens (NULL if it names no item)."""
    return items.item_base_map(_tables(spark, root))


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each product with its print rank, packaging name and base product."""
    return items.item_catalog(_tables(spark, root))


def item_base_root(spark: SparkSession, root: str) -> DataFrame:
    """Follow base-product links from every product to its root."""
    return items.item_base_root(_tables(spark, root))


# Lots ------------------------------------------------------------------------

def lot_movements(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero lot quantities of every stock transaction, issues reading positive."""
    return lots.lot_movements(_tables(spark, root))


def invoice_line_lots(spark: SparkSession, root: str) -> DataFrame:
    """Each printable invoice line with its lot movements, lot number and expiry."""
    return lots.invoice_line_lots(_tables(spark, root))


def delivered_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots shipped for each invoice line through its base delivery's stock logs."""
    return lots.delivered_lots(_tables(spark, root))


def delivered_lots_by_id(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`delivered_lots`, finding the lot by its id."""
    return lots.delivered_lots_by_id(_tables(spark, root))


def recall_list(spark: SparkSession, tables: Tables) -> DataFrame:
    """Lots to recall as ``(item_code, lot_number)``: ``salesflow.recall_lots`` if set,
    else every lot made in the month before the report date."""
    configured = spark.conf.get("salesflow.recall_lots", None)
    if configured:
        pairs = [tuple(p.split(":", 1)) for p in configured.split(",")]
        bad = [":".join(p) for p in pairs if len(p) != 2 or not all(x.strip() for x in p)]
        if bad:
            raise ValueError(f"salesflow.recall_lots: expected item:lot, got {bad}")
        return spark.createDataFrame(pairs, "item_code string, lot_number string")
    end = as_of_column(report_as_of(spark))
    start = F.timestamp_add("MONTH", F.lit(-1), end)
    return tables.lot.where((F.col("mfg_date") >= start) & (F.col("mfg_date") < end)).select("item_code", "lot_number")


def lot_recall(spark: SparkSession, root: str) -> DataFrame:
    """Forward trace for a recall of the lots in ``recall_list``."""
    tables = _tables(spark, root)
    return lots.lot_recall(tables, recall_list(spark, tables))


def lot_customer_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per lot: customers and documents reached, quantity shipped, first and last shipment."""
    return lots.lot_customer_exposure(_tables(spark, root))


def approx_lot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per lot, a HyperLogLog estimate of the distinct customers it reached."""
    return lots.approx_lot_customers(_tables(spark, root))


def customer_lot_history(spark: SparkSession, root: str) -> DataFrame:
    """Backward trace: per customer, product and lot, the quantity received and when."""
    return lots.customer_lot_history(_tables(spark, root))


def short_dated_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipments of lots with fewer than ``salesflow.min_days`` left before expiry."""
    return lots.short_dated_shipments(_tables(spark, root), int(_conf(spark, "min_days", "30")))


def lot_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Received, issued and net quantity of every lot in every warehouse it moved in."""
    return lots.lot_stock_balance(_tables(spark, root))


def expired_stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse holdings of lots whose expiry date lies before the report date."""
    return lots.expired_stock_on_hand(_tables(spark, root), report_as_of(spark))


# Orders and deliveries --------------------------------------------------------

def open_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recent lines of open, uncancelled orders, pallets excluded."""
    return orders.open_order_lines(_tables(spark, root), report_as_of(spark), _months(spark))


def closed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recent lines of closed, uncancelled orders with a customer reference and no base document;
    pallets excluded."""
    return orders.closed_order_lines(_tables(spark, root), report_as_of(spark), _months(spark))


def order_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the delivery lines of its order and item."""
    return orders.order_deliveries(_tables(spark, root))


def invoices_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the invoice lines of the delivery it targets."""
    return orders.invoices_by_target(_tables(spark, root))


def invoices_by_reference(spark: SparkSession, root: str) -> DataFrame:
    """Closed order lines matched to invoices, and their lines, by purchase reference."""
    return orders.invoices_by_reference(_tables(spark, root), report_as_of(spark), _months(spark))


def reference_keys(spark: SparkSession, root: str) -> DataFrame:
    """Matching keys of the purchase references on orders and invoices."""
    return orders.reference_keys(_tables(spark, root))


def delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivery headers with the line numbers they carry (NULL for a delivery without lines)."""
    return orders.delivery_lines(_tables(spark, root))


def invoice_line_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Printable invoice lines with the delivery number found for each."""
    return orders.invoice_line_deliveries(_tables(spark, root))


def order_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, delivered and invoiced quantity of every order line, line to line."""
    return orders.order_fulfillment(_tables(spark, root)).drop("ship_date", "price")


def backorders(spark: SparkSession, root: str) -> DataFrame:
    """Open order lines still waiting for stock, with the open quantity and whether the earliest
    ship date has passed ``as_of``."""
    return orders.backorders(_tables(spark, root), report_as_of(spark))


def open_order_book(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the value of ordered but undelivered goods on open orders."""
    return orders.open_order_book(_tables(spark, root))


def split_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders shipped in two or more deliveries, with the first and last delivery date."""
    return orders.split_deliveries(_tables(spark, root))


def order_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to first delivery and to first invoice, per delivered order."""
    return orders.order_cycle_times(_tables(spark, root))


def uninvoiced_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct delivery lines of live deliveries that no invoice line bills yet."""
    return orders.uninvoiced_deliveries(_tables(spark, root), report_as_of(spark))


def cancelled_order_activity(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled orders that were nevertheless delivered, with delivered and invoiced quantities
    (identical repeated rows counted once)."""
    return orders.cancelled_order_activity(_tables(spark, root))


# Sales trace --------------------------------------------------------------------

def trace_open(spark: SparkSession, root: str) -> DataFrame:
    """Open-order lot trace at the report date (unsorted)."""
    return trace.trace_open(_tables(spark, root), report_as_of(spark), _months(spark))


def trace_closed(spark: SparkSession, root: str) -> DataFrame:
    """Closed-order lot trace through purchase references at the report date (unsorted)."""
    return trace.trace_closed(_tables(spark, root), report_as_of(spark), _months(spark))


def sales_trace(spark: SparkSession, root: str) -> DataFrame:
    """The sales trace at the report date, sorted by status, order number and customer."""
    return trace.sales_trace(_tables(spark, root), report_as_of(spark), _months(spark))


def sales_trace_audit(spark: SparkSession, root: str) -> DataFrame:
    """The sales trace with the order id, branch number (2 open, 3 closed) and log id."""
    return trace.sales_trace_audit(_tables(spark, root), report_as_of(spark), _months(spark))


def sales_trace_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the trace view and read it with the report date pinned."""
    name = trace.publish_sales_trace_view(_tables(spark, root), months=_months(spark))
    return trace.read_sales_trace_view(spark, name, report_as_of(spark), months=_months(spark))


def sales_trace_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store today's trace as a dated partition of the snapshot table under the
    storage root and return that partition."""
    path = f"{storage_root(spark)}/sales_trace_snapshot/{_root_tag(root)}"
    return trace.sales_trace_snapshot(_tables(spark, root), path, report_as_of(spark))


def _root_tag(root: str) -> str:
    """A short stable name for a data root, so each root keeps its own snapshots."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


# Billing ---------------------------------------------------------------------------

def billing_report(spark: SparkSession, root: str) -> DataFrame:
    """The customer billing dataset over every invoice of a known customer."""
    return billing.billing_report(_tables(spark, root))


def billing_print_order(spark: SparkSession, root: str) -> DataFrame:
    """The customer billing dataset sorted the way invoices are printed."""
    return billing.billing_print_order(_tables(spark, root))


def print_run_invoices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Invoice ids to print: ``salesflow.invoice_ids`` if set, else every invoice
    dated in the seven days before the report date (one row per id, nothing
    collected)."""
    configured = spark.conf.get("salesflow.invoice_ids", None)
    if configured:
        ids = [(int(x),) for x in configured.split(",") if x.strip()]
        return spark.createDataFrame(ids, "invoice_id bigint")
    end = as_of_column(report_as_of(spark))
    start = F.timestamp_add("DAY", F.lit(-7), end)
    return tables.invoice.where((F.col("invoice_date") >= start) & (F.col("invoice_date") < end)).select("invoice_id")


def billing_one_invoice(spark: SparkSession, root: str) -> DataFrame:
    """The billing dataset of the invoices in the print run (see ``print_run_invoices``)."""
    tables = _tables(spark, root)
    return billing.billing_one_invoice(tables, print_run_invoices(spark, tables))


def billing_delivery_logs_only(spark: SparkSession, root: str) -> DataFrame:
    """The billing dataset attaching only real delivery stock issues as lot movements."""
    return billing.billing_delivery_logs_only(_tables(spark, root))


# Checks and reconciliations ------------------------------------------------------------

def invoice_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose stored total differs from the sum of all their lines plus tax."""
    return checks.invoice_total_check(_tables(spark, root))


def line_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines whose amount is off quantity x price (rounded to cents) by more than
    ``tolerance``."""
    return checks.line_amount_check(_tables(spark, root))


def duplicate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice line numbers held by several rows: how many rows, how many distinct."""
    return checks.duplicate_invoice_lines(_tables(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per reference check, the rows and distinct values pointing to no row."""
    return checks.orphan_references(_tables(spark, root))


def line_number_drift(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines numbered differently from the delivery line they bill, and whether a delivery
    line with the invoice line's own number exists (it would be shown)."""
    return checks.line_number_drift(_tables(spark, root))


def delivery_invoice_qty_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lines billed for another quantity than delivered (repeated rows once)."""
    return checks.delivery_invoice_qty_mismatch(_tables(spark, root))


def foreign_log_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stock logs of other document types that share an invoice line's base document id and item,
    and so are attached by the billing dataset."""
    return checks.foreign_log_matches(_tables(spark, root))


def late_stock_logs(spark: SparkSession, root: str) -> DataFrame:
    """Stock logs entered more than ``salesflow.late_days`` whole days after posting."""
    return checks.late_stock_logs(_tables(spark, root), int(_conf(spark, "late_days", "2")))


def reference_cross_matches(spark: SparkSession, root: str) -> DataFrame:
    """Order and invoice pairs sharing a purchase reference but not a customer."""
    return checks.reference_cross_matches(_tables(spark, root))


def customer_ref_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Purchase references used by two or more customers, with document counts."""
    return checks.customer_ref_collisions(_tables(spark, root))


def fefo_violations(spark: SparkSession, root: str) -> DataFrame:
    """Shipments made while an earlier-expiring lot of the product was in stock there."""
    return fefo.fefo_violations(_tables(spark, root))


# Sales summaries ---------------------------------------------------------------------------

def item_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced quantity and amount per product and calendar month."""
    return sales.item_sales_by_month(_tables(spark, root))


def chain_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced amount per normalised retail chain and month."""
    return sales.chain_sales_by_month(_tables(spark, root))


def route_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Per route and day: invoices, item lines, dozens and amount."""
    return sales.route_daily_load(_tables(spark, root))


def invoice_packaging_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice and packaging type: lines, quantity and units for the delivery slip."""
    return sales.invoice_packaging_summary(_tables(spark, root))


def top_items_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ``salesflow.top_k`` products with the highest invoiced amount in each month."""
    return sales.top_items_by_revenue(_tables(spark, root), int(_conf(spark, "top_k", "20")))


def customer_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each invoiced price per customer and product with the change from the previous line."""
    return sales.customer_price_history(_tables(spark, root))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of order-to-delivery days per product."""
    return sales.approx_lead_time_quantiles(_tables(spark, root))


# Documents and stock ----------------------------------------------------------------------------

def order_invoice_links(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the invoices that bill it, through deliveries or else the reference."""
    return orders.order_invoice_links(_tables(spark, root))


def billing_text_positions(spark: SparkSession, root: str) -> DataFrame:
    """Free-text lines with their position on the printed invoice."""
    return invoices.text_positions(_tables(spark, root))


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice, its lines in print order with their lots."""
    return documents.invoice_documents(_tables(spark, root))


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every product and warehouse at each month end, as known now and as booked then."""
    return lots.month_end_stock(_tables(spark, root), report_as_of(spark))


def lot_mass_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per lot: produced, shipped, otherwise moved, on hand and missing quantity."""
    return lots.lot_mass_balance(_tables(spark, root))


def delivery_service_level(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: due order lines, those delivered in full, and those also on time."""
    return orders.delivery_service_level(_tables(spark, root), report_as_of(spark))


def fefo_violations_by_day(spark: SparkSession, root: str) -> DataFrame:
    """FEFO violations counted per product, warehouse and day."""
    return fefo.fefo_violations_by_day(_tables(spark, root))


def trace_by_lot(spark: SparkSession, root: str) -> DataFrame:
    """The sales trace of the lots in ``salesflow.recall_lots``, of all lots if that is not set."""
    tables = _tables(spark, root)
    wanted = recall_list(spark, tables) if spark.conf.get("salesflow.recall_lots", None) else None
    return trace.trace_by_lot(tables, wanted, report_as_of(spark), _months(spark))


def document_cases(spark: SparkSession, root: str) -> DataFrame:
    """Every order, delivery and invoice with the case it belongs to."""
    return cases.document_cases(_tables(spark, root))


def trace_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How far the sales trace follows each recent order line towards a lot."""
    return completeness.trace_completeness(_tables(spark, root), report_as_of(spark), _months(spark))


def invoice_lot_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice line's quantity and amount spread over the lots shipped for it."""
    return recalls.invoice_lot_amounts(_tables(spark, root))


def recall_notices(spark: SparkSession, root: str) -> DataFrame:
    """One notice per customer that received a lot of ``recall_list``."""
    tables = _tables(spark, root)
    return recalls.recall_notices(tables, recall_list(spark, tables))


def stock_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The lots that each open order line takes from, and what it will lack."""
    return allocation.stock_allocation(_tables(spark, root), report_as_of(spark))


def expiry_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How much of each lot on hand will expire unsold at the rate of the last ``salesflow.rate_days``."""
    return allocation.expiry_forecast(_tables(spark, root), report_as_of(spark), int(_conf(spark, "rate_days", "90")))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Quantity of each product expected to be invoiced in the 28 days from the report date."""
    return demand.demand_forecast(_tables(spark, root), report_as_of(spark))


# Streams ----------------------------------------------------------------------------------------

def _stream_location(spark: SparkSession, name: str, root: str) -> str:
    stable = spark.conf.get("salesflow.stream.location", None)
    if stable:
        return f"{stable.rstrip('/')}/{name}/{_root_tag(root)}"
    return fresh_location(spark, name)


def stream_lot_movements(spark: SparkSession, root: str) -> DataFrame:
    """Keep the lot-movement table current as stock log lines arrive; returns the sink."""
    from salesflow.streaming import lot_movements_stream

    return lot_movements_stream.run(_tables(spark, root), _stream_location(spark, "stream_lot_movements", root))


def stream_invoice_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Ingest invoice lines continuously, dropping exact repeats of rows already received."""
    from salesflow.streaming import invoice_line_dedup

    return invoice_line_dedup.run(_tables(spark, root), _stream_location(spark, "stream_invoice_line_dedup", root))


def stream_daily_item_issues(spark: SparkSession, root: str) -> DataFrame:
    """Running daily issued quantity per product, updated as stock logs arrive."""
    from salesflow.streaming import daily_item_issues

    return daily_item_issues.run(_tables(spark, root), _stream_location(spark, "stream_daily_item_issues", root))


def stream_late_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route stock logs entered more than a week after posting to a quarantine table."""
    from salesflow.streaming import late_log_quarantine

    return late_log_quarantine.run(_tables(spark, root), _stream_location(spark, "stream_late_log_quarantine", root))
