"""Whole invoices as single rows, for reports that print or archive one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions import left_join
from salesflow.operators.invoices import TEXT_LINE_SOURCE, invoice_subtotals, printed_lines
from salesflow.operators.lookups import code_names
from salesflow.operators.lots import lot_movements, lot_stock
from salesflow.schema import STR
from salesflow.sources.tables import Tables


def lots_by_document(tables: Tables) -> DataFrame:
    """The distinct lots that a document moved of an item and that a warehouse lists, as one
    sorted list of ``lot_number, expiry_date`` per document, item and warehouse."""
    moved = lot_movements(tables).select(
        F.col("doc_id").alias("lots_doc_id"), F.col("item_code").alias("lots_item_code"), "lot_id").distinct()
    listed = lot_stock(tables).where(F.col("lot_number").isNotNull())
    return moved.join(listed, F.col("lot_id") == F.col("stock_lot_id"), "inner").groupBy(
        "lots_doc_id", "lots_item_code", F.col("stock_warehouse").alias("lots_warehouse")
    ).agg(F.sort_array(F.collect_set(F.struct("lot_number", "expiry_date"))).alias("lots"))


def invoice_documents(tables: Tables) -> DataFrame:
    """One row per invoice of a known customer, with its printed lines and their lots nested.

    ``lines`` holds item and free-text lines in print order; item lines of equal rank and number
    are ordered by content. The lots of a line are gathered into a list before the line meets
    them, so no line is ever repeated. An invoice without lines has an empty list, as has a
    line without lots. Several names of a payment term count as the first by code point.
    """
    known = tables.business_partner.select(F.col("customer_code").alias("known_code"))
    headers = tables.invoice.join(known, F.col("customer_code") == F.col("known_code"), "left_semi")
    is_text = F.col("line_source") == TEXT_LINE_SOURCE
    lines = printed_lines(tables.with_frames(invoice=headers)).withColumn(
        "lots_of", F.when(~is_text, F.col("base_doc_id")))
    lines = left_join(lines, lots_by_document(tables), [
        ("lots_of", "lots_doc_id"), ("item_code", "lots_item_code"), ("warehouse_code", "lots_warehouse")])
    no_lots = F.array().cast("array<struct<lot_number: string, expiry_date: timestamp_ntz>>")
    entry = F.struct("line_num", "item_code", "description", "quantity", "price", "line_total",
                     F.coalesce("lots", no_lots).alias("lots"))
    # Sorting compares the place in print first, then the entry's own fields.
    placed = F.struct("behind", is_text.alias("is_text"), "line_pos", entry.alias("entry"))
    nested = lines.groupBy(F.col("invoice_id").alias("lines_invoice_id")).agg(
        F.transform(F.sort_array(F.collect_list(placed)), lambda line: line.entry).alias("lines"))
    subtotals = invoice_subtotals(tables).withColumnRenamed("invoice_id", "sub_invoice_id")
    terms = code_names(tables, "payment_terms", "terms_code", "name").groupBy("terms_code").agg(F.min("name").alias("terms_name"))
    no_lines = F.array().cast(nested.schema["lines"].dataType)
    return (
        headers.join(nested, F.col("invoice_id") == F.col("lines_invoice_id"), "left")
        .join(subtotals, F.col("invoice_id") == F.col("sub_invoice_id"), "left")
        .join(terms, F.col("terms_id").cast(STR) == F.col("terms_code"), "left")
        .select("invoice_id", "invoice_number", "invoice_date", "customer_code", "customer_name", "bill_address",
                "ship_address", "customer_ref", "terms_name", F.coalesce("lines", no_lines).alias("lines"),
                "invoice_subtotal", "tax_total", "invoice_total")
    )
