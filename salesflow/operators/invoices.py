"""Invoice lines, their sums and the enriched invoice header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import left_join, product_order, total
from salesflow.operators.lookups import code_names, invoice_text_rows, partner_contacts
from salesflow.schema import INT, LONG, MONEY, STR
from salesflow.sources.tables import Tables

# Item codes kept off the printed invoice (the round-off line).
HIDDEN_ITEMS = ("R-O",)
ITEM_LINE_SOURCE = "INV1"
TEXT_LINE_SOURCE = "INV10"

INVOICE_LINE_COLUMNS = (
    "invoice_id", "base_doc_id", "item_code", "quantity", "price", "warehouse_code",
    "description", "line_total", "line_num", "line_source",
)


def _as_text_lines(texts: DataFrame, *columns: str) -> DataFrame:
    """Rows of the invoices' text lists in the shape of item lines, with further columns."""
    return texts.select(
        "invoice_id",
        F.lit(0).cast(LONG).alias("base_doc_id"),
        F.lit("").alias("item_code"),
        F.lit(None).cast(MONEY).alias("quantity"),
        F.lit(None).cast(MONEY).alias("price"),
        F.lit("").alias("warehouse_code"),
        F.col("line_text").cast(STR).alias("description"),
        F.lit(None).cast(MONEY).alias("line_total"),
        F.lit(None).cast(INT).alias("line_num"),
        F.lit(TEXT_LINE_SOURCE).alias("line_source"),
        *columns,
    )


def invoice_lines(tables: Tables) -> DataFrame:
    """Printable invoice lines: item lines stacked with the invoice's free-text lines.

    Item lines with a NULL or hidden item code are left out (they still count in the
    sums). A text line is shaped like an item line: base document 0, blank item and
    warehouse, and NULL quantity, price, total and line number, so its position on
    the invoice is not carried.
    """
    items = tables.invoice_line.where(~F.col("item_code").isin(*HIDDEN_ITEMS)).select(
        "invoice_id", "base_doc_id", "item_code", "quantity", "price", "warehouse_code",
        "description", "line_total", "line_num", F.lit(ITEM_LINE_SOURCE).alias("line_source"),
    )
    return items.unionByName(_as_text_lines(invoice_text_rows(tables)))


def printed_lines(tables: Tables) -> DataFrame:
    """The rows of :func:`invoice_lines` with their place on the printed invoice.

    Item lines are printed by the product's print rank, then by line number. A free-text line
    stands behind the item line with the greatest number up to the one it was placed after;
    before all items if there is none, behind all if it has no place. Texts at the same spot
    keep their order in the list.

    Adds ``line_pos`` and ``after_line_num`` (text lines only) and ``behind``, the number of item
    lines up to this one, item lines with equal rank and number all counted: rows sort by
    ``behind``, items before texts, then ``line_pos``. All windows share one shuffle by invoice.
    """
    items = invoice_lines(tables).where(F.col("line_source") == ITEM_LINE_SOURCE).withColumns(
        {"line_pos": F.lit(None).cast(INT), "after_line_num": F.lit(None).cast(INT)})
    places = tables.invoice_text_place.select(
        F.col("invoice_id").alias("placed_id"), F.col("line_pos").alias("placed_pos"), "after_line_num").distinct()
    texts = left_join(invoice_text_rows(tables), places, [("invoice_id", "placed_id"), ("line_pos", "placed_pos")])
    lines = items.unionByName(_as_text_lines(texts, "line_pos", "after_line_num"))

    is_text = F.col("line_source") == TEXT_LINE_SOURCE
    of_invoice = Window.partitionBy("invoice_id")
    rank = F.when(is_text, F.lit(None)).otherwise(product_order(F.col("item_code")))
    # Without a frame of rows, equal lines count together.
    printed = of_invoice.orderBy(is_text, rank, "line_num")
    lines = lines.withColumn("printed", F.count_if(~is_text).over(printed))
    # In line order, texts without a place last, each text sees the item lines before it.
    in_line_order = of_invoice.orderBy(
        is_text & F.col("after_line_num").isNull(), F.coalesce("line_num", "after_line_num"), is_text, "printed"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    item_printed = F.when(~is_text, F.col("printed"))
    behind = (
        F.when(~is_text, F.col("printed"))
        .when(F.col("after_line_num").isNull(), F.max(item_printed).over(in_line_order))
        .otherwise(F.last(item_printed, ignorenulls=True).over(in_line_order))
    )
    return lines.withColumn("behind", F.coalesce(behind, F.lit(0))).drop("printed")


def text_positions(tables: Tables) -> DataFrame:
    """Free-text lines of known customers' invoices with their position in print."""
    known = tables.business_partner.select(F.col("customer_code").alias("known_code"))
    headers = tables.invoice.join(known, F.col("customer_code") == F.col("known_code"), "left_semi")
    numbers = headers.select(F.col("invoice_id").alias("h_invoice_id"), "invoice_number")
    # Item lines are only counted, so this reads three of their columns.
    texts = printed_lines(tables.with_frames(invoice=headers)).where(F.col("line_source") == TEXT_LINE_SOURCE)
    earlier = Window.partitionBy("invoice_id").orderBy("behind", "line_pos")
    return texts.withColumn("print_pos", (F.col("behind") + F.row_number().over(earlier)).cast(INT)).join(
        numbers, F.col("invoice_id") == F.col("h_invoice_id"), "inner"
    ).select("invoice_id", "invoice_number", "line_pos", "description", "after_line_num", "print_pos")


def invoice_subtotals(tables: Tables) -> DataFrame:
    """Invoice subtotal over every stored item line, hidden and code-less lines included."""
    return tables.invoice_line.groupBy("invoice_id").agg(total("line_total").alias("invoice_subtotal"))


def invoice_line_sums(tables: Tables) -> DataFrame:
    """Quantity and amount per (invoice, line number), repeated rows each counted."""
    return tables.invoice_line.groupBy("invoice_id", "line_num").agg(
        total("quantity").alias("line_qty_sum"), total("line_total").alias("line_total_sum")
    )


def header_lookups(tables: Tables) -> dict[str, DataFrame]:
    """The four name lookups of an invoice header, keyed like the header's columns.

    Whether one is broadcast is left to Spark's size threshold and adaptive execution.
    """
    terms = code_names(tables, "payment_terms", "terms_code", "terms_name")
    shipping = code_names(tables, "shipping_type", "shipping_code", "shipping_name")
    route = code_names(tables, "route", "route_key", "route_name")
    contacts = partner_contacts(tables).select(
        F.col("contact_id").alias("contact_key"), "contact_name"
    )
    return {
        "terms": terms,
        "shipping": shipping,
        "route": route,
        "contacts": contacts,
    }


def enrich_header(header: DataFrame, tables: Tables) -> DataFrame:
    """Attach contact, terms, shipping and route names to invoice-level rows.

    Each lookup is a left match: no match leaves a NULL name, several matches repeat
    the row, and NULL keys never match. Numeric ids are compared with the code list
    through their decimal text.
    """
    lk = header_lookups(tables)
    out = left_join(header, lk["contacts"], [("contact_id", "contact_key")])
    out = out.join(lk["terms"], F.col("terms_id").cast(STR) == F.col("terms_code"), "left")
    out = out.join(lk["shipping"], F.col("shipping_id").cast(STR) == F.col("shipping_code"), "left")
    out = out.join(lk["route"], F.col("route_code") == F.col("route_key"), "left")
    return out.drop("contact_key", "terms_code", "shipping_code", "route_key")


def partners(tables: Tables) -> DataFrame:
    """Customer attributes printed on the invoice, keyed by ``partner_code``."""
    return tables.business_partner.select(
        F.col("customer_code").alias("partner_code"), "language_code", "phone1", "phone2", "chain"
    )


def invoice_context(tables: Tables) -> DataFrame:
    """Invoice header with customer, contact, terms, shipping and route names.

    Invoices of customers missing from the partner table are dropped (inner match).
    """
    inv = tables.invoice.select(
        "invoice_id", "invoice_number", "customer_code", "contact_id", "terms_id",
        "shipping_id", "route_code",
    )
    joined = partners(tables).join(inv, F.col("partner_code") == F.col("customer_code"), "inner")
    return enrich_header(joined, tables).select(
        "invoice_id", "invoice_number", "customer_code", "language_code", "phone1", "phone2",
        "chain", "contact_id", "contact_name", "terms_id", "terms_name", "shipping_id",
        "shipping_name", "route_code", "route_name",
    )
