"""How far the sales trace follows each order line towards a lot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions import left_join, ref_key
from salesflow.operators.lots import delivery_stock_logs
from salesflow.operators.orders import DEFAULT_MONTHS, closed_order_lines, invoices_with_reference, open_order_lines
from salesflow.plans.trace import CLOSED, OPEN
from salesflow.sources.tables import Tables

# What a row of the trace can show, each step further than the one before.
STEPS = ("none", "invoice", "invoice line", "stock log", "lot")
INVOICE, INVOICE_LINE, STOCK_LOG, LOT = range(1, 5)

LINE_COLUMNS = ("order_id", "line_num", "order_number", "item_code", "ship_date", "warehouse_code")


def _shipped_steps(tables: Tables, billed: DataFrame) -> DataFrame:
    """Per base document and product of ``billed``: whether stock logs or even lots are found."""
    wanted = billed.select(F.col("base_doc_id").alias("w_doc"), F.col("item_code").alias("w_item")).dropna().distinct()
    logs = delivery_stock_logs(tables).join(
        wanted, (F.col("doc_id") == F.col("w_doc")) & (F.col("item_code") == F.col("w_item")), "left_semi"
    ).select("log_id", "doc_id", F.col("item_code").alias("log_item"), "log_date")
    lines = tables.stock_log_line.select(F.col("log_id").alias("l_log_id"), F.col("item_code").alias("l_item"), "lot_seq")
    lots = tables.lot.where(F.col("lot_number").isNotNull()).select(
        F.col("item_code").alias("lot_item"), F.col("lot_seq").alias("known_seq")).distinct()
    moved = left_join(left_join(logs, lines, [("log_id", "l_log_id")]), lots, [("l_item", "lot_item"), ("lot_seq", "known_seq")])
    step = F.when(F.col("known_seq").isNotNull(), LOT).when(F.col("log_date").isNotNull(), STOCK_LOG)
    return moved.groupBy(F.col("doc_id").alias("s_doc"), F.col("log_item").alias("s_item")).agg(F.max(step).alias("shipped_step"))


def trace_completeness(tables: Tables, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The furthest step of the sales trace for every recent order line of a product kept in lots.

    ``reached`` is ``lot``, ``stock log``, ``invoice line``, ``invoice`` or ``none``; one trace row
    that gets further is enough. ``delivered`` tells whether any delivery of the order
    carries the product. The trace multiplies an order line by all it meets. Here only the
    furthest step per document and product is kept at each join, so nothing is multiplied.
    """
    by_lot = tables.item.where(F.col("batch_managed") == "Y").select(F.col("item_code").alias("b_item"))

    def of_lots(lines: DataFrame) -> DataFrame:
        return lines.join(by_lot, F.col("item_code") == F.col("b_item"), "left_semi")

    no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    opened = of_lots(open_order_lines(tables, as_of, months)).select(
        *LINE_COLUMNS, F.lit(OPEN).alias("order_status"), F.col("target_doc_id").alias("target"), no_text.alias("reference"))
    closed = of_lots(closed_order_lines(tables, as_of, months)).select(
        *LINE_COLUMNS, F.lit(CLOSED).alias("order_status"), no_id.alias("target"), ref_key(F.col("customer_ref")).alias("reference"))

    # Invoice lines that the orders can reach, by delivery or by purchase reference.
    has_quantity = F.when(F.col("quantity").isNotNull(), INVOICE_LINE)
    headers = tables.invoice.where(F.col("invoice_number").isNotNull()).select(F.col("invoice_id").alias("h_id"))
    by_target = left_join(
        tables.invoice_line.join(opened.select("target"), F.col("base_doc_id") == F.col("target"), "left_semi"), headers, [("invoice_id", "h_id")]
    ).select("base_doc_id", "item_code", "warehouse_code", F.col("base_doc_id").alias("by_target"), no_text.alias("by_reference"),
             F.coalesce(has_quantity, F.when(F.col("h_id").isNotNull(), INVOICE)).alias("step"))
    referenced = invoices_with_reference(tables).join(closed.select("reference"), F.col("inv_ref_key") == F.col("reference"), "left_semi")
    by_reference = tables.invoice_line.join(
        referenced.select("il_invoice_id", "inv_ref_key"), F.col("invoice_id") == F.col("il_invoice_id"), "inner"
    ).select("base_doc_id", "item_code", "warehouse_code", no_id.alias("by_target"), F.col("inv_ref_key").alias("by_reference"),
             has_quantity.alias("step"))
    billed = by_target.unionByName(by_reference)
    steps = left_join(billed, _shipped_steps(tables, billed), [("base_doc_id", "s_doc"), ("item_code", "s_item")]).groupBy(
        "by_target", "by_reference", F.col("item_code").alias("r_item"), F.col("warehouse_code").alias("r_warehouse")
    ).agg(F.max(F.greatest("step", "shipped_step")).alias("line_step"))
    carried = referenced.where(F.col("invoice_number").isNotNull()).select(F.col("inv_ref_key").alias("carried")).distinct()

    same_goods = [("item_code", "r_item"), ("warehouse_code", "r_warehouse")]
    opened = left_join(opened, steps.where(F.col("by_target").isNotNull()), [("target", "by_target"), *same_goods]).withColumn(
        "found", F.col("line_step"))
    closed = left_join(closed, steps.where(F.col("by_reference").isNotNull()), [("reference", "by_reference"), *same_goods])
    closed = left_join(closed, carried, [("reference", "carried")]).withColumn(
        "found", F.greatest("line_step", F.when(F.col("carried").isNotNull(), INVOICE)))
    output = [*LINE_COLUMNS, "order_status", "found"]
    delivered = tables.delivery_line.select(F.col("base_doc_id").alias("d_order"), F.col("item_code").alias("d_item")).dropna().distinct()
    return left_join(opened.select(*output).unionByName(closed.select(*output)), delivered,
                     [("order_id", "d_order"), ("item_code", "d_item")]).select(
        "order_id", "line_num", "order_number", "item_code", "ship_date", "order_status", F.col("d_order").isNotNull().alias("delivered"),
        F.array(*map(F.lit, STEPS))[F.coalesce("found", F.lit(0))].alias("reached"))
