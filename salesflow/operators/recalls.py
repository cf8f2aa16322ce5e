"""Invoice amounts per lot, and the notices that a recall sends to customers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import left_join, total
from salesflow.functions.running import exact_share
from salesflow.operators.lots import DELIVERY_DOC, INVOICE_DOC, STOCK_MOVED, lot_recall
from salesflow.schema import SUM
from salesflow.sources.tables import Tables

LINE_COLUMNS = ("invoice_id", "line_num", "item_code", "quantity", "line_total", "base_doc_id", "base_line")


def issued_lots(tables: Tables) -> DataFrame:
    """Lot lines that left stock for a customer, with the document line they were issued for.

    Only stock-moving logs of deliveries and invoices count, and identical repeated lot
    lines count once. ``issued_item`` is the log's product, ``item_code`` the lot line's.
    """
    logs = tables.stock_log.where(
        (F.col("stock_effect") == STOCK_MOVED) & F.col("apply_type").isin(DELIVERY_DOC, INVOICE_DOC)
    ).select(F.col("log_id").alias("issue_log_id"), "apply_type", "doc_id", "doc_line", "warehouse_code", "log_date",
             F.col("item_code").alias("issued_item"))
    lines = tables.stock_log_line.where(F.col("quantity") < 0).distinct()
    return logs.join(lines, F.col("issue_log_id") == F.col("log_id"), "inner").withColumn("issued_qty", -F.col("quantity"))


def invoice_lot_amounts(tables: Tables) -> DataFrame:
    """Every invoice line's quantity and amount spread over the lots shipped for it.

    A line's lots were issued for the delivery line it bills or for the line itself. Shares follow
    the shipped quantities; each is the difference of two rounded running shares, so that
    they add up to the line exactly. A line without lots keeps one row without a lot.
    Identical repeated lines count once.
    """
    # Lines that differ only in columns not needed here share their rows until the end.
    lines = tables.invoice_line.distinct().groupBy(*LINE_COLUMNS).agg(F.count("*").cast("int").alias("copies"))
    sources = F.array(
        F.struct(F.lit(DELIVERY_DOC).alias("type"), F.col("base_doc_id").alias("doc"), F.col("base_line").alias("line")),
        F.struct(F.lit(INVOICE_DOC).alias("type"), F.col("invoice_id").alias("doc"), F.col("line_num").alias("line")))
    issued = issued_lots(tables).groupBy("apply_type", "doc_id", "doc_line", "issued_item", "lot_id").agg(
        total("issued_qty").alias("issued_qty"))
    asked = lines.withColumn("source", F.explode(sources)).select(
        *LINE_COLUMNS, "copies", F.col("source.type").alias("source_type"),
        F.col("source.doc").alias("source_doc"), F.col("source.line").alias("source_line"))
    per_lot = left_join(asked, issued, [("source_type", "apply_type"), ("source_doc", "doc_id"),
                                        ("source_line", "doc_line"), ("item_code", "issued_item")]).groupBy(
        *LINE_COLUMNS, "copies", "lot_id").agg(total("issued_qty").alias("w"))
    of_line = Window.partitionBy(*LINE_COLUMNS)
    up_to = of_line.orderBy("lot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = per_lot.select(
        "*", F.sum("w").over(of_line).cast(SUM).alias("whole"), F.sum("w").over(up_to).cast(SUM).alias("upto"),
    ).where(F.col("lot_id").isNotNull() | F.col("whole").isNull())

    def spread(name: str):
        amount, whole, upto = F.col(name), F.col("whole"), F.col("upto")
        part = exact_share(amount, upto, whole) - exact_share(amount, (upto - F.col("w")).cast(SUM), whole)
        return F.when(whole.isNull(), amount).otherwise(part).cast(SUM)

    lots = tables.lot.select(F.col("lot_id").alias("known_lot"), "lot_number")
    spread_rows = shares.select("invoice_id", "line_num", "item_code", "lot_id", spread("quantity").alias("quantity"),
                                spread("line_total").alias("amount"), "copies")
    return left_join(spread_rows, lots, [("lot_id", "known_lot")]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("invoice_id", "line_num", "item_code", "lot_id", "lot_number", "quantity", "amount")


def _billed_lines(tables: Tables, lots: DataFrame) -> DataFrame:
    """Invoice lines of the documents for which one of ``lots`` was issued."""
    documents = issued_lots(tables).join(lots, F.col("lot_id") == F.col("recalled_lot"), "left_semi").select(
        F.col("apply_type").alias("d_type"), F.col("doc_id").alias("d_id")).distinct()
    by_delivery = documents.where(F.col("d_type") == DELIVERY_DOC)
    by_invoice = documents.where(F.col("d_type") == INVOICE_DOC)
    lines = tables.invoice_line
    # A line reached both ways comes twice, which its lot amounts don't count.
    return lines.join(by_delivery, F.col("base_doc_id") == F.col("d_id"), "left_semi").unionByName(
        lines.join(by_invoice, F.col("invoice_id") == F.col("d_id"), "left_semi"))


def recall_notices(tables: Tables, lots: DataFrame | Iterable[tuple[str, str]]) -> DataFrame:
    """One notice per customer that received given lots.

    It says whom to reach, the address of the latest invoice, what was shipped and the amount
    to credit: the invoiced amount of the recalled lots before tax. ``lots`` is as in
    :func:`~salesflow.operators.lots.lot_recall`; shipments to no known customer have no notice.
    """
    if not isinstance(lots, DataFrame):
        lots = tables.spark.createDataFrame(list(lots), "item_code string, lot_number string")
    shipped = lot_recall(tables, lots).where(F.col("customer_code").isNotNull())
    entry = F.struct("item_code", "lot_number", "lot_id", "doc_type", "doc_id", "doc_number", "doc_date", "shipped_qty")
    notices = shipped.groupBy("customer_code").agg(F.sort_array(F.collect_list(entry)).alias("shipments"))

    partners = tables.business_partner.groupBy(F.col("customer_code").alias("p_code")).agg(
        F.max(F.struct("customer_name", "phone1", "contacts")).alias("partner"))
    addresses = tables.invoice.groupBy(F.col("customer_code").alias("a_code")).agg(
        F.max_by("bill_address", F.struct("invoice_date", "invoice_id")).alias("bill_address"))
    recalled = tables.lot.join(lots.select("item_code", "lot_number"), ["item_code", "lot_number"], "left_semi").select(
        F.col("lot_id").alias("recalled_lot"))
    amounts = invoice_lot_amounts(tables.with_frames(invoice_line=_billed_lines(tables, recalled))).join(
        recalled, F.col("lot_id") == F.col("recalled_lot"), "left_semi")
    credits = amounts.join(
        tables.invoice.select(F.col("invoice_id").alias("h_id"), F.col("customer_code").alias("c_code")),
        F.col("invoice_id") == F.col("h_id"), "inner").groupBy("c_code").agg(total("amount").alias("credit"))
    names = F.filter(F.transform("partner.contacts", lambda c: c.contact_name), lambda n: n.isNotNull())
    return (
        notices.join(partners, F.col("customer_code") == F.col("p_code"), "left")
        .join(addresses, F.col("customer_code") == F.col("a_code"), "left")
        .join(credits, F.col("customer_code") == F.col("c_code"), "left")
        .select("customer_code", "partner.customer_name", "partner.phone1",
                F.coalesce(names, F.array().cast("array<string>")).alias("contact_names"), "bill_address", "shipments",
                F.coalesce("credit", F.lit(0)).cast(SUM).alias("credit_amount"))
    )
