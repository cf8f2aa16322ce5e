"""Document cases: the orders, deliveries and invoices that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.components import components
from salesflow.sources.tables import Tables

# In the order in which a case's first document is looked for.
DOCUMENT_TYPES = ("order", "delivery", "invoice")


def _document(kind: str, doc_id: str) -> Column:
    return F.struct(F.lit(DOCUMENT_TYPES.index(kind)).alias("rank"), F.col(doc_id).alias("id"))


def document_links(tables: Tables) -> DataFrame:
    """Distinct links ``a, b`` between documents that exist.

    An order and a delivery are linked by a delivery line based on the order or an order line
    that targets the delivery, a delivery and an invoice by an invoice line based on the delivery.
    """
    def known(links: DataFrame, ids: DataFrame, column: str) -> DataFrame:
        return links.join(ids.select(F.col(ids.columns[0]).alias("known_id")), F.col(column) == F.col("known_id"), "left_semi")

    shipped = tables.delivery_line.select(F.col("base_doc_id").alias("order_id"), "delivery_id").unionByName(
        tables.sales_order_line.select("order_id", F.col("target_doc_id").alias("delivery_id"))).dropna().distinct()
    billed = tables.invoice_line.select(F.col("base_doc_id").alias("delivery_id"), "invoice_id").dropna().distinct()
    shipped = known(known(shipped, tables.sales_order, "order_id"), tables.delivery, "delivery_id")
    billed = known(known(billed, tables.delivery, "delivery_id"), tables.invoice, "invoice_id")
    return shipped.select(_document("order", "order_id").alias("a"), _document("delivery", "delivery_id").alias("b")).unionByName(
        billed.select(_document("delivery", "delivery_id").alias("a"), _document("invoice", "invoice_id").alias("b")))


def document_cases(tables: Tables) -> DataFrame:
    """Every order, delivery and invoice with the first document of its case and the case's size.

    Documents share a case exactly if a chain of links joins them, however long. The first one
    is the oldest kind's lowest id. Building the report follows the links round by round, so it
    runs jobs before the result is read.
    """
    documents = None
    for kind, table in zip(DOCUMENT_TYPES, (tables.sales_order, tables.delivery, tables.invoice)):
        rows = table.select(_document(kind, table.columns[0]).alias("doc")).distinct()
        documents = rows if documents is None else documents.unionByName(rows)
    cases = components(document_links(tables))
    sizes = cases.groupBy("component").agg(F.count("*").alias("size")).withColumnRenamed("component", "sized")
    sized = cases.join(sizes, F.col("component") == F.col("sized"), "inner")
    names = F.array(*map(F.lit, DOCUMENT_TYPES))
    first = F.coalesce("component", "doc")
    return documents.join(sized, F.col("doc") == F.col("node"), "left").select(
        names[F.col("doc.rank")].alias("doc_type"), F.col("doc.id").alias("doc_id"),
        names[first["rank"]].alias("case_type"), first["id"].alias("case_doc_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("case_documents"))
