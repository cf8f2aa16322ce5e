"""Small lookups and flattened lists: code lists, contacts, lot warehouses, invoice texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.sources.tables import Tables

# The four lookups held in the combined code list, and those whose codes are the
# decimal text of an integer id.
LOOKUP_LISTS = ("payment_terms", "shipping_type", "packaging", "route")
NUMERIC_LISTS = ("payment_terms", "shipping_type")


def code_lookup(tables: Tables) -> DataFrame:
    """Rows of the four lookups, with ``int_code`` for the lists keyed by integers.

    ``int_code`` is NULL for text-coded lists and for codes that are not a plain
    decimal integer. Repeated codes stay repeated.
    """
    code = F.col("code")
    is_int = F.col("list_name").isin(*NUMERIC_LISTS) & code.rlike(r"^[+-]?[0-9]+$")
    return tables.code_list.where(F.col("list_name").isin(*LOOKUP_LISTS)).select(
        "list_name", "code", "name",
        F.when(is_int, F.expr("try_cast(code AS INT)")).alias("int_code"),
    )


def code_names(tables: Tables, list_name: str, code_as: str, name_as: str) -> DataFrame:
    """One lookup of the code list as ``(code_as, name_as)``; codes stay text."""
    return tables.code_list.where(F.col("list_name") == list_name).select(
        F.col("code").alias(code_as), F.col("name").alias(name_as)
    )


def partner_contacts(tables: Tables) -> DataFrame:
    """One row per element of each customer's contact list."""
    return tables.business_partner.select(
        "customer_code", F.explode("contacts").alias("c")
    ).select("customer_code", F.col("c.contact_id").alias("contact_id"),
             F.col("c.contact_name").alias("contact_name"))


def lot_warehouse_rows(tables: Tables) -> DataFrame:
    """One row per element of each lot's warehouse list."""
    return tables.lot.select("lot_id", F.explode("warehouses").alias("w")).select(
        "lot_id", F.col("w.warehouse_code").alias("warehouse_code"),
        F.col("w.on_hand").alias("on_hand"),
    )


def invoice_text_rows(tables: Tables) -> DataFrame:
    """One row per free-text line of each invoice, with its 0-based position."""
    return tables.invoice.select(
        "invoice_id", F.posexplode("text_lines").alias("line_pos", "line_text")
    ).select("invoice_id", F.col("line_pos").cast("int").alias("line_pos"), "line_text")
