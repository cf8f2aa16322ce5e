"""Data checks and reconciliations over the extracts.

These answer the questions the reports raise: does an invoice add up, which
references cross customers, which keys point nowhere, which lines the billing
dataset attaches to the wrong document. Each is one or two aggregations; none
collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schema as S
from salesflow.functions import ref_key, spread_join, total
from salesflow.operators.lookups import code_names, partner_contacts
from salesflow.operators.lots import DELIVERY_DOC
from salesflow.operators.orders import reference_keys
from salesflow.sources.tables import MissingTable, Tables

def _zero():
    return F.lit(0).cast("decimal(38,6)")


def invoice_total_check(tables: Tables) -> DataFrame:
    """Invoices whose stored total differs from the sum of all their lines plus tax."""
    lines = tables.invoice_line.groupBy(F.col("invoice_id").alias("l_invoice_id")).agg(
        total("line_total").alias("lines_sum")
    )
    return (
        tables.invoice.join(lines, F.col("invoice_id") == F.col("l_invoice_id"), "left")
        .withColumn("lines_total", F.coalesce("lines_sum", _zero()))
        .withColumn("difference",
                    (F.col("invoice_total") - (F.col("lines_total") + F.col("tax_total"))).cast("decimal(38,6)"))
        .where(F.col("difference") != 0)
        .select("invoice_id", "invoice_number", "customer_code", "invoice_total", "tax_total",
                "lines_total", "difference")
    )


def line_amount_check(tables: Tables, tolerance: str = "0.01") -> DataFrame:
    """Invoice lines whose amount is off quantity x price (rounded to cents) by more
    than ``tolerance``."""
    expected = F.round(F.col("quantity") * F.col("price"), 2).cast("decimal(38,6)")
    return (
        tables.invoice_line.where(
            F.col("quantity").isNotNull() & F.col("price").isNotNull() & F.col("line_total").isNotNull()
        )
        .withColumn("expected_total", expected)
        .withColumn("difference", (F.col("line_total") - F.col("expected_total")).cast("decimal(38,6)"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(38,6)"))
        .select("invoice_id", "line_num", "item_code", "quantity", "price", "line_total",
                "expected_total", "difference")
    )


def duplicate_invoice_lines(tables: Tables) -> DataFrame:
    """Invoice line numbers held by several rows: how many rows, how many distinct.

    Rows are first counted per distinct content (NULLs compare equal), then per
    line number, so both steps aggregate partially before shuffling.
    """
    per_content = tables.invoice_line.groupBy(*S.INVOICE_LINE.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_content.groupBy("invoice_id", "line_num")
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def _orphans(name: str, values: DataFrame, keys: DataFrame) -> DataFrame:
    """Count rows of ``values.v`` (non-NULL) with no equal ``keys.k``."""
    # Counted per value first, so a popular value is one row in the join.
    counted = values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(keys, F.col("v") == F.col("k"), "left_anti").agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
    )


def orphan_references(tables: Tables) -> DataFrame:
    """Per reference check, the rows and distinct values pointing to no row."""
    item_codes = tables.item.select(F.col("item_code").alias("k"))
    checks = [
        ("invoice_customer", tables.invoice.select(F.col("customer_code").alias("v")),
         tables.business_partner.select(F.col("customer_code").alias("k"))),
        ("invoice_contact", tables.invoice.select(F.col("contact_id").alias("v")),
         partner_contacts(tables).select(F.col("contact_id").alias("k"))),
        ("invoice_route", tables.invoice.select(F.col("route_code").alias("v")),
         code_names(tables, "route", "k", "name").select("k")),
        ("item_packaging", tables.item.select(F.col("packaging_code").alias("v")),
         code_names(tables, "packaging", "k", "name").select("k")),
        ("item_base", tables.item.select(F.col("base_item_code").alias("v")), item_codes),
        ("order_line_item", tables.sales_order_line.select(F.col("item_code").alias("v")), item_codes),
        ("lot_line_lot", tables.stock_log_line.select(F.col("lot_id").alias("v")),
         tables.lot.select(F.col("lot_id").alias("k"))),
        ("invoice_line_delivery", tables.invoice_line.select(F.col("base_doc_id").alias("v")),
         tables.delivery.select(F.col("delivery_id").alias("k"))),
    ]
    return reduce(DataFrame.unionByName, [_orphans(n, v, k) for n, v, k in checks])


def line_number_drift(tables: Tables) -> DataFrame:
    """Invoice lines numbered differently from the delivery line they bill, and whether
    a delivery line with the invoice line's own number exists (it would be shown)."""
    numbers = tables.delivery_line.select(
        F.col("delivery_id").alias("d_id"), F.col("line_num").alias("d_line")
    ).distinct()
    drift = tables.invoice_line.where(
        F.col("base_doc_id").isNotNull() & F.col("base_line").isNotNull() & (F.col("line_num") != F.col("base_line"))
    )
    return drift.join(
        numbers, (F.col("base_doc_id") == F.col("d_id")) & (F.col("line_num") == F.col("d_line")), "left"
    ).select("invoice_id", "line_num", "base_doc_id", "base_line", "item_code",
             F.col("d_id").isNotNull().alias("same_number_exists"))


def delivery_invoice_qty_mismatch(tables: Tables) -> DataFrame:
    """Delivery lines billed for another quantity than delivered (repeated rows once)."""
    delivered = tables.delivery_line.distinct().groupBy("delivery_id", "line_num").agg(
        F.min("item_code").alias("item_code"), total("quantity").alias("delivered_qty")
    )
    billed = tables.invoice_line.distinct().where(
        F.col("base_doc_id").isNotNull() & F.col("base_line").isNotNull()
    ).groupBy(F.col("base_doc_id").alias("b_id"), F.col("base_line").alias("b_line")).agg(
        total("quantity").alias("invoiced_qty"), F.countDistinct("invoice_id").alias("invoices")
    )
    return (
        delivered.join(billed, (F.col("delivery_id") == F.col("b_id")) & (F.col("line_num") == F.col("b_line")), "inner")
        .where(~F.col("invoiced_qty").eqNullSafe(F.col("delivered_qty")))
        .select("delivery_id", "line_num", "item_code", "delivered_qty", "invoiced_qty",
                F.col("invoices").cast("bigint").alias("invoices"))
    )


def foreign_log_matches(tables: Tables) -> DataFrame:
    """Stock logs of other document types that share an invoice line's base document
    id and item, and so are attached by the billing dataset."""
    logs = tables.stock_log.where(F.col("apply_type") != DELIVERY_DOC).select(
        F.col("log_id"), F.col("doc_id").alias("f_doc_id"), F.col("item_code").alias("f_item_code"), "apply_type"
    )
    lines = tables.invoice_line.where(F.col("item_code") != "R-O").select(
        "invoice_id", "line_num", "base_doc_id", "item_code"
    )
    return lines.join(
        logs, (F.col("base_doc_id") == F.col("f_doc_id")) & (F.col("item_code") == F.col("f_item_code")), "inner"
    ).select("invoice_id", "line_num", "base_doc_id", "item_code", "log_id", "apply_type")


MICROS_PER_DAY = 86_400_000_000


def lag_days(log_date: str = "log_date", created_at: str = "created_at"):
    """Whole days from posting to entry, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.col(log_date), F.col(created_at))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def late_stock_logs(tables: Tables, threshold_days: int = 2) -> DataFrame:
    """Stock logs entered more than ``threshold_days`` whole days after their posting date."""
    return tables.stock_log.withColumn("lag_days", lag_days()).where(F.col("lag_days") > threshold_days).select(
        "log_id", "doc_id", "apply_type", "item_code", "log_date", "created_at", "lag_days"
    )


def reference_cross_matches(tables: Tables) -> DataFrame:
    """Order and invoice pairs sharing a purchase reference but not a customer."""
    orders = tables.sales_order.select(
        "order_id", F.col("customer_code").alias("order_customer"), ref_key(F.col("customer_ref")).alias("ref_key")
    ).where(F.col("ref_key").isNotNull())
    invoices = tables.invoice.select(
        "invoice_id", F.col("customer_code").alias("invoice_customer"), ref_key(F.col("customer_ref")).alias("i_key")
    ).where(F.col("i_key").isNotNull())
    return spread_join(orders, invoices, [("ref_key", "i_key")]).where(
        F.col("order_customer") != F.col("invoice_customer")
    ).select("order_id", "invoice_id", "ref_key", "order_customer", "invoice_customer")


def customer_ref_collisions(tables: Tables) -> DataFrame:
    """Purchase references used by two or more customers, with document counts."""
    return (
        reference_keys(tables).where(F.col("ref_key").isNotNull())
        .groupBy("ref_key")
        .agg(
            F.countDistinct("customer_code").cast("bigint").alias("customers"),
            F.count(F.when(F.col("doc_kind") == "order", 1)).cast("bigint").alias("orders"),
            F.count(F.when(F.col("doc_kind") == "invoice", 1)).cast("bigint").alias("invoices"),
        )
        .where(F.col("customers") >= 2)
    )


def _profile_one(name: str, df: DataFrame, schema_ok: bool) -> DataFrame:
    """Counts of one table. Rows are told apart by two 64-bit hashes of their whole
    content, so that a long row costs no more to shuffle than a short one."""
    # Hashes pass over nulls, so lists are hashed as text and nulls are marked apart.
    content = [F.to_json(c, {"ignoreNullFields": "false"}) if kind.startswith("array") else F.col(c) for c, kind in df.dtypes]
    content.append(F.concat(*(F.isnull(c).cast("int") for c in df.columns)))
    per_content = df.select(
        F.col(df.columns[0]).alias("key"), F.xxhash64(*content).alias("hash"), F.xxhash64(F.lit(name), *content).alias("second_hash"),
    ).groupBy("key", "hash", "second_hash").agg(F.count(F.lit(1)).alias("n"))
    total, with_key = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0))
    return per_content.agg(
        F.lit(name).alias("table_name"),
        total.cast("bigint").alias("row_count"),
        (total - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (total - with_key).cast("bigint").alias("null_keys"),
        (with_key - F.countDistinct("key")).cast("bigint").alias("repeated_keys"),
        F.lit(schema_ok).alias("schema_ok"),
    )


def input_profile(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    """Row, repeat and key counts of the thirteen tables, and whether each matches its
    declared schema. A missing table fails the run.

    A table that matches is read with its declared schema; one that does not is
    profiled as it is stored.
    """
    bundle = tables or Tables(spark, root, check=False)
    parts = []
    for name, declared in S.TABLES.items():
        raw = None
        for path in bundle.locations(name):
            try:
                raw, found = spark.read.parquet(path), path
                break
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
        if raw is None:
            raise MissingTable(f"table {name} not found under {root}")
        problems = [p for p in S.schema_differences(raw.schema, declared) if not p.startswith("undeclared")]
        rows = raw if problems else spark.read.schema(declared).parquet(found)
        parts.append(_profile_one(name, rows, not problems))
    return reduce(DataFrame.unionByName, parts)
