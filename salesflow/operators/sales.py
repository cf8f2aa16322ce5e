"""Sales summaries by product, chain, route, packaging and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import days_between, total
from salesflow.sources.tables import Tables

def _zero():
    return F.lit(0).cast("decimal(38,6)")


def _unique_lines(tables: Tables) -> DataFrame:
    """Invoice lines with identical repeated rows counted once."""
    return tables.invoice_line.distinct()


def _month(col: str):
    return F.trunc(F.col(col), "month").cast("date")


def item_sales_by_month(tables: Tables) -> DataFrame:
    """Invoiced quantity and amount per product and calendar month."""
    inv = tables.invoice.select(F.col("invoice_id").alias("h_id"), "invoice_date")
    return (
        _unique_lines(tables).join(inv, F.col("invoice_id") == F.col("h_id"), "inner")
        .groupBy("item_code", _month("invoice_date").alias("month"))
        .agg(F.countDistinct("invoice_id").cast("bigint").alias("invoices"),
             total("quantity").alias("quantity"), total("line_total").alias("amount"))
    )


def chain_key(chain: str = "chain"):
    """Retail chain name with surrounding blanks removed, upper-cased; NULL if empty."""
    trimmed = F.upper(F.trim(F.col(chain)))
    return F.when(trimmed != "", trimmed)


def chain_sales_by_month(tables: Tables) -> DataFrame:
    """Invoiced amount per normalised retail chain and month."""
    partners = tables.business_partner.select(F.col("customer_code").alias("p_code"), chain_key().alias("chain"))
    lines = _unique_lines(tables).select(F.col("invoice_id").alias("l_invoice_id"), "line_total")
    return (
        tables.invoice.select("invoice_id", "customer_code", "invoice_date")
        .join(partners, F.col("customer_code") == F.col("p_code"), "left")
        .join(lines, F.col("invoice_id") == F.col("l_invoice_id"), "left")
        .groupBy("chain", _month("invoice_date").alias("month"))
        .agg(F.countDistinct("customer_code").cast("bigint").alias("customers"),
             F.countDistinct("invoice_id").cast("bigint").alias("invoices"),
             F.coalesce(total("line_total"), _zero()).alias("amount"))
    )


def _item_attrs(tables: Tables, *cols: str) -> DataFrame:
    return tables.item.select(F.col("item_code").alias("a_item_code"), *cols)


def route_daily_load(tables: Tables) -> DataFrame:
    """Per route and day: invoices, item lines, dozens and amount."""
    inv = tables.invoice.select(F.col("invoice_id").alias("h_id"), "route_code", "invoice_date")
    dozens = (F.col("quantity") * F.coalesce(F.col("dozens"), F.lit(0))).cast("decimal(38,6)")
    return (
        _unique_lines(tables).join(inv, F.col("invoice_id") == F.col("h_id"), "inner")
        .join(_item_attrs(tables, "dozens"), F.col("item_code") == F.col("a_item_code"), "left")
        .groupBy("route_code", F.to_date("invoice_date").alias("day"))
        .agg(F.countDistinct("invoice_id").cast("bigint").alias("invoices"),
             F.count(F.lit(1)).cast("bigint").alias("item_lines"),
             F.coalesce(total(dozens), _zero()).alias("dozens"),
             total("line_total").alias("amount"))
    )


def invoice_packaging_summary(tables: Tables) -> DataFrame:
    """Per invoice and packaging type: lines, quantity and units for the delivery slip."""
    units = (F.col("quantity") * F.coalesce(F.col("units"), F.lit(0))).cast("decimal(38,6)")
    return (
        _unique_lines(tables)
        .join(_item_attrs(tables, "packaging_code", "units"), F.col("item_code") == F.col("a_item_code"), "left")
        .groupBy("invoice_id", "packaging_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
             total("quantity").alias("quantity"),
             F.coalesce(total(units), _zero()).alias("units"))
    )


def top_items_by_revenue(tables: Tables, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest invoiced amount in each month.

    Ranking runs over one row per product and month, so each month's window holds
    at most one row per product of the (fixed-size) product master.
    """
    monthly = item_sales_by_month(tables).where(F.col("item_code").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("amount").desc(), F.col("item_code").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "item_code", "amount", "quantity")
    )


def customer_price_history(tables: Tables) -> DataFrame:
    """Each invoiced price per customer and product with the change from the previous line.

    Lines are ordered by invoice date, invoice id, line number and price. To keep a
    best-selling product of a large customer from landing in one task, the sequence
    is cut into invoice days: the previous price is found within the day, and the
    first line of a day takes the last price of the latest earlier day, found from
    one summary row per (customer, product, day).
    """
    inv = tables.invoice.select(F.col("invoice_id").alias("h_id"), "customer_code", "invoice_date")
    lines = (
        _unique_lines(tables).where(F.col("item_code").isNotNull() & F.col("price").isNotNull())
        .join(inv, F.col("invoice_id") == F.col("h_id"), "inner")
        .select("customer_code", "item_code", "invoice_id", "line_num", "invoice_date", "price",
                F.to_date("invoice_date").alias("chunk_day"))
    )
    order = ["invoice_date", "invoice_id", "line_num", "price"]
    in_day = Window.partitionBy("customer_code", "item_code", "chunk_day").orderBy(*order)
    lines = lines.withColumn("prev_in_day", F.lag("price").over(in_day))
    last_of_day = lines.groupBy("customer_code", "item_code", "chunk_day").agg(
        F.max_by("price", F.struct(*order)).alias("day_last_price")
    )
    chained = Window.partitionBy("customer_code", "item_code").orderBy("chunk_day")
    carry = last_of_day.withColumn("carried_price", F.lag("day_last_price").over(chained)).select(
        F.col("customer_code").alias("c_code"), F.col("item_code").alias("c_item"),
        F.col("chunk_day").alias("c_day"), "carried_price",
    )
    out = lines.join(
        carry,
        (F.col("customer_code") == F.col("c_code")) & (F.col("item_code") == F.col("c_item"))
        & (F.col("chunk_day") == F.col("c_day")),
        "left",
    )
    previous = F.coalesce(F.col("prev_in_day"), F.col("carried_price"))
    return out.select(
        "customer_code", "item_code", "invoice_id", "line_num", "invoice_date", "price",
        previous.alias("previous_price"),
        (F.col("price") - previous).cast("decimal(38,6)").alias("price_change"),
    )


# Relative rank error of the quantile sketch: 1/10000 of the sample, well inside the
# one percent asked of the report.
QUANTILE_ACCURACY = 10_000


def approx_lead_time_quantiles(tables: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of order-to-delivery days per product."""
    orders = tables.sales_order.select(F.col("order_id").alias("o_id"), F.col("doc_date").alias("order_date"))
    deliveries = tables.delivery.select(F.col("delivery_id").alias("d_id"), F.col("doc_date").alias("delivery_date"))
    sample = (
        tables.sales_order_line.where(F.col("target_doc_id").isNotNull())
        .join(deliveries, F.col("target_doc_id") == F.col("d_id"), "inner")
        .join(orders, F.col("order_id") == F.col("o_id"), "inner")
        .select("item_code", days_between(F.col("order_date"), F.col("delivery_date")).alias("days"))
    )
    return sample.groupBy("item_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx("days", 0.5, accuracy).cast("double").alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("double").alias("p90_days"),
    )
