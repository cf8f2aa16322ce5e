"""Order lines, deliveries and the two ways an order line reaches its invoice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import as_of_column, cutoff_column, days_between, left_join, ref_key, spread_join, total
from salesflow.sources.tables import Tables

# Order lines that are never traced (the pallet line).
EXCLUDED_ORDER_ITEMS = ("PAL",)
DEFAULT_MONTHS = 6


def _recent_lines(tables: Tables, as_of, months: int | None) -> DataFrame:
    lines = tables.sales_order_line.where(~F.col("item_code").isin(*EXCLUDED_ORDER_ITEMS))
    if months is None:
        return lines
    return lines.where(F.col("ship_date") > cutoff_column(as_of, months))


def open_order_lines(tables: Tables, as_of=None, months: int | None = DEFAULT_MONTHS) -> DataFrame:
    """Recent lines of open, uncancelled orders, pallets excluded.

    A line is recent when its ship date lies strictly after ``as_of`` minus
    ``months`` calendar months; future dates pass. ``as_of=None`` uses the clock,
    ``months=None`` keeps every ship date. NULL status, cancel flag or item drop
    the row.
    """
    orders = tables.sales_order.where(
        (F.col("canceled") != "Y") & (F.col("doc_status") == "O")
    ).select(F.col("order_id").alias("o_id"), "order_number")
    lines = _recent_lines(tables, as_of, months)
    return orders.join(lines, F.col("o_id") == F.col("order_id"), "inner").select(
        "order_id", "order_number", "line_num", "item_code", "description", "ship_date",
        "quantity", "warehouse_code", "target_doc_id",
    )


def closed_order_lines(tables: Tables, as_of=None, months: int | None = DEFAULT_MONTHS) -> DataFrame:
    """Recent lines of closed, uncancelled orders with a customer reference and no
    base document; pallets excluded."""
    orders = tables.sales_order.where(
        (F.col("canceled") != "Y") & (F.col("doc_status") != "O") & F.col("customer_ref").isNotNull()
    ).select(F.col("order_id").alias("o_id"), "order_number", "customer_ref")
    lines = _recent_lines(tables, as_of, months).where(F.col("base_doc_id").isNull())
    return orders.join(lines, F.col("o_id") == F.col("order_id"), "inner").select(
        "order_id", "order_number", "line_num", "item_code", "description", "ship_date",
        "quantity", "warehouse_code", "target_doc_id", "customer_ref",
    )


def delivery_matches(tables: Tables) -> DataFrame:
    """Delivery lines keyed for matching an order line: ``(dl_order_id, dl_item_code)``."""
    lines = tables.delivery_line.select(
        F.col("base_doc_id").alias("dl_order_id"), F.col("item_code").alias("dl_item_code"),
        F.col("delivery_id").alias("dl_delivery_id"), F.col("quantity").alias("dl_quantity"),
    )
    headers = tables.delivery.select(F.col("delivery_id").alias("d_id"), "delivery_number")
    return lines.join(headers, F.col("dl_delivery_id") == F.col("d_id"), "left").drop("d_id")


def attach_deliveries(lines: DataFrame, tables: Tables) -> DataFrame:
    """Pair each order line with every delivery line of the same order and item.

    Line numbers are not compared, so m lines and n delivery lines of one item give
    m x n rows. ``delivered_qty`` is 0 when nothing matched.
    """
    return lines.join(
        delivery_matches(tables),
        (F.col("order_id") == F.col("dl_order_id")) & (F.col("item_code") == F.col("dl_item_code")),
        "left",
    ).withColumn("delivered_qty", F.coalesce(F.col("dl_quantity"), F.lit(0).cast("decimal(19,6)")))


def order_deliveries(tables: Tables) -> DataFrame:
    """Every order line with the delivery lines of its order and item."""
    lines = tables.sales_order_line.select("order_id", "line_num", "item_code")
    return attach_deliveries(lines, tables).select(
        "order_id", "line_num", "item_code", F.col("dl_delivery_id").alias("delivery_id"),
        "delivery_number", "delivered_qty",
    )


def _invoice_header(tables: Tables) -> DataFrame:
    return tables.invoice.select(
        F.col("invoice_id").alias("h_invoice_id"), "invoice_number", "customer_code", "customer_name"
    )


def _billed_lines(tables: Tables) -> DataFrame:
    """Invoice lines as an order line meets them."""
    return tables.invoice_line.select(
        F.col("invoice_id").alias("il_invoice_id"), F.col("line_num").alias("il_line_num"),
        F.col("base_doc_id").alias("il_base_doc_id"), F.col("item_code").alias("il_item_code"),
        F.col("warehouse_code").alias("il_warehouse_code"),
        F.col("quantity").alias("invoiced_qty"), F.col("price").alias("invoiced_price"),
    )


def attach_invoices_by_target(lines: DataFrame, tables: Tables) -> DataFrame:
    """Invoice lines reached through the delivery the order line targets.

    Matches base document = the order line's target, same item and warehouse;
    unmatched lines keep one row of NULLs.
    """
    out = left_join(lines, _billed_lines(tables), [("target_doc_id", "il_base_doc_id"), ("item_code", "il_item_code"),
                                       ("warehouse_code", "il_warehouse_code")])
    return left_join(out, _invoice_header(tables), [("il_invoice_id", "h_invoice_id")])


def invoices_by_target(tables: Tables) -> DataFrame:
    """Every order line with the invoice lines of the delivery it targets."""
    lines = tables.sales_order_line.select("order_id", "line_num", "item_code", "warehouse_code", "target_doc_id")
    return attach_invoices_by_target(lines, tables).select(
        "order_id", "line_num", F.col("il_invoice_id").alias("invoice_id"), "invoice_number",
        "customer_code", "customer_name", F.col("il_base_doc_id").alias("invoice_base_doc_id"),
        "invoiced_qty", F.col("invoiced_price").alias("price"),
    )


def invoices_with_reference(tables: Tables) -> DataFrame:
    """Invoices that carry a usable purchase reference, with its matching key."""
    return tables.invoice.select(
        F.col("invoice_id").alias("il_invoice_id"), "invoice_number", "customer_code",
        "customer_name", ref_key(F.col("customer_ref")).alias("inv_ref_key"),
    ).where(F.col("inv_ref_key").isNotNull())


def list_invoices_by_reference(lines: DataFrame, tables: Tables, *, referring: DataFrame | None = None,
                               follow: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Order lines with ``invoices``, a list of the invoices sharing the order's purchase reference.

    Each invoice holds its lines in the list ``billed``, from which :func:`unfold_invoices` takes
    those of the order line's item and warehouse. The match is inner: order lines without such an invoice vanish. References compare upper-cased without
    trailing blanks, so different customers using the same reference cross-match. ``follow`` may
    attach more to the invoice lines, keyed by their ``il_`` columns; it may repeat them.
    ``referring`` may name cheaper rows than ``lines`` with the ``customer_ref`` of all of them.

    Pairs of a shared reference grow with the square of its documents, and a list is much shorter
    than its pairs. So whatever shuffles these rows should do so before they are unfolded, and after
    :func:`drop_other_goods`.
    An order line on a reference of very many invoices comes in several rows, each with a part of them.
    """
    wanted = (lines if referring is None else referring).select(ref_key(F.col("customer_ref")).alias("wanted_key")).distinct()
    lines = lines.withColumn("ord_ref_key", ref_key(F.col("customer_ref")))
    referenced = invoices_with_reference(tables).join(
        wanted, F.col("inv_ref_key") == F.col("wanted_key"), "left_semi")
    billed = _billed_lines(tables).join(
        referenced.select(F.col("il_invoice_id").alias("wanted_id")), F.col("il_invoice_id") == F.col("wanted_id"), "left_semi")
    if follow is not None:
        billed = follow(billed)
    details = [c for c in billed.columns if c != "il_invoice_id"]
    by_invoice = billed.groupBy(F.col("il_invoice_id").alias("ril_invoice_id")).agg(F.collect_list(F.struct(*details)).alias("billed"))
    invoices = referenced.join(by_invoice, F.col("il_invoice_id") == F.col("ril_invoice_id"), "left").drop("ril_invoice_id")
    matched = spread_join(lines, invoices, [("ord_ref_key", "inv_ref_key")], counted=invoices_with_reference(tables), listed="invoices")
    return matched.drop("inv_ref_key")


def _of_same_goods(billed: Column) -> Column:
    return F.filter(billed, lambda b: (b.il_item_code == F.col("item_code")) & (b.il_warehouse_code == F.col("warehouse_code")))


def drop_other_goods(rows: DataFrame) -> DataFrame:
    """Shorten the lists of invoice lines to those that :func:`unfold_invoices` takes."""
    return rows.withColumn("invoices", F.transform("invoices", lambda i: i.withField("billed", _of_same_goods(i.billed))))


def unfold_invoices(rows: DataFrame) -> DataFrame:
    """One row for each line of the same item and warehouse on each listed invoice; an invoice
    without one keeps a row of NULLs."""
    lines = [c for c in rows.columns if c != "invoices"]
    pairs = rows.select(*lines, F.explode("invoices").alias("invoice")).select(*lines, "invoice.*")
    kept = [c for c in pairs.columns if c != "billed"]
    return pairs.select(*kept, F.explode_outer(_of_same_goods(F.col("billed"))).alias("found")).select(*kept, "found.*")


def attach_invoices_by_reference(lines: DataFrame, tables: Tables) -> DataFrame:
    """Invoices sharing the order's purchase reference, then their lines of the same
    item and warehouse (see :func:`list_invoices_by_reference`)."""
    return unfold_invoices(list_invoices_by_reference(lines, tables))


def invoices_by_reference(tables: Tables, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Closed order lines matched to invoices, and their lines, by purchase reference."""
    return attach_invoices_by_reference(closed_order_lines(tables, as_of, months), tables).select(
        "order_id", "line_num", F.col("il_invoice_id").alias("invoice_id"), "invoice_number",
        "customer_code", "customer_name", "il_line_num", F.col("il_base_doc_id").alias("invoice_base_doc_id"),
        "invoiced_qty", F.col("invoiced_price").alias("price"),
    ).withColumnRenamed("il_line_num", "invoice_line_num")


def reference_keys(tables: Tables) -> DataFrame:
    """Matching keys of the purchase references on orders and invoices."""
    orders = tables.sales_order.select(
        F.lit("order").alias("doc_kind"), F.col("order_id").alias("doc_id"), "customer_code", "customer_ref"
    )
    invoices = tables.invoice.select(
        F.lit("invoice").alias("doc_kind"), F.col("invoice_id").alias("doc_id"), "customer_code", "customer_ref"
    )
    return orders.unionByName(invoices).withColumn("ref_key", ref_key(F.col("customer_ref")))


def order_invoice_links(tables: Tables) -> DataFrame:
    """Every pair of an order and an invoice that bills it, by the strongest link there is.

    A ``delivery`` link goes through a delivery line of the order and an invoice line of that
    delivery. Only where neither the order nor the invoice has one, an uncancelled order and an
    invoice of the same customer with the same purchase reference have a ``reference`` link.
    Such a link is ``ambiguous`` if the order or the invoice has another one, which holds for
    all links of a customer's reference as soon as it has more than one.
    """
    delivered = tables.delivery_line.where(F.col("base_doc_id").isNotNull()).select(
        F.col("base_doc_id").alias("order_id"), "delivery_id").distinct()
    billed = tables.invoice_line.where(F.col("base_doc_id").isNotNull()).select(
        F.col("base_doc_id").alias("b_delivery_id"), "invoice_id").distinct()
    order_ids = tables.sales_order.select(F.col("order_id").alias("known_order"))
    invoice_ids = tables.invoice.select(F.col("invoice_id").alias("known_invoice"))
    by_delivery = (
        spread_join(delivered, billed, [("delivery_id", "b_delivery_id")]).select("order_id", "invoice_id").distinct()
        .join(order_ids, F.col("order_id") == F.col("known_order"), "left_semi")
        .join(invoice_ids, F.col("invoice_id") == F.col("known_invoice"), "left_semi")
    )
    linked = by_delivery.select(F.col("order_id").alias("linked_order"), F.col("invoice_id").alias("linked_invoice"))

    orders = tables.sales_order.where(F.col("canceled") != "Y").select(
        "order_id", F.col("customer_code").alias("o_customer"), ref_key(F.col("customer_ref")).alias("o_key")
    ).where(F.col("o_key").isNotNull()).join(linked, F.col("order_id") == F.col("linked_order"), "left_anti").distinct()
    invoices = tables.invoice.select(
        "invoice_id", F.col("customer_code").alias("i_customer"), ref_key(F.col("customer_ref")).alias("i_key")
    ).where(F.col("i_key").isNotNull()).join(linked, F.col("invoice_id") == F.col("linked_invoice"), "left_anti").distinct()
    # Within a customer's reference every order meets every invoice, so the numbers of both
    # tell whether a link is the only one.
    sizes = (
        orders.select(F.col("o_customer").alias("s_customer"), F.col("o_key").alias("s_key"), F.lit(1).alias("o"), F.lit(0).alias("i"))
        .unionByName(invoices.select(F.col("i_customer").alias("s_customer"), F.col("i_key").alias("s_key"), F.lit(0).alias("o"), F.lit(1).alias("i")))
        .groupBy("s_customer", "s_key").agg(F.sum("o").alias("n_orders"), F.sum("i").alias("n_invoices"))
        .where((F.col("n_orders") > 0) & (F.col("n_invoices") > 0))
    )
    sized = orders.join(sizes, (F.col("o_customer") == F.col("s_customer")) & (F.col("o_key") == F.col("s_key")), "inner").select(
        "order_id", "o_customer", "o_key", (F.col("n_orders") * F.col("n_invoices") > 1).alias("ambiguous"))
    by_reference = spread_join(sized, invoices, [("o_customer", "i_customer"), ("o_key", "i_key")])
    return by_delivery.select("order_id", "invoice_id", F.lit("delivery").alias("link_kind"), F.lit(False).alias("ambiguous")).unionByName(
        by_reference.select("order_id", "invoice_id", F.lit("reference").alias("link_kind"), "ambiguous"))


def delivery_lines(tables: Tables) -> DataFrame:
    """Delivery headers with the line numbers they carry (NULL for a delivery without lines)."""
    lines = tables.delivery_line.select(F.col("delivery_id").alias("l_delivery_id"), "line_num")
    return tables.delivery.join(lines, F.col("delivery_id") == F.col("l_delivery_id"), "left").select(
        "delivery_id", "line_num", "delivery_number"
    )


def attach_delivery_numbers(lines: DataFrame, tables: Tables) -> DataFrame:
    """Delivery number of each invoice line, by base delivery and equal line number.

    Items are not compared; text lines (NULL line number) never match.
    """
    dl = delivery_lines(tables).select(
        F.col("delivery_id").alias("dlv_id"), F.col("line_num").alias("dlv_line_num"), "delivery_number"
    )
    return left_join(lines, dl, [("base_doc_id", "dlv_id"), ("line_num", "dlv_line_num")]).withColumnRenamed(
        "dlv_id", "delivery_id").drop("dlv_line_num")


def invoice_line_deliveries(tables: Tables) -> DataFrame:
    """Printable invoice lines with the delivery number found for each."""
    from salesflow.operators.invoices import invoice_lines

    return attach_delivery_numbers(invoice_lines(tables), tables).select(
        "invoice_id", "line_num", "line_source", "base_doc_id", "item_code", "delivery_id", "delivery_number"
    )


def _fulfilment_parts(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order-line quantities, delivered quantities and invoiced quantities, each keyed
    by ``(order_id, line_num)``, counting identical repeated rows once."""
    ordered = tables.sales_order_line.distinct().groupBy("order_id", "line_num").agg(
        F.min("item_code").alias("item_code"),
        total("quantity").alias("ordered_qty"),
        F.min("ship_date").alias("ship_date"),
        F.max("price").alias("price"),
        F.min("warehouse_code").alias("warehouse_code"),
    )
    dl = tables.delivery_line.distinct().where(
        F.col("base_doc_id").isNotNull() & F.col("base_line").isNotNull()
    )
    delivered = dl.groupBy(F.col("base_doc_id").alias("d_order_id"), F.col("base_line").alias("d_line_num")).agg(
        total("quantity").alias("delivered_qty"),
        F.countDistinct("delivery_id").alias("deliveries"),
    )
    billed = tables.invoice_line.distinct().where(
        F.col("base_doc_id").isNotNull() & F.col("base_line").isNotNull()
    ).groupBy(F.col("base_doc_id").alias("b_delivery_id"), F.col("base_line").alias("b_line")).agg(
        total("quantity").alias("billed_qty")
    )
    pairs = dl.select(
        F.col("base_doc_id").alias("i_order_id"), F.col("base_line").alias("i_line_num"),
        F.col("delivery_id").alias("p_delivery_id"), F.col("line_num").alias("p_line"),
    ).distinct()
    invoiced = pairs.join(
        billed, (F.col("p_delivery_id") == F.col("b_delivery_id")) & (F.col("p_line") == F.col("b_line")), "inner"
    ).groupBy("i_order_id", "i_line_num").agg(total("billed_qty").alias("invoiced_qty"))
    return ordered, delivered, invoiced


def order_fulfillment(tables: Tables, *more: str, with_invoiced: bool = True) -> DataFrame:
    """Ordered, delivered and invoiced quantity of every order line, line to line.

    Deliveries link by (order, line number); invoices by the delivery line they
    bill. Identical repeated rows count once and empty sums are 0, so nothing is
    multiplied. ``more`` may name ``warehouse_code``, the order line's.
    """
    ordered, delivered, invoiced = _fulfilment_parts(tables)
    zero = F.lit(0).cast("decimal(38,6)")
    out = ordered.join(
        delivered, (F.col("order_id") == F.col("d_order_id")) & (F.col("line_num") == F.col("d_line_num")), "left"
    )
    cols = [
        "order_id", "line_num", "item_code", "ordered_qty",
        F.coalesce("delivered_qty", zero).alias("delivered_qty"),
    ]
    if with_invoiced:
        out = out.join(
            invoiced, (F.col("order_id") == F.col("i_order_id")) & (F.col("line_num") == F.col("i_line_num")), "left"
        )
        cols.append(F.coalesce("invoiced_qty", zero).alias("invoiced_qty"))
    cols += [F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"), "ship_date", "price", *more]
    return out.select(*cols)


def _open_lines(tables: Tables, *more: str) -> DataFrame:
    orders = tables.sales_order.where(
        (F.col("canceled") == "N") & (F.col("doc_status") == "O")
    ).select(F.col("order_id").alias("o_id"), "order_number", "customer_code")
    # Only the open orders' lines and deliveries are summed, not the whole history.
    of_open = tables.with_frames(
        sales_order_line=tables.sales_order_line.join(orders, F.col("order_id") == F.col("o_id"), "left_semi"),
        delivery_line=tables.delivery_line.join(orders, F.col("base_doc_id") == F.col("o_id"), "left_semi"))
    lines = order_fulfillment(of_open, *more, with_invoiced=False).where(
        ~F.col("item_code").isin(*EXCLUDED_ORDER_ITEMS)
    ).withColumn("open_qty", (F.col("ordered_qty") - F.col("delivered_qty")).cast("decimal(38,6)")).where(
        F.col("open_qty") > 0
    )
    return orders.join(lines, F.col("o_id") == F.col("order_id"), "inner")


def backorders(tables: Tables, as_of=None, *more: str) -> DataFrame:
    """Open order lines still waiting for stock, with the open quantity and whether the
    earliest ship date has passed ``as_of``. ``more`` is as in :func:`order_fulfillment`."""
    when = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    return _open_lines(tables, *more).select(
        "order_id", "order_number", "customer_code", "line_num", "item_code", "ship_date",
        "open_qty", (F.col("ship_date") < when).alias("overdue"), *more,
    )


def open_order_book(tables: Tables) -> DataFrame:
    """Per customer, the value of ordered but undelivered goods on open orders."""
    return _open_lines(tables).groupBy("customer_code").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        total((F.col("open_qty") * F.col("price")).cast("decimal(38,6)")).alias("open_value"),
    )


def split_deliveries(tables: Tables) -> DataFrame:
    """Orders shipped in two or more deliveries, with the first and last delivery date."""
    per_delivery = tables.delivery_line.where(F.col("base_doc_id").isNotNull()).select(
        F.col("base_doc_id").alias("order_id"), "delivery_id"
    ).distinct()
    headers = tables.delivery.select(F.col("delivery_id").alias("h_id"), "doc_date")
    return (
        per_delivery.join(headers, F.col("delivery_id") == F.col("h_id"), "left")
        .groupBy("order_id")
        .agg(F.countDistinct("delivery_id").alias("deliveries"),
             F.min("doc_date").alias("first_delivery_date"),
             F.max("doc_date").alias("last_delivery_date"))
        .where(F.col("deliveries") >= 2)
    )


def delivery_service_level(tables: Tables, as_of=None) -> DataFrame:
    """Per customer and month, the share of due order lines delivered in full and on time.

    A line is due once its ship date has passed. Deliveries link by order and line number, live
    ones only; those dated up to the ship date's day are on time. A line's deliveries are summed
    per day and listed beside it, so a line is never multiplied by them.
    """
    when = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    live = tables.delivery.where(F.col("canceled") != "Y").select(F.col("delivery_id").alias("h_id"), F.to_date("doc_date").alias("day"))
    per_day = (
        tables.delivery_line.where(F.col("base_doc_id").isNotNull() & F.col("base_line").isNotNull()).distinct()
        .join(live, F.col("delivery_id") == F.col("h_id"), "inner")
        .groupBy("base_doc_id", "base_line", "day").agg(total("quantity").alias("qty"))
    )
    delivered = per_day.groupBy("base_doc_id", "base_line").agg(
        total("qty").alias("delivered_qty"), F.collect_list(F.struct("day", "qty")).alias("days"))
    orders = tables.sales_order.where(F.col("canceled") != "Y").select(F.col("order_id").alias("o_id"), "customer_code")
    lines = tables.sales_order_line.where(~F.col("item_code").isin(*EXCLUDED_ORDER_ITEMS) & (F.col("ship_date") < when)).select(
        "order_id", "line_num", "quantity", "ship_date").join(orders, F.col("order_id") == F.col("o_id"), "inner")
    none = F.lit(0).cast("decimal(38,6)")
    in_time = F.filter("days", lambda d: d.day <= F.to_date("ship_date"))
    on_time_qty = F.aggregate(F.coalesce(in_time, F.array()), none, lambda sum_, d: (sum_ + d.qty).cast("decimal(38,6)"))
    return lines.join(
        delivered, (F.col("order_id") == F.col("base_doc_id")) & (F.col("line_num") == F.col("base_line")), "left"
    ).groupBy("customer_code", F.trunc("ship_date", "month").alias("month")).agg(
        F.count("*").alias("due_lines"),
        F.count_if(F.coalesce("delivered_qty", none) >= F.col("quantity")).alias("full_lines"),
        F.count_if(on_time_qty >= F.col("quantity")).alias("on_time_full_lines"),
    ).withColumn("service_level", F.col("on_time_full_lines") / F.col("due_lines"))


def order_cycle_times(tables: Tables) -> DataFrame:
    """Days from order to first delivery and to first invoice, per delivered order."""
    order_deliveries_ = tables.delivery_line.where(F.col("base_doc_id").isNotNull()).select(
        F.col("base_doc_id").alias("c_order_id"), F.col("delivery_id").alias("c_delivery_id")
    ).distinct()
    headers = tables.delivery.select(F.col("delivery_id").alias("h_id"), F.col("doc_date").alias("delivery_date"))
    first_invoice = (
        tables.invoice_line.where(F.col("base_doc_id").isNotNull())
        .select(F.col("base_doc_id").alias("b_delivery_id"), F.col("invoice_id").alias("b_invoice_id"))
        .distinct()
        .join(tables.invoice.select("invoice_id", "invoice_date"),
              F.col("b_invoice_id") == F.col("invoice_id"), "inner")
        .groupBy("b_delivery_id").agg(F.min("invoice_date").alias("delivery_first_invoice"))
    )
    per_order = (
        order_deliveries_.join(headers, F.col("c_delivery_id") == F.col("h_id"), "inner")
        .join(first_invoice, F.col("c_delivery_id") == F.col("b_delivery_id"), "left")
        .groupBy("c_order_id")
        .agg(F.min("delivery_date").alias("first_delivery_date"),
             F.min("delivery_first_invoice").alias("first_invoice_date"))
    )
    return tables.sales_order.join(per_order, F.col("order_id") == F.col("c_order_id"), "inner").select(
        "order_id", "customer_code", F.col("doc_date").alias("order_date"), "first_delivery_date",
        "first_invoice_date",
        days_between(F.col("doc_date"), F.col("first_delivery_date")).cast("int").alias("days_to_delivery"),
        days_between(F.col("doc_date"), F.col("first_invoice_date")).cast("int").alias("days_to_invoice"),
    )


def uninvoiced_deliveries(tables: Tables, as_of=None) -> DataFrame:
    """Distinct delivery lines of live deliveries that no invoice line bills yet."""
    when = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    headers = tables.delivery.where(F.col("canceled") != "Y").select(
        F.col("delivery_id").alias("h_id"), "customer_code", "doc_date"
    )
    billed = tables.invoice_line.select(F.col("base_doc_id").alias("b_id"), F.col("base_line").alias("b_line"))
    return (
        tables.delivery_line.distinct()
        .join(headers, F.col("delivery_id") == F.col("h_id"), "inner")
        .join(billed, (F.col("delivery_id") == F.col("b_id")) & (F.col("line_num") == F.col("b_line")), "left_anti")
        .select("delivery_id", "line_num", "item_code", "quantity", "customer_code", "doc_date",
                days_between(F.col("doc_date"), when).cast("int").alias("days_open"))
    )


def cancelled_order_activity(tables: Tables) -> DataFrame:
    """Cancelled orders that were nevertheless delivered, with delivered and invoiced
    quantities (identical repeated rows counted once)."""
    cancelled = tables.sales_order.where(F.col("canceled") == "Y").select(F.col("order_id").alias("c_order_id"))
    dl = tables.delivery_line.join(cancelled, F.col("base_doc_id") == F.col("c_order_id"), "left_semi").distinct()
    delivered = dl.groupBy(F.col("base_doc_id").alias("d_order_id")).agg(total("quantity").alias("delivered_qty"))
    pairs = dl.select(F.col("base_doc_id").alias("p_order_id"), F.col("delivery_id").alias("p_delivery_id"),
                      F.col("line_num").alias("p_line")).distinct()
    billed = tables.invoice_line.distinct().where(F.col("base_doc_id").isNotNull() & F.col("base_line").isNotNull())
    invoiced = (
        billed.select(F.col("base_doc_id").alias("b_delivery_id"), F.col("base_line").alias("b_line"), "quantity")
        .join(pairs, (F.col("b_delivery_id") == F.col("p_delivery_id")) & (F.col("b_line") == F.col("p_line")), "inner")
        .groupBy("p_order_id").agg(total("quantity").alias("invoiced_qty"))
    )
    return (
        tables.sales_order.where(F.col("canceled") == "Y")
        .join(delivered, F.col("order_id") == F.col("d_order_id"), "inner")
        .join(invoiced, F.col("order_id") == F.col("p_order_id"), "left")
        .select("order_id", "order_number", "customer_code", "delivered_qty",
                F.coalesce("invoiced_qty", F.lit(0).cast("decimal(38,6)")).alias("invoiced_qty"))
    )
