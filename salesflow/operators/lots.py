"""Lot movements, lot lookups and the shipment ledger used by recall reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import as_of_column, days_between, left_join, total
from salesflow.operators.invoices import TEXT_LINE_SOURCE, invoice_lines
from salesflow.schema import SUM
from salesflow.sources.tables import Tables

# Stock log document types and effects.
DELIVERY_DOC = 15
INVOICE_DOC = 13
RECEIPT_DOC = 59
STOCK_MOVED = 1


def lot_movements(tables: Tables) -> DataFrame:
    """Non-zero lot quantities of every stock transaction, issues reading positive.

    The item is the lot line's, not the log header's. No document type, effect or
    quantity test is applied to the header.
    """
    header = tables.stock_log.select(F.col("log_id").alias("header_log_id"), "doc_id")
    lines = tables.stock_log_line.where(F.col("quantity") != 0).select(
        "log_id", "item_code", (-F.col("quantity")).alias("issued_qty"), "lot_id"
    )
    return header.join(lines, F.col("header_log_id") == F.col("log_id"), "inner").select(
        "header_log_id", "doc_id", "log_id", "item_code", "issued_qty", "lot_id"
    )


def delivery_stock_logs(tables: Tables) -> DataFrame:
    """Stock logs of real stock issues by a delivery: type 15, stock moved, non-zero."""
    return tables.stock_log.where(
        (F.col("stock_effect") == STOCK_MOVED)
        & (F.col("defined_qty") != 0)
        & (F.col("apply_type") == DELIVERY_DOC)
    )


def lot_stock(tables: Tables) -> DataFrame:
    """Lots listed in a warehouse, with the listed lot's number, attribute and expiry.

    Keyed by ``(stock_lot_id, stock_warehouse)``; built on the lot side so that the
    invoice lines need a single join to reach it.
    """
    return tables.lot.select(
        F.col("lot_id").alias("stock_lot_id"), F.explode("warehouses").alias("listed"),
        "lot_number", "lot_attribute", "expiry_date",
    ).withColumn("stock_warehouse", F.col("listed.warehouse_code")).drop("listed")


def attach_lots(lines: DataFrame, movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach lot movements and the listed lot's details to printable invoice lines.

    Movements match on base document and item; the lot details only appear when the
    moved lot is listed in the line's warehouse, so a line can show a quantity
    without a lot number.
    """
    moves = movements.select(
        F.col("doc_id").alias("move_doc_id"), F.col("item_code").alias("move_item_code"),
        F.col("log_id").alias("move_log_id"), "issued_qty", F.col("lot_id").alias("move_lot_id"),
    )
    hot = None
    if "line_source" in lines.columns:
        # Every free-text line carries base document 0 and the blank item: one key
        # shared by all of them, spread over buckets instead of one partition.
        hot = (F.col("line_source") == TEXT_LINE_SOURCE,
               (F.col("move_doc_id") == 0) & (F.col("move_item_code") == ""))
    out = left_join(lines, moves, [("base_doc_id", "move_doc_id"), ("item_code", "move_item_code")], hot=hot)
    out = left_join(out, stock, [("move_lot_id", "stock_lot_id"), ("warehouse_code", "stock_warehouse")])
    return out.drop("move_item_code", "stock_warehouse")


def invoice_line_lots(tables: Tables) -> DataFrame:
    """Each printable invoice line with its lot movements, lot number and expiry."""
    return attach_lots(invoice_lines(tables), lot_movements(tables), lot_stock(tables)).select(
        "invoice_id", "line_num", "line_source", "base_doc_id", "item_code", "warehouse_code",
        "move_log_id", "issued_qty", "move_lot_id", "stock_lot_id", "lot_number",
        "lot_attribute", "expiry_date",
    )


def attach_delivered_lots(lines: DataFrame, doc_col: str, item_col: str, *, tables: Tables,
                          lot_by: str = "seq") -> DataFrame:
    """Attach the delivery stock logs of each line's base document and their lots.

    ``lot_by="seq"`` finds the lot by item and lot sequence, ``"id"`` by lot id. Lot lines keep
    their stored sign and zero quantities; a log without lot lines, or a line without logs,
    keeps one row of NULLs. Adds ``dlog_id``, ``log_date``, ``lot_qty``, ``found_lot_id`` and
    ``lot_number`` (plus helper columns).

    Each join starts from the rows reached so far, so that the logs of other documents
    never meet their lots.
    """
    logs = delivery_stock_logs(tables).select(
        F.col("log_id").alias("dlog_id"), F.col("doc_id").alias("dlog_doc_id"),
        F.col("item_code").alias("dlog_item_code"), "log_date",
    )
    lot_lines = tables.stock_log_line.select(
        F.col("log_id").alias("line_log_id"), F.col("item_code").alias("line_item_code"),
        F.col("quantity").alias("lot_qty"), F.col("lot_id").alias("line_lot_id"),
        F.col("lot_seq").alias("line_lot_seq"),
    )
    lots = tables.lot.select(
        F.col("lot_id").alias("found_lot_id"), F.col("item_code").alias("lot_item_code"),
        F.col("lot_seq").alias("found_lot_seq"), "lot_number",
    )
    lot_keys = {"seq": [("line_item_code", "lot_item_code"), ("line_lot_seq", "found_lot_seq")],
                "id": [("line_lot_id", "found_lot_id")]}
    if lot_by not in lot_keys:
        raise ValueError("lot_by must be 'seq' or 'id'")
    rows = left_join(lines, logs, [(doc_col, "dlog_doc_id"), (item_col, "dlog_item_code")])
    rows = left_join(rows, lot_lines, [("dlog_id", "line_log_id")])
    return left_join(rows, lots, lot_keys[lot_by])


def delivered_lots(tables: Tables, *, lot_by: str = "seq") -> DataFrame:
    """Lots shipped for each invoice line through its base delivery's stock logs."""
    lines = tables.invoice_line.select("invoice_id", "line_num", "base_doc_id", "item_code")
    return attach_delivered_lots(lines, "base_doc_id", "item_code", tables=tables, lot_by=lot_by).select(
        "invoice_id", "line_num", F.col("dlog_id").alias("log_id"), "log_date", "lot_qty",
        F.col("found_lot_id").alias("lot_id"), "lot_number",
    )


def delivered_lots_by_id(tables: Tables) -> DataFrame:
    """As :func:`delivered_lots`, finding the lot by its id."""
    return delivered_lots(tables, lot_by="id")


def shipments(tables: Tables) -> DataFrame:
    """Customer shipments per lot line: the ledger behind recall and exposure reports.

    A shipment is a stock-moving log of a delivery (type 15) or an invoice (type 13)
    with its issuing lot lines (quantity < 0); identical repeated lot lines count
    once. The customer, number and date come from the shipping document's header
    (NULL when it is absent).
    """
    logs = tables.stock_log.where(
        (F.col("stock_effect") == STOCK_MOVED) & F.col("apply_type").isin(DELIVERY_DOC, INVOICE_DOC)
    ).select(
        F.col("log_id").alias("ship_log_id"), "apply_type", "doc_id", "log_date",
        F.when(F.col("apply_type") == DELIVERY_DOC, F.lit("delivery")).otherwise(F.lit("invoice")).alias("doc_type"),
    )
    lines = tables.stock_log_line.where(F.col("quantity") < 0).distinct()
    docs = tables.delivery.select(
        F.lit("delivery").alias("hdr_type"), F.col("delivery_id").alias("hdr_id"),
        F.col("delivery_number").alias("doc_number"), F.col("doc_date"), "customer_code",
    ).unionByName(tables.invoice.select(
        F.lit("invoice").alias("hdr_type"), F.col("invoice_id").alias("hdr_id"),
        F.col("invoice_number").alias("doc_number"), F.col("invoice_date").alias("doc_date"),
        "customer_code",
    ))
    return (
        logs.join(lines, F.col("ship_log_id") == F.col("log_id"), "inner")
        .join(docs, (F.col("doc_type") == F.col("hdr_type")) & (F.col("doc_id") == F.col("hdr_id")), "left")
        .select("log_id", "apply_type", "doc_type", "doc_id", "log_date", "item_code", "lot_id",
                "quantity", "doc_number", "doc_date", "customer_code")
    )


def lot_customer_exposure(tables: Tables) -> DataFrame:
    """Per lot: customers and documents reached, quantity shipped, first and last shipment."""
    per_lot = shipments(tables).groupBy(F.col("lot_id").alias("ship_lot_id")).agg(
        F.countDistinct("customer_code").alias("customers"),
        F.countDistinct("doc_type", "doc_id").alias("documents"),
        (-total("quantity")).alias("shipped_qty"),
        F.min("log_date").alias("first_ship"),
        F.max("log_date").alias("last_ship"),
    )
    return tables.lot.select("lot_id", "item_code", "lot_number").join(
        per_lot, F.col("lot_id") == F.col("ship_lot_id"), "left"
    ).select(
        "lot_id", "item_code", "lot_number",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("shipped_qty", F.lit(0)).cast("decimal(38,6)").alias("shipped_qty"),
        "first_ship", "last_ship",
    )


def approx_lot_customers(tables: Tables, lg_size: int = 14) -> DataFrame:
    """Per lot, a HyperLogLog estimate of the distinct customers it reached.

    ``lg_size`` 14 gives an error of about 1%; a sketch of few customers stays small.
    """
    per_lot = shipments(tables).groupBy(F.col("lot_id").alias("ship_lot_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", lg_size)).alias("approx_customers")
    )
    return tables.lot.select("lot_id").join(
        per_lot, F.col("lot_id") == F.col("ship_lot_id"), "left"
    ).select("lot_id", F.coalesce("approx_customers", F.lit(0)).cast("bigint").alias("approx_customers"))


def customer_lot_history(tables: Tables) -> DataFrame:
    """Backward trace: per customer, product and lot, the quantity received and when."""
    per = shipments(tables).where(F.col("customer_code").isNotNull()).groupBy(
        "customer_code", "item_code", "lot_id"
    ).agg(
        (-total("quantity")).alias("shipped_qty"),
        F.min("log_date").alias("first_ship"),
        F.max("log_date").alias("last_ship"),
    )
    lots = tables.lot.select(F.col("lot_id").alias("l_lot_id"), "lot_number")
    return per.join(lots, F.col("lot_id") == F.col("l_lot_id"), "left").select(
        "customer_code", "item_code", "lot_id", "lot_number", "shipped_qty", "first_ship", "last_ship"
    )


def lot_recall(tables: Tables, lots: DataFrame | Iterable[tuple[str, str]]) -> DataFrame:
    """Forward trace for a recall: every shipping document of the given lots.

    ``lots`` holds ``(item_code, lot_number)`` pairs, as a DataFrame or a list; each
    pair selects the lot rows carrying it. One row per lot and document with the
    quantity shipped from that lot.
    """
    listed = not isinstance(lots, DataFrame)
    if listed:
        lots = tables.spark.createDataFrame(list(lots), "item_code string, lot_number string")
    wanted = lots.select(F.col("item_code").alias("want_item"), F.col("lot_number").alias("want_number")).distinct()
    if listed:
        # A list given by the caller is already held in memory: its size is known.
        wanted = F.broadcast(wanted)
    selected = tables.lot.select("lot_id", "item_code", "lot_number").join(
        wanted,
        (F.col("item_code") == F.col("want_item")) & (F.col("lot_number") == F.col("want_number")),
        "left_semi",
    ).select(F.col("lot_id").alias("sel_lot_id"), F.col("item_code").alias("sel_item_code"),
             F.col("lot_number").alias("sel_lot_number"))
    # Only the recalled lots' shipments are aggregated.
    recalled = shipments(tables).join(selected, F.col("lot_id") == F.col("sel_lot_id"), "left_semi")
    per_doc = recalled.groupBy("lot_id", "doc_type", "doc_id").agg(
        F.max("doc_number").alias("doc_number"),
        F.max("doc_date").alias("doc_date"),
        F.max("customer_code").alias("customer_code"),
        (-total("quantity")).alias("shipped_qty"),
    )
    return selected.join(per_doc, F.col("sel_lot_id") == F.col("lot_id"), "inner").select(
        F.col("sel_item_code").alias("item_code"), F.col("sel_lot_number").alias("lot_number"),
        "lot_id", "doc_type", "doc_id", "doc_number", "doc_date", "customer_code", "shipped_qty",
    )


def short_dated_shipments(tables: Tables, min_days: int = 30) -> DataFrame:
    """Shipments of lots with fewer than ``min_days`` left before expiry on the ship date."""
    lots = tables.lot.where(F.col("expiry_date").isNotNull()).select(
        F.col("lot_id").alias("l_lot_id"), "lot_number", "expiry_date"
    )
    return (
        shipments(tables)
        .join(lots, F.col("lot_id") == F.col("l_lot_id"), "inner")
        .withColumn("days_left", days_between(F.col("log_date"), F.col("expiry_date")))
        .where(F.col("days_left") < min_days)
        .groupBy("log_id", "lot_id")
        .agg(
            F.max("apply_type").alias("apply_type"), F.max("doc_id").alias("doc_id"),
            F.min("item_code").alias("item_code"), F.max("lot_number").alias("lot_number"),
            F.max("log_date").alias("log_date"), F.max("expiry_date").alias("expiry_date"),
            F.max("days_left").alias("days_left"), (-total("quantity")).alias("shipped_qty"),
        )
        .select("log_id", "apply_type", "doc_id", "item_code", "lot_id", "lot_number", "log_date",
                "expiry_date", F.col("days_left").cast("int").alias("days_left"), "shipped_qty")
    )


def stock_ledger(tables: Tables) -> DataFrame:
    """Stock-moving logs with every lot line; the warehouse is the log's."""
    logs = tables.stock_log.where(F.col("stock_effect") == STOCK_MOVED).select(
        F.col("log_id").alias("ledger_log_id"), "apply_type", "warehouse_code", "log_date"
    )
    return logs.join(tables.stock_log_line, F.col("ledger_log_id") == F.col("log_id"), "inner").drop("ledger_log_id")


def lot_stock_balance(tables: Tables) -> DataFrame:
    """Received, issued and net quantity of every lot in every warehouse it moved in."""
    q = F.col("quantity")
    return stock_ledger(tables).groupBy("lot_id", "warehouse_code").agg(
        total(F.when(q > 0, q).otherwise(F.lit(0))).alias("received_qty"),
        (-total(F.when(q < 0, q).otherwise(F.lit(0)))).alias("issued_qty"),
    ).select("lot_id", "warehouse_code", "received_qty", "issued_qty",
             (F.col("received_qty") - F.col("issued_qty")).cast("decimal(38,6)").alias("net_qty"))


def lot_mass_balance(tables: Tables) -> DataFrame:
    """Account for everything produced of each lot: shipped, otherwise moved, on hand, missing.

    Shipments are the stock-moving logs of deliveries and invoices, returns taken off. Whatever
    the movements leave beyond the stock that the lot's warehouses list is ``missing_qty``, which
    is negative if more is found than was made. Identical repeated lot lines count once.
    """
    logs = tables.stock_log.where(F.col("stock_effect") == STOCK_MOVED).select(F.col("log_id").alias("moved_log_id"), "apply_type")
    moves = logs.join(tables.stock_log_line.distinct(), F.col("moved_log_id") == F.col("log_id"), "inner")
    q, kind, none = F.col("quantity"), F.col("apply_type"), F.lit(0).cast(SUM)
    shipped = kind.isin(DELIVERY_DOC, INVOICE_DOC)
    per_lot = moves.groupBy(F.col("lot_id").alias("moved_lot_id")).agg(
        total(F.when(kind == RECEIPT_DOC, q)).alias("produced"), (-total(F.when(shipped, q))).alias("shipped"),
        total(F.when(~shipped & (kind != RECEIPT_DOC), q)).alias("other"))
    on_hand = F.aggregate(F.coalesce("warehouses", F.array()), none, lambda sum_, w: (sum_ + F.coalesce(w.on_hand, none)).cast(SUM))
    sums = [F.coalesce(c, none).cast(SUM).alias(f"{c}_qty") for c in ("produced", "shipped", "other")]
    missing = F.col("produced_qty") - F.col("shipped_qty") + F.col("other_qty") - F.col("on_hand_qty")
    return tables.lot.select("lot_id", "item_code", "lot_number", on_hand.alias("on_hand_qty")).join(
        per_lot, F.col("lot_id") == F.col("moved_lot_id"), "left"
    ).select("lot_id", "item_code", "lot_number", *sums, "on_hand_qty").withColumn("missing_qty", missing.cast(SUM))


def month_end_stock(tables: Tables, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Stock of every product and warehouse at the end of each month that is over at ``as_of``.

    ``closing_qty`` counts all movements posted before the month's end; ``booked_qty`` only those
    also entered by then, which is what the books showed at the time. A movement changes the
    one from its posting month on, the other from the later of posting and entry month on.
    Changes are summed per month first; each month with a change then covers the months up
    to the next change, so the calendar has no gaps and nothing is joined to it.
    """
    when = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    last_month = F.add_months(F.trunc(when, "month"), -1)
    logs = tables.stock_log.where((F.col("stock_effect") == STOCK_MOVED) & F.col("log_date").isNotNull()).select(
        F.col("log_id").alias("moved_log_id"), "warehouse_code",
        F.trunc("log_date", "month").alias("posted"), F.trunc(F.greatest("log_date", "created_at"), "month").alias("entered"),
        F.col("created_at").isNotNull().alias("is_entered"))
    moves = logs.join(tables.stock_log_line, F.col("moved_log_id") == F.col("log_id"), "inner")
    none = F.lit(0).cast("decimal(19,6)")

    def change(month: str, closing: Column, booked: Column) -> Column:
        return F.struct(F.col(month).alias("month"), closing.alias("closing"), booked.alias("booked"))

    q = F.col("quantity")
    changes = F.when(~F.col("is_entered"), F.array(change("posted", q, none))).when(
        F.col("posted") == F.col("entered"), F.array(change("posted", q, q))).otherwise(
        F.array(change("posted", q, none), change("entered", none, q)))
    monthly = moves.select("item_code", "warehouse_code", F.explode(changes).alias("c")).groupBy(
        "item_code", "warehouse_code", F.col("c.month").alias("month")
    ).agg(total("c.closing").alias("closing"), total("c.booked").alias("booked"))
    in_order = Window.partitionBy("item_code", "warehouse_code").orderBy("month")
    until = F.least(F.add_months(F.lead("month").over(in_order), -1), last_month)
    return monthly.select(
        "item_code", "warehouse_code", "month", F.sum("closing").over(in_order).cast(SUM).alias("closing_qty"),
        F.sum("booked").over(in_order).cast(SUM).alias("booked_qty"), until.alias("until"),
    ).where(F.col("month") <= F.col("until")).select(
        "item_code", "warehouse_code", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "closing_qty", "booked_qty")


def expired_stock_on_hand(tables: Tables, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Warehouse holdings of lots whose expiry date lies before ``as_of``."""
    when = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    return (
        tables.lot.where(F.col("expiry_date") < when)
        .select("lot_id", "item_code", "lot_number", "expiry_date", F.explode("warehouses").alias("w"))
        .where(F.col("w.on_hand") > 0)
        .select("lot_id", "item_code", "lot_number", "expiry_date",
                F.col("w.warehouse_code").alias("warehouse_code"), F.col("w.on_hand").alias("on_hand"),
                days_between(F.col("expiry_date"), when).cast("int").alias("days_expired"))
    )
