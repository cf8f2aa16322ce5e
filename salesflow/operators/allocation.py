"""Stock on hand against what is ordered, and against what will sell before it expires."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import as_of_column, days_between, total
from salesflow.functions.running import exact_share, running_total
from salesflow.operators.orders import backorders
from salesflow.operators.recalls import issued_lots
from salesflow.schema import SUM
from salesflow.sources.tables import Tables

# Orders and lots whose quantities are matched together, on average.
PART_ROWS = 1000


def stock_on_hand(lots: DataFrame) -> DataFrame:
    """Positive stock per lot and warehouse, as the lots list it."""
    held = lots.select("lot_id", "item_code", "lot_number", "expiry_date", F.explode("warehouses").alias("w"))
    return held.where((F.col("w.on_hand") > 0) & F.col("w.warehouse_code").isNotNull()).groupBy(
        "lot_id", "item_code", "lot_number", "expiry_date", F.col("w.warehouse_code").alias("warehouse_code")
    ).agg(total("w.on_hand").alias("on_hand"))


def stock_allocation(tables: Tables, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Which lots each open order line takes from, and what it will lack.

    Within a product and warehouse, lines are served by ship date, order and line number, from
    the lots that expire first. Lots expired at ``as_of`` serve nobody. A line takes one row
    per lot, and one without a lot for what is missing.

    Lines and lots are laid end to end as stretches of one quantity axis; where a line's
    stretch meets a lot's, it takes from it. The axis is cut into parts of about ``PART_ROWS``
    stretches, so one product in demand is matched by many tasks.
    """
    when = as_of_column(as_of)
    keys = ["item_code", "warehouse_code"]
    lines = backorders(tables, as_of, "warehouse_code").withColumn("ship_day", F.to_date("ship_date"))
    lines = running_total(lines, keys, "ship_day", ["ship_date", "order_id", "line_num"], "open_qty", "upto")
    usable = stock_on_hand(tables.lot.where(F.col("expiry_date").isNull() | (F.col("expiry_date") > when)))
    lots = usable.withColumn("last_day", F.coalesce(F.to_date("expiry_date"), F.lit(dt.date(9999, 12, 31))))
    lots = running_total(lots, keys, "last_day", [F.col("expiry_date").asc_nulls_last(), "lot_id"], "on_hand", "upto")

    line = F.struct("order_id", "line_num", "ship_date")
    lot = F.struct("lot_id", "lot_number")
    stretches = lines.select(*keys, F.col("open_qty").alias("size"), "upto", line.alias("line"), F.lit(None).alias("lot")).unionByName(
        lots.select(*keys, F.col("on_hand").alias("size"), "upto", F.lit(None).alias("line"), lot.alias("lot")))
    wanted = F.sum(F.when(F.col("line").isNotNull(), F.col("size"))).cast(SUM)
    axes = stretches.groupBy(F.col("item_code").alias("x_item"), F.col("warehouse_code").alias("x_warehouse")).agg(
        wanted.alias("wanted"), F.ceil(F.count("*") / PART_ROWS).alias("parts")
    ).where(F.col("wanted").isNotNull()).withColumn("width", F.ceil(F.col("wanted") / F.col("parts")).cast("decimal(38,0)"))
    start, end = (F.col("upto") - F.col("size")).cast(SUM), F.least("upto", "wanted")
    on_axis = stretches.join(
        axes, F.col("item_code").eqNullSafe(F.col("x_item")) & F.col("warehouse_code").eqNullSafe(F.col("x_warehouse")), "inner"
    ).where(start < F.col("wanted"))
    first = F.call_function("div", start, F.col("width"))
    last = F.call_function("div", (end - F.lit("0.000001").cast("decimal(7,6)")).cast(SUM), F.col("width"))
    cut = on_axis.select(*keys, "line", "lot", "width", end.alias("end"), F.explode(F.sequence(first, last)).alias("part")).select(
        *keys, "line", "lot", "part", (F.col("part") * F.col("width")).cast(SUM).alias("part_start"),
        F.least("end", ((F.col("part") + 1) * F.col("width")).cast(SUM)).alias("end"))

    # From the far end of a part, the stretch seen last covers everything down to the next end.
    down = Window.partitionBy(*keys, "part").orderBy(F.desc("end"))
    seen = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = cut.select(
        *keys, F.last("line", ignorenulls=True).over(seen).alias("line"), F.last("lot", ignorenulls=True).over(seen).alias("lot"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.col("part_start"))).cast(SUM).alias("taken"))
    return met.where(F.col("taken") > 0).groupBy("line", "lot", *keys).agg(total("taken").alias("quantity")).select(
        "line.order_id", "line.line_num", "lot.lot_id", *keys, "line.ship_date", "lot.lot_number", "quantity")


def expiry_forecast(tables: Tables, as_of: dt.datetime | str | None = None, days: int = 90) -> DataFrame:
    """How much of each lot on hand will expire unsold if shipping goes on as in the last ``days``.

    Lots of one product and warehouse sell one after another, first expiring first, and all that
    is sold by a lot's expiry date cannot exceed the rate times the days left. What is sold
    up to a lot is therefore all stock up to it, less the largest excess met on the way. The
    excess is compared per expiry day, so no product's lots need to be in one task.
    """
    when = as_of_column(as_of)
    since = when - F.make_dt_interval(F.lit(int(days)))
    shipped = issued_lots(tables).where((F.col("log_date") >= since) & (F.col("log_date") < when)).groupBy(
        F.col("item_code").alias("s_item"), F.col("warehouse_code").alias("s_warehouse")).agg(total("issued_qty").alias("shipped"))
    stock = stock_on_hand(tables.lot.where(F.col("expiry_date") >= when)).withColumn("days_left", days_between(when, F.col("expiry_date")))

    # Quantities below are multiplied by ``days``, so that the rate stays exact.
    keys = ["item_code", "warehouse_code", "days_left"]
    by_day = Window.partitionBy(*keys[:2]).orderBy("days_left")
    per_day = stock.groupBy(*keys).agg(total("on_hand").alias("held")).join(
        shipped, (F.col("item_code") == F.col("s_item")) & (F.col("warehouse_code") == F.col("s_warehouse")), "left"
    ).select(*keys, "held", (F.coalesce("shipped", F.lit(0)) * F.col("days_left")).cast(SUM).alias("can_sell"),
             F.sum("held").over(by_day).cast(SUM).alias("upto_day"))
    lack = (F.col("can_sell") - F.col("upto_day") * days).cast(SUM)
    per_day = per_day.withColumn("lack", lack).select(
        *(F.col(c).alias(f"d_{c}") for c in keys), "can_sell", (F.col("upto_day") - F.col("held")).cast(SUM).alias("before_day"),
        F.coalesce(F.min("lack").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(SUM).alias("earlier_lack"))
    same_day = F.lit(True)
    for c in keys:
        same_day = same_day & (F.col(c) == F.col(f"d_{c}"))
    in_day = Window.partitionBy(*keys).orderBy("expiry_date", "lot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = stock.withColumn("in_day", F.sum("on_hand").over(in_day)).join(per_day, same_day, "inner")

    def sold(upto: Column) -> Column:
        all_of_it = (upto * days).cast(SUM)
        none = F.lit(0).cast(SUM)
        return (all_of_it + F.least(none, F.col("earlier_lack"), (F.col("can_sell") - all_of_it).cast(SUM))).cast(SUM)

    upto = (F.col("before_day") + F.col("in_day")).cast(SUM)
    unsold = (F.col("on_hand") * days - sold(upto) + sold((upto - F.col("on_hand")).cast(SUM))).cast(SUM)
    return rows.select(
        "lot_id", "warehouse_code", "item_code", "lot_number", "expiry_date", F.col("days_left").cast("int").alias("days_left"),
        "on_hand", exact_share(unsold, F.lit(1).cast(SUM), F.lit(int(days)).cast(SUM), decimals=3).alias("unsold_qty"))
