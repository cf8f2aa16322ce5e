"""FEFO check: shipments that used a lot while an earlier-expiring lot was in stock.

For every shipment (an issuing ledger row of a delivery or invoice) the report
counts the other lots of the same product, expiring strictly earlier, whose
balance in the shipment's warehouse was positive just before it. The ledger is
ordered by (posting date, log id).

Comparing each shipment with every lot of its product would pair a best-selling
product's shipments with all of its lots. Instead:

1. Each lot's balance per warehouse becomes events: +1 when it turns positive,
   -1 when it stops being positive (running sums per lot, chunked by day).
2. The count for a shipment is the sum of events of its product and warehouse
   that happened before it and belong to lots with a lower expiry rank: a
   two-dimensional dominance sum. Expiry ranks are split into dyadic blocks; each
   event goes to one block per level and each shipment asks at most one block
   per level, so the work is (events + shipments) x log(distinct expiries).
3. Within a block the time sweep is a running sum chunked by posting day: one
   summary row per block and day carries the total of earlier days, and a window
   over a single day adds that day's earlier events.

Every window is bounded by one lot's movements in a day, the days of a lot or a
block, or one block's movements in a day - never a whole product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.lots import DELIVERY_DOC, INVOICE_DOC, stock_ledger
from salesflow.sources.tables import Tables

_QUERY, _EVENT = 0, 1


def _lot_events(ledger: DataFrame) -> DataFrame:
    """+1/-1 events when a lot's balance in a warehouse turns positive / non-positive.

    An event at time t changes the state seen by shipments strictly after t.
    """
    points = ledger.groupBy("lot_id", "warehouse_code", "log_date", "log_id").agg(F.sum("quantity").alias("net"))
    points = points.withColumn("day", F.to_date("log_date"))
    daily = points.groupBy("lot_id", "warehouse_code", "day").agg(F.sum("net").alias("day_net"))
    by_day = Window.partitionBy("lot_id", "warehouse_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = daily.withColumn("opening", F.coalesce(F.sum("day_net").over(by_day), F.lit(0))).select(
        F.col("lot_id").alias("o_lot"), F.col("warehouse_code").alias("o_wh"), F.col("day").alias("o_day"), "opening"
    )
    in_day = Window.partitionBy("lot_id", "warehouse_code", "day").orderBy("log_date", "log_id")
    running = (
        points.join(opening, (F.col("lot_id") == F.col("o_lot")) & (F.col("warehouse_code") == F.col("o_wh"))
                    & (F.col("day") == F.col("o_day")), "inner")
        .withColumn("after", F.col("opening") + F.sum("net").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("positive", F.col("after") > 0)
        .withColumn("was_positive", F.coalesce(F.lag("positive").over(in_day), F.col("opening") > 0))
    )
    sign = (F.when(F.col("positive") & ~F.col("was_positive"), 1)
            .when(~F.col("positive") & F.col("was_positive"), -1))
    return running.select("lot_id", "warehouse_code", "log_date", "log_id", "day", sign.alias("sign")).where(
        F.col("sign").isNotNull())


def _ranked(values: DataFrame) -> DataFrame:
    """Dense 0-based rank of each expiry among the expiries seen for its product, and
    the number of dyadic levels that product needs (the bit length of its top rank)."""
    w = Window.partitionBy("r_item").orderBy("r_expiry")
    ranked = values.distinct().withColumn("rank", (F.dense_rank().over(w) - 1).cast("long"))
    top = F.max("rank").over(Window.partitionBy("r_item"))
    return ranked.withColumn("levels", F.length(F.bin(top)))


def fefo_violations(tables: Tables) -> DataFrame:
    """Shipments made while an earlier-expiring lot of the product was in stock there."""
    ledger = stock_ledger(tables)
    lots = tables.lot.where(F.col("expiry_date").isNotNull()).select(
        F.col("lot_id").alias("l_lot_id"), F.col("item_code").alias("lot_item"), F.col("expiry_date")
    )
    ships = (
        ledger.where((F.col("quantity") < 0) & F.col("apply_type").isin(DELIVERY_DOC, INVOICE_DOC))
        .join(lots, F.col("lot_id") == F.col("l_lot_id"), "inner")
        .select("log_id", "lot_id", "item_code", "warehouse_code", "log_date", "expiry_date")
        .distinct()
        .withColumn("day", F.to_date("log_date"))
    )
    events = _lot_events(ledger).join(lots, F.col("lot_id") == F.col("l_lot_id"), "inner").select(
        F.col("lot_item").alias("item_code"), "warehouse_code", "log_date", "log_id", "day", "expiry_date", "sign"
    )

    # Ranks cover every lot's (product, expiry) and every shipment's (product, expiry),
    # a superset of the values compared, so rank order is expiry order.
    ranks = _ranked(
        lots.select(F.col("lot_item").alias("r_item"), F.col("expiry_date").alias("r_expiry"))
        .unionByName(ships.select(F.col("item_code").alias("r_item"), F.col("expiry_date").alias("r_expiry")))
    )
    def with_rank(df: DataFrame) -> DataFrame:
        return df.join(ranks, (F.col("item_code") == F.col("r_item")) & (F.col("expiry_date") == F.col("r_expiry")),
                       "inner").drop("r_item", "r_expiry")

    level = F.explode(F.sequence(F.lit(0), F.col("levels") - 1)).alias("level")
    # Each event sits in one block per level: ranks [b * 2^l, (b + 1) * 2^l).
    ev = with_rank(events).select("item_code", "warehouse_code", "log_date", "log_id", "day", "sign", "rank",
                                  "levels").select("*", level)
    ev = ev.select("item_code", "warehouse_code", "level", F.expr("shiftright(rank, level)").alias("block"),
                   "day", "log_date", "log_id", F.lit(_EVENT).alias("kind"), F.col("sign").alias("value"),
                   F.lit(None).cast("long").alias("q_lot"))
    # A shipment of rank q asks the blocks covering ranks [0, q): one per set bit of q.
    # It is identified by its product, warehouse, log and lot.
    qs = with_rank(ships)
    asks = qs.select("item_code", "warehouse_code", "day", "log_date", "log_id", "lot_id", "rank",
                     "levels").select("*", level).where(
        F.expr("shiftright(rank, level) & 1") == 1
    ).select("item_code", "warehouse_code", "level", (F.expr("shiftright(rank, level)") - 1).alias("block"),
             "day", "log_date", "log_id", F.lit(_QUERY).alias("kind"), F.lit(0).alias("value"),
             F.col("lot_id").alias("q_lot"))

    rows = ev.unionByName(asks)
    block = ["item_code", "warehouse_code", "level", "block"]
    carried = (
        rows.groupBy(*block, "day").agg(F.sum("value").alias("day_total"))
        .withColumn("before_day", F.coalesce(
            F.sum("day_total").over(Window.partitionBy(*block).orderBy("day")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(*[F.col(c).alias(f"c_{c}") for c in block], F.col("day").alias("c_day"), "before_day")
    )
    # Shipments sort before events of the same instant, so only earlier events count.
    in_day = (Window.partitionBy(*block, "day").orderBy("log_date", "log_id", "kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    answered = (
        rows.withColumn("running", F.sum("value").over(in_day)).where(F.col("kind") == _QUERY)
        .join(carried, [F.col(c) == F.col(f"c_{c}") for c in block] + [F.col("day") == F.col("c_day")], "inner")
        .groupBy(F.col("item_code").alias("a_item"), F.col("warehouse_code").alias("a_wh"),
                 F.col("log_id").alias("a_log"), F.col("q_lot").alias("a_lot"))
        .agg(F.sum(F.col("before_day") + F.col("running")).alias("older"))
    )
    key = [("item_code", "a_item"), ("warehouse_code", "a_wh"), ("log_id", "a_log"), ("lot_id", "a_lot")]
    return (
        qs.join(answered, [F.col(a) == F.col(b) for a, b in key], "inner")
        .where(F.col("older") > 0)
        .groupBy("log_id", "lot_id")
        .agg(F.min("item_code").alias("item_code"), F.min("warehouse_code").alias("warehouse_code"),
             F.min("log_date").alias("log_date"), F.min("expiry_date").alias("expiry_date"),
             F.max("older").cast("bigint").alias("older_lots"))
    )


def fefo_violations_by_day(tables: Tables) -> DataFrame:
    """Number of FEFO violations per product, warehouse and day of shipping."""
    return fefo_violations(tables).groupBy("item_code", "warehouse_code", F.to_date("log_date").alias("day")).agg(
        F.count("*").alias("violations"))
