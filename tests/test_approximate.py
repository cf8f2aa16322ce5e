"""Approximate reports against their exact counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.operators import lots, sales
from salesflow.sources.tables import Tables
from tests.support import data_dir


def test_lot_customer_estimates_are_close(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    exact = {r.lot_id: r.customers for r in lots.lot_customer_exposure(tables).collect()}
    approx = {r.lot_id: r.approx_customers for r in lots.approx_lot_customers(tables).collect()}
    assert exact.keys() == approx.keys()
    close = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all((approx[k] == 0) == (n == 0) for k, n in exact.items())


def test_lead_time_quantiles_rank_within_one_percent(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    got = {r.item_code: r for r in sales.approx_lead_time_quantiles(tables).collect()}
    deliveries = tables.delivery.select(F.col("delivery_id").alias("d"), F.col("doc_date").alias("dd"))
    orders = tables.sales_order.select(F.col("order_id").alias("o"), F.col("doc_date").alias("od"))
    sample = (tables.sales_order_line.where(F.col("target_doc_id").isNotNull())
              .join(deliveries, F.col("target_doc_id") == F.col("d"))
              .join(orders, F.col("order_id") == F.col("o"))
              .select("item_code", F.datediff(F.to_date("dd"), F.to_date("od")).alias("days")).toPandas())
    for item, days in sample.groupby("item_code", dropna=False)["days"]:
        values = sorted(days)
        n = len(values)
        row = got[None if item != item else item]
        assert row.lines == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (item, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
