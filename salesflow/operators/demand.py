"""Demand forecast per product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import as_of_column, total
from salesflow.operators.invoices import HIDDEN_ITEMS
from salesflow.schema import SUM
from salesflow.sources.tables import Tables

PERIOD_DAYS = 28
# Numbers of past periods whose mean may be the forecast, and the past periods it is tried on.
MEANS_OF = (1, 2, 3, 4, 6, 9, 12)
TRIED_ON = 6


def demand_forecast(tables: Tables, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Quantity of every product that customers will be invoiced in the 28 days from ``as_of``.

    The forecast is the mean of a product's last periods of 28 days. How many of them is
    learned from the invoices themselves: each number in ``MEANS_OF`` forecasts the last
    ``TRIED_ON`` periods from those before them, and the one with the smallest squared error over
    all products is used. Periods before the first invoice don't count. Invoices of
    ``as_of`` or later are never read; returns can't make a forecast negative.
    """
    when = as_of_column(as_of)
    invoices = tables.invoice.where(F.col("invoice_date") < when).select(F.col("invoice_id").alias("h_id"), "invoice_date")
    lines = tables.invoice_line.where(F.col("item_code").isNotNull() & ~F.col("item_code").isin(*HIDDEN_ITEMS)).distinct()
    ago = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), when)
    period = F.floor((ago - 1) / (PERIOD_DAYS * 86_400_000_000)).cast("int")
    per_period = lines.join(invoices, F.col("invoice_id") == F.col("h_id"), "inner").groupBy(
        "item_code", period.alias("period")).agg(total("quantity").alias("quantity"))
    # One value per period that any forecast or trial looks at, the latest first.
    reach = TRIED_ON + max(MEANS_OF)
    products = per_period.groupBy("item_code").agg(
        F.max("period").alias("first_period"),
        *(F.coalesce(F.sum(F.when(F.col("period") == p, F.col("quantity"))), F.lit(0)).cast(SUM).alias(f"q{p}") for p in range(reach)))

    def mean(start: int, periods: int) -> Column:
        values = sum((F.col(f"q{p}").cast("double") for p in range(start, start + periods)), F.lit(0.0))
        return F.greatest(values / periods, F.lit(0.0))

    # A number is tried where the history is long enough for all of its trials.
    errors = [F.sum(sum(F.pow(mean(t + 1, n) - F.col(f"q{t}").cast("double"), 2) for t in range(TRIED_ON))) for n in MEANS_OF]
    tried = [F.when(F.max("first_period") > TRIED_ON + n, F.struct(F.round(error, 3).alias("error"), F.lit(n).alias("n")))
             for n, error in zip(MEANS_OF, errors)]
    best = products.agg(F.coalesce(F.array_min(F.array_compact(F.array(*tried)))["n"], F.lit(1)).alias("n"))
    forecast = F.coalesce(*(F.when(F.col("n") == n, mean(0, n)) for n in MEANS_OF))
    return products.withColumn("n", best.scalar()).select("item_code", F.col("q0").alias("last_qty"), forecast.alias("forecast_qty"))
