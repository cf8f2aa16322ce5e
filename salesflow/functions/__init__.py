"""Column expressions shared by the operators: keys, ranks, dates and sums."""

from salesflow.functions.columns import (
    as_of_column,
    cutoff_column,
    days_between,
    product_order,
    ref_key,
    total,
)
from salesflow.functions.joins import left_join, spread_join

__all__ = [
    "as_of_column",
    "cutoff_column",
    "days_between",
    "left_join",
    "product_order",
    "ref_key",
    "spread_join",
    "total",
]
