"""Built-in column expressions used across the reports.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays inside
whole-stage code generation and never crosses into Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schema import SUM

# Product print rank on the invoice report: the empty code first among specials,
# then pallets, then packaging, everything else 0.
EMPTY_ITEM_RANK = 2
PALLET_CODES = ("PAL", "PALPROD")
PALLET_RANK = 3
PACKAGING_PREFIX = "EMB"
PACKAGING_RANK = 4


def product_order(item_code: Column) -> Column:
    """Print rank of a product code; the first rule that holds wins."""
    return (
        F.when(item_code == "", F.lit(EMPTY_ITEM_RANK))
        .when(item_code.isin(*PALLET_CODES), F.lit(PALLET_RANK))
        .when(item_code.startswith(PACKAGING_PREFIX), F.lit(PACKAGING_RANK))
        .otherwise(F.lit(0))
        .cast("int")
    )


def ref_key(customer_ref: Column) -> Column:
    """Matching key of a purchase reference.

    Trailing blanks are removed and the text upper-cased; leading blanks count. An
    empty result is NULL so that blank references never match each other.
    """
    trimmed = F.rtrim(customer_ref)
    return F.when(trimmed != "", F.upper(trimmed))


def as_of_column(as_of: dt.datetime | dt.date | str | None) -> Column:
    """A zone-free timestamp literal for ``as_of``; ``None`` is the reader's local clock.

    The literal is built from text and cast, so it does not shift with the session
    time zone and folds to a constant that reaches the Parquet scan.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, dt.datetime):
        text = as_of.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(as_of, dt.date):
        text = f"{as_of.isoformat()} 00:00:00"
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def cutoff_column(as_of: dt.datetime | dt.date | str | Column | None, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months, clamped to month end, time kept."""
    base = as_of if isinstance(as_of, Column) else as_of_column(as_of)
    return F.timestamp_add("MONTH", F.lit(-int(months)), base)


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def total(col: Column | str) -> Column:
    """Exact decimal sum, widened to ``decimal(38,6)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM)
