"""Build small typed table bundles from Python rows for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salesflow import schema as S
from salesflow.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.000001"))


def _row(name: str, values: dict) -> tuple:
    out = []
    for field in S.TABLES[name].fields:
        v = values.get(field.name)
        if v is not None and field.dataType == S.MONEY:
            v = dec(v)
        if v is not None and field.dataType == S.TS and isinstance(v, str):
            v = ts(v)
        out.append(v)
    return tuple(out)


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A bundle whose tables hold the given rows; unnamed columns and tables are empty."""
    frames = {}
    for name, schema in S.TABLES.items():
        data = [_row(name, r) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, None, frames=frames)
