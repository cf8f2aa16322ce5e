"""Helpers shared by the tests: test-data location, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLE_NAMES = (
    "sales_order", "sales_order_line", "delivery", "delivery_line", "invoice", "invoice_line", "invoice_text_place",
    "stock_log", "stock_log_line", "lot", "business_partner", "item", "code_list",
)
PACKAGE_DIR = Path(__file__).resolve().parent.parent / "salesflow"


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.01``, ``odd``...) under ``$TEST_DATA_DIR``."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / name)


def sql_for(query: str) -> str | None:
    """The reference SQL stored beside a query's code, if there is one."""
    found = list(PACKAGE_DIR.rglob(f"{query}.sql"))
    return found[0].read_text() if found else None


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset; otherwise a short description."""
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"
