"""Loading: declared schemas are enforced and missing tables fail loudly."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesflow.operators.checks import input_profile
from salesflow.schema import TABLES
from salesflow.sources.tables import MissingTable, SchemaMismatch, Tables, invoice_headers
from tests.support import data_dir


def _copy_root(scratch: str, without: str) -> str:
    """A writable copy of the sample tables but for one."""
    root = Path(scratch, "company")
    root.mkdir()
    for table in Path(data_dir("sf0.001")).glob("*.parquet"):
        if table.stem != without:
            shutil.copyfile(table, root / table.name)
    return str(root)


def test_headers_have_declared_columns(spark):
    df = invoice_headers(Tables(spark, data_dir("sf0.001")))
    assert df.columns == [f for f in TABLES["invoice"].fieldNames() if f != "text_lines"]


def test_table_with_changed_type_is_rejected(spark, scratch):
    root = f"{scratch}/company"
    bad = Tables(spark, data_dir("sf0.001")).invoice.withColumn("invoice_number", F.col("invoice_number").cast("string"))
    bad.write.parquet(f"{root}/invoice")
    with pytest.raises(SchemaMismatch, match="invoice_number"):
        Tables(spark, root).invoice


def test_table_with_missing_column_is_rejected(spark, scratch):
    root = f"{scratch}/company"
    Tables(spark, data_dir("sf0.001")).item.drop("barcode").write.parquet(f"{root}/item")
    with pytest.raises(SchemaMismatch, match="barcode"):
        Tables(spark, root).item


def test_table_rewritten_without_a_column_is_rejected(spark, scratch):
    item = Tables(spark, data_dir("sf0.001")).item
    item.write.parquet(f"{scratch}/item")
    assert Tables(spark, scratch).item.columns == item.columns
    item.drop("barcode").write.mode("overwrite").parquet(f"{scratch}/item")
    with pytest.raises(SchemaMismatch, match="barcode"):
        Tables(spark, scratch).item


def test_missing_table_is_reported(spark, scratch):
    with pytest.raises(MissingTable):
        Tables(spark, f"{scratch}/nowhere").lot


def test_layout_points_tables_elsewhere(spark, scratch):
    root = _copy_root(scratch, without="lot")
    shutil.copyfile(f"{data_dir('sf0.001')}/lot.parquet", f"{scratch}/lots-elsewhere.parquet")
    tables = Tables(spark, root, layout={"lot": f"{scratch}/lots-elsewhere.parquet"})
    assert tables.lot.count() == Tables(spark, data_dir("sf0.001")).lot.count()


def test_profile_fails_on_missing_table_and_flags_bad_schema(spark, scratch):
    root = _copy_root(scratch, without="code_list")
    with pytest.raises(MissingTable):
        input_profile(spark, root).collect()
    spark.read.parquet(f"{data_dir('sf0.001')}/code_list.parquet").withColumn("code", F.lit(1)).write.parquet(f"{root}/code_list")
    rows = {r.table_name: r for r in input_profile(spark, root).collect()}
    assert rows["code_list"].schema_ok is False
    assert rows["invoice"].schema_ok is True


def test_normalized_codes_match_across_case_and_trailing_blanks(spark):
    from tests.builders import make_tables

    # Made-up codes for the test.
    rows = dict(
        invoice=[dict(invoice_id=1, invoice_number=1, customer_code="c1 ", customer_name="n", bill_address="a",
                      invoice_total=0, tax_total=0, route_code="r01")],
        business_partner=[dict(customer_code="C1", customer_name="n", card_type="C")],
        code_list=[dict(list_name="route", code="R01", name="North")],
    )
    from salesflow.operators.invoices import invoice_context

    exact = make_tables(spark, **rows)
    assert invoice_context(exact).count() == 0
    loose = Tables(spark, None, frames={n: exact.table(n) for n in TABLES}, normalize_codes=True)
    got = invoice_context(loose).collect()
    assert [(r.customer_code, r.route_name) for r in got] == [("C1", "North")]
