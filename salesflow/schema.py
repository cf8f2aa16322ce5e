"""Declared schemas of the thirteen ERP extracts.

Every table is read with exactly these columns and types. Money and quantities are
``decimal(19,6)``, times are timestamps without zone, document ids are 64-bit.
All fields are nullable: the extracts promise non-null keys, but the loader does
not rely on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 6)
SUM = T.DecimalType(38, 6)
TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDER = _struct(
    ("order_id", LONG), ("order_number", LONG), ("customer_code", STR), ("doc_date", TS),
    ("canceled", STR), ("doc_status", STR), ("customer_ref", STR), ("comments", STR),
    ("updated_at", TS),
)

SALES_ORDER_LINE = _struct(
    ("order_id", LONG), ("line_num", INT), ("item_code", STR), ("description", STR),
    ("quantity", MONEY), ("price", MONEY), ("warehouse_code", STR), ("ship_date", TS),
    ("target_doc_id", LONG), ("base_doc_id", LONG),
)

DELIVERY = _struct(
    ("delivery_id", LONG), ("delivery_number", LONG), ("customer_code", STR),
    ("doc_date", TS), ("canceled", STR),
)

DELIVERY_LINE = _struct(
    ("delivery_id", LONG), ("line_num", INT), ("base_doc_id", LONG), ("base_line", INT),
    ("item_code", STR), ("quantity", MONEY), ("warehouse_code", STR),
)

INVOICE = _struct(
    ("invoice_id", LONG), ("invoice_number", LONG), ("invoice_date", TS),
    ("customer_code", STR), ("customer_name", STR), ("parent_customer_code", STR),
    ("contact_id", LONG), ("terms_id", INT), ("pay_to_code", STR), ("bill_address", STR),
    ("ship_address", STR), ("shipping_id", INT), ("customer_ref", STR),
    ("tax_total", MONEY), ("invoice_total", MONEY), ("route_code", STR),
    ("text_lines", T.ArrayType(STR, True)),
)

INVOICE_LINE = _struct(
    ("invoice_id", LONG), ("line_num", INT), ("base_doc_id", LONG), ("base_line", INT),
    ("item_code", STR), ("description", STR), ("quantity", MONEY), ("price", MONEY),
    ("line_total", MONEY), ("warehouse_code", STR),
)

INVOICE_TEXT_PLACE = _struct(("invoice_id", LONG), ("line_pos", INT), ("after_line_num", INT))

STOCK_LOG = _struct(
    ("log_id", LONG), ("doc_id", LONG), ("apply_type", INT), ("doc_line", INT),
    ("item_code", STR), ("item_name", STR), ("doc_qty", MONEY), ("defined_qty", MONEY),
    ("stock_effect", INT), ("warehouse_code", STR), ("log_date", TS), ("created_at", TS),
)

STOCK_LOG_LINE = _struct(
    ("log_id", LONG), ("item_code", STR), ("quantity", MONEY), ("lot_id", LONG),
    ("lot_seq", LONG),
)

LOT = _struct(
    ("lot_id", LONG), ("item_code", STR), ("lot_seq", LONG), ("lot_number", STR),
    ("lot_attribute", STR), ("mfg_date", TS), ("expiry_date", TS),
    ("warehouses", T.ArrayType(_struct(("warehouse_code", STR), ("on_hand", MONEY)), True)),
)

BUSINESS_PARTNER = _struct(
    ("customer_code", STR), ("customer_name", STR), ("card_type", STR),
    ("language_code", INT), ("phone1", STR), ("phone2", STR), ("chain", STR),
    ("parent_code", STR),
    ("contacts", T.ArrayType(_struct(("contact_id", LONG), ("contact_name", STR)), True)),
)

ITEM = _struct(
    ("item_code", STR), ("item_name", STR), ("foreign_name", STR), ("packaging_code", STR),
    ("dozens", MONEY), ("units", MONEY), ("barcode", STR), ("base_item_code", STR),
    ("batch_managed", STR),
)

CODE_LIST = _struct(("list_name", STR), ("code", STR), ("name", STR))

# Table name -> declared schema. The name is also the file or directory name under
# a company's data root.
TABLES: dict[str, T.StructType] = {
    "sales_order": SALES_ORDER,
    "sales_order_line": SALES_ORDER_LINE,
    "delivery": DELIVERY,
    "delivery_line": DELIVERY_LINE,
    "invoice": INVOICE,
    "invoice_line": INVOICE_LINE,
    "invoice_text_place": INVOICE_TEXT_PLACE,
    "stock_log": STOCK_LOG,
    "stock_log_line": STOCK_LOG_LINE,
    "lot": LOT,
    "business_partner": BUSINESS_PARTNER,
    "item": ITEM,
    "code_list": CODE_LIST,
}


# Hand-typed code columns that identify master data and take part in joins. With
# ``normalize_codes`` they are compared the way a case-insensitive collation that
# ignores trailing blanks would compare them.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_order": ("customer_code",),
    "sales_order_line": ("item_code", "warehouse_code"),
    "delivery": ("customer_code",),
    "delivery_line": ("item_code", "warehouse_code"),
    "invoice": ("customer_code", "parent_customer_code", "pay_to_code", "route_code"),
    "invoice_line": ("item_code", "warehouse_code"),
    "invoice_text_place": (),
    "stock_log": ("item_code", "warehouse_code"),
    "stock_log_line": ("item_code",),
    "lot": ("item_code",),
    "business_partner": ("customer_code", "parent_code"),
    "item": ("item_code", "packaging_code", "base_item_code"),
    "code_list": ("code",),
}


def strip_nullability(dtype: T.DataType) -> T.DataType:
    """Return ``dtype`` with every field, element and value marked nullable."""
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(strip_nullability(dtype.keyType), strip_nullability(dtype.valueType), True)
    return dtype


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """List the declared columns that are missing or typed differently in ``actual``.

    Nullability is ignored (Parquet readers mark everything nullable); extra columns
    in ``actual`` are reported too, since a changed extract should be noticed.
    """
    found = {f.name: strip_nullability(f.dataType) for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != strip_nullability(f.dataType):
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    for name in found:
        if name not in declared.fieldNames():
            problems.append(f"undeclared column {name}")
    return problems
