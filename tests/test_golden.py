"""A hand-worked case: every expected row below was derived by hand from the rules
of the sales trace and the billing dataset, not from running the code."""

from __future__ import annotations

import pytest
from salesflow.operators import orders
from tests.builders import dec, make_tables

AS_OF = "2023-08-31 00:00:00"  # six months back clamps to 2023-02-28 00:00:00


@pytest.fixture(scope="module")
def golden(spark):
    # Every customer, contact, reference and code below is made up for the test.
    W1 = "W1"
    return make_tables(
        spark,
        sales_order=[
            dict(order_id=1, order_number=101, customer_code="C1", canceled="N", doc_status="O", customer_ref="PO-1"),
            dict(order_id=2, order_number=102, customer_code="C1", canceled="N", doc_status="O"),
            dict(order_id=3, order_number=103, customer_code="C1", canceled="N", doc_status="C", customer_ref="PO-3"),
            dict(order_id=4, order_number=104, customer_code="C1", canceled="N", doc_status="C", customer_ref=""),
            dict(order_id=5, order_number=105, customer_code="C1", canceled="Y", doc_status="O", customer_ref="PO-5"),
            dict(order_id=6, order_number=106, customer_code="C1", canceled="N", doc_status="C", customer_ref="PO-6"),
            dict(order_id=7, order_number=107, customer_code="C1", canceled=None, doc_status="O"),
        ],
        sales_order_line=[
            dict(order_id=1, line_num=0, item_code="A", description="a", ship_date="2023-08-01", quantity=12,
                 warehouse_code=W1, target_doc_id=11),
            dict(order_id=1, line_num=1, item_code="PAL", description="p", ship_date="2023-08-01", quantity=1,
                 warehouse_code=W1, target_doc_id=11),
            dict(order_id=2, line_num=0, item_code="A", description="a", ship_date="2023-12-01", quantity=5,
                 warehouse_code=W1, base_doc_id=9),
            dict(order_id=2, line_num=1, item_code="B", description="b", ship_date="2023-02-28", quantity=5,
                 warehouse_code=W1),
            dict(order_id=3, line_num=0, item_code="B", description="b", ship_date="2023-03-01", quantity=7,
                 warehouse_code=W1, target_doc_id=13),
            dict(order_id=3, line_num=1, item_code="A", description="a", ship_date="2023-03-01", quantity=1,
                 warehouse_code=W1, base_doc_id=9),
            dict(order_id=4, line_num=0, item_code="A", description="a", ship_date="2023-08-01", quantity=1, warehouse_code=W1),
            dict(order_id=5, line_num=0, item_code="A", description="a", ship_date="2023-08-01", quantity=1, warehouse_code=W1),
            dict(order_id=6, line_num=0, item_code="A", description="a", ship_date="2023-08-01", quantity=1, warehouse_code=W1),
            dict(order_id=7, line_num=0, item_code="A", description="a", ship_date="2023-08-01", quantity=1, warehouse_code=W1),
        ],
        delivery=[dict(delivery_id=11, delivery_number=211, customer_code="C1", canceled="N"),
                  dict(delivery_id=12, delivery_number=212, customer_code="C1", canceled="N"),
                  dict(delivery_id=13, delivery_number=213, customer_code="C1", canceled="N")],
        delivery_line=[
            dict(delivery_id=11, line_num=0, base_doc_id=1, item_code="A", quantity=10, warehouse_code=W1),
            dict(delivery_id=11, line_num=1, base_doc_id=1, item_code="PAL", quantity=1, warehouse_code=W1),
            dict(delivery_id=12, line_num=0, base_doc_id=1, item_code="A", quantity=2, warehouse_code=W1),
            dict(delivery_id=13, line_num=0, base_doc_id=3, item_code="B", quantity=7, warehouse_code=W1),
        ],
        invoice=[
            dict(invoice_id=21, invoice_number=321, customer_code="C1", customer_name="N1", customer_ref="PO-1",
                 contact_id=501, text_lines=["Keep cold"]),
            dict(invoice_id=22, invoice_number=322, customer_code="C1", customer_name="N1", customer_ref="po-3 "),
            dict(invoice_id=23, invoice_number=323, customer_code="C2", customer_name="N2", customer_ref="PO-3"),
            dict(invoice_id=24, invoice_number=324, customer_code="CX", customer_name="NX", customer_ref=""),
        ],
        invoice_line=[
            dict(invoice_id=21, line_num=0, base_doc_id=11, item_code="A", quantity=10, price=2.5, line_total=25,
                 warehouse_code=W1),
            dict(invoice_id=21, line_num=1, base_doc_id=11, item_code="PAL", quantity=1, price=8, line_total=8,
                 warehouse_code=W1),
            dict(invoice_id=21, line_num=2, item_code="R-O", quantity=1, price=0.02, line_total=0.02, warehouse_code=W1),
            dict(invoice_id=22, line_num=1, base_doc_id=13, item_code="B", quantity=7, price=3, line_total=21,
                 warehouse_code=W1),
        ],
        stock_log=[
            dict(log_id=31, doc_id=11, item_code="A", log_date="2023-08-01", stock_effect=1, defined_qty=10, apply_type=15),
            dict(log_id=32, doc_id=13, item_code="B", log_date="2023-03-01", stock_effect=1, defined_qty=7, apply_type=15),
            dict(log_id=33, doc_id=13, item_code="B", log_date="2023-01-15", stock_effect=1, defined_qty=50, apply_type=20),
        ],
        stock_log_line=[
            dict(log_id=31, item_code="A", quantity=-6, lot_id=41, lot_seq=1),
            dict(log_id=31, item_code="A", quantity=-4, lot_id=42, lot_seq=2),
            dict(log_id=32, item_code="B", quantity=-7, lot_id=43, lot_seq=1),
            dict(log_id=32, item_code="B", quantity=0, lot_id=44, lot_seq=2),
            dict(log_id=33, item_code="B", quantity=50, lot_id=44, lot_seq=2),
        ],
        lot=[
            dict(lot_id=41, item_code="A", lot_seq=1, lot_number="LA1", warehouses=[(W1, dec(1))]),
            dict(lot_id=42, item_code="A", lot_seq=2, lot_number="LA2", warehouses=[]),
            dict(lot_id=43, item_code="B", lot_seq=1, lot_number="LB1", warehouses=[(W1, dec(1))]),
            dict(lot_id=44, item_code="B", lot_seq=2, lot_number="LB2", warehouses=[(W1, dec(1))]),
        ],
        business_partner=[dict(customer_code="C1", customer_name="N1", card_type="C", contacts=[(501, "Ann")]),
                          dict(customer_code="C2", customer_name="N2", card_type="C")],
        item=[dict(item_code=c, item_name=c or "blank", batch_managed="Y")
              for c in ["A", "B", "PAL", "", "EMB-X", "R-O"]],
    )


def _trace(rows):
    return sorted(
        (r.order_number, r.delivery_number, r.invoice_number, r.lot_number, r.customer_code,
         r.delivered_qty, r.invoiced_qty, r.lot_qty, r.order_status)
        for r in rows
    )


def test_cutoff_is_strict_and_clamped(golden):
    lines = orders.open_order_lines(golden, AS_OF).collect()
    assert {(r.order_id, r.item_code) for r in lines} == {(1, "A"), (2, "A")}
    later = orders.open_order_lines(golden, "2023-08-31 00:00:01").collect()
    assert {(r.order_id, r.item_code) for r in later} == {(1, "A"), (2, "A")}
    earlier = orders.open_order_lines(golden, "2023-08-27 00:00:00").collect()
    assert (2, "B") in {(r.order_id, r.item_code) for r in earlier}
