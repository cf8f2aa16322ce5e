"""Property tests against brute-force versions written directly from the definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesflow.operators import orders, sales
from tests.builders import make_tables

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
CODES = ["A", "B", "C", "D", "E", "F"]


def walk(links: dict[str, str | None], start: str) -> tuple[str, int, str]:
    """Follow base links one product at a time, exactly as defined."""
    cur, depth, seen = start, 0, {start}
    while True:
        base = links[cur]
        if base is None:
            return cur, depth, "root"
        if base not in links:
            return cur, depth, "missing"
        if base == cur:
            return cur, depth, "self"
        if base in seen:
            return cur, depth, "cycle"
        cur, depth = base, depth + 1
        seen.add(cur)


line = st.tuples(
    st.sampled_from(["C1", "C2"]),                        # customer
    st.sampled_from(["P1", "P2"]),                        # product
    st.integers(0, 5),                                    # invoice day offset
    st.integers(1, 4),                                    # line number
    st.integers(1, 9),                                    # price
)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_price_history_matches_brute_force(spark, rows):
    base = dt.datetime(2026, 3, 1, 8, 0)
    invoices, lines = {}, []
    for i, (cust, prod, day, num, price) in enumerate(rows):
        inv_id = 100 + day * 2 + (cust == "C2")
        invoices[inv_id] = dict(invoice_id=inv_id, invoice_number=inv_id, customer_code=cust, customer_name=cust,
                                invoice_date=base + dt.timedelta(days=day), bill_address="a",
                                invoice_total=0, tax_total=0)
        lines.append(dict(invoice_id=inv_id, line_num=num, item_code=prod, quantity=1, price=price,
                          line_total=price, warehouse_code="W"))
    tables = make_tables(spark, invoice=list(invoices.values()), invoice_line=lines)
    got = sorted((r.customer_code, r.item_code, r.invoice_id, r.line_num, r.price, r.previous_price)
                 for r in sales.customer_price_history(tables).collect())
    unique = {(ln["invoice_id"], ln["line_num"], ln["item_code"], Decimal(ln["price"])) for ln in lines}
    seqs: dict[tuple, list] = {}
    for inv_id, num, prod, price in unique:
        inv = invoices[inv_id]
        seqs.setdefault((inv["customer_code"], prod), []).append((inv["invoice_date"], inv_id, num, price))
    want = []
    for (cust, prod), seq in seqs.items():
        seq.sort()
        prev = None
        for _, inv_id, num, price in seq:
            want.append((cust, prod, inv_id, num, price, prev))
            prev = price
    assert _norm(got) == _norm(want)


def _norm(rows):
    return sorted((a, b, c, d, Decimal(e).normalize(), None if f is None else Decimal(f).normalize())
                  for a, b, c, d, e, f in rows)


@SETTINGS
@given(st.text(alphabet="ab ABx-1", max_size=6), st.integers(0, 3), st.booleans())
def test_reference_keys_ignore_case_and_trailing_blanks(spark, ref, pad, upper):
    variant = (ref.upper() if upper else ref.lower()) + " " * pad
    tables = make_tables(spark, sales_order=[dict(order_id=1, order_number=1, customer_code="C", customer_ref=ref)],
                         invoice=[dict(invoice_id=2, invoice_number=2, customer_code="D", customer_ref=variant,
                                       customer_name="d", bill_address="a", invoice_total=0, tax_total=0)])
    keys = {r.doc_kind: r.ref_key for r in orders.reference_keys(tables).collect()}
    assert keys["order"] == keys["invoice"]
    assert (keys["order"] is None) == (ref.rstrip(" ") == "")


movement = st.tuples(
    st.integers(0, 3),                                    # day
    st.integers(1, 6),                                    # log id
    st.sampled_from(["W1", "W2"]),                        # warehouse
    st.integers(1, 4),                                    # lot
    st.integers(-5, 5),                                   # quantity
    st.sampled_from([15, 13, 59]),                        # document type
)


def fefo_brute_force(logs, lines, lot_rows):
    """Direct definition: compare every shipment with every other lot of its product."""
    ledger = []
    for (log_id, day, wh, atype) in logs:
        for (l_log, item, qty, lot) in lines:
            if l_log == log_id:
                ledger.append((day, log_id, wh, atype, item, lot, qty))
    expiry = {lot: exp for lot, _, exp in lot_rows}
    lot_item = {lot: item for lot, item, _ in lot_rows}
    out = {}
    for (day, log_id, wh, atype, item, lot, qty) in ledger:
        if qty >= 0 or atype not in (15, 13) or expiry.get(lot) is None:
            continue
        older = 0
        for other, exp in expiry.items():
            if exp is None or lot_item[other] != item or not exp < expiry[lot]:
                continue
            bal = sum(q for (d, lid, w, _, _, lt, q) in ledger
                      if lt == other and w == wh and (d, lid) < (day, log_id))
            older += bal > 0
        if older:
            out[(log_id, lot)] = max(out.get((log_id, lot), 0), older)
    return out


@SETTINGS
@given(st.lists(movement, min_size=1, max_size=30),
       st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=4, max_size=4))
def test_fefo_matches_brute_force(spark, moves, expiry_days):
    from salesflow.operators.fefo import fefo_violations

    base = dt.datetime(2026, 5, 1)
    logs = {}
    for day, log_id, wh, _lot, _qty, atype in moves:
        logs.setdefault(log_id, (log_id, day, wh, atype))
    lines = [(log_id, "P", qty, lot) for day, log_id, wh, lot, qty, atype in moves]
    lot_rows = [(lot, "P", None if e is None else base + dt.timedelta(days=30 + e))
                for lot, e in zip(range(1, 5), expiry_days)]
    tables = make_tables(
        spark,
        stock_log=[dict(log_id=lid, doc_id=lid, apply_type=atype, doc_line=0, item_code="P", item_name="p",
                        doc_qty=0, defined_qty=1, stock_effect=1, warehouse_code=wh,
                        log_date=base + dt.timedelta(days=day), created_at=base)
                   for lid, day, wh, atype in logs.values()],
        stock_log_line=[dict(log_id=lid, item_code=item, quantity=qty, lot_id=lot, lot_seq=lot)
                        for lid, item, qty, lot in lines],
        lot=[dict(lot_id=lot, item_code=item, lot_seq=lot, lot_number=f"L{lot}", mfg_date=base, expiry_date=exp)
             for lot, item, exp in lot_rows],
    )
    got = {(r.log_id, r.lot_id): r.older_lots for r in fefo_violations(tables).collect()}
    want = fefo_brute_force(list(logs.values()), lines, lot_rows)
    assert got == want
