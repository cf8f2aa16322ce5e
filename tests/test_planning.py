"""Cases, lot amounts, recalls, allocation and forecasts against plain versions and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from salesflow.functions.running import exact_share
from salesflow.operators import allocation
from salesflow.operators.allocation import expiry_forecast, stock_allocation
from salesflow.operators.cases import document_cases
from salesflow.operators.demand import demand_forecast
from salesflow.operators.orders import backorders
from salesflow.operators.recalls import invoice_lot_amounts, issued_lots, recall_notices
from salesflow.sources.tables import Tables
from tests.builders import make_tables, ts
from tests.support import data_dir

AS_OF = "2026-07-01 00:00:00"
SAMPLES = ("sf0.001", "odd")


def _rounded(value: Fraction, places: int) -> Decimal:
    with localcontext(prec=60):
        quotient = Decimal(value.numerator) / Decimal(value.denominator)
        return quotient.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_shares_are_rounded_once(spark):
    # 0.0000015 and -0.0000015 lie exactly between two results.
    rows = [("0.000003", "1", "2"), ("-0.000003", "1", "2"), ("-9.990000", "2", "3"), ("1234567.890123", "999999.999999", "1000000"), (None, "1", "2")]
    df = spark.createDataFrame(rows, "a string, b string, c string").select(*(F.col(c).cast("decimal(38,6)").alias(c) for c in "abc"))
    for r in df.withColumn("s", exact_share(F.col("a"), F.col("b"), F.col("c"))).collect():
        assert r.s == (None if r.a is None else _rounded(Fraction(r.a) * Fraction(r.b) / Fraction(r.c), 6))


@pytest.mark.parametrize("sample", SAMPLES)
def test_cases_are_the_connected_documents(spark, sample):
    tables = Tables(spark, data_dir(sample))
    documents = {(k, r[0]) for k, t in enumerate((tables.sales_order, tables.delivery, tables.invoice)) for r in t.select(t.columns[0]).collect()}
    case = {d: d for d in documents}

    def first(d):
        while case[d] != d:
            d = case[d]
        return d

    links = [((0, r[0]), (1, r[1])) for r in tables.delivery_line.select("base_doc_id", "delivery_id").collect()]
    links += [((0, r[0]), (1, r[1])) for r in tables.sales_order_line.select("order_id", "target_doc_id").collect()]
    links += [((1, r[0]), (2, r[1])) for r in tables.invoice_line.select("base_doc_id", "invoice_id").collect()]
    for a, b in links:
        if a in documents and b in documents:
            low, high = sorted((first(a), first(b)))
            case[high] = low
    sizes = Counter(map(first, documents))
    names = ("order", "delivery", "invoice")
    want = {(names[d[0]], d[1], names[first(d)[0]], first(d)[1], sizes[first(d)]) for d in documents}
    got = document_cases(tables).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_a_case_holds_a_long_chain_and_stays_apart_from_equal_ids(spark):
    n = 40  # orders and deliveries in turn, each linked to the next
    tables = make_tables(
        spark,
        sales_order=[dict(order_id=k) for k in range(n + 1)],
        delivery=[dict(delivery_id=k) for k in range(n)],
        invoice=[dict(invoice_id=5)],
        delivery_line=[dict(delivery_id=k, base_doc_id=k) for k in range(n)] * 2,
        sales_order_line=[dict(order_id=k + 1, target_doc_id=k) for k in range(n)] + [dict(order_id=1, target_doc_id=999)],
        invoice_line=[dict(invoice_id=5, base_doc_id=None), dict(invoice_id=6, base_doc_id=3)],
    )
    got = Counter(tuple(r)[2:] for r in document_cases(tables).collect())
    assert got == {("order", 0, 2 * n + 1): 2 * n + 1, ("invoice", 5, 1): 1}


@pytest.mark.parametrize("sample", SAMPLES)
def test_lot_amounts_follow_the_shipped_quantities(spark, sample):
    tables = Tables(spark, data_dir(sample))
    issued = defaultdict(Counter)
    for r in issued_lots(tables).collect():
        issued[r.apply_type, r.doc_id, r.doc_line, r.issued_item][r.lot_id] += r.issued_qty
    want = Counter()
    for line in tables.invoice_line.distinct().collect():
        keys = [(15, line.base_doc_id, line.base_line, line.item_code), (13, line.invoice_id, line.line_num, line.item_code)]
        lots = sum((issued[k] for k in keys if None not in k and k in issued), Counter())
        whole, upto = sum(lots.values()), Decimal(0)
        if not lots:
            want[line.invoice_id, line.line_num, line.item_code, None, line.quantity, line.line_total] += 1
        for lot in sorted(lots):
            part = [
                _rounded(Fraction(v) * Fraction(upto + lots[lot]) / Fraction(whole), 6) - _rounded(Fraction(v) * Fraction(upto) / Fraction(whole), 6)
                for v in (line.quantity, line.line_total)]
            want[line.invoice_id, line.line_num, line.item_code, lot, *part] += 1
            upto += lots[lot]
    got = Counter((r.invoice_id, r.line_num, r.item_code, r.lot_id, r.quantity, r.amount) for r in invoice_lot_amounts(tables).collect())
    assert got == want


def test_a_notice_names_contacts_shipments_and_credit(spark):
    def log(log_id, kind, doc, line, item="P"):
        return dict(log_id=log_id, apply_type=kind, doc_id=doc, doc_line=line, item_code=item, stock_effect=1, log_date="2026-06-01", warehouse_code="W")

    tables = make_tables(
        spark,
        lot=[dict(lot_id=1, item_code="P", lot_number="L1"), dict(lot_id=2, item_code="P", lot_number="L2")],
        stock_log=[log(10, 15, 50, 0), log(11, 13, 71, 3), log(12, 15, 51, 0)],
        stock_log_line=[dict(log_id=g, item_code="P", lot_id=lot, quantity=q) for g, lot, q in [(10, 1, -1), (10, 2, -2), (11, 1, -4), (12, 1, -5)]],
        delivery=[dict(delivery_id=50, delivery_number=500, customer_code="A"), dict(delivery_id=51, delivery_number=510, customer_code="?")],
        invoice=[dict(invoice_id=70, invoice_number=7, customer_code="A", invoice_date="2026-06-02", bill_address="old"),
                 dict(invoice_id=71, invoice_number=8, customer_code="A", invoice_date="2026-06-03", bill_address="new")],
        invoice_line=[dict(invoice_id=70, line_num=0, item_code="P", base_doc_id=50, base_line=0, quantity=3, line_total=10),
                      dict(invoice_id=71, line_num=3, item_code="P", quantity=4, line_total=8),
                      dict(invoice_id=71, line_num=4, item_code="P", quantity=9, line_total=99)],
        business_partner=[dict(customer_code="A", customer_name="n", phone1="1", contacts=[(1, "x"), (2, None), (3, "b"), (4, "x")])],
    )
    known, stranger = sorted(recall_notices(tables, [("P", "L1"), ("P", "L1")]).collect(), key=lambda r: r.customer_code, reverse=True)
    assert (known.customer_code, known.customer_name, known.contact_names, known.bill_address) == ("A", "n", ["x", "b", "x"], "new")
    assert [(s.doc_type, s.doc_id, int(s.shipped_qty)) for s in known.shipments] == [("delivery", 50, 1), ("invoice", 71, 4)]
    assert known.credit_amount == Decimal("3.333333") + 8
    assert (stranger.customer_name, stranger.contact_names, stranger.bill_address, stranger.credit_amount) == (None, [], None, 0)
    assert recall_notices(tables, [("P", "?")]).count() == 0


@pytest.mark.parametrize("part_rows", [1000, 3])
@pytest.mark.parametrize("sample", SAMPLES)
def test_lines_take_the_lots_that_expire_first(spark, sample, part_rows, monkeypatch):
    monkeypatch.setattr(allocation, "PART_ROWS", part_rows)
    tables = Tables(spark, data_dir(sample))
    stock = defaultdict(list)
    for r in tables.lot.collect():
        held = Counter()
        for w in r.warehouses or []:
            if w.on_hand and w.on_hand > 0 and w.warehouse_code is not None:
                held[w.warehouse_code] += w.on_hand
        if r.expiry_date is None or r.expiry_date > ts(AS_OF):
            for warehouse, quantity in held.items():
                stock[r.item_code, warehouse].append([r.expiry_date or dt.datetime.max, r.lot_id, quantity])
    want = set()
    for line in sorted(backorders(tables, AS_OF, "warehouse_code").collect(), key=lambda r: (r.ship_date, r.order_id, r.line_num)):
        missing = line.open_qty
        for lot in sorted(stock[line.item_code, line.warehouse_code]):
            taken = min(missing, lot[2])
            if taken:
                want.add((line.order_id, line.line_num, lot[1], taken))
                next(x for x in stock[line.item_code, line.warehouse_code] if x[1] == lot[1])[2] -= taken
                missing -= taken
        if missing:
            want.add((line.order_id, line.line_num, None, missing))
    got = [(r.order_id, r.line_num, r.lot_id, r.quantity) for r in stock_allocation(tables, AS_OF).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {lot is None for _, _, lot, _ in want} == {True, False}


@pytest.mark.parametrize("sample", SAMPLES)
def test_lots_sell_one_after_another_until_they_expire(spark, sample):
    tables, days, now = Tables(spark, data_dir(sample)), 90, ts(AS_OF)
    shipped = Counter()
    for r in issued_lots(tables).where(F.col("log_date").isNotNull()).collect():
        if now - dt.timedelta(days) <= r.log_date < now:
            shipped[r.item_code, r.warehouse_code] += r.issued_qty
    stock = defaultdict(lambda: defaultdict(Decimal))
    for r in tables.lot.where(F.col("expiry_date").isNotNull()).collect():
        for w in r.warehouses or []:
            if r.expiry_date >= now and w.on_hand and w.on_hand > 0 and w.warehouse_code is not None:
                stock[r.item_code, w.warehouse_code][r.expiry_date, r.lot_id] += w.on_hand
    want = set()
    for key, lots in stock.items():
        sold = Fraction(0)
        for (expiry, lot_id), held in sorted(lots.items()):
            most = Fraction(shipped[key]) * (expiry.date() - now.date()).days / days
            upto = min(sold + Fraction(held), most)
            want.add((lot_id, key[1], held, _rounded(Fraction(held) - (upto - sold), 3)))
            sold = upto
    got = [(r.lot_id, r.warehouse_code, r.on_hand, r.unsold_qty) for r in expiry_forecast(tables, AS_OF, days).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("as_of", [AS_OF, "2026-03-01 12:00:00"])
def test_forecast_beats_the_last_period_and_never_looks_ahead(spark, as_of):
    tables, now = Tables(spark, data_dir("sf0.01")), F.lit(as_of).cast("timestamp_ntz")
    dated = tables.invoice_line.where("item_code <> 'R-O'").distinct().join(tables.invoice.select("invoice_id", "invoice_date"), "invoice_id")
    coming = dated.where((F.col("invoice_date") >= now) & (F.col("invoice_date") < now + F.expr("INTERVAL 28 DAYS")))
    actual = {r[0]: float(r[1]) for r in coming.groupBy("item_code").agg(F.sum("quantity")).collect()}
    rows = demand_forecast(tables, as_of).collect()
    errors = [sum((float(r[c]) - actual.get(r.item_code, 0)) ** 2 for r in rows) for c in ("forecast_qty", "last_qty")]
    assert errors[0] < 0.8 * errors[1]
    assert all(r.forecast_qty >= 0 for r in rows)
    past = tables.with_frames(invoice=tables.invoice.where(F.col("invoice_date") < now))
    assert sorted(demand_forecast(past, as_of).collect()) == sorted(rows)


def test_forecast_of_a_short_history(spark):
    tables = make_tables(
        spark,
        invoice=[dict(invoice_id=1, invoice_date="2026-06-30 23:59:59"), dict(invoice_id=2, invoice_date="2026-06-02"), dict(invoice_id=3, invoice_date=AS_OF)],
        invoice_line=[dict(invoice_id=k, line_num=n, item_code=i, quantity=q) for k, n, i, q in [
            (1, 0, "A", 4), (1, 0, "A", 4), (2, 0, "B", 5), (1, 1, "C", -3), (3, 0, "D", 9), (1, 2, "R-O", 1), (1, 3, None, 1), (9, 0, "E", 1)]])
    got = {r.item_code: (int(r.last_qty), r.forecast_qty) for r in demand_forecast(tables, AS_OF).collect()}
    assert got == {"A": (4, 4.0), "B": (0, 0.0), "C": (-3, 0.0)}
