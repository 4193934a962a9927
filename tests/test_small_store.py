"""Hand-worked results on a small made-up store: 3 products, 3 customers, 4 orders, 6 lines."""


import datetime as dt
import decimal

import pytest

from storeledger.operators import changes, quality, reports
from storeledger.sources.schemas import SCHEMAS

D = decimal.Decimal
# product_id: (name, category, price, stock)
PRODUCTS = {1: ("lamp", "home", D("40"), 9), 2: ("rug", "home", D("25"), 4), 3: ("pen", "office", D("1.5"), 100)}
# order_id: (customer_id, date, total_amount, (product, quantity) of each line)
ORDERS = {
    11: (1, "2024-01-10", "90", [(1, 1), (2, 2)]),
    12: (2, "2024-02-03", "6", [(3, 4)]),
    13: (1, "2024-02-20", "80", [(1, 2)]),
    14: (2, "2024-03-01", "30", [(3, 2), (2, 1)]),
}


@pytest.fixture(scope="module")
def store(spark):
    products = spark.createDataFrame([(p, *row) for p, row in PRODUCTS.items()], SCHEMAS["products"])
    # Made-up contact details for the three customers.
    customers = spark.createDataFrame(
        [(c, f"cust{c}", f"555000{c}", f"cust{c}@example.com", f"{c} Example Road", dt.datetime(2024, 1, 1))
         for c in range(1, 4)],
        SCHEMAS["customers"],
    )
    orders, lines, n = [], [], 0
    for oid, (cid, day, total, items) in ORDERS.items():
        orders.append((oid, cid, dt.date.fromisoformat(day), D(total), f"{cid} Example Road"))
        for pid, qty in items:
            n += 1
            lines.append((n, oid, pid, qty, PRODUCTS[pid][2] * qty))
    return {
        "products": products,
        "customers": customers,
        "purchase_orders": spark.createDataFrame(orders, SCHEMAS["purchase_orders"]),
        "order_details": spark.createDataFrame(lines, SCHEMAS["order_details"]),
    }


def _t(store):
    return store["customers"], store["purchase_orders"], store["order_details"], store["products"]


def test_reports(store):
    c, o, d, p = _t(store)
    history = reports.order_history(c, o, d, p, customer_id=1).collect()
    assert len(history) == 3 and sum(r.quantity for r in history) == 5
    assert [tuple(r) for r in reports.most_purchased_product(d, p).collect()] == [("pen", 6)]
    assert [(r.customer_name, r.total_spent) for r in reports.top_customers(c, o, 3).collect()] == [
        ("cust1", D("170.00")), ("cust2", D("36.00"))]
    assert [tuple(r) for r in reports.nth_priciest(p, 2).collect()] == [("home", 2, "rug", D("25.00"))]
    spent = {r.customer_id: r.total_spent for r in reports.customer_total_spent(c, o).collect()}
    assert spent == {1: D("170.00"), 2: D("36.00"), 3: D("0.00")}


def test_rollups_and_neighbours(store):
    c, o, d, p = _t(store)
    leaf = {(r.customer_name, r.product_name): r for r in reports.purchase_rollup(c, o, d, p).collect()}
    assert len(leaf) == 4
    row = leaf[("cust1", "lamp")]
    assert (row.quantity, row.subtotal, row.grand_total) == (3, D("120.00"), D("170.00"))
    totals = reports.purchase_rollup_totals(c, o, d, p).collect()
    assert len(totals) == 7
    overall = [r for r in totals if r.level == 2][0]
    assert (overall.quantity, overall.subtotal, overall.grand_total) == (12, D("204.00"), D("326.00"))
    near = {r.order_id: (r.previous_order_amount, r.next_order_amount) for r in reports.order_neighbours(o).collect()}
    assert near == {11: (None, D("80.00")), 13: (D("90.00"), None), 12: (None, D("30.00")), 14: (D("6.00"), None)}
    assert [r.order_id for r in reports.reconcile_order_totals(o, d).collect()] == [14]


def test_monthly_pivot(store):
    c, o, d, p = _t(store)
    got = {r.product_name: [int(r[c]) for c in reports.PIVOT_COLUMNS]
           for r in reports.monthly_pivot(o, d, p, "2024-03-15").collect()}
    assert got == {"lamp": [0, 0, 0, 90, 80, 0], "rug": [0, 0, 0, 90, 0, 30], "pen": [0, 0, 0, 0, 6, 30]}


def test_changes(spark, store):
    c, o, d, p = _t(store)
    change = spark.createDataFrame([(1, 1, 10, None)], SCHEMAS["quantity_changes"])
    amended = {r.order_detail_id: r for r in changes.amend_quantities(d, change).tables["order_details"].collect()}
    assert amended[1].quantity == 10 and amended[1].subtotal == D("40.00")
    event = spark.createDataFrame(
        [(7, 15, 2, 1, D("25"), dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1))], SCHEMAS["line_events"]
    )
    moved = {r.product_id: r.stock for r in changes.stock_after_movements(p, event).collect()}
    assert moved[2] == 3
    removal = spark.createDataFrame([(1, 1, None, None, None)], SCHEMAS["removals"])
    left = changes.remove_rows(removal, customers=c, orders=o, lines=d, kinds=("customer",)).tables
    assert (left["customers"].count(), left["purchase_orders"].count(), left["order_details"].count()) == (2, 2, 3)
    assert quality.check_data_quality({"customers": c, "products": p, "purchase_orders": o, "order_details": d}).count() == 0
