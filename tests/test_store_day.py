"""A day's inputs worked into the store, against plain-Python steps in the same order."""

import os

import pytest

from storeledger.plans import reports, store_day
from storeledger.sources.versions import current_folder, publish, versions
from tests import brute


def _rows(spark, path, table):
    return spark.read.parquet(f"{path}/{table}.parquet").collect()


def _plain_day(spark, path):
    """Orders, their lines and the stock as one change after the other leaves them."""
    lines = {r.order_detail_id: r.asDict() for r in _rows(spark, path, "order_details")}
    orders = {r.order_id: r.asDict() for r in _rows(spark, path, "purchase_orders")}
    last_order, last_line = max(orders), max(lines)
    for c in sorted(_rows(spark, path, "quantity_changes"), key=lambda c: c.change_id):
        if c.order_detail_id in lines and c.new_quantity is not None and c.new_quantity >= 0:
            lines[c.order_detail_id]["quantity"] = c.new_quantity

    removals = _rows(spark, path, "removals")
    gone = {k: {r[k] for r in removals} - {None} for k in ("customer_id", "order_id", "product_id")}
    gone["order_id"] |= {i for i, o in orders.items() if o["customer_id"] in gone["customer_id"]}
    orders = {i: o for i, o in orders.items() if i not in gone["order_id"]}
    lines = {i: r for i, r in lines.items() if r["order_id"] not in gone["order_id"] and r["product_id"] not in gone["product_id"]}
    customers = {r.customer_id for r in _rows(spark, path, "customers")} - gone["customer_id"]
    products = {r.product_id: (r.price, r.stock) for r in _rows(spark, path, "products") if r.product_id not in gone["product_id"]}

    requests = sorted((r.asDict() for r in _rows(spark, path, "order_requests")), key=lambda r: r["request_id"])
    outcomes, filled, stock = brute.place_serial(requests, customers, products, last_order, "complete")
    placed = {request: order for request, status, order, _ in outcomes if status == "placed"}
    by_id = {r["request_id"]: r for r in requests}
    for request, order in placed.items():
        orders[order] = {"customer_id": by_id[request]["customer_id"], "total_amount": 0}
    for request, _, product, quantity, _ in sorted(filled, key=lambda f: (f[0], f[1])):
        if request in placed:
            last_line += 1
            order = placed[request]
            lines[last_line] = {"order_id": order, "product_id": product, "quantity": quantity}
            orders[order]["total_amount"] += products[product][0] * quantity

    refused = {r for r, status, _, _ in outcomes if status == "rejected"}
    events = {e.order_detail_id: e for e in _rows(spark, path, "line_events")}
    for e in sorted(events.values(), key=lambda e: (e.ingested_at, e.order_detail_id)):
        fits = e.product_id is None or (stock.get(e.product_id) is not None and stock[e.product_id] >= e.quantity)
        if e.quantity < 0 or e.subtotal < 0 or e.order_detail_id in lines or e.order_id not in orders or not fits:
            continue
        lines[e.order_detail_id] = e.asDict()
        if e.product_id is not None:
            stock[e.product_id] -= e.quantity
    return orders, lines, stock, refused


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_day_equals_plain_steps(spark, root, scratch, table):
    path = os.path.join(root, table)
    orders, lines, stock, refused = _plain_day(spark, path)
    got = store_day.run_store_day(spark, path, out_dir=scratch).collect()
    sizes = {}
    for line in lines.values():
        n, units = sizes.get(line["order_id"], (0, 0))
        sizes[line["order_id"]] = (n + 1, units + (line["quantity"] or 0))
    want = [(i, o["customer_id"], o["total_amount"], *sizes.get(i, (0, 0))) for i, o in orders.items()]
    assert sorted((r.order_id, r.customer_id, r.total_amount, r.lines, r.units) for r in got) == sorted(want)

    new = current_folder(spark, scratch)
    assert {r.product_id: r.stock for r in _rows(spark, new, "products")} == stock
    assert {r.order_detail_id for r in _rows(spark, new, "order_details")} == set(lines)
    refusals = _rows(spark, new, "refusals")
    assert {r.row_key for r in refusals if r.step == "order_requests"} == refused
    assert all(r.reason for r in refusals)

    spent = {}
    for o in orders.values():
        if o["total_amount"] is not None:
            spent[o["customer_id"]] = spent.get(o["customer_id"], 0) + o["total_amount"]
    for row in reports.top_customers(spark, new).collect():
        assert row.total_spent == spent[row.customer_id]


def test_a_stopped_run_leaves_the_old_version(spark, root, scratch, monkeypatch):
    path = os.path.join(root, "sf0.001")
    store_day.run_store_day(spark, path, out_dir=scratch)
    old = current_folder(spark, scratch)
    written = []

    def stop_midway(df, folder, name, **kw):
        if len(written) == 2:
            raise OSError("disk lost")
        written.append(name)
        return df.write.parquet(f"{folder}/{name}.parquet")

    monkeypatch.setattr("storeledger.sources.versions.write_table", stop_midway)
    with pytest.raises(OSError, match="disk lost"):
        publish(spark, scratch, {t: spark.range(1) for t in ("customers", "products", "purchase_orders")})
    assert current_folder(spark, scratch) == old
    assert versions(spark, scratch).count() == 1
    assert reports.top_customers(spark, old).count() == 3
