"""Values of quantity changes against a plain search for the last price."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from storeledger.plans import changes


def _plain(changes_, lines, orders):
    dates = {o.order_id: o.order_date for o in orders if o.order_date is not None}
    once = {r.order_detail_id: r for r in lines}
    sales = {}
    for r in once.values():
        if (r.quantity or 0) > 0 and r.subtotal is not None and r.order_id in dates and r.product_id is not None:
            sales.setdefault(r.product_id, []).append((dates[r.order_id], r.order_detail_id, r.subtotal / r.quantity))
    quantity = {i: r.quantity or 0 for i, r in once.items()}
    found = []
    for c in sorted(changes_, key=lambda c: c.change_id):
        line = once.get(c.order_detail_id)
        if line is None or c.new_quantity is None or c.new_quantity < 0:
            continue
        before, quantity[c.order_detail_id] = quantity[c.order_detail_id], c.new_quantity
        earlier = [s for s in sales.get(line.product_id, []) if s[0] < c.changed_at.date()]
        price = max(earlier)[2].quantize(Decimal("0.01"), ROUND_HALF_UP) if earlier else None
        value = None if price is None else (c.new_quantity - before) * price
        found.append((c.change_id, c.order_detail_id, before, c.new_quantity, price, value))
    return found


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_values_equal_a_plain_search(spark, root, table):
    path = os.path.join(root, table)
    names = ("quantity_changes", "order_details", "purchase_orders")
    want = _plain(*[spark.read.parquet(f"{path}/{n}.parquet").collect() for n in names])
    assert sorted(map(tuple, changes.value_of_changes(spark, path).collect())) == want
