"""Settled quantity changes against a loop that handles one change at a time."""

import os
import random
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from storeledger.operators.settlement import _in_order, settle_changes
from storeledger.plans import changes
from storeledger.sources.tables import load_tables, read_table

NAMES = ("quantity_changes", "order_details", "purchase_orders", "products")


def _plain(wanted, lines, orders, products):
    """The report, and the three tables as dicts, after one change after the other."""
    lines = {r.order_detail_id: r.asDict() for r in lines}
    orders = {r.order_id: r.total_amount for r in orders}
    prices = {p.product_id: p.price for p in products}
    stock = {p.product_id: p.stock for p in products}
    report, touched = [], set()
    for c in sorted(wanted, key=lambda c: c.change_id):
        line, new = lines.get(c.order_detail_id), c.new_quantity
        price = prices.get(line["product_id"]) if line else None
        reason = None
        if line is None:
            reason = "unknown_line"
        elif new is None or new < 0:
            reason = "bad_quantity"
        elif price is None or price < 0:
            reason = "no_price"
        elif price * new > Decimal("99999999.99"):
            reason = "overflow"
        else:
            have = stock[line["product_id"]]
            left = None if have is None else have - (new - (line["quantity"] or 0))
            if left is None or left < 0:
                reason = "insufficient_stock"
        if reason:
            report.append((c.change_id, c.order_detail_id, False, reason, None, None))
            continue
        stock[line["product_id"]] = left
        line["quantity"], line["subtotal"] = new, price * new
        touched.add(line["order_id"])
        report.append((c.change_id, c.order_detail_id, True, None, price * new, left))
    totals = defaultdict(Decimal)
    for line in lines.values():
        totals[line["order_id"]] += line["subtotal"] or 0
    orders = {i: totals[i] if i in touched else total for i, total in orders.items()}
    return report, {i: (r["quantity"], r["subtotal"]) for i, r in lines.items()}, orders, stock


def _compare(change, plain):
    report, lines, orders, stock = plain
    assert sorted(map(tuple, change.report.collect())) == report
    found = change.tables
    assert {r.order_detail_id: (r.quantity, r.subtotal) for r in found["order_details"].collect()} == lines
    assert {r.order_id: r.total_amount for r in found["purchase_orders"].collect()} == orders
    assert {r.product_id: r.stock for r in found["products"].collect()} == stock


@pytest.mark.parametrize(("table", "width"), [("sf0.01", 1 << 16), ("odd", 100)])
def test_changes_equal_a_serial_loop(spark, root, table, width):
    t = load_tables(spark, os.path.join(root, table), NAMES)
    _compare(settle_changes(*t.values(), part_width=width), _plain(*[df.collect() for df in t.values()]))


@pytest.mark.parametrize("width", [1, 7])
def test_scarce_stock_over_many_parts(spark, width):
    """Stock near zero, so that nearly every decision depends on the ones before."""
    pick = random.Random(width)
    priced = [("2.50", 3), ("90000000.00", 5), ("1.00", None), ("1.00", -2)]
    products = [(i, "name", "kind", Decimal(price), stock) for i, (price, stock) in enumerate(priced, 1)]
    lines = [
        (i, i % 4 + 1, pick.choice([1, 1, 1, 2, 3, 4, 9, None]), pick.choice([0, 2, 5, None]), None) for i in range(12)
    ]
    wanted = [(i * 2, pick.randrange(13), pick.choice([0, 1, 3, 4, 6, None, -1]), None) for i in range(40)]
    orders = [(i, 1, None, Decimal(7), None) for i in range(1, 6)]
    frames = [
        spark.createDataFrame(rows, schema)
        for rows, schema in (
            (wanted, "change_id long, order_detail_id long, new_quantity int, changed_at timestamp_ntz"),
            (lines, "order_detail_id long, order_id long, product_id long, quantity int, subtotal decimal(10,2)"),
            (
                orders,
                "order_id long, customer_id long, order_date date, total_amount decimal(10,2), shipping_address string",
            ),
            (products, "product_id long, product_name string, category string, price decimal(10,2), stock int"),
        )
    ]
    _compare(settle_changes(*frames, part_width=width), _plain(*[df.collect() for df in frames]))


def test_written_tables_keep_all_units(spark, root, scratch):
    folder = os.path.join(root, "sf0.001")
    changes.settle_quantity_changes(spark, folder, out_dir=scratch)

    def units(path):
        lines = {r.order_detail_id: r for r in read_table(spark, path, "order_details").collect()}
        found = defaultdict(int)
        for r in lines.values():
            found[r.product_id] += r.quantity or 0
        return {
            p.product_id: p.stock + found[p.product_id]
            for p in read_table(spark, path, "products").collect()
            if p.stock is not None
        }

    before, after = units(folder), units(scratch)
    assert before and before == after


def test_one_task_works_through_many_parts():
    """Two products, of which the first goes on in the next batch."""
    columns = ["change_id", "order_detail_id", "product_id", "new_quantity", "part", "entry", "stock"]
    rows = [(1, 7, 1, 3, 0, 1, 2), (9, 7, 1, 4, 0, 1, 2), (2, 8, 2, 6, 0, 1, 5), (3, 8, 2, 7, 0, 1, 5)]
    found = pd.concat(_in_order(pd.DataFrame(part, columns=columns) for part in (rows[:1], rows[1:])))
    assert found["accepted"].tolist() == [True, False, True, False]
    assert found["stock_left"].tolist() == [0, 0, 0, 0]
