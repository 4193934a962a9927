"""Frequent product sets and demand forecasts against plain versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from storeledger.operators.product_sets import tree_tasks
from storeledger.plans import reports


def _rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_sets_equal_intersected_order_lists(spark, root, table):
    folder = os.path.join(root, table)
    known = {p.product_id for p in _rows(spark, folder, "products")}
    orders = {o.order_id for o in _rows(spark, folder, "purchase_orders")}
    bought = defaultdict(set)
    for r in _rows(spark, folder, "order_details"):
        if r.product_id in known and r.order_id in orders:
            bought[r.product_id].add(r.order_id)
    want, level = {}, {(p,): found for p, found in bought.items() if len(found) >= 5}
    while level:
        want |= {s: len(found) for s, found in level.items() if len(s) >= 3}
        level = {
            (*s, p): both
            for s, found in level.items()
            for p in bought
            if p > s[-1] and len(both := found & bought[p]) >= 5
        }
    found = reports.frequent_product_sets(spark, folder).collect()
    assert {tuple(r.product_ids): r.orders for r in found} == want
    assert len(found) == len(want)


def test_more_orders_asked_for_than_there_are(spark, root):
    assert reports.frequent_product_sets(spark, os.path.join(root, "sf0.001"), min_orders=10**9).isEmpty()


def test_more_baskets_are_shared_by_more_tasks():
    assert tree_tasks(100, least=8) == 8
    assert tree_tasks(10_000_000, least=8) == 10 * tree_tasks(1_000_000, least=8) == 400


@pytest.mark.parametrize("as_of", ["2026-12-31", "2026-07-01"])
def test_forecast_beats_the_month_before(spark, root, as_of):
    folder = os.path.join(root, "sf0.1")
    month = dt.date.fromisoformat(as_of).replace(day=1)
    before = (month - dt.timedelta(days=1)).replace(day=1)
    dates = {o.order_id: o.order_date for o in _rows(spark, folder, "purchase_orders") if o.order_date}
    units = defaultdict(int)
    for r in {r.order_detail_id: r for r in _rows(spark, folder, "order_details")}.values():
        if r.order_id in dates:
            units[r.product_id, dates[r.order_id].replace(day=1)] += r.quantity or 0
    found = {r.product_id: r.forecast_units for r in reports.forecast_product_demand(spark, folder, as_of).collect()}
    assert found.keys() == {p.product_id for p in _rows(spark, folder, "products")}
    assert min(found.values()) >= 0
    actual = {p: units[p, month] for p in found}
    error = sum(abs(found[p] - actual[p]) for p in found)
    assert error <= 0.85 * sum(abs(units[p, before] - actual[p]) for p in found)
    assert abs(sum(found.values()) / sum(actual.values()) - 1) < 0.2


def test_forecast_without_earlier_orders_is_zero(spark, root):
    found = reports.forecast_product_demand(spark, os.path.join(root, "sf0.001"), as_of="2020-01-15").collect()
    assert found and all(r.forecast_units == 0 for r in found)
