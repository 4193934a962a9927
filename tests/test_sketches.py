"""Approximate summaries checked against exact answers within their error bounds."""

import math
import os

import pytest

from storeledger.plans import sketches
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products_within_bounds(spark, root, folder):
    path = os.path.join(root, folder)
    got = {r.product_id: r.units_estimate for r in sketches.approx_top_products(spark, path).collect()}
    exact = dict(
        duck(path).execute(
            "SELECT product_id, sum(quantity) FROM (SELECT DISTINCT * FROM order_details) "
            "WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(quantity) IS NOT NULL"
        ).fetchall()
    )
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    for pid, est in got.items():
        assert exact[pid] >= 0.99 * tenth
        assert abs(est - exact[pid]) <= 0.01 * abs(exact[pid])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_bounds(spark, root, folder):
    path = os.path.join(root, folder)
    got = {r.product_id: r.buyers_estimate for r in sketches.approx_distinct_buyers_per_product(spark, path).collect()}
    exact = dict(
        duck(path).execute(
            "SELECT d.product_id, count(DISTINCT o.customer_id) FROM order_details d "
            "JOIN purchase_orders o ON d.order_id = o.order_id WHERE d.product_id IS NOT NULL GROUP BY d.product_id"
        ).fetchall()
    )
    assert set(got) == set(exact)
    close = sum(1 for p, n in exact.items() if abs(got[p] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(got[p] == n for p, n in exact.items() if n <= 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, root, folder):
    path = os.path.join(root, folder)
    values = sorted(
        v for (v,) in duck(path).execute(
            "SELECT total_amount FROM (SELECT DISTINCT * FROM purchase_orders) WHERE total_amount IS NOT NULL"
        ).fetchall()
    )
    n = len(values)
    for row in sketches.approx_order_amount_quantiles(spark, path).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.amount]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
