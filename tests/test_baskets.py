"""Basket parsing against a plain-Python parser, and the per-line lookups."""

import os

import pytest

from storeledger.functions.baskets import parse_baskets
from storeledger.operators import baskets as ops
from storeledger.plans import baskets
from tests import brute
from tests.compare import canonical, spark_rows

# Made-up baskets covering the readable and unreadable shapes.
ODD_BASKETS = [
    (1, '{"12": 2, "305": 1}'),
    (2, '{"22": 3, "176": 1, "194": 2, "22": 4}'),
    (3, '{"10": 1, "9": 2}'),
    (4, '{"5": 0}'),
    (5, '{"5": 2.5, "6": -2.5, "7": 1e1}'),
    (6, "{}"),
    (7, None),
    (8, '{"5": 1'),
    (9, "[1, 2]"),
    (10, '{"a": 1}'),
    (11, '{"5": "2"}'),
    (12, '{"5": null}'),
    (13, '{"7": 1, "07": 2}'),
    (14, '{"5": 3000000000}'),
    (15, ' \n{ "012" :\t4 } '),
    (16, '{"5": true}'),
    (17, '{"5": {"a": 1}}'),
    (18, '{"5": -1, "6": 2}'),
    (19, "{ }"),
    (20, '{"1": 1} {"2": 2}'),
    (21, '{"5": 1,}'),
    (22, '{"5": 01}'),
    (23, '{"5": 2.4999}'),
    (24, '{"99999999999999999999": 1}'),
    (25, '{"\\u0031": 2, "12": 1}'),
    (26, '{"1": 2, "\\u0031": 5}'),
    (27, '{"\\u0041": 1}'),
    (28, '{"1\\u00302": 3}'),
]


def _requests(spark, rows):
    return spark.createDataFrame(
        [(rid, None, "addr", basket, None) for rid, basket in rows],
        "request_id bigint, customer_id bigint, shipping_address string, basket string, received_at timestamp_ntz",
    )


def test_odd_baskets_match_plain_parser(spark):
    requests = _requests(spark, ODD_BASKETS)
    got = canonical(spark_rows(ops.explode_baskets(requests)))
    want = canonical(brute.explode([{"request_id": r, "basket": b} for r, b in ODD_BASKETS]))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_baskets_match_plain_parser(spark, root, folder):
    path = os.path.join(root, folder)
    df = baskets.explode_baskets(spark, path)
    reqs = [r.asDict() for r in spark.read.parquet(f"{path}/order_requests.parquet").collect()]
    assert canonical(spark_rows(df)) == canonical(brute.explode(reqs))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shortages_and_prices(spark, root, folder):
    path = os.path.join(root, folder)
    reqs = [r.asDict() for r in spark.read.parquet(f"{path}/order_requests.parquet").collect()]
    products = {r.product_id: (r.price, r.stock) for r in spark.read.parquet(f"{path}/products.parquet").collect()}
    lines = [x for x in brute.explode(reqs) if x[4] is None]
    want_short = []
    want_price = []
    for rid, ln, pid, q, _ in lines:
        price, stock = products.get(pid, (None, None))
        if pid not in products or stock is None or stock < q:
            want_short.append((rid, ln, pid, q, stock))
        want_price.append((rid, ln, pid, q, price, None if price is None else price * q))
    assert canonical(spark_rows(baskets.stock_shortages(spark, path))) == canonical(want_short)
    assert canonical(spark_rows(baskets.price_lines(spark, path))) == canonical(want_price)


def test_baskets_of_any_length(spark):
    """Made-up baskets of 20,000 products and with one very long key."""
    large = "{" + ", ".join(f'"{p}": 1' for p in range(1, 20_001)) + "}"
    long_key = '{"' + "0" * 100_000 + '7": 2}'
    df = spark.createDataFrame([(1, large), (2, long_key)], "request_id long, basket string")
    found = {r.request_id: r for r in parse_baskets(df).collect()}
    assert len(found[1].basket_lines) == 20_000
    assert [(line.product_id, line.quantity) for line in found[2].basket_lines] == [(7, 2)]
