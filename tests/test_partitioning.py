"""Results do not depend on how the input is partitioned."""

import os

import pytest

from storeledger.operators import reports
from storeledger.sources.tables import read_table

NAMES = ("customers", "purchase_orders", "order_details", "products", "order_requests")


def _load(spark, path, parts):
    tables = {n: read_table(spark, path, n) for n in NAMES}
    if parts:
        tables = {n: df.repartition(parts) for n, df in tables.items()}
    return tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("parts", [1, 13])
def test_reports_ignore_partitioning(spark, root, parts):
    path = os.path.join(root, "odd")
    base, moved = _load(spark, path, None), _load(spark, path, parts)
    for build in (
        lambda t: reports.top_customers(t["customers"], t["purchase_orders"], 5),
        lambda t: reports.order_neighbours(t["purchase_orders"], bucket_width=64),
        lambda t: reports.purchase_rollup_totals(t["customers"], t["purchase_orders"], t["order_details"], t["products"]),
        lambda t: reports.monthly_pivot(t["purchase_orders"], t["order_details"], t["products"]),
    ):
        assert _rows(build(base)) == _rows(build(moved))
