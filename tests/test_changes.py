"""Table-change jobs against reference SQL, and their written tables."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from storeledger.operators import changes as ops
from storeledger.plans import changes
from storeledger.plans.reference_sql import reference_sql
from storeledger.sources.schemas import SCHEMAS
from tests.compare import assert_same, duck

JOBS = [
    "cascade_delete_customers",
    "cascade_delete_orders",
    "cascade_delete_products",
    "apply_removals",
    "purge_orders_before_date",
    "amend_quantities",
    "amend_quantities_rejected",
    "recompute_order_totals",
    "apply_stock_movements",
    "insert_customers",
    "validated_append_customers",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_change_matches_reference(spark, root, folder, name):
    path = os.path.join(root, folder)
    df = getattr(changes, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name), f"{name}@{folder}")


def test_removals_leave_no_orphans(spark, root, scratch):
    path = os.path.join(root, "odd")
    report = changes.apply_removals(spark, path, out_dir=scratch)
    removed = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for name in ("customers", "products", "purchase_orders", "order_details"):
        before = spark.read.parquet(f"{path}/{name}.parquet").count()
        after = spark.read.parquet(f"{scratch}/{name}.parquet").count()
        assert before - after == removed.get(name, 0)
    removals = spark.read.parquet(f"{path}/removals.parquet")
    orders = spark.read.parquet(f"{scratch}/purchase_orders.parquet")
    lines = spark.read.parquet(f"{scratch}/order_details.parquet")
    assert orders.join(removals.where("customer_id is not null").select("customer_id"), "customer_id").count() == 0
    assert lines.join(removals.where("product_id is not null").select("product_id"), "product_id").count() == 0
    assert lines.join(removals.where("order_id is not null").select("order_id"), "order_id").count() == 0


def test_stock_movements_refuse_a_batch_going_below_zero(spark, scratch):
    # Made-up products and line events for the test.
    d = decimal.Decimal
    t = dt.datetime(2026, 12, 1)
    products = spark.createDataFrame(
        [(1, "a", "c", d("1.00"), 5), (2, "b", "c", d("1.00"), None), (3, "c", "c", d("1.00"), 1)],
        SCHEMAS["products"],
    )
    events = spark.createDataFrame(
        [
            (10, 1, 1, 3, d("3.00"), t, t),
            (10, 1, 1, 3, d("3.00"), t, t),  # a replay counts once
            (11, 1, 2, 4, d("4.00"), t, t),
            (12, 1, None, 9, d("9.00"), t, t),
            (13, 1, 99, 9, d("9.00"), t, t),
            (14, 1, 3, 2, d("2.00"), t, t),
        ],
        SCHEMAS["line_events"],
    )
    got = {r.product_id: (r.stock, r.below_zero) for r in ops.stock_after_movements(products, events).collect()}
    assert got == {1: (2, False), 2: (None, None), 3: (-1, True)}


def test_insert_customers_numbers_after_the_highest_id(spark, root, scratch):
    path = os.path.join(root, "sf0.01")
    rows = changes.insert_customers(spark, path, out_dir=scratch)
    top = spark.read.parquet(f"{path}/customers.parquet").agg(F.max("customer_id")).first()[0]
    ids = sorted(r.customer_id for r in rows.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    written = spark.read.parquet(f"{scratch}/customers.parquet")
    assert written.count() == spark.read.parquet(f"{path}/customers.parquet").count() + len(ids)


def test_validated_append_is_all_or_nothing(spark, root, scratch):
    path = os.path.join(root, "sf0.01")
    violations = changes.validated_append_customers(spark, path, out_dir=scratch)
    assert violations.count() > 0
    assert not os.path.exists(f"{scratch}/customers.parquet")
