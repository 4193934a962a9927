"""Data-quality checks against reference SQL, and on injected faults."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from storeledger.operators import quality as ops
from storeledger.plans import quality
from storeledger.plans.reference_sql import reference_sql
from storeledger.sources.schemas import SCHEMAS
from tests.compare import assert_same, duck

CHECKS = [
    "check_not_null",
    "check_primary_key",
    "check_unique_email",
    "check_non_negative",
    "check_email_pattern",
    "check_foreign_keys",
    "check_type_bounds",
    "check_data_quality",
    "load_store_tables",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference(spark, root, folder, name):
    path = os.path.join(root, folder)
    df = getattr(quality, name)(spark, path)
    assert_same(df, duck(path), reference_sql(name), f"{name}@{folder}")


def _tables(spark, customers=(), products=(), orders=(), lines=()):
    return {
        "customers": spark.createDataFrame(list(customers), SCHEMAS["customers"]),
        "products": spark.createDataFrame(list(products), SCHEMAS["products"]),
        "purchase_orders": spark.createDataFrame(list(orders), SCHEMAS["purchase_orders"]),
        "order_details": spark.createDataFrame(list(lines), SCHEMAS["order_details"]),
    }


def test_injected_faults_are_each_found(spark):
    # Made-up rows for the test, each with one fault.
    d = decimal.Decimal
    ts = dt.datetime(2026, 1, 1)
    tables = _tables(
        spark,
        customers=[
            (1, "ok", "1", "a@b.c", None, ts),
            (2, None, "2", "x@y.z", None, ts),  # not_null:customer_name
            (3, "c", "3", "a.b@c", None, ts),  # email_pattern
            (4, "d", "4", "@.", None, ts),  # passes the pattern
            (5, "e", "5" * 16, "A@b.c", "x" * 151, ts),  # too_long phone and address
            (6, "f", "6", "a@b.c", None, ts),  # unique_email with 1
            (6, "f", "6", "a@b.c", None, ts),  # exact repeat: primary_key, same id so no extra email row
        ],
        products=[(10, "p", "c", d("-1.00"), 5), (11, "q", "c", d("2.00"), None)],
        orders=[(100, 99, dt.date(2026, 1, 1), d("1.00"), "addr"), (101, None, None, d("2.00"), "a")],
        lines=[(1000, 100, 10, -1, d("1.00")), (1001, 555, 77, 1, d("1.00")), (1002, None, None, 1, None)],
    )
    got = {tuple(r) for r in ops.check_data_quality(tables).collect()}
    want = {
        ("customers", "not_null:customer_name", 2),
        ("customers", "email_pattern", 3),
        ("customers", "too_long:phone", 5),
        ("customers", "too_long:customer_address", 5),
        ("customers", "unique_email", 1),
        ("customers", "unique_email", 6),
        ("customers", "primary_key", 6),
        ("products", "non_negative:price", 10),
        ("products", "not_null:stock", 11),
        ("purchase_orders", "foreign_key:customer_id", 100),
        ("order_details", "non_negative:quantity", 1000),
        ("order_details", "foreign_key:order_id", 1001),
        ("order_details", "foreign_key:product_id", 1001),
        ("order_details", "not_null:subtotal", 1002),
    }
    assert got == want


def test_load_writes_clean_and_quarantine(spark, root, scratch):
    path = os.path.join(root, "odd")
    summary = {(r.table_name, r.rule): r.rows for r in quality.load_store_tables(spark, path, out_dir=scratch).collect()}
    again = {(r.table_name, r.rule): r.rows for r in quality.load_store_tables(spark, path, out_dir=scratch).collect()}
    assert summary == again
    for name in ("customers", "products", "purchase_orders", "order_details"):
        clean = spark.read.parquet(f"{scratch}/{name}.parquet")
        bad = spark.read.parquet(f"{scratch}/{name}_quarantine.parquet")
        distinct = spark.read.parquet(f"{path}/{name}.parquet").distinct().count()
        assert clean.count() == summary[(name, "accepted")]
        assert clean.count() + bad.count() == distinct
        assert bad.where(F.size("broken_rules") == 0).count() == 0


def test_load_summary_keeps_zero_accepted(spark):
    # A made-up table whose only row breaks a rule.
    tables = _tables(spark, products=[(1, None, "c", decimal.Decimal("1.00"), 1)])
    classified = {name: ops.classify_rows(name, df) for name, df in tables.items()}
    got = {(r.table_name, r.rule): r.rows for r in ops.load_summary(classified).collect()}
    assert got[("products", "accepted")] == 0
    assert got[("products", "not_null:product_name")] == 1
    assert got[("customers", "accepted")] == 0


def test_rows_without_an_id_are_reported_once(spark):
    from storeledger.operators.quality import check_primary_key

    orders = spark.createDataFrame([(None,), (None,), (1,)], "order_id long")
    rows = check_primary_key({"purchase_orders": orders}).collect()
    assert [tuple(r) for r in rows] == [("purchase_orders", "not_null:order_id", None)]
