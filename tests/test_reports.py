"""Report jobs against their reference SQL on generated and dirty tables."""

import os

import pytest

from storeledger.operators.reports import order_history
from storeledger.plans import reports
from storeledger.plans.reference_sql import reference_sql
from storeledger.sources.schemas import SCHEMAS
from tests.compare import assert_same, duck

REPORTS = [
    "top_customers",
    "customer_total_spent",
    "customer_order_history",
    "customer_order_history_all",
    "most_purchased_product",
    "product_units_by_name",
    "monthly_sales_pivot",
    "monthly_line_revenue_pivot",
    "second_priciest_per_category",
    "price_rank_per_category",
    "order_lag_lead",
    "purchase_rollup",
    "purchase_rollup_totals",
    "purchase_rollup_by_ids",
    "products_bought_together",
    "reconcile_order_totals",
    "orders_without_lines",
]


def test_total_spent_sql_function_matches_reference(spark, root):
    path = os.path.join(root, "odd")
    df = reports.total_spent_sql_function(spark, path)
    assert_same(df, duck(path), reference_sql("customer_total_spent"), "total_spent_sql_function")
    one = spark.sql("SELECT total_spent(CAST(NULL AS BIGINT)) AS a, total_spent(-1) AS b").first()
    assert one.a == 0 and one.b == 0


def test_declared_clean_input_skips_deduplication(spark, root, scratch):
    from storeledger.plans import quality

    quality.load_store_tables(spark, os.path.join(root, "odd"), out_dir=scratch)
    for name in ("top_customers", "purchase_rollup", "order_lag_lead", "monthly_sales_pivot"):
        plain = getattr(reports, name)(spark, scratch).collect()
        spark.conf.set("storeledger.input.deduplicated", "true")
        try:
            declared_df = getattr(reports, name)(spark, scratch)
            declared = declared_df.collect()
        finally:
            spark.conf.unset("storeledger.input.deduplicated")
        assert sorted(map(tuple, plain)) == sorted(map(tuple, declared)), name


def test_orders_of_one_customer_stay_spread_over_tasks(spark, capsys):
    frames = [spark.createDataFrame([], SCHEMAS[n]) for n in ("customers", "purchase_orders", "order_details", "products")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        order_history(*frames, customer_id=1).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [customer_id" in capsys.readouterr().out
