"""Lookups of one row per key, on made-up orders of which one account holds most."""

import pytest
from pyspark.sql import functions as F

from storeledger.operators import lookups
from storeledger.sources.tables import unique_rows


@pytest.fixture()
def orders(spark):
    account = F.when(F.col("id") % 10 < 7, 1).when(F.col("id") % 10 == 7, None).otherwise(F.col("id") % 50)
    return spark.range(20_000).select(F.col("id").alias("order_id"), account.cast("long").alias("customer_id"))


@pytest.mark.parametrize("frequent", [1, 1000])
def test_lookup_equals_a_left_join(spark, orders, monkeypatch, frequent):
    monkeypatch.setattr(lookups, "FREQUENT_KEYS", frequent)
    names = spark.createDataFrame([(1, "Ann"), (8, None), (18, "Bo"), (99, "Cy")], "customer_id long, name string")
    found = lookups.lookup(orders, names, "customer_id", "order_id")
    assert found.columns == ["order_id", "customer_id", "name"]
    expected = {1: "Ann", 18: "Bo"}
    rows = found.collect()
    assert len(rows) == 20_000
    assert all(r["name"] == expected.get(r["customer_id"]) for r in rows)


def test_rows_of_a_large_account_spread_over_tasks(spark, orders):
    names = orders.groupBy("customer_id").agg(F.min("order_id").alias("first_order"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookups.lookup(orders, names, "customer_id", "order_id")
        sizes = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in sizes) < 2 * 20_000 / 8


def test_lines_are_shuffled_once_for_a_sum_by_order(spark):
    rows = [(1, 10, 5), (1, 10, 5), (2, 10, 7), (3, 11, 1), (4, None, 9)]
    lines = spark.createDataFrame(rows, "order_detail_id long, order_id long, quantity int")
    sums = unique_rows(lines, "order_details", within="order_id").groupBy("order_id").agg(F.sum("quantity"))
    assert sorted(map(tuple, sums.collect())) == [(10, 12), (11, 1)]
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    executed = sums._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange" in plan and executed.count("Exchange hashpartitioning") == 1
