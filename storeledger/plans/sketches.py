"""Approximate summary jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import sketches as ops
from storeledger.sources.tables import read_table


def approx_top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with the most units sold, in one pass."""
    return ops.top_products(read_table(spark, folder, "order_details"), k)


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Roughly how many different customers bought each product."""
    return ops.distinct_buyers(read_table(spark, folder, "order_details"), read_table(spark, folder, "purchase_orders"))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    return ops.amount_quantiles(read_table(spark, folder, "purchase_orders"))
