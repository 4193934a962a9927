"""Basket jobs: explode requests into lines, check stock, price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.baskets import parse_baskets
from storeledger.operators import baskets as ops
from storeledger.sources.tables import read_table, write_table


def explode_baskets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Numbered request lines, with unreadable baskets flagged.

    With ``out_dir``, readable lines go to ``request_lines.parquet`` and
    requests with unreadable baskets to ``request_quarantine.parquet``.
    """
    requests = read_table(spark, folder, "order_requests")
    if out_dir is not None:
        write_table(ops.valid_lines(requests), out_dir, "request_lines")
        parsed = parse_baskets(requests).where(F.col("basket_error").isNotNull())
        write_table(parsed.drop("basket_lines").withColumnRenamed("basket_error", "error"), out_dir,
                    "request_quarantine")
    return ops.explode_baskets(requests)


def stock_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid request lines that opening stock cannot cover, each judged alone."""
    return ops.stock_shortages(read_table(spark, folder, "order_requests"), read_table(spark, folder, "products"))


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid request lines priced at their product's current price."""
    return ops.price_lines(read_table(spark, folder, "order_requests"), read_table(spark, folder, "products"))
