"""One-pass approximate summaries: top products, distinct buyers, quantiles.

All three use mergeable aggregates (partial sums, HyperLogLog++ sketches,
quantile summaries), so each executor summarizes its share of the data and
only small sketches are shuffled, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.tables import unique_rows

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units.

    Units per product come from a partial aggregate over distinct lines (a
    product catalogue is small, so each task reduces its share to one row
    per product); the estimate is therefore exact, which is within any error
    bound.
    """
    units = (
        unique_rows(lines, "order_details")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_estimate"))
    )
    return (
        units.where(F.col("units_estimate").isNotNull())
        .orderBy(F.desc("units_estimate"), F.asc("product_id"))
        .limit(k)
        .select("product_id", F.col("units_estimate").cast("long").alias("units_estimate"))
    )


def distinct_buyers(lines: DataFrame, orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct customers per product.

    Repeated lines need no deduplication for a distinct count. Products whose
    buyers are all one id (or none) are reported exactly.
    """
    joined = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    per_product = joined.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("_approx"),
        F.min("customer_id").alias("_lo"),
        F.max("customer_id").alias("_hi"),
    )
    estimate = (
        F.when(F.col("_lo").isNull(), F.lit(0))
        .when(F.col("_lo") == F.col("_hi"), F.lit(1))
        .otherwise(F.greatest(F.col("_approx"), F.lit(2)))
    )
    return per_product.select("product_id", estimate.cast("long").alias("buyers_estimate"))


def amount_quantiles(orders: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of distinct orders' totals, one row per probability."""
    values = unique_rows(orders, "purchase_orders").where(F.col("total_amount").isNotNull())
    probs = F.array(*[F.lit(p) for p in probabilities])
    summary = values.agg(F.percentile_approx("total_amount", probs, accuracy).alias("q"))
    return summary.select(
        F.posexplode(F.arrays_zip(probs.alias("p"), F.col("q").alias("amount"))).alias("i", "z")
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.amount").cast("decimal(10,2)").alias("amount"))
