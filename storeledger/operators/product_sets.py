"""Sets of products that are often bought in one order."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.reports import ordered_products
from storeledger.operators.runtime import stored

SMALLEST_SET = 3
# Every task holds the prefix trees of its baskets, which take far more memory than the baskets.
BASKETS_PER_TASK = 25_000


def tree_tasks(baskets: int, least: int) -> int:
    """How many tasks share the prefix trees of so many baskets."""
    return max(least, -(-baskets // BASKETS_PER_TASK))


def frequent_sets(orders: DataFrame, lines: DataFrame, products: DataFrame, min_orders: int) -> DataFrame:
    """All sets of three or more products that at least ``min_orders`` orders contain, with their number."""
    baskets = (
        ordered_products(orders, lines, products)
        .groupBy("order_id")
        .agg(F.collect_list("product_id").alias("items"))
        .where(F.size("items") >= SMALLEST_SET)
        .select("items")
    )
    baskets = stored(baskets, "baskets")
    count = baskets.count()
    if count < min_orders:
        return baskets.sparkSession.createDataFrame([], "product_ids array<bigint>, orders bigint")
    tasks = tree_tasks(count, least=int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Kept on disk, or else the search would hold all baskets in memory beside its trees.
    dealt = baskets.repartition(tasks).persist(StorageLevel.DISK_ONLY)
    # Half an order less, so that rounding the share never asks for one order more.
    growth = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / count, numPartitions=tasks)
    sets = growth.fit(dealt).freqItemsets.where(F.size("items") >= SMALLEST_SET)
    found = stored(sets.select(F.array_sort("items").alias("product_ids"), F.col("freq").alias("orders")), "sets")
    dealt.unpersist()
    return found
