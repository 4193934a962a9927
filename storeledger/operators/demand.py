"""A forecast of each product's units in a month, from the months before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.runtime import materialize
from storeledger.sources.tables import unique_rows

# A product's share of all sales changes slowly, the level of sales faster.
SHARE_MONTHS = 12
LEVEL_MONTHS = 3


def forecast_demand(orders: DataFrame, lines: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Units per product in the month of ``as_of``: its share of a year's sales times the recent monthly sales.

    Single months of a product are mostly chance, which a year evens out. Products that did
    not sell, or came back more often than they sold, get 0. Later orders are never read.
    """
    month = F.lit(dt.date.fromisoformat(as_of).replace(day=1))
    dated = orders.where((F.col("order_date") < month) & (F.col("order_date") >= F.add_months(month, -SHARE_MONTHS)))
    heads = unique_rows(dated, "purchase_orders").select("order_id", "order_date")
    # Lines are summed per product before they leave their tasks, however hot the product.
    sold = unique_rows(lines, "order_details", within="order_id").join(heads, "order_id")
    recent = F.when(F.col("order_date") >= F.add_months(month, -LEVEL_MONTHS), F.col("quantity"))
    units = sold.groupBy("product_id").agg(F.sum("quantity").alias("year"), F.sum(recent).alias("recent"))
    zero = F.lit(0)
    known = (
        products.select("product_id")
        .join(units, "product_id", "left")
        .select("product_id", F.greatest(F.coalesce("year", zero), zero).alias("year"), "recent")
    )
    known = materialize(known)
    year, level = known.agg(F.sum("year"), F.greatest(F.coalesce(F.sum("recent"), zero), zero) / LEVEL_MONTHS).first()
    scale = level / year if year else 0.0
    return known.select("product_id", (F.col("year") * F.lit(float(scale))).alias("forecast_units"))
