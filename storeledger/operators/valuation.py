"""Quantity changes valued at the price that was last paid before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.changes import judge_changes
from storeledger.operators.runtime import stored
from storeledger.operators.sequence import id_bucket, neighbour_values
from storeledger.sources.schemas import MONEY
from storeledger.sources.tables import unique_rows

# Width, in change ids, of one bucket of a line's changes.
CHANGE_BUCKET_WIDTH = 1 << 20


def daily_prices(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and day with sales, the unit price of the sale with the largest line id."""
    dated = unique_rows(orders, "purchase_orders").where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    sales = lines.where((F.col("quantity") > 0) & F.col("subtotal").isNotNull() & F.col("product_id").isNotNull())
    last = F.max(F.struct("order_detail_id", "subtotal", "quantity")).alias("_last")
    price = F.round(F.col("_last.subtotal") / F.col("_last.quantity"), 2).cast(MONEY)
    found = sales.join(dated, "order_id").groupBy("product_id", "order_date").agg(last)
    return found.select("product_id", "order_date", price.alias("unit_price"))


def prices_before(days: DataFrame, prices: DataFrame) -> DataFrame:
    """For rows ``(product_id, day)``, the latest price of a day before; null if there is none.

    An as-of join: both sides have one row per product and day, so that no product
    has more rows in its window than the calendar has days, however much it sells.
    """
    asked = days.select("product_id", F.col("day").alias("order_date"), F.lit(None).cast(MONEY).alias("unit_price"))
    both = asked.withColumn("_asked", F.lit(0)).unionByName(prices.withColumn("_asked", F.lit(1)))
    # On one day the question comes first, so that sales of that day don't answer it.
    earlier = Window.partitionBy("product_id").orderBy("order_date", "_asked")
    known = both.withColumn("unit_price", F.last("unit_price", ignorenulls=True).over(earlier))
    return known.where(F.col("_asked") == 0).select("product_id", F.col("order_date").alias("day"), "unit_price")


def value_of_changes(changes: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every accepted quantity change with the quantity before it and the money value of the difference.

    A line's changes follow each other by change id. The price is that of the
    latest sale of the product before the day of the change.
    """
    accepted = judge_changes(lines, changes).where(F.col("reason").isNull()).withColumn(
        "_bucket", id_bucket("change_id", CHANGE_BUCKET_WIDTH)
    )
    ordered = neighbour_values(
        accepted, ["order_detail_id"], [F.asc("_bucket")], ["_bucket"], "change_id", "new_quantity", "_before", "_after"
    )
    changed = ordered.select("order_detail_id").distinct()
    targets = unique_rows(lines.join(changed, "order_detail_id", "left_semi"), "order_details")
    dated = ordered.join(targets.select("order_detail_id", "product_id", "quantity"), "order_detail_id").select(
        "change_id", "order_detail_id", "product_id", F.col("changed_at").cast("date").alias("day"),
        F.coalesce("_before", "quantity", F.lit(0)).alias("quantity_before"), "new_quantity",
    )
    dated = stored(dated, "dated-changes")
    days = dated.where(F.col("product_id").isNotNull()).select("product_id", "day").distinct()
    prices = stored(prices_before(days, daily_prices(lines, orders)), "prices-before")
    difference = (F.col("new_quantity").cast("long") - F.col("quantity_before")).cast("decimal(11,0)")
    return dated.join(prices, ["product_id", "day"], "left").select(
        "change_id", "order_detail_id", "quantity_before", "new_quantity", "unit_price",
        (difference * F.col("unit_price")).cast("decimal(21,2)").alias("change_value"),
    )
