"""Inserting order lines together with the stock they take.

Each line is accepted with its stock change or refused, as if lines came one at
a time in order of arrival. A refused line leaves its stock to later ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.allocation import SEQ_BUCKET_WIDTH, allocate_lines
from storeledger.operators.runtime import BROADCAST_MAX_ROWS, materialize
from storeledger.operators.sequence import gapless_numbers, id_bucket, minute_bucket, running_sums_before
from storeledger.sources.tables import unique_rows

#: Lines that arrive within so many minutes are put in order together.
ARRIVAL_MINUTES = 15


@dataclass
class InsertedLines:
    """One decision per line, and both tables as these decisions leave them."""

    report: DataFrame
    order_details: DataFrame
    products: DataFrame


def _checked(events: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, small: bool) -> DataFrame:
    """Distinct events in order of arrival, with the first reason to refuse them whatever the stock."""
    arrival = minute_bucket("ingested_at", ARRIVAL_MINUTES)
    numbered = gapless_numbers(unique_rows(events, "line_events"), ["ingested_at", "order_detail_id"], arrival)
    taken = lines.select("order_detail_id").distinct().withColumn("_taken", F.lit(True))
    known = orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    stock = products.select("product_id", F.col("stock").alias("_opening"), F.lit(True).alias("_product"))
    named = F.col("product_id").isNotNull()
    reason = (
        F.when(F.col("quantity") < 0, "negative_quantity")
        .when(F.col("subtotal") < 0, "negative_subtotal")
        .when(F.col("_taken"), "duplicate_id")
        .when(F.col("_order").isNull(), "unknown_order")
        .when(named & F.col("_product").isNull(), "unknown_product")
        .when(named & F.col("_opening").isNull(), "insufficient_stock")
    )
    joined = (
        numbered.join(taken, "order_detail_id", "left")
        .join(known, "order_id", "left")
        .join(F.broadcast(stock) if small else stock, "product_id", "left")
    )
    return materialize(joined.select(*events.columns, "seq", "_opening", reason.alias("_reason")))


def insert_lines(
    events: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    bucket_width: int = SEQ_BUCKET_WIDTH,
) -> InsertedLines:
    """Add each new line and lower its product's stock, or refuse it and change neither.

    Lines without a product are added and move no stock.
    """
    small = products.count() <= BROADCAST_MAX_ROWS
    checked = _checked(events, products, orders, lines, small)
    pool = checked.where(F.col("_reason").isNull() & F.col("product_id").isNotNull())
    left = products.where(F.col("stock").isNotNull()).select("product_id", F.col("stock").alias("left"))
    filled = allocate_lines(pool.select("seq", "product_id", "quantity"), left, bucket_width, small)
    taken = running_sums_before(
        filled.where("filled"), ["product_id"], ["seq"], id_bucket("seq", bucket_width), {"before": F.col("quantity")}
    ).select("seq", (F.col("before") + F.col("quantity")).alias("_used"))

    short = F.col("product_id").isNotNull() & F.col("_used").isNull()
    reason = F.coalesce("_reason", F.when(short, "insufficient_stock"))
    decided = materialize(checked.join(taken, "seq", "left").withColumn("reason", reason))
    accepted = decided.where(F.col("reason").isNull())
    report = decided.select(
        "order_detail_id",
        "product_id",
        "quantity",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        (F.col("_opening") - F.col("_used")).cast("int").alias("stock_left"),
    )
    used = accepted.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    stock = (F.col("stock") - F.coalesce("_sold", F.lit(0))).cast("int")
    return InsertedLines(
        report,
        unique_rows(lines, "order_details").unionByName(accepted.select(*lines.columns)),
        products.join(used, "product_id", "left").withColumn("stock", stock).select(*products.columns),
    )
