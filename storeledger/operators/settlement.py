"""Quantity changes carried through the whole store, as if handled one at a time.

Whether a change is accepted depends on the stock that earlier changes of the same
product left, and a lower quantity gives stock back, so running sums alone cannot
decide. Changes are therefore settled in parts: all changes of a product, or ranges of
their ids if there are many. Every part is worked through in order by one task, from an entry state (stock, and
quantities of its lines) that follows from the decisions of the parts before it. These
are assumed first and corrected in the next pass. Each pass settles at least one more
part of a product, and mostly all of them, since a part's end rarely depends on its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.changes import Change
from storeledger.operators.runtime import bounded_broadcast, materialize
from storeledger.operators.sequence import id_bucket
from storeledger.sources.schemas import MONEY, MONEY_MAX
from storeledger.sources.tables import unique_rows

# Most changes of one product that one task works through in order.
PART_WIDTH = 1 << 16

_SETTLED = (
    "change_id long, order_detail_id long, product_id long, new_quantity long, held long, opening long, "
    "part long, assumed boolean, accepted boolean, stock_left long"
)


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accept each change whose difference the stock covers. Parts come one after the other, each in order."""
    part, stock, quantities = None, 0, {}
    for rows in batches:
        accepted, left = [], []
        columns = ("product_id", "part", "order_detail_id", "entry", "new_quantity", "stock")
        for product, number, line, entry, wanted, opening in zip(*[rows[c].tolist() for c in columns]):
            if part != (product, number):
                part, stock, quantities = (product, number), opening, {}
            after = stock + quantities.get(line, entry) - wanted
            accepted.append(after >= 0)
            if after >= 0:
                stock, quantities[line] = after, wanted
            left.append(stock)
        yield rows.drop(columns=["entry", "stock"]).assign(accepted=accepted, stock_left=left)


def _with_entry_state(changes: DataFrame) -> DataFrame:
    """Each change with the stock and its line's quantity at the start of its part."""
    taken = F.when(F.col("assumed"), F.col("change_id"))
    per_line = changes.groupBy("product_id", "part", "order_detail_id", "held").agg(
        F.max_by("new_quantity", taken).alias("_last")
    )
    earlier = Window.partitionBy("order_detail_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.coalesce(F.last("_last", ignorenulls=True).over(earlier), F.col("held"))
    per_line = per_line.select("product_id", "part", "order_detail_id", "_last", entry.alias("entry"))
    per_part = per_line.groupBy("product_id", "part").agg(
        F.sum(F.coalesce("_last", "entry") - F.col("entry")).alias("_used")
    )
    before = Window.partitionBy("product_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select(
        "product_id", "part", F.coalesce(F.sum("_used").over(before), F.lit(0)).alias("_before")
    )
    return (
        changes.join(per_line.drop("_last", "product_id"), ["order_detail_id", "part"])
        .join(per_part, ["product_id", "part"])
        .withColumn("stock", F.col("opening") - F.col("_before"))
        .drop("_before")
    )


def settle_by_stock(changes: DataFrame, part_width: int = PART_WIDTH) -> DataFrame:
    """Add ``accepted`` and ``stock_left`` to changes that only the stock can refuse.

    ``changes``: ``change_id`` (unique), ``order_detail_id, product_id, new_quantity``,
    ``held`` (the line's quantity at first) and ``opening`` (the product's stock at first).
    """
    # Only products with many changes are split: all others are settled at once, in a single part.
    many = changes.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_width)
    many = bounded_broadcast(materialize(many.select("product_id", F.lit(True).alias("_many"))))
    part = F.when(F.col("_many"), id_bucket("change_id", part_width)).otherwise(F.lit(0).cast("long"))
    active = changes.join(many, "product_id", "left").withColumn("part", part).withColumn("assumed", F.lit(True))
    columns = [field.split()[0] for field in _SETTLED.split(", ")]
    done = []
    while True:
        parts = _with_entry_state(active).select(*columns[:-2], "entry", "stock").repartition("product_id", "part")
        parts = parts.sortWithinPartitions("product_id", "part", "change_id")
        judged = materialize(parts.mapInPandas(_in_order, _SETTLED))
        corrected = F.min(F.when(F.col("accepted") != F.col("assumed"), F.col("part")))
        unsettled = (
            judged.groupBy("product_id")
            .agg(corrected.alias("_corrected"), F.max("part").alias("_last"))
            .where(F.col("_corrected") < F.col("_last"))
            .select("product_id")
        )
        unsettled = materialize(unsettled)
        done.append(judged.join(unsettled, "product_id", "left_anti"))
        if unsettled.isEmpty():
            return reduce(DataFrame.unionByName, done).select("change_id", "accepted", "stock_left")
        active = judged.join(unsettled, "product_id", "left_semi").withColumn("assumed", F.col("accepted"))


def settle_changes(
    changes: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame, part_width: int = PART_WIDTH
) -> Change:
    """Accept or refuse each change in order of change id, and carry accepted ones through.

    An accepted change sets its line's quantity, prices the line anew and takes the
    difference from the stock. The report has one row per change. The changed tables
    are the lines, the orders, whose totals follow their lines, and the products.
    """
    wanted = changes.select("order_detail_id").distinct()
    targets = unique_rows(lines.join(wanted, "order_detail_id", "left_semi"), "order_details").select(
        "order_detail_id", "order_id", "product_id", F.coalesce("quantity", F.lit(0)).cast("long").alias("held")
    )
    catalogue = bounded_broadcast(
        products.select("product_id", "price", F.col("stock").cast("long").alias("opening"))
    )
    targets = targets.join(catalogue, "product_id", "left").withColumn("_known", F.lit(True))
    amount = F.col("price") * F.col("new_quantity")
    refused = (
        F.when(F.col("_known").isNull(), F.lit("unknown_line"))
        .when(F.col("new_quantity").isNull() | (F.col("new_quantity") < 0), F.lit("bad_quantity"))
        .when(F.col("price").isNull() | (F.col("price") < 0), F.lit("no_price"))
        .when(amount > F.lit(MONEY_MAX).cast(MONEY), F.lit("overflow"))
        .when(F.col("opening").isNull(), F.lit("insufficient_stock"))
    )
    judged = materialize(
        changes.select("change_id", "order_detail_id", F.col("new_quantity").cast("long").alias("new_quantity"))
        .join(targets, "order_detail_id", "left")
        .withColumn("_refused", refused)
    )
    open_changes = judged.where(F.col("_refused").isNull()).select(
        "change_id", "order_detail_id", "product_id", "new_quantity", "held", "opening"
    )
    accepted = F.coalesce("accepted", F.lit(False))
    settled = materialize(
        judged.join(settle_by_stock(open_changes, part_width), "change_id", "left").select(
            "change_id",
            "order_detail_id",
            "order_id",
            "product_id",
            "new_quantity",
            "held",
            accepted.alias("accepted"),
            F.when(~accepted, F.coalesce("_refused", F.lit("insufficient_stock"))).alias("reason"),
            F.when(accepted, amount.cast("decimal(30,2)")).try_cast(MONEY).alias("subtotal"),
            F.when(accepted, F.col("stock_left")).alias("stock_left"),
        )
    )
    report = settled.select("change_id", "order_detail_id", "accepted", "reason", "subtotal", "stock_left")
    return Change(report, _changed_tables(settled.where("accepted"), lines, orders, products))


def _changed_tables(accepted: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame) -> dict:
    """The lines, orders and products after the ``accepted`` changes."""
    final = accepted.groupBy("order_detail_id", "order_id", "product_id", "held").agg(
        F.max_by(F.struct("new_quantity", "subtotal"), "change_id").alias("_new")
    )
    new_lines = (
        unique_rows(lines, "order_details")
        .join(final.select("order_detail_id", "_new"), "order_detail_id", "left")
        .withColumn("quantity", F.coalesce(F.col("_new.new_quantity").cast("int"), F.col("quantity")))
        .withColumn("subtotal", F.when(F.col("_new").isNotNull(), F.col("_new.subtotal")).otherwise(F.col("subtotal")))
        .select(lines.columns)
    )
    totals = (
        new_lines.join(final.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum("subtotal").cast(MONEY).alias("_total"))
    )
    new_orders = (
        unique_rows(orders, "purchase_orders")
        .join(totals, "order_id", "left")
        .withColumn("total_amount", F.coalesce("_total", "total_amount"))
        .select(orders.columns)
    )
    taken = final.groupBy("product_id").agg(F.sum(F.col("_new.new_quantity") - F.col("held")).alias("_taken"))
    new_products = (
        products.join(taken, "product_id", "left")
        .withColumn("stock", (F.col("stock") - F.coalesce("_taken", F.lit(0))).cast("int"))
        .select(products.columns)
    )
    return {"order_details": new_lines, "purchase_orders": new_orders, "products": new_products}
