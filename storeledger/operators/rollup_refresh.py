"""Keeping a stored purchase rollup current from the lines that changed.

A sum can be kept by adding what is new and taking off what is gone. Whether a
group still has lines, and whether a sum still has values, can't be seen from the
sums, so the stored rollup also counts both. A refresh then reads the lines that a
quantity change or a removal touches, before and after, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.changes import judge_changes
from storeledger.operators.lookups import lookup
from storeledger.operators.reports import customer_names
from storeledger.operators.runtime import bounded_broadcast, stored
from storeledger.sources.schemas import MONEY_SUM
from storeledger.sources.tables import unique_rows

GROUP = ["customer_name", "product_name"]
MEASURES = {"quantity": "long", "subtotal": MONEY_SUM, "grand_total": MONEY_SUM}


def _summed(rows: DataFrame, sign: Column | None = None) -> list[Column]:
    """Sums of the measures, how many values each has, and the number of lines; with a sign, as differences."""
    sign = F.lit(1) if sign is None else sign
    sums = [F.coalesce(F.sum(F.col(m) * sign), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()]
    counts = [F.sum(F.when(F.col(m).isNotNull(), sign).otherwise(0)).alias(f"{m}_values") for m in MEASURES]
    return [*sums, *counts, F.sum(sign).alias("lines")]


def _named(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per customer and product id, with their names."""
    catalogue = bounded_broadcast(products.where(F.col("product_name").isNotNull()).select("product_id", "product_name"))
    names = customer_names(customers).where(F.col("customer_name").isNotNull())
    return rows.join(names, "customer_id").join(catalogue, "product_id")


def _regrouped(named: DataFrame) -> DataFrame:
    """Sums per id pair added up per pair of names."""
    sums = [F.sum(c).cast(MEASURES.get(c, "long")).alias(c) for c in [*MEASURES, *[f"{m}_values" for m in MEASURES], "lines"]]
    return named.groupBy(*GROUP).agg(*sums)


def _of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    heads = unique_rows(orders, "purchase_orders").where(F.col("customer_id").isNotNull())
    heads = heads.select("order_id", "customer_id", F.col("total_amount").alias("grand_total"))
    return lines.where(F.col("product_id").isNotNull()).join(heads, "order_id")


def counted_rollup(customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The purchase rollup with the counts that a refresh needs."""
    items = _of_orders(unique_rows(lines, "order_details", within="order_id"), orders)
    per_ids = items.groupBy("customer_id", "product_id").agg(*_summed(items))
    return _regrouped(_named(per_ids, customers, products))


def plain_rollup(counted: DataFrame) -> DataFrame:
    """The rollup as reports show it: a sum without values is null."""
    shown = [F.when(F.col(f"{m}_values") > 0, F.col(m)).alias(m) for m in MEASURES]
    return counted.select(*GROUP, *shown)


def _touched_lines(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, changes: DataFrame, removals: DataFrame
) -> DataFrame:
    """Lines with an accepted quantity change or a removal: ``new_quantity`` and whether they are ``gone``.

    Targets are few beside all lines, so they are broadcast where a count allows it
    and lines are filtered where they are read.
    """

    def targets(column: str) -> DataFrame:
        return removals.where(F.col(column).isNotNull()).select(column).distinct()

    gone_customers = orders.join(bounded_broadcast(targets("customer_id")), "customer_id", "left_semi").select("order_id")
    gone_orders = stored(gone_customers.unionByName(targets("order_id")).distinct(), "removed-orders")
    accepted = judge_changes(
        lines.join(bounded_broadcast(changes.select("order_detail_id").distinct()), "order_detail_id", "left_semi"), changes
    ).where(F.col("reason").isNull())
    winners = accepted.groupBy("order_detail_id").agg(F.max_by("new_quantity", "change_id").alias("new_quantity"))
    winners = stored(winners, "winning-changes")

    marked = (
        lines.join(bounded_broadcast(winners), "order_detail_id", "left")
        .join(bounded_broadcast(gone_orders.withColumn("_order", F.lit(True))), "order_id", "left")
        .join(bounded_broadcast(targets("product_id").withColumn("_product", F.lit(True))), "product_id", "left")
    )
    gone = F.coalesce(F.col("_order"), F.col("_product"), F.lit(False)).alias("gone")
    touched = marked.select(*lines.columns, "new_quantity", gone).where(F.col("gone") | F.col("new_quantity").isNotNull())
    return unique_rows(touched, "order_details")


def rollup_differences(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, changes: DataFrame, removals: DataFrame
) -> DataFrame:
    """What quantity changes and removals add to each group of the rollup, or take from it."""
    touched = _of_orders(_touched_lines(customers, orders, lines, changes, removals), orders)
    columns = ["customer_id", "product_id", "subtotal", "grand_total"]
    before = touched.select(*columns, "quantity", F.lit(-1).alias("sign"))
    after = touched.where(~F.col("gone")).select(
        *columns, F.coalesce("new_quantity", "quantity").alias("quantity"), F.lit(1).alias("sign")
    )
    both = before.unionByName(after)
    return _regrouped(_named(both.groupBy("customer_id", "product_id").agg(*_summed(both, F.col("sign"))), customers, products))


def refreshed(rollup: DataFrame, differences: DataFrame) -> DataFrame:
    """The counted rollup with the differences applied; groups without lines are left out."""
    numbers = [c for c in rollup.columns if c not in GROUP]
    new = differences.select(*GROUP, *[F.col(c).alias(f"_{c}") for c in numbers])
    added = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(rollup.schema[c].dataType).alias(c) for c in numbers]
    return rollup.join(new, GROUP, "left").select(*GROUP, *added).where(F.col("lines") > 0)


def changed_groups(old: DataFrame, new: DataFrame, differences: DataFrame) -> DataFrame:
    """Groups whose shown values differ between two counted rollups, with the new values or as removed.

    Only groups that have differences are compared.
    """
    concerned = differences.select(*GROUP)
    before = plain_rollup(old.join(concerned, GROUP, "left_semi"))
    after = plain_rollup(new.join(concerned, GROUP, "left_semi"))
    after = after.select(*GROUP, F.struct(*MEASURES).alias("after"))
    both = before.select(*GROUP, F.struct(*MEASURES).alias("before")).join(after, GROUP, "left")
    change = F.when(F.col("after").isNull(), "removed").otherwise("updated")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *GROUP, change.alias("change"), *[F.col(f"after.{m}").alias(m) for m in MEASURES]
    )
