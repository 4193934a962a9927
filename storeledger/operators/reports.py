"""Sales reports over the store tables.

Every report takes the raw tables, keeps exact repeated rows once and joins on
ids. Large inputs are aggregated to one row per key before any join, so a hot
customer or product never meets the join as millions of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.lookups import lookup
from storeledger.operators.runtime import bounded_broadcast
from storeledger.operators.sequence import id_bucket, neighbour_values
from storeledger.sources.schemas import MONEY_SUM
from storeledger.sources.tables import unique_rows

# Width, in order ids, of one bucket of a customer's order sequence.
ORDER_BUCKET_WIDTH = 1 << 20


def customer_names(customers: DataFrame) -> DataFrame:
    """One row per customer id with its least non-null name (byte order)."""
    return customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with the largest sum of order totals.

    Ties go to the smaller customer id; customers whose totals are all null,
    and orders of unknown customers, are left out.
    """
    spent = (
        unique_rows(orders, "purchase_orders")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_spent"))
        .where(F.col("total_spent").isNotNull())
    )
    return (
        spent.join(customer_names(customers), "customer_id")
        .orderBy(F.desc("total_spent"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "customer_name", "total_spent")
    )


def customer_total_spent(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer id with its sum of order totals, 0 when there is none."""
    spent = (
        unique_rows(orders, "purchase_orders")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("spent"))
    )
    ids = customers.select("customer_id").distinct()
    return ids.join(spent, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("spent"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
    )


def order_history(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customer_id: int | None = None,
) -> DataFrame:
    """Order lines bought by one customer, or by every customer when ``customer_id`` is None.

    One row per distinct line whose order and product exist; the customer's
    name is its least non-null name. With one customer the filter reaches the
    order scan; with all customers the output carries ``customer_id``.
    """
    names = customer_names(customers)
    if customer_id is not None:
        # Filtering before deduplication (copies share every column) lets the
        # predicate reach the Parquet scans.
        orders = orders.where(F.col("customer_id") == F.lit(customer_id))
        customers = customers.where(F.col("customer_id") == F.lit(customer_id))
        names = customer_names(customers)
    heads = orders.select("order_id", "customer_id", "order_date")
    items = unique_rows(lines, "order_details", within="order_id").select(
        "order_detail_id", "order_id", "product_id", "quantity"
    )
    catalogue = bounded_broadcast(products.select("product_id", "product_name"))
    # Names meet the order headers first: a customer owning many orders then
    # carries its orders, not its (several times more) lines, through the
    # join on customer_id; lines then join on the evenly spread order_id.
    named = names.withColumn("_known", F.lit(True))
    if customer_id is None:
        named_heads = lookup(heads, named, "customer_id", spread_by="order_id").where("_known")
    else:
        # One name for all of a customer's orders, which would otherwise meet in one task.
        named_heads = heads.join(F.broadcast(named), "customer_id")
    named_heads = unique_rows(named_heads, "purchase_orders")
    joined = items.join(named_heads, "order_id").join(catalogue, "product_id")
    cols = ["order_detail_id", "customer_name", "product_name", "order_date", "quantity"]
    if customer_id is None:
        cols.insert(1, "customer_id")
    return joined.select(*cols)


def units_by_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per exact product name, namesakes merged, with a gapped rank.

    Lines are summed per product id first (a partial aggregate, safe for a hot
    product), then joined to the catalogue and summed per name.
    """
    per_product = (
        unique_rows(lines, "order_details")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    catalogue = bounded_broadcast(products.select("product_id", "product_name"))
    per_name = (
        per_product.join(catalogue, "product_id")
        .groupBy("product_name")
        .agg(F.sum("units").cast("long").alias("total_quantity"))
    )
    # One row per product name: bounded by the catalogue, so one task is fine.
    rank_order = Window.orderBy(F.desc_nulls_last("total_quantity"))
    return per_name.select(
        "product_name", "total_quantity", F.rank().over(rank_order).cast("int").alias("sales_rank")
    )


def most_purchased_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The product name with the most units; a tie goes to the smaller name."""
    return (
        units_by_name(lines, products)
        .orderBy(F.desc_nulls_last("total_quantity"), F.asc("product_name"))
        .limit(1)
        .select("product_name", "total_quantity")
    )


PIVOT_COLUMNS = ("months_ago_5", "months_ago_4", "months_ago_3", "months_ago_2", "months_ago_1", "current_month")


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def monthly_pivot(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of="2026-12-15",
    measure: str = "order_total",
) -> DataFrame:
    """Per product id, sales in the calendar month of ``as_of`` and the five before.

    ``measure='order_total'`` adds the order's total once per joined line;
    ``measure='line_subtotal'`` adds the line's own subtotal, so each sale
    counts once. Products with joined lines outside the six months get zeros.
    Month buckets compare month starts, so days after ``as_of`` in its month count.
    """
    items = unique_rows(lines, "order_details", within="order_id").select("order_id", "product_id", "subtotal")
    heads = unique_rows(orders, "purchase_orders").select("order_id", "order_date", "total_amount")
    amount = F.col("total_amount") if measure == "order_total" else F.col("subtotal")
    months_ago = F.months_between(
        F.trunc(_as_date(as_of), "month"), F.trunc(F.col("order_date"), "month")
    ).cast("int")
    joined = items.join(heads, "order_id").select("product_id", months_ago.alias("k"), amount.alias("amount"))
    cells = [
        F.sum(F.when(F.col("k") == F.lit(5 - i), F.col("amount"))).alias(name)
        for i, name in enumerate(PIVOT_COLUMNS)
    ]
    per_product = joined.groupBy("product_id").agg(*cells)
    catalogue = bounded_broadcast(products.select("product_id", "product_name"))
    return per_product.join(catalogue, "product_id").select(
        "product_id",
        "product_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in PIVOT_COLUMNS],
    )


def price_ranks(products: DataFrame) -> DataFrame:
    """Every product with its gapped price rank inside its exact category.

    A null price ranks above every price; null categories form one group.
    """
    order = Window.partitionBy("category").orderBy(F.desc_nulls_first("price"))
    return products.select(
        "category", "product_id", "product_name", "price", F.rank().over(order).cast("int").alias("price_rank")
    )


def nth_priciest(products: DataFrame, n: int = 2) -> DataFrame:
    """Products whose price rank in their category is exactly ``n``."""
    return price_ranks(products).where(F.col("price_rank") == F.lit(n)).drop("price_rank")


def order_neighbours(orders: DataFrame, bucket_width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Each order beside its customer's previous and next order amounts.

    A customer's orders are sequenced by date (nulls last), then id; orders
    without a customer form one sequence. The sequence is split by date and
    by ranges of order ids, so a customer owning a large share of all orders
    is handled by many tasks.
    """
    heads = unique_rows(orders, "purchase_orders").select(
        "order_id", "customer_id", "order_date", "total_amount"
    ).withColumn("_ob", id_bucket("order_id", bucket_width))
    out = neighbour_values(
        heads,
        key_cols=["customer_id"],
        order_cols=[F.asc_nulls_last("order_date"), F.asc("_ob")],
        group_cols=["order_date", "_ob"],
        first_last_by="order_id",
        value="total_amount",
        prev_name="previous_order_amount",
        next_name="next_order_amount",
    )
    return out.select("order_id", "customer_id", "total_amount", "previous_order_amount", "next_order_amount")


def _purchases_by_ids(customers, orders, lines) -> DataFrame:
    """Lines joined to their order and summed per (customer id, product id)."""
    items = unique_rows(lines, "order_details", within="order_id").select(
        "order_id", "product_id", "quantity", "subtotal"
    )
    heads = unique_rows(orders, "purchase_orders").select("order_id", "customer_id", "total_amount")
    return (
        items.join(heads, "order_id")
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("subtotal").alias("subtotal"),
            F.sum("total_amount").alias("grand_total"),
        )
    )


def _purchases_by_names(customers, orders, lines, products) -> DataFrame:
    per_ids = _purchases_by_ids(customers, orders, lines)
    catalogue = bounded_broadcast(products.select("product_id", "product_name"))
    return per_ids.join(customer_names(customers), "customer_id").join(catalogue, "product_id")


_MEASURES = (
    ("quantity", "long"),
    ("subtotal", MONEY_SUM),
    ("grand_total", MONEY_SUM),
)


def _measure_sums():
    return [F.sum(name).cast(dtype).alias(name) for name, dtype in _MEASURES]


def purchase_rollup(customers, orders, lines, products) -> DataFrame:
    """Units, line value and order totals per (customer name, product name).

    Only the leaf rows; groups with a null name are dropped. Lines are first
    summed per (customer id, product id), then per name pair.
    """
    named = _purchases_by_names(customers, orders, lines, products)
    return (
        named.where(F.col("customer_name").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("customer_name", "product_name")
        .agg(*_measure_sums())
    )


def purchase_rollup_by_ids(customers, orders, lines, products) -> DataFrame:
    """The purchase rollup per customer id and product id, so namesakes stay apart."""
    return _purchases_by_names(customers, orders, lines, products).select(
        "customer_id",
        "product_id",
        "customer_name",
        "product_name",
        *[F.col(name).cast(dtype).alias(name) for name, dtype in _MEASURES],
    )


def ordered_products(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order's different products, as ``order_id, product_id``, without unknown orders and products."""
    catalogue = bounded_broadcast(products.select("product_id"))
    return (
        lines.select("order_id", "product_id")
        .join(catalogue, "product_id", "left_semi")
        .join(orders.select("order_id"), "order_id", "left_semi")
        .select("order_id", "product_id")
        .distinct()
    )


def products_bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per pair of products, how many orders contain both, and how many contain each.

    Repeated lines count once, and lines of unknown orders or products don't
    count. Pairs are summed where they arise, before they are shuffled.
    """
    items = ordered_products(orders, lines, products)
    others = items.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (
        items.join(others, "order_id")
        .where(F.col("product_id") < F.col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    other_counts = counts.select(
        F.col("product_id").alias("other_product_id"), F.col("product_orders").alias("other_product_orders")
    )
    return (
        pairs.join(counts, "product_id")
        .join(other_counts, "other_product_id")
        .select("product_id", "other_product_id", "orders_together", "product_orders", "other_product_orders")
    )


def purchase_rollup_totals(customers, orders, lines, products) -> DataFrame:
    """The purchase rollup with per-customer subtotals and the overall total.

    ``level`` is 0 for (customer, product) rows, 1 for per-customer rows and 2
    for the single overall row, which exists even for empty input. All three
    levels come from one rollup: a one-row marker with null measures makes
    the rollup emit its overall row even without input, and groups holding
    only the marker are dropped.
    """
    named = _purchases_by_names(customers, orders, lines, products)
    leaf = named.groupBy("customer_name", "product_name").agg(*_measure_sums()).withColumn("_real", F.lit(1))
    marker = leaf.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("string").alias("product_name"),
        *[F.lit(None).cast(dtype).alias(name) for name, dtype in _MEASURES],
        F.lit(0).alias("_real"),
    )
    rolled = (
        leaf.unionByName(marker)
        .rollup("customer_name", "product_name")
        .agg(*_measure_sums(), F.sum("_real").alias("_n"), F.grouping_id().alias("_gid"))
        .where((F.col("_gid") == 3) | (F.col("_n") > 0))
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"), "customer_name", "product_name", *[name for name, _ in _MEASURES]
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order id: sum of distinct lines' subtotals and the number of lines."""
    return (
        unique_rows(lines, "order_details", within="order_id")
        .groupBy("order_id")
        .agg(F.sum("subtotal").alias("line_total"), F.count(F.lit(1)).alias("line_count"))
    )


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total is not the sum of their lines (null-safe)."""
    heads = unique_rows(orders, "purchase_orders").select("order_id", "total_amount")
    joined = heads.join(line_totals(lines), "order_id", "left")
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("line_total"))).select(
        "order_id",
        "total_amount",
        F.col("line_total").cast(MONEY_SUM).alias("line_total"),
        (F.col("total_amount") - F.col("line_total")).cast("decimal(21,2)").alias("difference"),
    )


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders that no order line refers to."""
    refs = lines.where(F.col("order_id").isNotNull()).select("order_id")
    return (
        unique_rows(orders, "purchase_orders")
        .join(refs, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_date", "total_amount")
    )
