"""Report jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import reports as ops
from storeledger.operators.demand import forecast_demand
from storeledger.operators.product_sets import frequent_sets
from storeledger.sources.tables import read_table


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def top_customers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k customers with the highest sum of order totals."""
    customers, orders = _t(spark, folder, "customers", "purchase_orders")
    return ops.top_customers(customers, orders, k)


def customer_total_spent(spark: SparkSession, folder: str) -> DataFrame:
    """Total spent by every customer, zero for customers without orders."""
    customers, orders = _t(spark, folder, "customers", "purchase_orders")
    return ops.customer_total_spent(customers, orders)


def customer_order_history(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    """Every order line one customer bought."""
    tables = _t(spark, folder, "customers", "purchase_orders", "order_details", "products")
    return ops.order_history(*tables, customer_id=customer_id)


def customer_order_history_all(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line history of every customer at once."""
    tables = _t(spark, folder, "customers", "purchase_orders", "order_details", "products")
    return ops.order_history(*tables, customer_id=None)


def most_purchased_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product name with the most units sold, namesakes merged."""
    lines, products = _t(spark, folder, "order_details", "products")
    return ops.most_purchased_product(lines, products)


def product_units_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product name, ranked."""
    lines, products = _t(spark, folder, "order_details", "products")
    return ops.units_by_name(lines, products)


def monthly_sales_pivot(spark: SparkSession, folder: str, as_of: str = "2026-12-15") -> DataFrame:
    """Per product, order totals in as_of's month and the five before, once per line."""
    orders, lines, products = _t(spark, folder, "purchase_orders", "order_details", "products")
    return ops.monthly_pivot(orders, lines, products, as_of, measure="order_total")


def monthly_line_revenue_pivot(spark: SparkSession, folder: str, as_of: str = "2026-12-15") -> DataFrame:
    """Per product, line revenue in as_of's month and the five before."""
    orders, lines, products = _t(spark, folder, "purchase_orders", "order_details", "products")
    return ops.monthly_pivot(orders, lines, products, as_of, measure="line_subtotal")


def second_priciest_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked exactly second by price in their category."""
    (products,) = _t(spark, folder, "products")
    return ops.nth_priciest(products, 2)


def price_rank_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its price rank in its category."""
    (products,) = _t(spark, folder, "products")
    return ops.price_ranks(products)


def order_lag_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Each order beside the same customer's previous and next order amounts."""
    (orders,) = _t(spark, folder, "purchase_orders")
    return ops.order_neighbours(orders)


def purchase_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Units, line value and order totals per customer name and product name."""
    tables = _t(spark, folder, "customers", "purchase_orders", "order_details", "products")
    return ops.purchase_rollup(*tables)


def purchase_rollup_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Units, line value and order totals per customer id and product id."""
    tables = _t(spark, folder, "customers", "purchase_orders", "order_details", "products")
    return ops.purchase_rollup_by_ids(*tables)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders contain both products of each pair."""
    return ops.products_bought_together(*_t(spark, folder, "purchase_orders", "order_details", "products"))


def frequent_product_sets(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Sets of three or more products that at least min_orders orders contain together."""
    return frequent_sets(*_t(spark, folder, "purchase_orders", "order_details", "products"), min_orders)


def forecast_product_demand(spark: SparkSession, folder: str, as_of: str = "2026-12-31") -> DataFrame:
    """Units of each product expected to be sold in as_of's month, from the orders before it."""
    return forecast_demand(*_t(spark, folder, "purchase_orders", "order_details", "products"), as_of)


def purchase_rollup_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase rollup with per-customer and overall totals, marked by level."""
    tables = _t(spark, folder, "customers", "purchase_orders", "order_details", "products")
    return ops.purchase_rollup_totals(*tables)


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    orders, lines = _t(spark, folder, "purchase_orders", "order_details")
    return ops.reconcile_order_totals(orders, lines)


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that no order line refers to."""
    orders, lines = _t(spark, folder, "purchase_orders", "order_details")
    return ops.orders_without_lines(orders, lines)


def register_total_spent_function(spark: SparkSession, orders: DataFrame, name: str = "total_spent") -> str:
    """Register a session SQL function ``name(customer_id)``: the customer's total spent.

    The function sums the distinct orders' totals of the customer and gives 0
    for a customer without orders or an unknown or null id. Spark plans a
    call over a table as an aggregate plus a join, not a lookup per row.
    """
    view = f"{name}_orders"
    orders.select("order_id", "customer_id", "total_amount").dropDuplicates(["order_id"]).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(cid BIGINT) RETURNS DECIMAL(20,2) "
        f"RETURN coalesce((SELECT sum(o.total_amount) FROM {view} o WHERE o.customer_id = cid), 0)"
    )
    return name


def total_spent_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Total spent per customer through the registered SQL function."""
    customers, orders = _t(spark, folder, "customers", "purchase_orders")
    fn = register_total_spent_function(spark, orders)
    customers.select("customer_id").distinct().createOrReplaceTempView("total_spent_customers")
    return spark.sql(
        f"SELECT customer_id, CAST({fn}(customer_id) AS DECIMAL(20,2)) AS total_spent FROM total_spent_customers"
    )
