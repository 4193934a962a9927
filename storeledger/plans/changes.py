"""Table-change jobs: deletes with cascades, amendments, recomputed totals, inserts.

Each job returns its report as a DataFrame. Given ``out_dir``, it also writes
the changed tables there as ``<out_dir>/<table>.parquet`` (replacing earlier
output); the written tables all come from one evaluation of the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import changes as ops
from storeledger.operators.accounts import merge_accounts
from storeledger.operators.runtime import materialize
from storeledger.operators.settlement import settle_changes
from storeledger.operators.valuation import value_of_changes as valued_changes
from storeledger.sources.tables import load_tables, read_table, write_table


def _write(change: ops.Change, out_dir: str | None) -> DataFrame:
    if out_dir is None:
        return change.report
    for name, df in change.tables.items():
        write_table(df, out_dir, name)
    return change.report


def cascade_delete_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete requested customers, their orders and those orders' lines."""
    t = load_tables(spark, folder, ("removals", "customers", "purchase_orders", "order_details"))
    change = ops.remove_rows(
        t["removals"], customers=t["customers"], orders=t["purchase_orders"], lines=t["order_details"],
        kinds=("customer",),
    )
    return _write(change, out_dir)


def cascade_delete_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete requested orders together with their lines."""
    t = load_tables(spark, folder, ("removals", "purchase_orders", "order_details"))
    change = ops.remove_rows(t["removals"], orders=t["purchase_orders"], lines=t["order_details"], kinds=("order",))
    return _write(change, out_dir)


def cascade_delete_products(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete requested products and every order line of them."""
    t = load_tables(spark, folder, ("removals", "products", "order_details"))
    change = ops.remove_rows(t["removals"], products=t["products"], lines=t["order_details"], kinds=("product",))
    return _write(change, out_dir)


def apply_removals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Carry out all removal requests at once with their cascades."""
    t = load_tables(spark, folder, ("removals", "customers", "products", "purchase_orders", "order_details"))
    change = ops.remove_rows(
        t["removals"], customers=t["customers"], products=t["products"], orders=t["purchase_orders"],
        lines=t["order_details"],
    )
    return _write(change, out_dir)


def purge_orders_before_date(
    spark: SparkSession, folder: str, cutoff: str = "2021-01-01", out_dir: str | None = None
) -> DataFrame:
    """Delete orders dated before ``cutoff`` and their lines."""
    t = load_tables(spark, folder, ("purchase_orders", "order_details"))
    change = ops.purge_orders_before(t["purchase_orders"], t["order_details"], F.to_date(F.lit(cutoff)))
    return _write(change, out_dir)


def amend_quantities(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Order lines with requested quantity changes applied."""
    lines, changes = read_table(spark, folder, "order_details"), read_table(spark, folder, "quantity_changes")
    change = ops.amend_quantities(lines, changes)
    if out_dir is not None:
        write_table(change.tables["order_details"], out_dir, "order_details")
        write_table(change.report, out_dir, "rejected_quantity_changes")
    return change.tables["order_details"]


def amend_quantities_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity changes that are refused, with the reason."""
    lines, changes = read_table(spark, folder, "order_details"), read_table(spark, folder, "quantity_changes")
    return ops.amend_quantities(lines, changes).report


def recompute_order_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each order's total set to the sum of its lines; orders without lines flagged."""
    t = load_tables(spark, folder, ("purchase_orders", "order_details"))
    return _write(ops.recompute_order_totals(t["purchase_orders"], t["order_details"]), out_dir)


def apply_stock_movements(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New stock per product after the new order lines; written only if none goes below zero."""
    products, events = read_table(spark, folder, "products"), read_table(spark, folder, "line_events")
    stock = ops.stock_after_movements(products, events)
    if out_dir is None:
        return stock
    stock = materialize(stock)
    if stock.where(F.col("below_zero")).isEmpty():
        updated = (
            products.join(stock.select("product_id", F.col("stock").alias("_new")), "product_id")
            .withColumn("stock", F.col("_new").cast("int"))
            .select(*products.columns)
        )
        write_table(updated, out_dir, "products")
    return stock


def _max_id(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def insert_customers(
    spark: SparkSession, folder: str, as_of: str = "2026-12-31 23:59:59", out_dir: str | None = None
) -> DataFrame:
    """Every signup as a new customer with an id after the highest existing one."""
    customers, signups = read_table(spark, folder, "customers"), read_table(spark, folder, "customer_signups")
    rows = ops.new_customers(customers, signups, _max_id(customers, "customer_id"), F.lit(as_of))
    if out_dir is not None:
        rows = materialize(rows)
        write_table(customers.unionByName(rows.drop("signup_id")), out_dir, "customers")
    return rows


def validated_append_customers(
    spark: SparkSession, folder: str, as_of: str = "2026-12-31 23:59:59", out_dir: str | None = None
) -> DataFrame:
    """Violations of the signup batch; the batch is appended only when there are none."""
    customers, signups = read_table(spark, folder, "customers"), read_table(spark, folder, "customer_signups")
    violations = ops.signup_violations(customers, signups)
    if out_dir is None:
        return violations
    violations = materialize(violations)
    if violations.isEmpty():
        rows = ops.new_customers(customers, signups, _max_id(customers, "customer_id"), F.lit(as_of))
        write_table(customers.unionByName(rows.drop("signup_id")), out_dir, "customers")
    return violations


def merge_duplicate_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Customers who share an email as one account, with their orders moved to it and what it spent."""
    customers, orders = read_table(spark, folder, "customers"), read_table(spark, folder, "purchase_orders")
    return _write(merge_accounts(customers, orders), out_dir)


def value_of_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted quantity change with its money value, at the price last paid before it."""
    t = load_tables(spark, folder, ("quantity_changes", "order_details", "purchase_orders"))
    return valued_changes(*t.values())


def settle_quantity_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each quantity change carried through line, order total and stock in turn, or refused with a reason."""
    t = load_tables(spark, folder, ("quantity_changes", "order_details", "purchase_orders", "products"))
    return _write(settle_changes(*t.values()), out_dir)
