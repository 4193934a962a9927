"""Table changes as DataFrame transformations.

Parquet tables are not updated in place: a change returns the new tables
(plus a report), and a job writes them to a new location. Deletes are
semi/anti joins against the (usually small) set of target keys, so Spark can
broadcast the targets at run time; a hot key on the large side then never
needs a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.rules import failed_rules, row_rules
from storeledger.operators.lookups import lookup
from storeledger.operators.runtime import bounded_broadcast
from storeledger.operators.sequence import gapless_numbers, id_bucket
from storeledger.sources.schemas import MONEY, MONEY_SUM
from storeledger.sources.tables import unique_rows

# Width, in ids, of one bucket when numbering new rows.
ID_BUCKET_WIDTH = 1 << 20


@dataclass
class Change:
    """The outcome of a table change: a report and the changed tables."""

    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _targets(removals: DataFrame, column: str) -> DataFrame:
    return removals.where(F.col(column).isNotNull()).select(column).distinct()


def _flag(df: DataFrame, targets: DataFrame, column: str, flag: str, spread_by: str | None = None) -> DataFrame:
    """``df`` with a boolean ``flag``: its ``column`` value is among ``targets``.

    Where few values may hold most rows, ``spread_by`` names a column that deals them to tasks.
    """
    marked = targets.withColumn(flag, F.lit(True))
    joined = lookup(df, marked, column, spread_by) if spread_by else df.join(marked, column, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def deleted_report(table_name: str, deleted: DataFrame, key: str) -> DataFrame:
    """One row per deleted id with the number of physical rows removed."""
    return deleted.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("row_key"), "rows"
    )


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def _split(df: DataFrame, flag: Column):
    """(deleted rows, kept rows) of ``df`` by a null-safe flag."""
    flag = F.coalesce(flag, F.lit(False))
    return df.where(flag), df.where(~flag)


def remove_rows(
    removals: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    orders: DataFrame | None = None,
    lines: DataFrame | None = None,
    kinds=("customer", "order", "product"),
) -> Change:
    """Carry out removal requests of the given kinds with their cascades.

    * customer: the customers, their orders and those orders' lines;
    * order: the orders and every line with that order id (order row or not);
    * product: the products and every line of them.

    A row reached by several cascades is deleted (and reported) once. Null
    keys never match, and stock and remaining totals are left as they are.
    """
    reports, tables = [], {}
    cust_t = _targets(removals, "customer_id") if "customer" in kinds else None
    order_t = _targets(removals, "order_id") if "order" in kinds else None
    prod_t = bounded_broadcast(_targets(removals, "product_id")) if "product" in kinds else None

    if customers is not None and cust_t is not None:
        flagged = _flag(customers, cust_t, "customer_id", "_del")
        gone, kept = _split(flagged, F.col("_del"))
        reports.append(deleted_report("customers", gone, "customer_id"))
        tables["customers"] = kept.select(customers.columns)

    if products is not None and prod_t is not None:
        flagged = _flag(products, prod_t, "product_id", "_del")
        gone, kept = _split(flagged, F.col("_del"))
        reports.append(deleted_report("products", gone, "product_id"))
        tables["products"] = kept.select(products.columns)

    line_order_targets = []
    if orders is not None and (cust_t is not None or order_t is not None):
        flagged, flags = orders, []
        if cust_t is not None:
            flagged = _flag(flagged, cust_t, "customer_id", "_by_customer", spread_by="order_id")
            flags.append(F.col("_by_customer"))
        if order_t is not None:
            flagged = _flag(flagged, order_t, "order_id", "_by_order")
            flags.append(F.col("_by_order"))
        gone, kept = _split(flagged, reduce(lambda a, b: a | b, flags))
        reports.append(deleted_report("purchase_orders", gone, "order_id"))
        tables["purchase_orders"] = kept.select(orders.columns)
        line_order_targets.append(gone.select("order_id"))
    if order_t is not None:
        line_order_targets.append(order_t)

    if lines is not None and (line_order_targets or prod_t is not None):
        flagged, flags = lines, []
        if line_order_targets:
            gone_orders = _union(line_order_targets).distinct()
            flagged = _flag(flagged, gone_orders, "order_id", "_by_order")
            flags.append(F.col("_by_order"))
        if prod_t is not None:
            flagged = _flag(flagged, prod_t, "product_id", "_by_product")
            flags.append(F.col("_by_product"))
        gone, kept = _split(flagged, reduce(lambda a, b: a | b, flags))
        reports.append(deleted_report("order_details", gone, "order_detail_id"))
        tables["order_details"] = kept.select(lines.columns)

    return Change(_union(reports), tables)


def purge_orders_before(orders: DataFrame, lines: DataFrame, cutoff: Column) -> Change:
    """Delete orders dated before ``cutoff`` and their lines; undated orders stay."""
    # Plain comparisons, which Parquet scans can use to skip data.
    gone = orders.where(F.col("order_date") < cutoff)
    kept = orders.where(F.col("order_date").isNull() | (F.col("order_date") >= cutoff))
    gone_ids = gone.select("order_id").distinct()
    flagged = _flag(lines, gone_ids, "order_id", "_del")
    gone_lines, kept_lines = _split(flagged, F.col("_del"))
    report = deleted_report("purchase_orders", gone, "order_id").unionByName(
        deleted_report("order_details", gone_lines, "order_detail_id")
    )
    return Change(report, {"purchase_orders": kept, "order_details": kept_lines.select(lines.columns)})


def judge_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Quantity changes with a ``reason`` (null when the change is accepted)."""
    known = lines.select("order_detail_id").distinct().withColumn("_known", F.lit(True))
    judged = changes.join(known, "order_detail_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_line"))
        .when(F.col("new_quantity").isNull() | (F.col("new_quantity") < 0), F.lit("bad_quantity"))
    )
    return judged.select(*changes.columns, reason.alias("reason"))


def amend_quantities(lines: DataFrame, changes: DataFrame) -> Change:
    """Set line quantities to the accepted change with the largest change id.

    Subtotals, order totals and stock are left as they are. The report lists
    refused changes with their reason; the changed table is ``order_details``.
    """
    judged = judge_changes(lines, changes)
    winners = (
        judged.where(F.col("reason").isNull())
        .groupBy("order_detail_id")
        .agg(F.max_by("new_quantity", "change_id").alias("_new_quantity"))
    )
    amended = (
        unique_rows(lines, "order_details")
        .join(winners, "order_detail_id", "left")
        .withColumn("quantity", F.coalesce(F.col("_new_quantity"), F.col("quantity")))
        .select(*lines.columns)
    )
    rejected = judged.where(F.col("reason").isNotNull()).select(
        "change_id", "order_detail_id", "new_quantity", "reason"
    )
    return Change(rejected, {"order_details": amended})


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> Change:
    """Set each order's total to the sum of its lines; orders without lines keep theirs."""
    from storeledger.operators.reports import line_totals

    heads = unique_rows(orders, "purchase_orders")
    joined = heads.join(line_totals(lines), "order_id", "left")
    has_lines = F.col("line_count").isNotNull()
    new_total = F.when(has_lines, F.col("line_total")).otherwise(F.col("total_amount")).cast(MONEY_SUM)
    report = joined.select(
        "order_id",
        F.col("total_amount").alias("old_total_amount"),
        new_total.alias("total_amount"),
        has_lines.alias("has_lines"),
    )
    table = joined.withColumn("total_amount", new_total.cast(MONEY)).select(*orders.columns)
    return Change(report, {"purchase_orders": table})


def stock_after_movements(products: DataFrame, events: DataFrame) -> DataFrame:
    """Opening stock minus the quantities of distinct line events, per product.

    ``below_zero`` is null when the stock is null. Events of null or unknown
    products change nothing.
    """
    moved = (
        unique_rows(events, "line_events")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_moved"))
    )
    stock = (F.col("stock").cast("long") - F.coalesce(F.col("_moved"), F.lit(0))).alias("stock")
    return (
        products.select("product_id", "stock")
        .join(moved, "product_id", "left")
        .select("product_id", stock)
        .withColumn("below_zero", F.col("stock") < 0)
    )


def new_customers(customers: DataFrame, signups: DataFrame, max_id: int, as_of: Column) -> DataFrame:
    """Signups as customer rows with ids continuing after ``max_id`` by signup id."""
    numbered = gapless_numbers(
        signups, ["signup_id"], id_bucket("signup_id", ID_BUCKET_WIDTH), start=max_id, name="customer_id"
    )
    return numbered.select(
        "signup_id",
        "customer_id",
        "customer_name",
        "phone",
        "email",
        "customer_address",
        as_of.cast("timestamp_ntz").alias("email_registration_date"),
    )


def signup_violations(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """(signup_id, rule) for every customer rule a signup breaks.

    ``unique_email`` means the exact email is on another signup or on any
    existing customer.
    """
    rules = row_rules("customers", ("not_null", "email_pattern", "type_bounds"))
    row_level = signups.select("signup_id", F.explode(failed_rules(rules)).alias("rule"))
    in_batch = (
        signups.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("signup_id").alias("lo"), F.max("signup_id").alias("hi"))
        .where(F.col("lo") < F.col("hi"))
        .select("email")
    )
    existing = customers.where(F.col("email").isNotNull()).select("email").distinct()
    taken = in_batch.unionByName(existing).distinct()
    dupes = signups.join(taken, "email", "left_semi").select("signup_id", F.lit("unique_email").alias("rule"))
    return row_level.unionByName(dupes).distinct()
