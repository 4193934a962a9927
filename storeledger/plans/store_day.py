"""A whole day's inputs worked into the store tables and published as one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.changes import amend_quantities, remove_rows
from storeledger.operators.fulfilment import place_whole_orders
from storeledger.operators.inserts import insert_lines
from storeledger.operators.runtime import scratch_folder, stored
from storeledger.sources.schemas import STORE_TABLES
from storeledger.sources.tables import load_tables, read_table, unique_rows
from storeledger.sources.versions import publish

_INPUTS = ("quantity_changes", "removals", "order_requests", "line_events")


def _max_id(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def _refused(step: str, rows: DataFrame, key: str) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select(F.lit(step).alias("step"), F.col(key).alias("row_key"), "reason")


def _order_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of clean store tables with its number of lines and units."""
    t = load_tables(spark, folder, ("purchase_orders", "order_details"))
    sizes = t["order_details"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units")
    )
    nothing = F.lit(0).cast("long")
    return t["purchase_orders"].join(sizes, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "total_amount",
        F.coalesce("lines", nothing).alias("lines"), F.coalesce("units", nothing).alias("units"),
    )


def run_store_day(
    spark: SparkSession, folder: str, as_of: str = "2026-12-31", out_dir: str | None = None
) -> DataFrame:
    """Change quantities, carry out removals, place whole orders and insert new lines, in this order.

    Each step sees the tables as the one before left them. New ids continue after
    the largest ones before the run, so no removed id is given out again. The four
    store tables, and ``refusals`` with every refused change, request and line and
    its reason, become one version of the store ``out_dir`` (see
    :mod:`storeledger.sources.versions`). Returns every order with its lines and units.
    """
    t = load_tables(spark, folder, (*STORE_TABLES, *_INPUTS))
    last_order, last_line = _max_id(t["purchase_orders"], "order_id"), _max_id(t["order_details"], "order_detail_id")
    store = {name: unique_rows(t[name], name) for name in STORE_TABLES}

    amended = amend_quantities(store["order_details"], t["quantity_changes"])
    removed = remove_rows(
        t["removals"], customers=store["customers"], products=store["products"], orders=store["purchase_orders"],
        lines=amended.tables["order_details"],
    )
    store = {name: stored(df, f"remaining-{name}") for name, df in removed.tables.items()}

    placed = place_whole_orders(
        t["order_requests"], store["customers"], store["products"], last_order, last_line, F.to_date(F.lit(as_of))
    )
    placed.lines = stored(placed.lines, "placed-lines")
    orders = store["purchase_orders"].unionByName(placed.headers())
    lines = store["order_details"].unionByName(placed.lines.select(store["order_details"].columns))

    inserted = insert_lines(t["line_events"], stored(placed.products, "stock-after-orders"), orders, lines)
    refusals = (
        _refused("quantity_changes", amended.report, "change_id")
        .unionByName(_refused("order_requests", placed.outcomes, "request_id"))
        .unionByName(_refused("line_events", inserted.report, "order_detail_id"))
    )
    published = publish(spark, out_dir or scratch_folder(spark, "store-day"), {
        "customers": store["customers"],
        "products": inserted.products,
        "purchase_orders": orders,
        "order_details": inserted.order_details,
        "refusals": refusals,
    })
    return _order_sizes(spark, published)
