"""Jobs that write tables only under a condition, on small made-up table folders."""

import datetime as dt
import decimal
import os

from storeledger.plans import changes
from storeledger.sources.schemas import SCHEMAS

D = decimal.Decimal
T = dt.datetime(2026, 12, 1)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_clean_signups_are_appended(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    # Made-up customers and signups with valid contact details.
    _write(spark, data, "customers", [(5, "ann", "1", "ann@example.com", None, T), (9, "bo", "2", "bo@example.com", None, T)])
    _write(spark, data, "customer_signups", [(2, "cy", "3", "cy@example.com", "x", T), (1, "di", "4", "di@example.com", None, T)])
    violations = changes.validated_append_customers(spark, data, out_dir=out)
    assert violations.count() == 0
    written = {r.customer_id: r.customer_name for r in spark.read.parquet(f"{out}/customers.parquet").collect()}
    assert written == {5: "ann", 9: "bo", 10: "di", 11: "cy"}


def test_stock_movements_written_only_without_shortfall(spark, scratch):
    data = os.path.join(scratch, "data")
    _write(spark, data, "products", [(1, "a", "c", D("1.00"), 5), (2, "b", "c", D("1.00"), 1)])
    # Made-up new order lines: product 2 goes below zero in the second batch.
    _write(spark, data, "line_events", [(10, 1, 1, 2, D("2.00"), T, T)])
    ok_out = os.path.join(scratch, "ok")
    changes.apply_stock_movements(spark, data, out_dir=ok_out)
    assert {r.product_id: r.stock for r in spark.read.parquet(f"{ok_out}/products.parquet").collect()} == {1: 3, 2: 1}
    _write(spark, data, "line_events", [(10, 1, 1, 2, D("2.00"), T, T), (11, 1, 2, 3, D("3.00"), T, T)])
    refused_out = os.path.join(scratch, "refused")
    stock = {r.product_id: r.below_zero for r in changes.apply_stock_movements(spark, data, out_dir=refused_out).collect()}
    assert stock == {1: False, 2: True}
    assert not os.path.exists(f"{refused_out}/products.parquet")


def test_written_tables_of_changes(spark, root, scratch):
    from pyspark.sql import functions as F

    path = os.path.join(root, "odd")
    out = os.path.join(scratch, "recompute")
    report = changes.recompute_order_totals(spark, path, out_dir=out)
    written = spark.read.parquet(f"{out}/purchase_orders.parquet")
    assert written.count() == report.count()
    joined = written.join(report.select("order_id", F.col("total_amount").alias("t")), "order_id")
    assert joined.where(~F.col("total_amount").eqNullSafe(F.col("t"))).count() == 0

    out = os.path.join(scratch, "purge")
    changes.purge_orders_before_date(spark, path, cutoff="2021-01-01", out_dir=out)
    kept = spark.read.parquet(f"{out}/purchase_orders.parquet")
    assert kept.where(F.col("order_date") < F.lit("2021-01-01").cast("date")).count() == 0
    assert kept.where(F.col("order_date").isNull()).count() == (
        spark.read.parquet(f"{path}/purchase_orders.parquet").where(F.col("order_date").isNull()).count()
    )

    out = os.path.join(scratch, "amend")
    amended = changes.amend_quantities(spark, path, out_dir=out)
    assert spark.read.parquet(f"{out}/order_details.parquet").count() == amended.count()
    assert spark.read.parquet(f"{out}/rejected_quantity_changes.parquet").count() == (
        changes.amend_quantities_rejected(spark, path).count()
    )
