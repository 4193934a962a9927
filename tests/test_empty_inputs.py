"""Reports, checks and placement on empty tables."""

import pytest
from pyspark.sql import functions as F

from storeledger.operators import changes, quality, reports, sketches
from storeledger.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def empty(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}


def test_reports_on_empty_tables(empty):
    c, o, d, p = empty["customers"], empty["purchase_orders"], empty["order_details"], empty["products"]
    assert reports.top_customers(c, o).count() == 0
    assert reports.customer_total_spent(c, o).count() == 0
    assert reports.order_history(c, o, d, p, customer_id=1).count() == 0
    assert reports.units_by_name(d, p).count() == 0
    assert reports.monthly_pivot(o, d, p).count() == 0
    assert reports.price_ranks(p).count() == 0
    assert reports.order_neighbours(o).count() == 0
    assert reports.purchase_rollup(c, o, d, p).count() == 0
    totals = reports.purchase_rollup_totals(c, o, d, p).collect()
    assert [tuple(r) for r in totals] == [(2, None, None, None, None, None)]
    assert reports.reconcile_order_totals(o, d).count() == 0


def test_checks_and_changes_on_empty_tables(empty):
    tables = {k: empty[k] for k in ("customers", "products", "purchase_orders", "order_details")}
    assert quality.check_data_quality(tables).count() == 0
    change = changes.remove_rows(
        empty["removals"], customers=tables["customers"], products=tables["products"],
        orders=tables["purchase_orders"], lines=tables["order_details"],
    )
    assert change.report.count() == 0
    assert changes.amend_quantities(tables["order_details"], empty["quantity_changes"]).report.count() == 0
    assert sketches.amount_quantiles(tables["purchase_orders"]).where(F.col("amount").isNotNull()).count() == 0
