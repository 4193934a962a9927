"""A refreshed rollup against a full one on the changed tables."""

import os

import pytest

from storeledger.plans import changes, reports, rollup
from tests.compare import canonical, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def path(request, root):
    return os.path.join(root, request.param)


def _by_group(df):
    return {(r.customer_name, r.product_name): (r.quantity, r.subtotal, r.grand_total) for r in df.collect()}


def test_refresh_equals_a_full_rollup(spark, path, scratch):
    old = _by_group(reports.purchase_rollup(spark, path))
    amended, after = f"{scratch}/amended", f"{scratch}/after"
    changes.amend_quantities(spark, path, out_dir=amended)
    for table in ("removals", "customers", "products", "purchase_orders"):
        spark.read.parquet(f"{path}/{table}.parquet").write.parquet(f"{amended}/{table}.parquet")
    changes.apply_removals(spark, amended, out_dir=after)
    new = _by_group(reports.purchase_rollup(spark, after))

    rows = rollup.refresh_purchase_rollup(spark, path, out_dir=f"{scratch}/rollup").collect()
    want = {g: ("updated", *new[g]) if g in new else ("removed", None, None, None) for g in old if old[g] != new.get(g)}
    assert want
    assert {(r.customer_name, r.product_name): tuple(r[2:]) for r in rows} == want
    assert len(rows) == len(want)
    written = rollup.stored_rollup(spark, f"{scratch}/rollup")
    assert canonical(spark_rows(written)) == canonical(spark_rows(reports.purchase_rollup(spark, after)))
