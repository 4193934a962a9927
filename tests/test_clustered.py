"""The layout of clustered order lines: nothing is lost, and lookups skip files."""

import os

import pytest

from storeledger.plans import layout, reports


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_lookups_read_few_lines(spark, root, scratch, table):
    path = os.path.join(root, table)
    files = layout.clustered_order_lines(spark, path, out_dir=scratch).collect()
    lines = {tuple(r) for r in spark.read.parquet(f"{path}/order_details.parquet").collect()}
    written = [tuple(r) for r in spark.read.parquet(f"{scratch}/order_details.parquet").collect()]
    assert sorted(written, key=str) == sorted(lines, key=str)
    assert sum(f.rows for f in files) == len(lines)
    assert len({f.file for f in files}) == len(files) > 10

    for place, column in ((1, "order_id"), (2, "product_id")):
        ids = {line[place] for line in lines} - {None}
        spans = [(f[f"min_{column}"], f[f"max_{column}"], f.rows) for f in files if f[f"min_{column}"] is not None]
        read = sum(rows for i in ids for low, high, rows in spans if low <= i <= high)
        assert read / len(ids) <= 0.4 * len(lines), column


def test_reports_read_the_layout(spark, root, scratch):
    path = os.path.join(root, "sf0.001")
    layout.clustered_order_lines(spark, path, out_dir=scratch)
    spark.read.parquet(f"{path}/products.parquet").write.parquet(f"{scratch}/products.parquet")
    got, want = (sorted(map(tuple, reports.product_units_by_name(spark, p).collect()), key=str) for p in (scratch, path))
    assert got == want
