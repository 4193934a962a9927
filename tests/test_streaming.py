"""Streaming jobs: split input, stop and restart, then compare with the batch answer."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storeledger.operators import baskets as basket_ops
from storeledger.plans import reports
from storeledger.plans.reference_sql import reference_sql
from storeledger.sources.tables import read_table
from storeledger.streaming import jobs
from tests import brute
from tests.compare import assert_same, canonical, duck, spark_rows

STATIC = ("products", "customers", "purchase_orders", "order_details")


def _stage(src, dest, streamed, arrival=()):
    """Copy static tables; return a function adding the next slice of the streamed table, in order of ``arrival``."""
    os.makedirs(dest, exist_ok=True)
    for name in STATIC:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src, f"{streamed}.parquet"))
    if arrival:
        table = table.sort_by([(column, "ascending") for column in arrival])
    part_dir = os.path.join(dest, f"{streamed}.parquet")
    os.makedirs(part_dir)
    state = {"next": 0, "offset": 0}

    def add(fraction_end):
        end = int(table.num_rows * fraction_end)
        i = state["next"]
        path = os.path.join(part_dir, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(state["offset"], end - state["offset"]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        state["next"], state["offset"] = i + 1, end

    return add


def _run_twice(spark, job, src, scratch, streamed, arrival=(), **kw):
    data = os.path.join(scratch, "data")
    add = _stage(src, data, streamed, arrival)
    out = os.path.join(scratch, "out")
    add(0.3)
    add(0.5)
    job(spark, data, out_dir=out, max_files_per_trigger=1, **kw)
    add(0.8)
    add(1.0)
    return job(spark, data, out_dir=out, max_files_per_trigger=1, **kw)


@pytest.mark.parametrize(
    "name,streamed",
    [
        ("stream_ingest_order_lines", "line_events"),
        ("stream_stock_levels", "line_events"),
        ("stream_daily_line_revenue", "line_events"),
        ("stream_amend_quantities", "quantity_changes"),
    ],
)
def test_stream_after_restart_equals_batch(spark, root, scratch, name, streamed):
    src = os.path.join(root, "odd")
    result = _run_twice(spark, getattr(jobs, name), src, scratch, streamed)
    con = duck(src)
    assert_same(result, con, reference_sql(name), name)


def test_stream_basket_lines_after_restart(spark, root, scratch):
    src = os.path.join(root, "odd")
    result = _run_twice(spark, jobs.stream_basket_lines, src, scratch, "order_requests")
    batch = basket_ops.explode_baskets(spark.read.parquet(os.path.join(src, "order_requests.parquet")))
    assert canonical(spark_rows(result)) == canonical(spark_rows(batch))


def test_stream_place_orders_partial_after_restart(spark, root, scratch):
    src = os.path.join(root, "sf0.001")
    result = _run_twice(spark, jobs.stream_place_orders_partial, src, scratch, "order_requests")
    reqs = sorted(
        [r.asDict() for r in spark.read.parquet(f"{src}/order_requests.parquet").collect()],
        key=lambda r: (r["received_at"], r["request_id"]),
    )
    custs = {r.customer_id for r in spark.read.parquet(f"{src}/customers.parquet").collect()}
    prods = {r.product_id: (r.price, r.stock) for r in spark.read.parquet(f"{src}/products.parquet").collect()}
    top = max(r.order_id for r in spark.read.parquet(f"{src}/purchase_orders.parquet").collect())
    want, _, _ = brute.place_serial(reqs, custs, prods, top, "partial")
    assert sorted(tuple(r) for r in result.collect()) == sorted(want)


def test_stream_place_orders_partial_other_split(spark, root, scratch):
    src = os.path.join(root, "sf0.001")
    data = os.path.join(scratch, "data")
    add = _stage(src, data, "order_requests")
    for end in (0.1, 0.65, 1.0):
        add(end)
    result = jobs.stream_place_orders_partial(spark, data, out_dir=os.path.join(scratch, "out"), max_files_per_trigger=1)
    reqs = sorted(
        [r.asDict() for r in spark.read.parquet(f"{src}/order_requests.parquet").collect()],
        key=lambda r: (r["received_at"], r["request_id"]),
    )
    custs = {r.customer_id for r in spark.read.parquet(f"{src}/customers.parquet").collect()}
    prods = {r.product_id: (r.price, r.stock) for r in spark.read.parquet(f"{src}/products.parquet").collect()}
    top = max(r.order_id for r in spark.read.parquet(f"{src}/purchase_orders.parquet").collect())
    want, _, _ = brute.place_serial(reqs, custs, prods, top, "partial")
    assert sorted(tuple(r) for r in result.collect()) == sorted(want)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stream_place_orders_complete_after_restart(spark, root, scratch, table):
    src = os.path.join(root, table)
    arrival = ("received_at", "request_id")
    result = _run_twice(spark, jobs.stream_place_orders_complete, src, scratch, "order_requests", arrival)
    rows = [r.asDict() for r in spark.read.parquet(f"{src}/order_requests.parquet").collect()]
    reqs = sorted(rows, key=lambda r: (r["received_at"], r["request_id"]))
    custs = {r.customer_id for r in spark.read.parquet(f"{src}/customers.parquet").collect()}
    prods = {r.product_id: (r.price, r.stock) for r in spark.read.parquet(f"{src}/products.parquet").collect()}
    top = max(r.order_id for r in spark.read.parquet(f"{src}/purchase_orders.parquet").collect())
    want, _, _ = brute.place_serial(reqs, custs, prods, top, "complete")
    assert sorted(tuple(r) for r in result.collect()) == sorted(want)


def _alerts(events, stock):
    """Alerts of distinct events, one at a time."""
    found = []
    once = {e.order_detail_id: e for e in events}
    for e in sorted(once.values(), key=lambda e: (e.ingested_at, e.order_detail_id)):
        before = stock.get(e.product_id)
        if before is None:
            continue
        after = stock[e.product_id] = before - e.quantity
        if (before < 0) != (after < 0):
            found.append((e.order_detail_id, e.product_id, "oversold" if after < 0 else "recovered", after))
    return sorted(found)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stream_oversold_alerts_after_restart(spark, root, scratch, table):
    src = os.path.join(root, table)
    arrival = ("ingested_at", "order_detail_id")
    result = _run_twice(spark, jobs.stream_oversold_alerts, src, scratch, "line_events", arrival)
    events = spark.read.parquet(f"{src}/line_events.parquet").collect()
    stock = {r.product_id: r.stock for r in spark.read.parquet(f"{src}/products.parquet").collect()}
    want = _alerts(events, stock)
    assert want
    assert sorted(map(tuple, result.collect())) == want


def test_ingested_lines_count_in_reports(spark, root, scratch):
    source = os.path.join(root, "sf0.001")
    for name in ("products", "order_details", "line_events"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = {r.order_detail_id for r in read_table(spark, scratch, "order_details").collect()}
    new = {r.order_detail_id for r in jobs.stream_ingest_order_lines(spark, scratch, out_dir=scratch).collect()}
    jobs.stream_ingest_order_lines(spark, scratch, out_dir=scratch)  # a restart finds nothing new
    lines = read_table(spark, scratch, "order_details").dropDuplicates(["order_detail_id"])
    assert {r.order_detail_id for r in lines.collect()} == before | new
    sold = lines.join(read_table(spark, scratch, "products"), "product_id").agg(F.sum("quantity")).first()[0]
    report = reports.product_units_by_name(spark, scratch)
    assert new and report.agg(F.sum("total_quantity")).first()[0] == sold
