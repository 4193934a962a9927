"""Shuffles have more tasks for larger tables, and no task grows with its table."""

import pytest

from storeledger.plans import changes, reports, rollup
from storeledger.sources import tables
from storeledger.sources.schemas import SCHEMAS, STORE_TABLES
from storeledger.sources.tables import FILE_BYTES_PER_TASK, SCAN_BYTES_PER_TASK, SHUFFLE_BYTES_PER_TASK, allow_tasks

TASKS, MERGED = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCANNED = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def settings(spark):
    before = {name: spark.conf.get(name) for name in (TASKS, MERGED, SCANNED)}
    yield spark.conf
    for name, value in before.items():
        spark.conf.set(name, value)


def test_tasks_follow_the_size_of_a_table(spark, settings):
    allow_tasks(spark, 1000 * FILE_BYTES_PER_TASK)
    assert settings.get(TASKS) == "1000"


def test_small_tables_change_no_setting(spark, settings):
    before = settings.get(TASKS), settings.get(MERGED)
    allow_tasks(spark, FILE_BYTES_PER_TASK)
    assert (settings.get(TASKS), settings.get(MERGED)) == before


def test_tasks_stay_small_when_a_session_has_enough_of_them(spark, settings):
    settings.set(TASKS, "200")
    allow_tasks(spark, 100 * FILE_BYTES_PER_TASK)
    assert settings.get(TASKS) == "200"
    assert settings.get(MERGED) == str(SHUFFLE_BYTES_PER_TASK)
    assert settings.get(SCANNED) == str(SCAN_BYTES_PER_TASK)


JOBS = [
    reports.purchase_rollup_by_ids,
    reports.purchase_rollup,
    reports.forecast_product_demand,
    reports.purchase_rollup_totals,
    reports.customer_order_history,
    rollup.refresh_purchase_rollup,
    reports.customer_order_history_all,
    reports.monthly_line_revenue_pivot,
    reports.monthly_sales_pivot,
    changes.recompute_order_totals,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_bound_their_tasks_on_large_tables(spark, settings, scratch, monkeypatch, job):
    for name in (*STORE_TABLES, "quantity_changes", "removals"):
        tables.write_table(spark.createDataFrame([], SCHEMAS[name]), scratch, name)
    settings.set(TASKS, "200")
    monkeypatch.setattr(tables, "_size", lambda _, path: None if path.endswith("_arrived") else 100 * FILE_BYTES_PER_TASK)
    job(spark, scratch)
    assert settings.get(MERGED) == str(SHUFFLE_BYTES_PER_TASK)
