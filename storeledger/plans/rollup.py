"""A stored purchase rollup and its refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import rollup_refresh as ops
from storeledger.operators.runtime import scratch_folder, stored
from storeledger.sources.tables import load_tables, read_table
from storeledger.sources.versions import current_folder, publish

ROLLUP = "purchase_rollup"


def _counted(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{current_folder(spark, store)}/{ROLLUP}.parquet")


def stored_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The current version of a stored rollup, as ``purchase_rollup`` returns it."""
    return ops.plain_rollup(_counted(spark, store))


def store_purchase_rollup(spark: SparkSession, folder: str, store: str) -> None:
    """Write the rollup of the tables in ``folder`` as the next version in ``store``."""
    t = load_tables(spark, folder, ("customers", "purchase_orders", "order_details", "products"))
    publish(spark, store, {ROLLUP: ops.counted_rollup(*t.values())})


def refresh_purchase_rollup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored rollup up to date after quantity changes and removals; return the groups that changed.

    ``out_dir`` keeps the rollup in versions. If it has none yet, the rollup of the
    tables as they are is stored first. The refreshed one becomes the next version.
    """
    store = out_dir or scratch_folder(spark, "purchase-rollup")
    if current_folder(spark, store) is None:
        store_purchase_rollup(spark, folder, store)
    old = _counted(spark, store)
    t = load_tables(spark, folder, ("customers", "purchase_orders", "order_details", "products"))
    differences = ops.rollup_differences(
        *t.values(), read_table(spark, folder, "quantity_changes"), read_table(spark, folder, "removals")
    )
    differences = stored(differences, "rollup-differences")
    publish(spark, store, {ROLLUP: ops.refreshed(old, differences)})
    return ops.changed_groups(old, _counted(spark, store), differences)
