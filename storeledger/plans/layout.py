"""Writing store tables in a layout that lets lookups skip most of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators.clustered import clustered_lines, file_ranges
from storeledger.operators.runtime import scratch_folder
from storeledger.sources.tables import read_table, write_table


def clustered_order_lines(
    spark: SparkSession, folder: str, files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the order lines so that looking up an order or a product reads few files; return each file's id ranges."""
    out_dir = out_dir or scratch_folder(spark, "clustered-lines")
    write_table(clustered_lines(read_table(spark, folder, "order_details"), files), out_dir, "order_details")
    return file_ranges(read_table(spark, out_dir, "order_details"))
