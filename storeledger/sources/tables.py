"""Reading and writing the store tables as Parquet.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Rows that a stream
adds to it lie beside it in ``<folder>/<name>_arrived`` and are read with it. Reads use the
declared schema from :mod:`storeledger.sources.schemas`, so Spark prunes unread
columns and pushes filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.schemas import COPIES_SHARE_ID, SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def arrivals_path(folder: str, name: str) -> str:
    """Where a stream adds rows to a table; a file sink needs a folder of its own."""
    return os.path.join(folder, f"{name}_arrived")


# Store tables are packed tightly: this much of a file takes a task a few hundred MB to join and sum.
FILE_BYTES_PER_TASK = 2 << 20
# Adaptive execution merges small tasks up to this much shuffled data.
SHUFFLE_BYTES_PER_TASK = 8 << 20
# A task that reads files sums or deduplicates their rows before they are shuffled.
SCAN_BYTES_PER_TASK = 16 << 20


def _size(spark: SparkSession, path: str) -> int | None:
    """Bytes of the files under ``path``, or None if it doesn't exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(hadoop_path).getLength() if files.exists(hadoop_path) else None


def allow_tasks(spark: SparkSession, file_bytes: int) -> None:
    """Bound the data of a task for a large table, so that a task's memory doesn't grow with the table.

    This raises ``spark.sql.shuffle.partitions`` of the session where it is too low, and never lowers
    it. However many partitions there are, adaptive execution would merge them into ever larger tasks
    and scans would pack ever more files into one, so both get a limit too.
    """
    if file_bytes <= SHUFFLE_BYTES_PER_TASK:
        return
    tasks = file_bytes // FILE_BYTES_PER_TASK
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES_PER_TASK)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES_PER_TASK)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, including rows that a stream has added."""
    reader = spark.read.schema(SCHEMAS[name])
    path, arrived = table_path(folder, name), arrivals_path(folder, name)
    table, added = reader.parquet(path), _size(spark, arrived)
    allow_tasks(spark, (_size(spark, path) or 0) + (added or 0))
    return table if added is None else table.unionByName(reader.parquet(arrived))


def load_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Read several tables into a name -> DataFrame dict."""
    return {name: read_table(spark, folder, name) for name in names}


# Session setting: "true" when the folder holds tables already free of exact
# repeats, such as the clean tables written by the typed load.
DEDUPLICATED_INPUT = "storeledger.input.deduplicated"


def unique_rows(df: DataFrame, name: str | None = None, within: str | None = None) -> DataFrame:
    """Keep exact repeated rows once.

    For tables whose rows sharing an id are copies (order headers, order lines,
    line events) one row per id is kept, which shuffles on one key column
    instead of hashing whole rows. When the session declares its input
    deduplicated (``storeledger.input.deduplicated=true``) the shuffle is
    skipped. Line events are always deduplicated, as streams replay them.

    A join or sum by another column can name it as ``within``: rows are then
    shuffled once, by that column, and rows without a value in it are left out.
    """
    if within:
        df = df.where(F.col(within).isNotNull())
    if name != "line_events" and df.sparkSession.conf.get(DEDUPLICATED_INPUT, "false").lower() == "true":
        return df
    key = COPIES_SHARE_ID.get(name) if name else None
    if key and key in df.columns:
        if within:
            return df.repartition(within).dropDuplicates([within, key])
        return df.dropDuplicates([key])
    return df.distinct()


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet; by default a rerun replaces earlier output."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path
