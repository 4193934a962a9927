"""A SparkSession configured for these jobs when run on one machine."""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for running the jobs on a cluster over large tables.

    * shuffle partitions start at about three per core and adaptive execution
      coalesces them toward ``advisoryPartitionSizeInBytes``;
    * skewed join partitions (a hot customer's orders) are split at run time;
    * Parquet splits of 256 MB keep scan tasks few but small enough to spill;
    * streaming state (replayed-event ids, per-product sums) lives in RocksDB
      instead of executor heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "storeledger") -> SparkSession:
    """A local-mode session: adaptive execution on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
