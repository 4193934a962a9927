"""Joins that look up one row per key, for tables in which a few keys hold many rows.

Spark splits a hot key only between two plain shuffles. A table with one row per
key is mostly an aggregate, so a large account's rows would meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys looked up by broadcast. Every other key has less than this share of the rows.
FREQUENT_KEYS = 1000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys with the most rows, at most ``FREQUENT_KEYS`` of them."""
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counted.orderBy(F.desc("n"), key).limit(FREQUENT_KEYS).select(key)


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, frequent: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per ``key``.

    Rows of frequent keys, and rows without a key, are dealt to tasks by
    ``spread_by``, a column of ``rows`` with many values.
    """
    frequent = frequent_keys(rows, key) if frequent is None else frequent
    found = [c for c in table.columns if c != key]
    few = frequent.join(table, key, "left").select(key, F.struct(*found).alias("_few"))
    spread = F.col("_few").isNotNull() | F.col(key).isNull()
    placed = rows.join(F.broadcast(few), key, "left").withColumn(
        "_at", F.when(spread, F.xxhash64(spread_by)).otherwise(F.col(key).cast("long"))
    )
    others = table.select(key, F.col(key).cast("long").alias("_at"), F.struct(*found).alias("_other"))
    return placed.join(others, [key, "_at"], "left").select(
        *rows.columns, *[F.coalesce(F.col(f"_few.{c}"), F.col(f"_other.{c}")).alias(c) for c in found]
    )
