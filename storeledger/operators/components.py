"""Connected components of a large graph by large and small stars.

Edges are rows; no component is ever gathered in one place. Every round links the
neighbours of each node to the smallest of them, until each node is linked to the
smallest node of its component and to nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.runtime import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node, and itself, to the smallest."""
    both = edges.select("a", "b")
    if large:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Read back from a table, the join has two plain sides, of which Spark can split a hot node's rows.
    least = stored(both.groupBy(F.col("a").alias("_node")).agg(F.min(F.least("a", "b")).alias("least")), "stars")
    joined = both.join(least, both["a"] == least["_node"])
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return stored(moved.filter("a > b").distinct(), "edges")


def components(edges: DataFrame) -> DataFrame:
    """For rows ``(a, b)`` of linked numbers: every ``id`` but the smallest of each component, and that smallest one."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    edges, before = stored(edges.distinct(), "edges"), None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges, before = _stars(_stars(edges, large=True), large=False), now
