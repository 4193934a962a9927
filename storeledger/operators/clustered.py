"""Order lines laid out along a space-filling curve.

A table sorted by order finds an order fast and reads everything to find a product.
Here both ids are first turned into steps that hold equal numbers of lines, and the
bits of both steps are interleaved. Lines near each other on that curve have near
orders and near products, so each file covers a small range of both, and a lookup
of either skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.sources.tables import unique_rows

#: Bits of an id's step. Files that hold less than a step of both ids are split by id.
STEP_BITS = 6
#: Lines in a file, and files at least, so that small tables can skip some as well.
FILE_LINES = 5_000_000
LEAST_FILES = 64


def _step(column: str, borders: list[float]) -> Column:
    """How many borders lie below an id; a missing id comes first."""
    below = [F.when(F.col(column) > border, 1).otherwise(0) for border in borders]
    return F.aggregate(F.array(F.lit(0), *below), F.lit(0), lambda total, one: total + one)


def _interleaved(first: str, second: str) -> Column:
    """One number with the bits of both in turn."""
    mixed = F.lit(0)
    for bit in range(STEP_BITS):
        for place, name in enumerate((first, second)):
            one = F.shiftright(F.col(name), bit).bitwiseAND(F.lit(1))
            mixed = mixed.bitwiseOR(F.shiftleft(one, 2 * bit + place))
    return mixed


def clustered_lines(lines: DataFrame, files: int | None = None) -> DataFrame:
    """Every distinct order line once, dealt to ``files`` partitions along the curve."""
    lines = unique_rows(lines, "order_details")
    steps = 1 << STEP_BITS
    shares = [i / steps for i in range(1, steps)]
    orders, products = lines.approxQuantile(["order_id", "product_id"], shares, 0.25 / steps)
    files = files or max(LEAST_FILES, -(-lines.count() // FILE_LINES))
    placed = lines.withColumns({"_order": _step("order_id", orders), "_product": _step("product_id", products)})
    placed = placed.withColumn("_curve", _interleaved("_order", "_product"))
    dealt = placed.repartitionByRange(files, "_curve", "order_id", "product_id")
    return dealt.sortWithinPartitions("_curve", "order_id", "product_id").select(lines.columns)


def file_ranges(written: DataFrame) -> DataFrame:
    """Per file of written order lines: how many it has, and the smallest and largest ids."""
    ids = [f(c).alias(f"{name}_{c}") for c in ("order_id", "product_id") for name, f in (("min", F.min), ("max", F.max))]
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ids)
