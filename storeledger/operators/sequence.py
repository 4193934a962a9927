"""Order-dependent operators that never put a whole key into one task.

Spark's ``Window.partitionBy(k).orderBy(...)`` sorts every row of a key in one
task, and an unpartitioned window sorts the whole table in one task. When one
key holds a large share of the rows (a hot product, a guest-checkout account)
that task becomes the job. The operators here split each key's sequence into
*buckets* -- contiguous ranges of the ordering -- do the per-row work inside
buckets, and stitch the buckets together through a small per-bucket summary.

``bucket`` is always a Column that is non-decreasing along the ordering, such
as ``floor(request_id / 65536)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def id_bucket(column: str, width: int) -> Column:
    """A bucket of ``width`` consecutive values of an integer ordering column."""
    return F.floor(F.col(column) / F.lit(width)).cast("long")


def minute_bucket(column: str, minutes: int = 1) -> Column:
    """A bucket of ``minutes`` of a time without a zone, whatever zone the session has."""
    day = F.datediff(F.col(column).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor((day * 1440 + F.hour(column) * 60 + F.minute(column)) / F.lit(minutes)).cast("long")


def gapless_numbers(
    df: DataFrame,
    order_cols: list[str],
    bucket: Column,
    start: int | Column = 0,
    name: str = "seq",
) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_cols`` order.

    Rows are numbered inside their bucket, and each bucket is offset by the
    running count of the buckets before it. Only the per-bucket counts go
    through one task; the rows themselves stay spread out.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*order_cols)
    numbered = b.withColumn("_local", F.row_number().over(inside))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_offset", "_local")
    )


def running_sums_before(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Add, per row, the sums of ``values`` over earlier rows of the same key.

    "Earlier" means strictly before in ``order_cols`` within ``key_cols``. Each
    output column is 0 for the first row of a key. Per (key, bucket) totals are
    reduced with a partial aggregate, so a hot key is summed by many tasks.
    """
    b = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        b = b.withColumn(f"_v_{name}", F.coalesce(value, F.lit(0)).cast("long"))
    totals = b.groupBy(*key_cols, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    bucket_before = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    offsets = totals.select(
        *key_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(bucket_before), F.lit(0)).alias(f"_o_{n}") for n in values],
    )
    row_before = Window.partitionBy(*key_cols, "_bucket").orderBy(*order_cols).rowsBetween(_UNBOUNDED, -1)
    local = b.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(row_before), F.lit(0)).alias(f"_l_{n}") for n in values]
    )
    joined = local.join(offsets, [*key_cols, "_bucket"])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in values]
    )


def neighbour_values(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[Column],
    group_cols: list[str],
    first_last_by: str,
    value: str,
    prev_name: str,
    next_name: str,
) -> DataFrame:
    """Add the previous and next ``value`` within each key's sequence.

    The sequence of a key is split into groups (``key_cols + group_cols``),
    which must be contiguous runs of the ordering, and ``first_last_by`` must
    order rows inside a group the same way ``order_cols`` does. Neighbours
    inside a group come from a group-local window; across group borders they
    come from a window over one summary row per group. Nulls in keys and group
    columns are matched null-safely.
    """
    part = [*key_cols, *group_cols]
    inside = Window.partitionBy(*part).orderBy(first_last_by)
    local = df.select(
        "*",
        F.lag(value).over(inside).alias("_prev"),
        F.lead(value).over(inside).alias("_next"),
        F.row_number().over(inside).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_size"),
    )
    summary = df.groupBy(*part).agg(
        F.min_by(value, first_last_by).alias("_first"),
        F.max_by(value, first_last_by).alias("_last"),
    )
    across = Window.partitionBy(*key_cols).orderBy(*order_cols)
    borders = summary.select(
        *[F.col(c).alias(f"_g_{c}") for c in part],
        F.lag("_last").over(across).alias("_prev_group_last"),
        F.lead("_first").over(across).alias("_next_group_first"),
        F.lag(F.lit(1)).over(across).isNotNull().alias("_has_prev_group"),
        F.lead(F.lit(1)).over(across).isNotNull().alias("_has_next_group"),
    )
    cond = [local[c].eqNullSafe(borders[f"_g_{c}"]) for c in part]
    joined = local.join(borders, cond)
    prev = F.when(F.col("_pos") > 1, F.col("_prev")).otherwise(
        F.when(F.col("_has_prev_group"), F.col("_prev_group_last"))
    )
    nxt = F.when(F.col("_pos") < F.col("_size"), F.col("_next")).otherwise(
        F.when(F.col("_has_next_group"), F.col("_next_group_first"))
    )
    return joined.select(*df.columns, prev.alias(prev_name), nxt.alias(next_name))
