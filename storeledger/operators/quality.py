"""Data-quality checks of the store tables.

Every check returns violations as ``(table_name, rule, row_key)`` rows, where
``row_key`` is the offending row's own id (for ``primary_key`` the repeated
id). Row rules of a table are all evaluated in one pass: each row gets the
array of rule names it breaks, which is exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.rules import failed_rules, row_rules
from storeledger.operators.lookups import FREQUENT_KEYS, lookup
from storeledger.sources.schemas import ROW_KEYS, STORE_TABLES

FOREIGN_KEYS = (
    # (child table, reference column, parent table, parent column)
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_details", "order_id", "purchase_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, row_key bigint")


def row_violations(tables: dict[str, DataFrame], families) -> DataFrame:
    """Violations of row rules from ``families`` over every store table present."""
    frames = []
    for name in STORE_TABLES:
        rules = row_rules(name, families)
        if name not in tables or not rules:
            continue
        key = ROW_KEYS[name]
        frames.append(
            tables[name]
            .select(F.col(key).alias("row_key"), F.explode(failed_rules(rules)).alias("rule"))
            .select(F.lit(name).alias("table_name"), "rule", "row_key")
        )
    if not frames:
        return _empty(next(iter(tables.values())).sparkSession)
    return _union(frames).distinct()


def check_not_null(tables):
    return row_violations(tables, ("not_null",))


def check_non_negative(tables):
    return row_violations(tables, ("non_negative",))


def check_email_pattern(tables):
    return row_violations(tables, ("email_pattern",))


def check_type_bounds(tables):
    return row_violations(tables, ("type_bounds",))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids found on two or more rows of their table, identical or not, and rows without an id."""
    frames = []
    for name in STORE_TABLES:
        if name not in tables:
            continue
        key = ROW_KEYS[name]
        frames.append(
            tables[name]
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.col(key).alias("row_key"))
        )
        frames.append(
            tables[name]
            .where(F.col(key).isNull())
            .select(F.lit(name).alias("table_name"), F.lit(f"not_null:{key}").alias("rule"), F.col(key).alias("row_key"))
            .distinct()
        )
    return _union(frames)


def shared_emails(customers: DataFrame) -> DataFrame:
    """Emails (exact) held by two or more different customer ids."""
    return (
        customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
        .where(F.col("lo") < F.col("hi"))
        .select("email")
    )


def check_unique_email(tables: dict[str, DataFrame]) -> DataFrame:
    """Customer ids whose email is also held by another customer id.

    Emails are first reduced to their smallest and largest id (a partial
    aggregate, safe for a heavily shared email), and only shared emails are
    joined back.
    """
    customers = tables["customers"]
    return (
        customers.join(shared_emails(customers), "email", "left_semi")
        .select(
            F.lit("customers").alias("table_name"),
            F.lit("unique_email").alias("rule"),
            F.col("customer_id").alias("row_key"),
        )
        .distinct()
    )


def missing_references(child: DataFrame, ref: str, parent: DataFrame, parent_col: str, key: str) -> DataFrame:
    """Child rows whose non-null ``ref`` value is absent from ``parent_col``.

    Distinct reference values are computed first (partial aggregation), so a
    hot value is checked once, and only the child rows with a missing value
    are joined back, those of a hot value spread by the rows' own ``key``.
    """
    used = child.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("_missing"))
    known = parent.select(F.col(parent_col).alias(ref)).distinct()
    missing = used.join(known, ref, "left_anti")
    frequent = missing.orderBy(F.desc("_missing"), ref).limit(FREQUENT_KEYS).select(ref)
    return lookup(child.select(key, ref), missing, ref, key, frequent).where(F.col("_missing").isNotNull())


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for child, ref, parent, parent_col in FOREIGN_KEYS:
        key = ROW_KEYS[child]
        frames.append(
            missing_references(tables[child], ref, tables[parent], parent_col, key).select(
                F.lit(child).alias("table_name"),
                F.lit(f"foreign_key:{ref}").alias("rule"),
                F.col(key).alias("row_key"),
            )
        )
    return _union(frames).distinct()


def check_data_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule, each (table_name, rule, row_key) once."""
    return _union(
        [
            row_violations(tables, ("not_null", "non_negative", "email_pattern", "type_bounds")),
            check_primary_key(tables),
            check_unique_email(tables),
            check_foreign_keys(tables),
        ]
    ).distinct()


def classify_rows(name: str, table: DataFrame) -> DataFrame:
    """Distinct rows of a store table with the array of rules each breaks.

    Besides the row rules, a row breaks ``primary_key`` when its id is on
    another distinct row, and a customer breaks ``unique_email`` when its
    email is held by another customer id. Foreign keys are not judged here.
    """
    rows = table.distinct()
    key = ROW_KEYS[name]
    ids = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg((F.count(F.lit(1)) > 1).alias("_pk_repeat"))
        .where("_pk_repeat")
    )
    rows = rows.join(ids, key, "left")
    extra = [("primary_key", F.coalesce(F.col("_pk_repeat"), F.lit(False)))]
    if name == "customers":
        flagged = shared_emails(rows).withColumn("_shared", F.lit(True))
        rows = rows.join(flagged, "email", "left")
        extra.append(("unique_email", F.coalesce(F.col("_shared"), F.lit(False))))
    rules = row_rules(name, ("not_null", "non_negative", "email_pattern", "type_bounds")) + extra
    return rows.select(*table.columns, failed_rules(rules).alias("broken_rules"))


def load_summary(classified: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct rows breaking each rule, and the accepted row count.

    One pass per table: a row breaking no rule counts under ``accepted``; a
    zero marker keeps the ``accepted`` row for a table with none.
    """
    frames = []
    spark = next(iter(classified.values())).sparkSession
    for name, df in classified.items():
        rules = F.when(F.size("broken_rules") == 0, F.array(F.lit("accepted"))).otherwise(F.col("broken_rules"))
        frames.append(
            df.select(F.explode(rules).alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rule", "rows")
        )
        frames.append(
            spark.range(1).select(F.lit(name).alias("table_name"), F.lit("accepted").alias("rule"), F.lit(0).cast("long").alias("rows"))
        )
    return _union(frames).groupBy("table_name", "rule").agg(F.sum("rows").cast("long").alias("rows"))
