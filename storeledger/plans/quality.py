"""Data-quality jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import quality as ops
from storeledger.operators.runtime import materialize
from storeledger.operators.similar_emails import similar_customers as close_emails
from storeledger.sources.schemas import STORE_TABLES
from storeledger.sources.tables import load_tables, read_table, write_table


def _store(spark, folder, names=STORE_TABLES):
    return load_tables(spark, folder, names)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that leave a required column empty."""
    return ops.check_not_null(_store(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found on more than one row of their table."""
    return ops.check_primary_key(_store(spark, folder))


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose email is also held by another customer id."""
    return ops.check_unique_email(_store(spark, folder, ("customers",)))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customers whose emails differ by two characters at most, for review."""
    return close_emails(read_table(spark, folder, "customers"))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a negative price, stock, total, quantity or subtotal."""
    return ops.check_non_negative(_store(spark, folder))


def check_email_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose email lacks an '@' followed later by a '.'."""
    return ops.check_email_pattern(_store(spark, folder, ("customers",)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order and line rows whose references point to no row."""
    return ops.check_foreign_keys(_store(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared length."""
    return ops.check_type_bounds(_store(spark, folder))


def check_data_quality(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All violations of the four store tables; written as a table when ``out_dir`` is given."""
    violations = ops.check_data_quality(_store(spark, folder))
    if out_dir is None:
        return violations
    write_table(violations, out_dir, "violations")
    return violations.sparkSession.read.parquet(f"{out_dir}/violations.parquet")


def load_store_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed load with quarantine: per table and rule, the distinct rows breaking it.

    With ``out_dir``, each table's accepted rows are written to
    ``<out_dir>/<table>.parquet`` and its quarantined rows, with the rules they
    break, to ``<out_dir>/<table>_quarantine.parquet``; a rerun replaces them.
    """
    tables = _store(spark, folder)
    classified = {name: ops.classify_rows(name, df) for name, df in tables.items()}
    if out_dir is None:
        return ops.load_summary(classified)
    classified = {name: materialize(df) for name, df in classified.items()}
    for name, df in classified.items():
        write_table(df.where(F.size("broken_rules") == 0).drop("broken_rules"), out_dir, name)
        write_table(df.where(F.size("broken_rules") > 0), out_dir, f"{name}_quarantine")
    return ops.load_summary(classified)
