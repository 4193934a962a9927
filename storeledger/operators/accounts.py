"""Customers who hold the same email, merged into one account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.rules import email_fails
from storeledger.operators.changes import Change
from storeledger.operators.components import components
from storeledger.operators.lookups import lookup
from storeledger.operators.runtime import stored
from storeledger.sources.schemas import MONEY_SUM
from storeledger.sources.tables import unique_rows


def held_emails(customers: DataFrame) -> DataFrame:
    """The different emails of every customer id that have the shape of an email."""
    well_formed = F.col("email").isNotNull() & ~email_fails(F.col("email"))
    return customers.where(well_formed & F.col("customer_id").isNotNull()).select("customer_id", "email").distinct()


def account_ids(customers: DataFrame) -> DataFrame:
    """Every ``customer_id`` with its ``account_id``, the smallest id that shares emails with it.

    Emails are compared as stored. Two customers also belong together if only a
    chain of others links them.
    """
    held = held_emails(customers)
    first = held.groupBy("email").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last"))
    # Stored, so that Spark can split the many holders of one email.
    shared = stored(first.where(F.col("b") < F.col("_last")).drop("_last"), "shared-emails")
    linked = components(held.join(shared, "email").select(F.col("customer_id").alias("a"), "b"))
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.join(linked, F.col("customer_id") == F.col("id"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("account_id")
    )


def merge_accounts(customers: DataFrame, orders: DataFrame) -> Change:
    """One account for all customers with a common email, and their orders moved to it.

    The report has one row per customer id with its account and what that account
    spent. Of the customers only the rows of accounts stay. Orders of nobody and of
    unknown customers stay as they are.
    """
    accounts = stored(account_ids(customers), "accounts")
    heads = unique_rows(orders, "purchase_orders")
    spent = heads.groupBy("customer_id").agg(F.sum("total_amount").alias("spent"))
    totals = accounts.join(spent, "customer_id").groupBy("account_id").agg(F.sum("spent").alias("spent"))
    report = accounts.join(totals, "account_id", "left").select(
        "customer_id", "account_id", F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent")
    )

    moved = accounts.where(F.col("customer_id") != F.col("account_id"))
    remaining = customers.join(moved.select("customer_id"), "customer_id", "left_anti").select(customers.columns)
    # A large account's orders stay spread over all tasks.
    placed = lookup(heads, moved, "customer_id", spread_by="order_id")
    placed = placed.withColumn("customer_id", F.coalesce("account_id", "customer_id")).select(orders.columns)
    return Change(report, {"customers": remaining, "purchase_orders": placed})
