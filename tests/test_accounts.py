"""Merged accounts against a plain union of customers."""

import os
from decimal import Decimal

import pytest

from storeledger.plans import changes, reports
from storeledger.sources.schemas import SCHEMAS


def _plain(customers, orders):
    parent = {r.customer_id: r.customer_id for r in customers}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holder = {}
    for r in customers:
        email = r.email
        if email is None or "@" not in email or "." not in email[email.index("@"):]:
            continue
        a, b = root(r.customer_id), root(holder.setdefault(email, r.customer_id))
        parent[max(a, b)] = min(a, b)
    spent = {}
    for o in set(orders):
        if o.customer_id in parent:
            account = root(o.customer_id)
            spent[account] = spent.get(account, Decimal(0)) + (o.total_amount or 0)
    return sorted((i, root(i), spent.get(root(i), Decimal(0))) for i in parent)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_accounts_equal_a_plain_union(spark, root, scratch, table):
    path = os.path.join(root, table)
    customers, orders = (spark.read.parquet(f"{path}/{t}.parquet").collect() for t in ("customers", "purchase_orders"))
    want = _plain(customers, orders)
    got = changes.merge_duplicate_accounts(spark, path, out_dir=scratch)
    assert sorted(map(tuple, got.collect())) == want

    account = {i: a for i, a, _ in want}
    kept = spark.read.parquet(f"{scratch}/customers.parquet").collect()
    assert sorted(kept, key=str) == sorted((r for r in customers if account[r.customer_id] == r.customer_id), key=str)
    written = {r.order_id: r.customer_id for r in spark.read.parquet(f"{scratch}/purchase_orders.parquet").collect()}
    assert written == {r.order_id: account.get(r.customer_id, r.customer_id) for r in orders}
    merged = reports.customer_total_spent(spark, path).collect()
    assert sum(r[-1] for r in merged) == sum({a: s for _, a, s in want}.values())


def test_a_chain_of_a_thousand_emails_is_one_account(spark, scratch):
    # Made-up customers, each of whom shares one email with the next.
    chain = [(5000 - i, "A", None, f"{i + j}@x.org", None, None) for i in range(1000) for j in (0, 1)]
    alone = [(1, "B", None, "A@x.org", None, None), (2, "B", None, "a@x.org", None, None), (3, "B", None, "ax", None, None),
             (4, "B", None, "ax", None, None), (5, "B", None, None, None, None)]
    spark.createDataFrame(chain + alone, SCHEMAS["customers"]).write.parquet(f"{scratch}/customers.parquet")
    spark.createDataFrame([], SCHEMAS["purchase_orders"]).write.parquet(f"{scratch}/purchase_orders.parquet")
    got = {r.customer_id: r.account_id for r in changes.merge_duplicate_accounts(spark, scratch).collect()}
    assert got == {5000 - i: 4001 for i in range(1000)} | {i: i for i in range(1, 6)}
