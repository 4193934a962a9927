"""Customers with nearly equal emails, against a comparison of all pairs."""

import os
import random

from storeledger.operators.similar_emails import _keyed_emails, similar_customers
from storeledger.plans import quality


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _plain(rows):
    held = {}
    for customer, email in rows:
        if customer is not None and email and "." in email.partition("@")[2]:
            held.setdefault(customer, set()).add(email)
    found = set()
    texts = {c: {e.strip(" ").lower() for e in emails} for c, emails in held.items()}
    for a in held:
        for b in held:
            if a < b and not held[a] & held[b]:
                near = [(x, y) for x in texts[a] for y in texts[b] if abs(len(x) - len(y)) <= 2]
                edits = min((_edits(x, y) for x, y in near), default=9)
                if edits <= 2:
                    found.add((a, b, edits))
    return found


def test_pairs_equal_brute_force(spark, root):
    folder = os.path.join(root, "sf0.001")
    rows = [(r.customer_id, r.email) for r in spark.read.parquet(f"{folder}/customers.parquet").collect()]
    assert set(map(tuple, quality.similar_customers(spark, folder).collect())) == _plain(rows)


def test_edited_short_and_long_emails(spark):
    """Made-up emails of 5 to 200 characters, each with spellings up to three edits away."""
    pick = random.Random(5)
    rows = [(1, None), (None, "a@b.c"), (2, "no at sign"), (3, " A@b.c")]
    rows += [(4, "a@b.c"), (4, "z@y.x"), (5, "z@y.x"), (5, "a@B.c")]
    for length in (5, 12, 30, 61, 62, 63, 64, 65, 66, 90, 200):
        base = "".join(pick.choice("abcdefgh") for _ in range(length - 4)) + "@x.y"
        for _ in range(7):
            text = list(base)
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(text))
                text[at : at + pick.randrange(2)] = pick.choice(["", "q", "é"])
            rows.append((len(rows) + 10, "".join(text)))
    found = similar_customers(spark.createDataFrame(rows, "customer_id long, email string")).collect()
    assert set(map(tuple, found)) == _plain(rows)
    assert len(found) == len(set(found)) > 40


def test_edits_around_the_at_sign_and_in_domains(spark):
    """Made-up emails of few letters, so that names, domains and the place of the @ all differ by little."""
    pick = random.Random(11)
    texts = {"ab@bc.d", "abb@c.d", "a@b@c.d", "ab@c.d", "abcdefgh@i.j", "abcd@efgh.i.j", "a@bcdefgh@i.j", "abcdxefgh@i.j"}
    for length in (1, 2, 4, 8, 9, 10, 11, 12, 13, 17):
        base = "".join(pick.choice("abcd") for _ in range(length)) + pick.choice(["@ab.c", "@mail.ab.c", "@b.c"])
        for _ in range(25):
            text = list(base)
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(text))
                text[at : at + pick.randrange(2)] = pick.choice(["", "a", "b", "@", "."])
            texts.add("".join(text))
    rows = list(enumerate(sorted(texts)))
    found = similar_customers(spark.createDataFrame(rows, "customer_id long, email string")).collect()
    assert set(map(tuple, found)) == _plain(rows)
    assert len(found) == len(set(found)) > 300


def test_keys_grow_with_the_length_of_an_email(spark):
    """Two deletions from a whole email of 30 characters would leave more than 400 texts."""
    emails = spark.range(50).selectExpr("concat(lpad(sha(string(id)), 18, '0'), '@example.org') AS text")
    assert _keyed_emails(emails).count() < 50 * 40
