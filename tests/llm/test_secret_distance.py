"""Weak secrets beside long values. All credentials are made up for the test."""

from storeledger.llm import secrets


def test_long_values_meet_their_neighbours(spark):
    rows = [
        (1, "auth=" + "k" * 700 + " user=ann"),
        (2, "https://a.example/?sig=" + "s" * 700 + " pwd: hunter22"),
        (3, "auth=" + "k" * 700 + " " * 301 + "user=ann"),
        (4, "https://a.example/?sig=" + "s" * 700 + " " * 301 + "pwd: hunter22"),
    ]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.linked) for r in found} == {1: 1, 2: 1, 3: 0, 4: 0}
