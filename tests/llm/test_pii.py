"""Personal data against a plain search with the same rules, and numbers found by their context."""

import hashlib
import os
import re

import pytest

from storeledger.llm.pii import personal_data_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and _luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def _plain(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if _holds(k, m[0])] for k, p in PLAIN.items()}


def _check(rows, texts):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        want = _plain(texts[row.doc_id])
        spans = [f"{kind}:{s}:{e}" for kind, found in want.items() for s, e in found]
        assert [row[f"n_{k}"] for k in PLAIN] == [len(want[k]) for k in PLAIN], row.doc_id
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), row.doc_id
        assert set(spans) <= set(row.spans.split(",")) | {""}
        if not row.n_by_context:
            assert row.spans == ",".join(spans)


def _report(spark, folder, texts):
    # Columns named like the operator's own must not disturb it.
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, kind string, form int")
    table.write.parquet(f"{folder}/documents.parquet")
    return personal_data_report(spark, folder).collect()


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_spans_by_form_equal_a_plain_search(spark, root, table):
    path = os.path.join(root, table)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    _check(personal_data_report(spark, path).collect(), {r.doc_id: r.text for r in docs})


def test_odd_texts(spark, scratch):
    # Made-up identifiers.
    texts = {
        1: None,
        2: "",
        3: "a@b.c_d@e.f x@y@z.org @a.b q@-.- a@b a.b@c.d.e.",
        4: "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1 999999999999999999999999.1.1.1 1.2.3",
        5: "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 5500005555555559",
        6: "+1 (017) 555-7713 +12 +1234567890123456789 +1-2-3-4-5-6-7-8-9. +44 20 7946 0958)",
        7: "é😀 a@b.co 😀 1.1.1.1",
        8: "1" * 5000,
        9: "1." * 5000,
        10: "a" * 5000 + "@" + "b." * 5000,
        11: "+1" + "(" * 5000,
        12: "1 " * 5000,
    }
    _check(_report(spark, scratch, texts), texts)


def test_long_runs_are_read_once(spark, scratch):
    # A search that starts anew at each character would take hours.
    texts = {1: "1" * 1_000_000, 2: "a" * 1_000_000, 3: "call " + "1" * 1_000_000 + " a@b.co"}
    rows = {r.doc_id: r.spans for r in _report(spark, scratch, texts)}
    assert rows == {1: "", 2: "", 3: "email:1000006:1000012"}


def test_contexts_of_known_numbers_reveal_others(spark, scratch):
    # Made-up phone numbers. Those without a country code are found only by the words before them.
    texts = {i: f"Please call +1 (555) 010-{1000 + i} today." for i in range(20)}
    texts |= {100 + i: f"Or call 555 020 {1000 + i} now." for i in range(5)}
    texts |= {200 + i: f"We sold {100000 + i} units." for i in range(5)}
    rows = {r.doc_id: r for r in _report(spark, scratch, texts)}
    assert all(rows[i].spans == "phone:12:29" and rows[i].n_by_context == 0 for i in range(20))
    assert all(rows[100 + i].spans == "phone:8:20" and rows[100 + i].n_phone == 0 for i in range(5))
    assert all(rows[200 + i].spans == "" for i in range(5))


def test_a_copied_line_is_no_evidence(spark, scratch):
    texts = {i: "Order +1 (555) 010-1000 again." for i in range(20)} | {100: "Order 123456 again."}
    rows = {r.doc_id: r for r in _report(spark, scratch, texts)}
    assert rows[100].spans == ""


def test_empty_table(spark, scratch):
    assert _report(spark, scratch, {}) == []
