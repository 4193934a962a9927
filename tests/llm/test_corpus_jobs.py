"""Corpus jobs against plain Python versions, on small made-up rows with odd ones among them."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.llm import boosting, decontamination, fingerprints, licenses, mixing, ngram_join, repeats, secrets
from storeledger.llm import sharding, warc

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts():
    """Random words, exact and near copies, a shared passage, empty and null texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["ß", "É", "日本"]
    base = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(30)]
    near = [b.replace(" ", " x ", 1) for b in base[:10]] + [b + " end" for b in base[:10]]
    shared = [b + "\n" + base[0] for b in base[10:14]]
    return [*base, *near, *shared, base[1], base[1], "", None, "  \n", "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_similar_documents(docs, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 90 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, 3, 90).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_without_repeats(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            gone.update(range(start, start + 100) if part in seen else ())
            seen.add(part)
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == want


def test_benchmark_hits(spark):
    passage = " ".join(f"q{i}" for i in range(15))
    items = spark.createDataFrame([(1, passage), (2, "Short item!"), (3, None), (4, "?")], "item_id long, text string")
    rows = [(1, f"Ünder {passage.upper()}."), (2, "a short--item b"), (3, passage[:30]), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.h for r in df.select("doc_id", decontamination.benchmark_hits(df["text"], items).alias("h")).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in range(1, 6)] == [
        (16, 15, ["1"]), (4, 2, ["2"]), (10, 0, []), (0, 0, []), (0, 0, [])]
    span = found[1].spans[0]
    assert rows[0][1][span.start : span.end] == passage.upper()


def test_mix_meets_targets(docs):
    sized = docs.select("doc_id", "source", mixing.words_in(docs["text"]).alias("size"))
    rows = mixing.with_copies(sized, mixing.mix_plan(sized)).collect()
    total = sum(r["size"] for r in rows)
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    assert max(r.copies for r in rows) <= 3


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(256)}
    first = sharding.rebalanced(sharding.first_map(256, 4), sizes, 4)
    grown = sharding.rebalanced(first, sizes, 5)
    loads = [sum(sizes[s] for s, shard in enumerate(grown.shards) if shard == k) for k in range(5)]
    assert grown.version == 3 and max(loads) - min(loads) <= 110
    assert sum(a != b for a, b in zip(first.shards, grown.shards, strict=True)) < 256 / 4


def test_archive_round_trip(spark, scratch):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example", long), (2, None, long), (3, "u", ""), (4, "u", None), (5, "v", "short"), (6, "v", "short")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    got = {r.page_id: r for r in warc.restore_pages(spark, f"{scratch}/archive").collect()}
    assert {i: bytes(r.payload).decode() for i, r in got.items()} == {i: html or "" for i, _, html in rows}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 2}
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


def test_weak_secrets_need_company(spark):
    """The credentials are made up for the test."""
    rows = [(1, "pwd: hunter22"), (2, "é user: ann pwd: hunter22"), (3, "user: ann " + "x " * 400 + "pwd: hunter22"), (4, None)]
    found = {r.doc_id: r.linked for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [len(found[i]) for i in range(1, 5)] == [0, 1, 0, 0]
    assert rows[1][1][found[2][0].start : found[2][0].end] == "pwd: hunter22"


def test_fingerprints_notice_order(spark):
    words = [f"w{i}" for i in range(600)]
    moved = words[300:] + words[:300]
    rows = [(" ".join(w),) for w in (words, words, words[:570] + ["new"] * 30, moved, [f"v{i}" for i in range(600)])]
    df = spark.createDataFrame([*rows, ("",), (None,)], "text string")
    numbers = [r.f for r in df.select(fingerprints.fingerprint("coalesce(text, '')").alias("f")).collect()]
    pairs = spark.createDataFrame([(i, numbers[0], n) for i, n in enumerate(numbers)], "i int, a array<int>, b array<int>")
    near = [r[0] for r in pairs.orderBy("i").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[1] == 1 and near[1] > near[2] > near[3] > near[4] == 0
    assert numbers[5] == numbers[6] == []


def test_license_rules_suppress_weaker_ones(spark):
    text = "Licensed under the MIT License. See CC-BY-NC and the Apache License, Version 2.0"
    df = spark.createDataFrame([(1, text), (2, "no such thing")], "doc_id long, text string")
    places = df.select("doc_id", licenses.keyword_places().alias("places"))
    found = licenses.detections(places, ["doc_id"]).collect()
    assert {(r.label, r["first"]) for r in found if r.base} == {("mit", 1), ("cc-by-nc", 6), ("apache-2", 11)}
    assert {r.label for r in found} == {"mit", "cc-by-nc", "apache-2"}


def test_trees_learn_and_take_empty_input():
    x = np.random.default_rng(1).normal(size=(800, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    scores = boosting.fit(x[:600], y[:600]).scores(x[600:])
    assert ((scores > 0.5) == y[600:]).mean() > 0.9
    assert boosting.fit(np.zeros((0, 3)), np.zeros(0)).scores(x[:2]).tolist() == [0.5, 0.5]
