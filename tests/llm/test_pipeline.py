"""All stages from raw documents to shards, on a small corpus whose outcome is known."""

import random

import corpus_pipeline


def test_only_clean_documents_reach_the_shards(spark, scratch):
    # Made-up texts: sentences of random words, and junk that repeats itself.
    rng = random.Random(5)

    def prose(n=80):
        words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n)]
        return " ".join(words).capitalize() + "."

    good = {i: prose() for i in range(300)}
    junk = {i: "BUY NOW!!! $$$ " * rng.randint(10, 40) for i in range(300, 600)}
    item = prose(30)
    near_copy, leaked, repeated = 601, 602, 603
    texts = good | junk | {near_copy: good[7] + " end", leaked: item + " " + prose(50), repeated: good[8]}
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts.items()], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i in good)) for i in good | junk], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{scratch}/{name}.parquet")

    kept = {}
    stage_docs = docs
    for name, stage in corpus_pipeline.STAGES:
        stage_docs = stage(spark, stage_docs, scratch)
        kept[name] = sorted(r.doc_id for r in stage_docs.select("doc_id").collect())
        assert stage_docs.columns[:3] == docs.columns
    clean = sorted(good)
    assert kept["drop junk"] == [*clean, near_copy, leaked, repeated]
    assert kept["drop near copies"] == [*clean, leaked]
    assert kept["drop benchmark copies"] == kept["mix sources"] == kept["shard"] == clean

    result = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id, r.text) for r in result) == sorted(good.items())
    assert {r.shard for r in result} <= set(range(16)) and len({r.shard for r in result}) > 8
