"""Benchmark items without an id."""

from storeledger.llm import decontamination


def test_items_without_id_are_searched(spark):
    passage = " ".join(f"q{i}" for i in range(15))
    items = spark.createDataFrame([(None, passage), (2, "short item"), (3, None)], "item_id long, text string")
    df = spark.createDataFrame([(1, passage), (2, f"{passage} short item"), (3, "clean")], "doc_id long, text string")
    hits = decontamination.benchmark_hits(df["text"], items).alias("h")
    assert {r.doc_id: (r.h.n_hit, r.h["items"]) for r in df.select("doc_id", hits).collect()} == {
        1: (15, []), 2: (17, ["2"]), 3: (0, [])}
    assert [r.doc_id for r in decontamination.drop_contaminated(df, items).collect()] == [3]
