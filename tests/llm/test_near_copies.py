"""Which row stays of near copies, with missing and repeated ids among them."""

from storeledger.llm import ngram_join


def test_one_row_of_each_document_stays(spark):
    def words(letter, n=60):
        return " ".join(f"{letter}{i}" for i in range(n))

    rows = [
        (None, words("a")),  # unique, without an id
        (None, words("b")), (None, words("b")), (None, words("b") + " end"),  # linked, none has an id
        (7, words("c")), (7, words("c")),  # delivered twice
        (8, words("d")), (3, words("d") + " end"), (None, words("d")),  # the smallest id stays
        (9, words("e")), (9, words("f")),  # one id, different texts
        (10, None), (11, ""), (None, None),
    ]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string").repartition(3)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    b = [row for row in got if row[1] and row[1].startswith("b")]
    assert len(b) == 1 and b[0] in rows
    want = [rows[0], rows[4], rows[7], rows[9], rows[10], *rows[11:]]
    assert sorted(map(repr, set(got) - set(b))) == sorted(map(repr, want)) and len(got) == len(want) + 1
