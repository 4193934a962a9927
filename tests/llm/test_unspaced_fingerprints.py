"""Fingerprints of texts without white space, made up of random characters."""

import random

import pytest

from storeledger.llm import fingerprints


@pytest.mark.parametrize("letters", [[chr(0x4E00 + i) for i in range(2000)], [chr(0xE01 + i) for i in range(46)], list("abcdefgh(){};=+.")])
def test_edited_text_stays_alike(spark, letters):
    draw = random.Random(3)
    text, other = ("".join(draw.choices(letters, k=1000)) for _ in range(2))
    rows = [(0, text, text[:500] + "x" + text[501:]), (1, text, text[:500] + other[:500]), (2, text, other)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    alike = fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))
    spaced = spark.createDataFrame([(text, " ".join(text))], "a string, b string")
    assert spaced.filter(fingerprints.fingerprint("a") == fingerprints.fingerprint("b")).count() == 1
    near = [r[0] for r in df.orderBy("i").select(alike.alias("near")).collect()]
    assert near[0] > 0.8 and near[0] > near[1] > near[2]
