"""Hard negatives against a plain version that scores every pair."""

import math

import numpy as np
import pytest

from storeledger.llm import negatives
from storeledger.llm.negatives import negatives_report

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def _plain(rows):
    known = {}
    for i, v, label in rows:
        if label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        known[i] = ([math.floor(256 * x) for x in v], (label + 1) % 10 if i % 7 == 0 else label)
    out = []
    for a in (i for i in known if i % 100 == 0):
        vector, label = known[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (v, other) in known.items())
        for p_score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -p_score <= 100 * -s[0] <= 100 * -p_score][:5]
            out += [(a, p, rank, n, -p_score, -score) for rank, (score, n, _) in enumerate(inside, 1)]
    return sorted(out)


def _got(spark, folder, rows):
    table = spark.createDataFrame([(i, v, label, 1) for i, v, label in rows], SCHEMA)
    table.write.parquet(f"{folder}/embeddings.parquet")
    return sorted(map(tuple, negatives_report(spark, folder).collect()))


def _vectors(seed, count, spread, width=8):
    rng = np.random.default_rng(seed)
    return [[float(x) for x in v] for v in np.round(rng.normal(0.05, spread, (count, width)) * 16) / 16]


@pytest.mark.parametrize("blocks", [None, 97])
def test_negatives_equal_all_scores(spark, scratch, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(negatives, "BLOCK_ROWS", blocks)
        monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 3)
    # Coarse components give many equal scores; a third of all rows is one vector.
    rows = [(i, v, i % 4) for i, v in enumerate(_vectors(1, 900, 0.2))]
    rows = [(i, rows[5][1] if i % 3 == 0 and i % 100 else v, label) for i, v, label in rows]
    rows += [(5000, None, 1), (5100, [float("nan")] * 8, 1), (5200, [0.5] * 8, None), (5300, [None] * 8, 2)]
    want = _plain(rows)
    assert len(want) > 50
    assert _got(spark, scratch, rows) == want


def test_empty_table_has_no_negatives(spark, scratch):
    assert _got(spark, scratch, []) == []


def test_repeated_rows_are_one_and_large_components_stay_exact(spark, scratch):
    rows = [(100, [200_000.0, 1.0], 1), (1, [200_000.0, 2.0], 1), (2, [190_000.0, 3.0], 2), (-3, [190_000.0, 3.0], 3)]
    want = _plain(rows)
    assert [r[3] for r in want] == [-3, 2]
    assert _got(spark, scratch, rows * 2) == want
