"""Score documents for quality with boosted trees over statistics of their text.

Each document becomes a row of numbers such as its length, the shares of kinds
of characters and how often words and lines repeat. Trees are fitted on the
driver to a sample of at most ``TRAINING_ROWS`` labelled documents, chosen by a
hash of their ids, and every document is then scored where it lies.

Defined results: a null text counts as empty and gets a score like any other;
labels that are null, or belong to no document, teach nothing; without labels of
both classes every score is the same; equal texts get equal scores; other
columns are kept as they are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm import boosting
from storeledger.llm.tables import corpus_table

TRAINING_ROWS = 20_000
#: Documents are rejected below this score, so that only likely junk goes.
LEAST_SCORE = 0.3
HELD_OUT_FOLDS = 5

_KINDS = np.zeros(256, dtype=np.int64)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
                                b".", b",", b"!", b"?", b"|", b"/:", b"<>", b"{}[]()", b"#*=_-+~", b"\"'", b";&%$@"], 1):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 17


def statistics(text: bytes) -> list[float]:
    """What the trees know about a text."""
    size = len(text)
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    kinds = np.bincount(_KINDS, counts, 18) / max(size, 1)
    shares = counts[counts > 0] / max(size, 1)
    words = text.split()
    n = len(words)
    seen = Counter(words)
    common = [c for _, c in seen.most_common(2)] + [0, 0]
    lines = [line for line in text.split(b"\n") if line]
    line_bytes = Counter()
    for line in lines:
        line_bytes[line] += len(line)
    repeated = sum(b for line, b in line_bytes.items() if b > len(line))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n) if n else np.zeros(1)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        float(np.log1p(size)),
        float(np.log1p(n)),
        float(np.log1p(len(lines))),
        *kinds.tolist(),
        float(-(shares * np.log2(shares)).sum()),
        len(seen) / max(n, 1),
        len(seen) / max(n, 1) ** 0.5,
        pairs / max(n - 1, 1),
        common[0] / max(n, 1),
        common[1] / max(n, 1),
        float(lengths.mean()),
        float(lengths.std()),
        float(lengths.max()),
        float((lengths == 1).mean()),
        repeated / max(size, 1),
        len(line_bytes) / max(len(lines), 1),
        size / max(len(lines), 1),
    ]


def _table(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()], dtype=np.float64)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(_table(texts).tolist(), type=pa.list_(pa.float64()))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Fit trees to the labels ``(doc_id, quality)`` that aren't held out."""
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = usable.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_y"))
    sample = sample.orderBy(F.xxhash64("_id"), "_id", "_y").limit(rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    found = known.select("_id", "_y", text_statistics("text").alias("x")).collect()
    found.sort(key=lambda row: (row["_id"], row["_y"], row["x"]))
    x = np.array([row["x"] for row in found]) if found else np.zeros((0, len(statistics(b""))))
    return boosting.fit(x, np.array([row["_y"] for row in found], dtype=np.float64))


def quality_score(text: Column, trees: boosting.Trees) -> Column:
    """The chance, from 0 to 1, that a text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(trees.scores(_table(texts)) if len(texts) else [], type=pa.float64())

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents that score at least ``least``, with their own columns."""
    score = quality_score(docs["text"], fit_quality(docs, labels))
    return docs.select(F.struct(*docs.columns).alias("doc"), score.alias("score")).filter(F.col("score") >= least).select("doc.*")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The score of every document, and whether it would stay."""
    docs = corpus_table(spark, sf_dir, "documents")
    trees = fit_quality(docs, corpus_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(docs["text"], trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
