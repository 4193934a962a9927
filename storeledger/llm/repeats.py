"""Remove passages that stand earlier in the corpus, with a sparse suffix array.

Texts are bytes. A byte goes if a string of ``LENGTH`` bytes around it also starts
earlier: in a document with a smaller id, or further up in the same one.

A suffix array over every byte would be many times the corpus. Here only some
suffixes are sorted: those at *anchors*, where the hash of the next ``GRAM`` bytes
is the smallest within reach. Every string of ``LENGTH`` bytes holds an anchor,
and equal strings hold it at the same place, so no repetition is missed.

1. Anchor suffixes are range-partitioned by sampled splitters over their leading
   token, the anchor's hash, then by a hash of the ``CONTEXT`` bytes around them.
   Each bucket is sorted, and neighbours are compared: a suffix with the context
   of one before it repeats as a whole.
2. Where leading tokens are equal and contexts are not, a repetition begins or
   ends. So it may at the boundary of two buckets, where the neighbour isn't seen.
   These few suffixes are compared byte by byte, over all strings around them.

Defined results: null and empty texts have no bytes; texts shorter than
``LENGTH`` stay whole; a document without an id comes first; rows with one id and
one text count as one document, and neither removes the other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table, stored

LENGTH = 100
GRAM = 32
#: An anchor lies at most so far from the start of a string that holds it.
REACH = LENGTH - GRAM
CONTEXT = REACH + LENGTH
#: Suffixes that are compared byte by byte at once, if no token has more.
AT_ONCE = 20_000

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_HALF = np.uint64(29)


def _mixed(*parts: np.ndarray) -> np.ndarray:
    total = np.zeros_like(parts[0])
    for part in parts:
        total = (total ^ part) * _MIX[0]
        total = (total ^ (total >> _HALF)) * _MIX[1]
    return total ^ (total >> _HALF)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``GRAM`` bytes; along the last axis."""
    eight = data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[..., :-step] | (eight[..., step:] << np.uint64(8 * step))
    last = data.shape[-1] - GRAM + 1
    return _mixed(*[eight[..., i : i + last] for i in range(0, GRAM, 8)])


def _strings(grams: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``LENGTH`` bytes, from those of shorter ones."""
    last = grams.shape[-1] - REACH
    return _mixed(*[grams[..., i : i + last] for i in (0, 32, 64, REACH)])


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or largest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, leading tokens and context hashes of the anchors of a text."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) + (np.zeros(0, np.uint64),) * 2
    grams = _grams(np.frombuffer(text, dtype=np.uint8))
    least = _slide(grams, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == grams)
    strings = _strings(grams)
    left, right = np.minimum(at, REACH), np.minimum(len(text) - at, LENGTH)
    sides = (left * 1000 + right).astype(np.uint64)
    context = _mixed(strings[at - left], strings[np.minimum(at, len(text) - LENGTH)], sides)
    return at, grams[at], context


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.coalesce("doc_id", F.lit(-(2**63)))
    return docs.select(known.alias("doc_id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))


def _suffixes(batches):
    for batch in batches:
        ids, keys = batch.column("doc_id"), batch.column("text_key")
        found = [anchors(t) for t in batch.column("text").to_pylist()]
        doc = np.repeat(np.arange(len(found)), [len(at) for at, _, _ in found])
        at, token, context = (np.concatenate(part) for part in zip(*found, strict=True)) if found else ([], [], [])
        if len(at):
            columns = [token.view(np.int64), context.view(np.int64)]
            columns = [pa.array(c) for c in columns] + [ids.take(pa.array(doc)), keys.take(pa.array(doc))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(at.astype(np.int32))], ["token", "context", "doc_id", "text_key", "at"]
            )


_SUFFIX = "token long, context long, doc_id long, text_key long, at int"


def _neighbours(batches):
    """Of sorted suffixes, those that repeat as a whole and those that may in part.

    A suffix waits until the first one with another context is seen.
    """
    first = waiting = None  # the first suffix of the current context, and whether it may repeat in part
    out: list[tuple[int, int, int, bool]] = []

    def row(columns, i):
        return tuple(int(c[i]) for c in columns)

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("token", "context", "doc_id", "text_key", "at")]
        token, context = columns[:2]
        before_token = np.concatenate([[token[0]], token[:-1]])
        before_context = np.concatenate([[context[0]], context[:-1]])
        same_token = token == before_token
        # Only suffixes beside one with the same leading token matter; most have none.
        busy = same_token | np.concatenate([same_token[1:], [True]])
        busy[0] = True
        new = ~(same_token & (context == before_context))
        for i in np.flatnonzero(busy):
            now = row(columns, i)
            if i and not new[i] and first is not None or first is not None and i == 0 and now[:2] == first[:2]:
                if now[2:] != first[2:]:
                    out.append((*now[2:], True))
                continue
            alike = first is not None and first[0] == now[0]
            if first is not None and (waiting or alike):
                out.append((*first[2:], False))
            waiting = alike or first is None
            first = now
        if out:
            yield _places(out)
            out = []
    if first is not None:
        yield _places([(*first[2:], False)])


def _places(rows) -> pa.RecordBatch:
    ids, keys, at, whole = zip(*rows, strict=True)
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
    columns = [pa.array(c, k) for c, k in zip((ids, keys, at, whole), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "at", "whole"])


def _contexts(batches):
    """The bytes around suffixes that may repeat in part."""
    for batch in batches:
        rows = []
        columns = [batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "places")]
        for doc_id, key, text, places in zip(*columns, strict=True):
            at = np.array([p["at"] for p in places if not p["whole"]], dtype=np.int64)
            if len(at):
                data = np.frombuffer(text, dtype=np.uint8)
                for a in at.tolist():
                    start = max(a - REACH, 0)
                    token = int(_grams(data[a : a + GRAM])[0].view(np.int64))
                    rows.append((token, doc_id, key, start, text[start : a + LENGTH]))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            parts = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(parts, ["token", "doc_id", "text_key", "start", "around"])


def _repeated_strings(rows: list[tuple]) -> list[tuple[int, int, int, int]]:
    """Per context, runs of bytes in strings that also start earlier, as ``(doc_id, text_key, start, end)``."""
    _, ids, keys, starts, around = zip(*rows, strict=True)
    data = np.zeros((len(rows), CONTEXT), dtype=np.uint8)
    for i, text in enumerate(around):
        data[i, : len(text)] = np.frombuffer(text, dtype=np.uint8)
    strings = _strings(_grams(data))
    lengths = np.fromiter(map(len, around), np.int64, len(rows))
    context, offset = np.nonzero(np.arange(strings.shape[1]) <= (lengths - LENGTH)[:, None])
    value = strings[context, offset]
    start = np.array(starts, dtype=np.int64)[context] + offset
    ids_, keys_ = np.array(ids, dtype=np.int64)[context], np.array(keys, dtype=np.int64)[context]
    order = np.lexsort((start, keys_, ids_, value))
    value, start, ids_, keys_ = value[order], start[order], ids_[order], keys_[order]
    new = np.concatenate([[True], value[1:] != value[:-1]])
    lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = (start != start[lead]) | (ids_ != ids_[lead]) | (keys_ != keys_[lead])
    if not again.any():
        return []
    found = np.unique(np.stack([ids_[again], keys_[again], start[again]], axis=1), axis=0)
    gap = np.any(found[1:, :2] != found[:-1, :2], axis=1) | (found[1:, 2] > found[:-1, 2] + LENGTH)
    begin = np.concatenate([[0], np.flatnonzero(gap) + 1])
    end = np.concatenate([begin[1:], [len(found)]]) - 1
    return [(*found[b].tolist(), int(found[e, 2]) + LENGTH) for b, e in zip(begin, end, strict=True)]


def _compare(batches):
    """Repeated strings among contexts that come sorted by leading token."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def compared(rows):
        if found := _repeated_strings(rows):
            parts = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(parts, ["doc_id", "text_key", "start", "end"])

    rows: list[tuple] = []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("token", "doc_id", "text_key", "start", "around")]
        for row in zip(*columns, strict=True):
            if len(rows) >= AT_ONCE and row[0] != rows[-1][0]:
                yield from compared(rows)
                rows = []
            rows.append(row)
    if rows:
        yield from compared(rows)


def _kept(text: bytes, places: list | None, spans: list | None) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal removed runs of a text, and what stays."""
    found = [(max(p["at"] - REACH, 0), min(p["at"] + LENGTH, len(text))) for p in places or [] if p["whole"]]
    runs: list[list[int]] = []
    for start, end in sorted(found + [(s["start"], s["end"]) for s in spans or []]):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    borders = [0, *[b for run in runs for b in run], len(text)]
    return runs, b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))


def _clean(batches):
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("text", "places", "spans")]
        done = [_kept(*row) for row in zip(*columns, strict=True)]
        runs = [[{"start": a, "end": b} for a, b in r] for r, _ in done]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), pa.array(runs, kind), pa.array([k for _, k in done], pa.binary())],
            ["doc_id", "text", "removed", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``(doc_id, text)``: the text's bytes, the ``removed`` runs and the bytes ``kept``."""
    texts = _texts(docs)
    suffixes = texts.mapInArrow(_suffixes, _SUFFIX)
    order = ["token", "context", "doc_id", "text_key", "at"]
    buckets = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    places = buckets.mapInArrow(_neighbours, "doc_id long, text_key long, at int, whole boolean")
    places = places.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("at", "whole")).alias("places")
    )
    places = stored(places, "repeat-places")

    # Both joins take the texts from one shuffle.
    marked = texts.join(places.hint("merge"), (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    doubtful = marked.filter(F.exists("places", lambda p: ~p["whole"])).select("doc_id", "text_key", "text", "places")
    contexts = doubtful.mapInArrow(_contexts, "token long, doc_id long, text_key long, start int, around binary")
    spans = contexts.repartition("token").sortWithinPartitions("token").mapInArrow(
        _compare, "doc_id long, text_key long, start int, end int"
    )
    spans = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    spans = stored(spans, "repeat-spans")
    whole = marked.join(spans.hint("merge"), (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_text")), "left")
    cleaned = whole.select("doc_id", "text", "places", "spans").mapInArrow(
        _clean, "doc_id long, text binary, removed array<struct<start: int, end: int>>, kept binary"
    )
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses, and a digest of what stays."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return without_repeats(corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )
