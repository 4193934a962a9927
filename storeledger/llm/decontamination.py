"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are compared word by word, with A-Z in lower case and everything but
letters and digits left out. Every window of ``WINDOW`` consecutive words of an
item is a pattern; an item of fewer words is one pattern. Each word of the
benchmark becomes one character, so a pattern has as many characters as it has
words, and a document is scanned once, over one character for each of its words.
Hits are mapped back to offsets in the original text.

The benchmark is read in blocks of at most ``BLOCK_WORDS`` words, and each block
has an automaton of bounded size, which tasks build from a broadcast block. One
block holds thousands of items; with more blocks, each batch of documents is
scanned once per block.

Defined results: null and empty texts have no words and no hits; items without
words or with a null text occur nowhere; an item id that repeats counts once; the
words of an item without an id count as hit, but it adds nothing to ``items``; equal rows get equal results; other columns are kept as they are.
"""

from __future__ import annotations

import hashlib
import re
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table

WINDOW = 13
BLOCK_WORDS = 250_000
#: A document is contaminated if at least one word in so many is part of a hit.
HIT_SHARE = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# UTF-8 bytes: A-Z to lower case, all other bytes that are not part of a word to a space.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_NO_WORD = "\0"

RESULT = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: int, end: int>>>"
)
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case."""
    return text.translate(_PLAIN).split()


def _letter(number: int) -> str:
    """A character for a word's number; surrogates are left out."""
    return chr(number + 1 if number < 0xD7FF else number + 0x801)


class Patterns:
    """The automaton over one block of items ``(item_id, words)``."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, words in items:
            coded = "".join(self.letters.setdefault(w, _letter(len(self.letters))) for w in words)
            for start in range(max(1, len(coded) - window + 1)):
                owners.setdefault(coded[start : start + window], set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for pattern, found_in in owners.items():
            self.automaton.add_word(pattern, (len(pattern), tuple(found_in)))
        self.automaton.make_automaton()

    def hits(self, words: list[bytes]):
        """``(first word, last word, items)`` of every occurrence of a pattern."""
        coded = "".join(map(self.letters.get, words, repeat(_NO_WORD)))
        for last, (length, items) in self.automaton.iter(coded):
            yield last - length + 1, last, items


def _spans(text: str, hit: bytearray) -> list[dict[str, int]]:
    """Runs of hit words as offsets in the original text."""
    spans: list[dict[str, int]] = []
    open_run = False
    for word, is_hit in zip(_WORD.finditer(text), hit, strict=True):
        if is_hit and open_run:
            spans[-1]["end"] = word.end()
        elif is_hit:
            spans.append({"start": word.start(), "end": word.end()})
        open_run = bool(is_hit)
    return spans


_built: tuple[object, Patterns] | None = None


def _patterns(block) -> Patterns:
    """The block's automaton; a worker keeps the last one it built."""
    global _built
    if _built is None or _built[0] != block.value[0]:
        _built = None
        _built = (block.value[0], Patterns(block.value[1]))
    return _built[1]


def _scan(texts: pa.Array, blocks: list) -> pa.Array:
    """Search every text; the words of only one text are held at a time."""
    encoded = texts.cast(pa.binary())
    n_words = [0] * len(texts)
    marks: dict[int, bytearray] = {}
    items: dict[int, set[str]] = {}
    for block in blocks or [None]:
        patterns = _patterns(block) if block else None
        for i, text in enumerate(encoded):
            words = words_of(text.as_py() or b"")
            n_words[i] = len(words)
            for first, last, found in patterns.hits(words) if patterns else ():
                if i not in marks:
                    marks[i], items[i] = bytearray(len(words)), set()
                marks[i][first : last + 1] = b"\1" * (last + 1 - first)
                items[i].update(found)
    rows = [
        {
            "n_words": n,
            "n_hit": sum(marks[i]) if i in marks else 0,
            "items": sorted(items.get(i, ())),
            "spans": _spans(texts[i].as_py(), marks[i]) if i in marks else [],
        }
        for i, n in enumerate(n_words)
    ]
    return pa.array(rows, type=_ARROW)


def _blocks(benchmark: DataFrame):
    """Broadcast blocks of items; the driver holds one block at a time."""
    context = benchmark.sparkSession.sparkContext
    wanted = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna(subset=["text"])
    block: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for item, text in wanted.toLocalIterator():
        words = words_of(bytes(text))
        if words:
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield context.broadcast((_name(block), block))
            block, size = [], 0
    if block:
        yield context.broadcast((_name(block), block))


def _name(block) -> str:
    return hashlib.sha256(repr(block).encode()).hexdigest()


def benchmark_hits(text: Column, benchmark: DataFrame) -> Column:
    """Words, hit words, items and hit spans (code points, end exclusive) of a text column."""
    blocks = list(_blocks(benchmark))

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, blocks)

    return scan(text)


def is_contaminated(hits: Column) -> Column:
    return (hits["n_hit"] > 0) & (hits["n_hit"] * HIT_SHARE >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = docs.select(F.struct(*docs.columns).alias("doc"), benchmark_hits(docs["text"], benchmark).alias("hits"))
    return found.filter(~is_contaminated(F.col("hits"))).select("doc.*")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hit words and items of every document, and whether it counts as contaminated."""
    docs = corpus_table(spark, sf_dir, "documents")
    hits = F.col("hits")
    found = docs.select("doc_id", benchmark_hits(docs["text"], corpus_table(spark, sf_dir, "benchmark")).alias("hits"))
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
        hits["spans"].alias("spans"),
    )
