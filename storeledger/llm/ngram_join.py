"""Join documents whose word n-grams overlap, through a token-group matrix.

A document's tokens are its distinct n-grams, as hashes. Two documents link if
their tokens' Jaccard similarity is at least a given percentage. All links
between different texts count, and none is missed:

1. Documents with equal tokens form one class, of which one member goes on.
2. Tokens are put in one order, frequent ones last. Linked documents must share a
   certain number of the first tokens of each, so a class with fewer tokens that
   another class of a similar size has among its first can't link. Of the rest,
   classes that share a first token, directly or through others, are candidates for
   each other. Most tokens occur once and are dropped after a count over packed
   tokens, a few bytes each.
3. Candidates are cut into blocks of bounded size, and each pair of blocks is one
   piece of work. There, similar documents are put into groups, and a matrix says
   which token occurs in which group. It bounds the overlap of a document with
   all members of a group, and only groups that can hold a link are opened.
4. A piece of work returns one row per document, its smallest linked document, so
   links are never listed pair by pair. Components join the pieces.

Which tokens are rare is counted per batch of documents. A wrong count costs
time, but changes no result.

Defined results: null texts, and texts without words, have no tokens and no
links; a text with fewer words than an n-gram has one token, all its words; rows
with one id and different texts are different documents; documents without an id
link like all others, and come after those with one. A component in which no
document has an id has none either.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table, stored
from storeledger.operators.components import components

#: At most so many tokens are known to be frequent; they are broadcast, 16 bytes each.
FREQUENT_TOKENS = 500_000
#: Bytes of tokens in a block of candidates.
BLOCK_BYTES = 64_000_000
GROUP = 32
#: Bits of the filter that keeps texts from being shuffled for nothing; 16 MB, whatever the size of the corpus.
FILTER_BITS = 2**27
#: First tokens counted in one task.
COUNTED_TOKENS = 2_000_000
#: First tokens packed at a time, and the documents that are added at once.
PACKED_TOKENS = 500_000
ADDED_DOCUMENTS = 1_000
#: Times that classes with too few shared tokens are left out, each time among what the last one left.
FILTERS = 3

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)]


def tokens_of(text: bytes | None, words: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes."""
    found = text.translate(_LOWER).split() if text else []
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), 1)] if found else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    last = len(found) - words + 1
    grams = hashes[:last].copy()
    for i in range(1, words):
        grams = (grams ^ (grams >> np.uint64(31))) * _MIX[0] + hashes[i : i + last] * _MIX[1]
    return np.unique(grams)


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return [tokens_of(t, words) for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _frequent(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that many documents hold, sorted, and their counts."""

    def repeated(batches):
        for batch in batches:
            tokens = _sets(batch, words)
            found, counts = np.unique(np.concatenate(tokens or [np.zeros(0, np.uint64)]), return_counts=True)
            more = counts > 2
            columns = [pa.array(found[more].view(np.int64)), pa.array(counts[more].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["token", "n"])

    counted = texts.select("text").mapInArrow(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted = stored(counted, "token-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.filter(F.col("n") > total / FREQUENT_TOKENS).toArrow()
    tokens = frequent["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], frequent["n"].to_numpy()[order]


def _shared_first(size: int, spare: int) -> int:
    """How many first tokens documents of ``size`` tokens share with those they link to.

    ``spare`` tokens may be missing in the other one. It is at most a tenth of the
    size and one; first tokens are longer by as much.
    """
    return min(spare, size // 10) + 1 if size else 0


def _first_tokens(tokens: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first tokens in the common order, of which linked documents share some."""
    known, counts = frequent
    spare = len(tokens) - -(-percent * len(tokens) // 100)
    many = spare + _shared_first(len(tokens), spare)
    if len(known) == 0:
        return tokens[:many]
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return tokens[np.lexsort((tokens, np.where(known[at] == tokens, counts[at], 0)))][:many]


def _read_sets(texts: DataFrame, words: int, percent: int, frequent=None) -> DataFrame:
    """Per document: number of tokens, a digest of them all and, given the ``frequent`` ones, the first tokens."""

    def read(batches):
        for batch in batches:
            sets = _sets(batch, words)
            first = [_first_tokens(s, percent, frequent.value).view(np.int64) if frequent else None for s in sets]
            columns = [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(first, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "digest", "first"])

    return texts.mapInArrow(read, "doc_id long, text_key long, n_shingles long, digest binary, first array<long>")


class TokenGroups:
    """The token-group matrix over the documents of a block, given as token arrays."""

    def __init__(self, sets: list[np.ndarray]):
        # Similar documents share their smallest hashes, so sorting brings them together.
        self.order = sorted(range(len(sets)), key=lambda i: sets[i][:3].tolist())
        self.sizes = np.array([len(sets[i]) for i in self.order])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.tokens, flat = np.unique(np.concatenate([sets[i] for i in self.order]), return_inverse=True)
        self.flat = flat.astype(np.int32)
        self.groups = -(-len(sets) // GROUP)
        group = np.repeat(np.arange(len(sets)) // GROUP, self.sizes)
        cells = np.unique(self.flat * np.int64(self.groups) + group)  # the matrix, by token and group
        token, self.cell_group = np.divmod(cells, self.groups)
        self.cell_starts = np.searchsorted(token, np.arange(len(self.tokens) + 1))
        edges = np.arange(0, len(sets), GROUP)
        self.least, self.most = np.minimum.reduceat(self.sizes, edges), np.maximum.reduceat(self.sizes, edges)
        self.marked = np.zeros(len(self.tokens), dtype=bool)

    def links(self, query: np.ndarray, percent: int, linked: Callable[[int], bool] = lambda _: False) -> list[int]:
        """The documents that link to ``query``, as places in the list given.

        Groups of which ``linked`` says that all members are known to belong to it are not opened.
        """
        at = np.searchsorted(self.tokens, query)
        known = at[(at < len(self.tokens)) & (self.tokens[np.minimum(at, len(self.tokens) - 1)] == query)]
        if 100 * len(known) < percent * len(query):
            return []
        begin, end = self.cell_starts[known], self.cell_starts[known + 1]
        lengths = end - begin
        cells = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        bound = np.bincount(self.cell_group[cells], minlength=self.groups)
        smallest_union = np.maximum(self.least, len(query))
        possible = (100 * bound >= percent * smallest_union) & (100 * self.most >= percent * len(query))
        self.marked[known] = True
        found: list[int] = []
        for group in np.flatnonzero(possible):
            if linked(group):
                continue
            first, last = group * GROUP, min((group + 1) * GROUP, len(self.sizes))
            members = self.flat[self.starts[first] : self.starts[last]]
            shared = np.add.reduceat(self.marked[members], self.starts[first:last] - self.starts[first], dtype=np.int64)
            union = len(query) + self.sizes[first:last] - shared
            found += [self.order[first + i] for i in np.flatnonzero(100 * shared >= percent * union)]
        self.marked[known] = False
        return found


def _linked(ids: list[int], sets: list[np.ndarray], half: list[int], percent: int) -> list[int]:
    """For every document the smallest one it is linked to, over links between the halves of a piece of work."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    queries = [i for i, h in enumerate(half) if h == 0]
    others = [i for i, h in enumerate(half) if h == 1] or queries
    if queries:
        groups = TokenGroups([sets[i] for i in others])
        whole: dict[int, int] = {}  # groups that lie in one component, with a member

        def linked(group: int) -> bool:
            if group not in whole:
                members = groups.order[group * GROUP : (group + 1) * GROUP]
                if len({root(others[m]) for m in members}) > 1:
                    return False
                whole[group] = others[members[0]]
            return root(whole[group]) == root(i)

        for i in queries:
            for place in groups.links(sets[i], percent, linked):
                a, b = root(i), root(others[place])
                if a != b:
                    low, high = (a, b) if ids[a] < ids[b] else (b, a)
                    parent[high] = low
    return [ids[root(i)] for i in range(len(ids))]


def _links(texts: DataFrame, classes: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows ``(a, b)`` that join the linked ones among candidates ``(id, size, part)``."""
    blocks = candidates.groupBy("part").agg(F.ceil(F.sum("size") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = candidates.join(stored(blocks, "candidate-blocks"), "part")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = classes.select("id", F.col("member.doc_id").alias("_doc"), F.col("member.text_key").alias("_key"))
    placed = stored(placed.join(members, "id"), "placed-candidates")
    maybe = _marked(texts, placed).filter("_maybe").drop("_maybe")
    chosen = maybe.join(placed, _same_document())
    # A document meets those of its own block and of every other block of its part.
    pieces = chosen.select(
        "part", "id", "text", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select(
        "part",
        F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"),
        "id",
        (F.col("block") > F.col("other")).cast("int").alias("half"),
        "text",
    )

    def compare(batches):
        rows = (
            row
            for batch in batches
            for row in zip(
                *[batch.column(c).to_pylist() for c in ("part", "one", "two", "id", "half")],
                _sets(batch, words),
                strict=True,
            )
        )
        for _, piece in groupby(rows, key=lambda row: row[:3]):
            once = {row[3]: row[3:] for row in piece}  # equal rows share an id
            ids, half, sets = zip(*once.values(), strict=True)
            least = _linked(list(ids), list(sets), list(half), percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(least, pa.int64())], ["a", "b"])

    ordered = pieces.repartition("part", "one", "two").sortWithinPartitions("part", "one", "two")
    return ordered.mapInArrow(compare, "a long, b long").filter("a <> b")


def _chained(token: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows in order of token and size: whether each could link to the one before, and to the one after."""
    near = (token[1:] == token[:-1]) & (100 * size[:-1].astype(np.int64) >= percent * size[1:].astype(np.int64))
    return np.concatenate([[False], near]), np.concatenate([near, [False]])


def _meeting_tokens(classes: DataFrame, percent: int) -> DataFrame:
    """The tokens ``(id, size, token)`` that another class of a similar size has among its ``first``, too.

    Tokens are dealt to tasks by ranges and counted there. Before that, every task
    chains its own classes by token and size. Whatever size another class has, the
    nearest of a chain is its first or last one, so the others have been counted
    already and are spread over further tasks. So a token of very many classes
    meets in no task more than twice for each chain of each task before.
    """
    total = classes.agg(F.sum(F.size("first"))).first()[0] or 0
    ranges = -(-total // COUNTED_TOKENS) or 1
    kinds = {"tokens": np.uint32, "ids": np.int64, "sizes": np.uint32, "met": np.bool_}

    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        first = table["first"].combine_chunks()
        lengths = pc.list_value_length(first).to_numpy()
        ids, sizes = (np.repeat(table[c].to_numpy(), lengths) for c in ("id", "size"))
        tokens = first.flatten().to_numpy().view(np.uint64)
        mixed = (tokens ^ (tokens >> np.uint64(31))) * _MIX[0]
        at = ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((sizes, mixed))
        before, after = _chained(mixed[order], sizes[order], percent)
        inside, met = np.zeros(len(order), bool), np.zeros(len(order), bool)
        inside[order], met[order] = before & after, before | after

        order = np.lexsort((ids, inside, at))  # by id, as equal neighbours take little space
        group = (2 * at + inside)[order]
        cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
        columns = {"tokens": mixed, "ids": ids, "sizes": sizes, "met": met}
        packed = [columns[c][order].astype(kind) for c, kind in kinds.items()]
        pieces = [[part[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)] for part in packed]
        range_, spread = np.divmod(group[cuts[:-1]], 2)
        head = [pa.array(range_, pa.int64()), pa.array(spread * (1 + ids[0]), pa.int64())]  # no other task has this id
        return pa.RecordBatch.from_arrays([*head, *[pa.array(p, pa.binary()) for p in pieces]], ["range", "spread", *kinds])

    def deal(batches):
        waiting, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ADDED_DOCUMENTS):
                waiting.append(batch.slice(start, ADDED_DOCUMENTS))
                held += len(waiting[-1].column("first").flatten())
                if held >= PACKED_TOKENS:
                    yield pack(waiting)
                    waiting, held = [], 0
        if held:
            yield pack(waiting)

    def count(batches):
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for (range_, spread), piece in groupby(rows, key=lambda row: row[:2]):
            parts = zip(*[row[2:] for row in piece], strict=True)
            tokens, ids, sizes, met = (np.frombuffer(b"".join(p), k) for p, k in zip(parts, kinds.values(), strict=True))
            if not spread:
                order = np.lexsort((sizes, tokens))
                before, after = _chained(tokens[order], sizes[order], percent)
                tokens, ids, sizes, met = tokens[order], ids[order], sizes[order], met[order] | before | after
            columns = [ids[met], sizes[met].astype(np.int64), tokens[met].astype(np.int64) | (range_ << 32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "size", "token"])

    packed = ", ".join(f"{c} binary" for c in kinds)
    dealt = classes.select("id", "size", "first").mapInArrow(deal, f"range long, spread long, {packed}")
    dealt = dealt.repartition("range", "spread").sortWithinPartitions("range", "spread")
    return stored(dealt.mapInArrow(count, "id long, size long, token long"), "meeting-tokens")


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Classes ``(id, size, part)``; those of different parts can't link.

    Classes meet where they share a first token and lie in the same or in
    neighbouring ranges of sizes. A range ends where the next size is too large to
    link with its beginning.
    """
    least_size = F.ceil(F.col("size") * percent / 100)  # of what a class can link to
    needed = F.least(least_size - F.ceil(least_size * percent / 100), F.floor(least_size / 10)) + 1
    left = classes
    for _ in range(FILTERS):
        met = _meeting_tokens(left, percent).groupBy("id", "size").agg(F.collect_list("token").alias("first"))
        left = stored(met.filter(F.size("first") >= needed), "meeting-classes")
    tokens = left.select("id", "size", F.explode("first").alias("token"))
    sized = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-6)
    meeting = tokens.select("id", "token", F.explode(F.array(sized, sized + 1)).alias("range"))
    meeting = stored(meeting, "meeting-tokens")
    least = meeting.groupBy("token", "range").agg(F.min("id").alias("b"), F.count("id").alias("n")).filter("n > 1")
    edges = meeting.join(stored(least.drop("n"), "meeting-places"), ["token", "range"])
    parts = components(edges.select(F.col("id").alias("a"), "b"))
    parts = stored(parts.unionByName(parts.select(F.col("component").alias("id"), "component").distinct()), "parts")
    sizes = classes.groupBy("id").agg(F.max("size").alias("size"))
    return stored(sizes.join(parts, "id").select("id", "size", F.col("component").alias("part")), "candidates")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def _same_document() -> Column:
    """Whether a row is the document named by ``_doc`` and ``_key``."""
    return F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))


def _marked(docs: DataFrame, named: DataFrame) -> DataFrame:
    """``docs`` with ``_maybe``, which is true for all that ``named`` names and for few others.

    One bit per hashed name tells. The bits are sent to every task, so that only the
    texts concerned need to be shuffled to meet their exact names.
    """

    def place(*name: Column) -> Column:
        return F.pmod(F.xxhash64(*name), F.lit(FILTER_BITS)) + 1

    bits = named.select(place(F.col("_doc"), F.col("_key")).alias("_place")).groupBy(
        F.bitmap_bucket_number("_place").alias("_part")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    bits = stored(bits, "named-documents")
    at = place(docs["doc_id"], F.xxhash64(docs["text"]))
    byte = F.expr("conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10)").cast("int")
    found = docs.withColumns({"_at": F.bitmap_bucket_number(at), "_bit": F.bitmap_bit_position(at)})
    found = found.join(F.broadcast(bits), F.col("_at") == F.col("_part"), "left")
    maybe = F.coalesce((byte / F.pow(F.lit(2), F.col("_bit") % 8)).cast("int") % 2 == 1, F.lit(False))
    return found.withColumn("_maybe", maybe).drop("_at", "_bit", "_part", "_bits")


def _document() -> Column:
    """What names a document; the smallest one of a component stands for it."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")


def _components(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The tokens of every row, and per class its ``digest``, first ``member`` and ``component``."""
    texts = _keyed(docs)
    read = stored(_read_sets(texts, words, percent).drop("first"), "token-sets")
    # First tokens are made in a second reading, as storing them for every copy takes more than reading the texts.
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(texts, words))
    classes = _read_sets(texts, words, percent, frequent).filter("n_shingles > 0").groupBy("digest").agg(
        F.min(_document()).alias("member"), F.first("n_shingles").alias("size"), F.first("first").alias("first")
    )
    # Numbers, as ids can be missing or repeat. They hold because the table is written once.
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "token-classes")

    candidates = _candidates(classes, percent)
    linked = components(_links(texts, classes, candidates, words, percent))
    found = classes.select("digest", "member", "id").join(linked, "id", "left")
    found = found.select("digest", "member", F.coalesce("component", "id").alias("component"))
    return read, stored(found, "token-components")


def similar_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``(doc_id, text)``: ``n_shingles`` and ``component_id``, the smallest id it is linked with."""
    read, found = _components(docs, words, percent)
    least = stored(found.groupBy("component").agg(F.min("member.doc_id").alias("component_id")), "component-ids")
    named = stored(found.join(least, "component").select("digest", "component_id"), "class-components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return read.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each id and text. Only rows that repeat are shuffled with their texts."""
    keys = _keyed(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).count()
    repeated = stored(keys.filter("count > 1").select("_doc", "_key"), "repeated-rows")
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["_doc"]) & (F.xxhash64(docs["text"]) == repeated["_key"])
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return stored(docs.join(repeated, same, "left_anti").unionByName(once), "distinct-documents")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of linked documents the one with the smallest id, with all its columns.

    Rows with equal id and text are one document, of which one row stays. A document
    without an id stays if it is linked to none that has one; of several such linked
    ones, one stays. Documents without words are linked to nothing and stay.
    """
    docs = _without_repeated_rows(docs)
    read, found = _components(docs, words, percent)
    first = found.groupBy("component").agg(F.min("member").alias("member")).select("member")
    kept = first.unionByName(read.filter("n_shingles = 0").select(_document().alias("member")))
    kept = stored(kept.select(F.col("member.doc_id").alias("_doc"), F.col("member.text_key").alias("_key")), "kept-documents")
    dropped = stored(
        read.join(kept, _same_document(), "left_anti").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")),
        "dropped-documents",
    )
    marked = _marked(docs, dropped)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    checked = marked.filter("_maybe").join(dropped, same, "left_anti")
    return marked.filter("NOT _maybe").unionByName(checked).select(docs.columns)


def similarity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document under links of 90 percent of its three-word shingles."""
    return similar_documents(corpus_table(spark, sf_dir, "documents"), words=3, percent=90)
