"""Order MinHash fingerprints, which tell how far two texts are apart in edits.

A text's k-mers are its windows of ``WORDS`` words; the windows at its start have
fewer. Scripts that put no spaces between words, such as Chinese or Thai, and runs
of more than ``LONGEST`` characters, such as minified code, have no words to go by;
there, each character counts as a word.

The n-th occurrence of a k-mer counts as an element of its own, so that
repetitions matter. A hash deals the elements to ``SLOTS`` slots, and each slot
selects the ``PICKED`` elements with the smallest hashes. Their hashes, in the
order in which they stand in the text, are hashed to one number, whose upper bits
name the slot. Moving parts of a text changes that order, which a plain set of
k-mers would not notice.

The likeness of two fingerprints is the share of equal numbers among the slots that
either of them uses, to the power of ``1 / PICKED``: from 0 to 1.

Defined results: null and empty texts, and white space alone, have an empty
fingerprint, like only each other; equal texts have equal fingerprints; a document without an
id comes after all others. Texts of
any length are read to their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.llm.tables import corpus_table, quoted, stored
from storeledger.operators.sequence import id_bucket, neighbour_values

WORDS = 5
#: Longer runs without white space are read by character.
LONGEST = 40
SLOT_BITS = 6
PICKED = 2
#: Consecutive ids that are put in order together.
ID_RANGE = 1024

# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = quoted(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]")

# An element is one long: a hash in the upper 36 bits, and the place in the text below.
_PLACE_BITS = 28
# A slot's number is an int: the slot in the upper bits, and a hash below.
_HASH_BITS = 32 - SLOT_BITS
_PLACE = (1 << _PLACE_BITS) - 1
_KMER = ", ".join(f"get(words, i - {back})" for back in range(WORDS))


def _packed(hash_: str, place: str) -> str:
    return f"(shiftleft(shiftright({hash_}, {_PLACE_BITS}), {_PLACE_BITS}) | ({place}))"


def _hash(element: str) -> str:
    return f"shiftright({element}, {_PLACE_BITS})"


def _slot(element: str) -> str:
    return f"shiftright({element}, {64 - SLOT_BITS})"


def fingerprint(text: str) -> Column:
    """The numbers of all slots in use, as an array, for the SQL expression ``text``."""
    runs_of_text = f"filter(split({text}, '[ \\\\x09-\\\\x0D]+'), w -> w <> '')"
    by_character = f"length(w) > {LONGEST} OR (t.unspaced AND rlike(w, {_UNSPACED}))"
    pieces = f"""transform(array(struct({runs_of_text} AS found, rlike({text}, {_UNSPACED}) AS unspaced)), t ->
                  if(t.unspaced OR exists(t.found, w -> length(w) > {LONGEST}),
                     flatten(transform(t.found, w -> if({by_character}, split(w, ''), array(w)))),
                     t.found))[0]"""
    hashed = f"transform({pieces}, w -> xxhash64(w))"
    kmers = f"array_sort(transform(words, (w, i) -> {_packed(f'xxhash64({_KMER})', 'i')}))"
    # Where the runs of equal k-mers begin; later occurrences get a hash of their own.
    runs = f"""filter(sequence(0, size(kmers) - 1),
                 i -> i = 0 OR {_hash('kmers[i]')} <> {_hash('kmers[i - 1]')})"""
    again = _packed(f"xxhash64({_hash('e')}, nth)", f"e & {_PLACE}L")
    numbered = f"""array_sort(flatten(transform(runs, (first, r) -> transform(
                     slice(kmers, first + 1, coalesce(get(runs, r + 1), size(kmers)) - first),
                     (e, nth) -> if(nth = 0, e, {again})))))"""
    picked = f"filter(elements, (e, i) -> i < {PICKED} OR {_slot(f'elements[i - {PICKED}]')} <> {_slot('e')})"
    ends = f"""filter(sequence(0, size(picked) - 1),
                 i -> i = size(picked) - 1 OR {_slot('picked[i + 1]')} <> {_slot('picked[i]')})"""
    in_slot = f"filter(slice(picked, greatest(i - {PICKED - 2}, 1), least(i + 1, {PICKED})), e -> {_slot('e')} = {_slot('picked[i]')})"
    in_order = f"transform(array_sort(transform({in_slot}, e -> struct(e & {_PLACE}L AS place, {_hash('e')} AS h))), e -> e.h)"
    number = f"shiftleft({_slot('picked[i]')}, {_HASH_BITS}) | shiftrightunsigned(xxhash64({in_order}), {64 - _HASH_BITS})"
    numbers = f"transform({ends}, i -> int({number}))"
    return F.expr(f"""
        transform(array({hashed}), words -> if(size(words) = 0, CAST(array() AS array<int>),
          transform(array({kmers}), kmers ->
            transform(array({runs}), runs ->
              transform(array(if(size(runs) = size(kmers), kmers, {numbered})), elements ->
                transform(array({picked}), picked -> {numbers})[0])[0])[0])[0]))[0]""")


def likeness(one: Column, other: Column) -> Column:
    """From 0, nothing in common, to 1 for equal fingerprints."""

    def slots(numbers: Column) -> Column:
        return F.transform(numbers, lambda n: F.shiftright(n, _HASH_BITS))

    used = F.size(F.array_union(slots(one), slots(other)))
    share = F.size(F.array_intersect(one, other)) / used
    return F.when(used == 0, 1.0).otherwise(F.pow(share, F.lit(1 / PICKED)))


def as_text(numbers: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each slot."""
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def _known_id() -> Column:
    """The id, or the smallest number for a document without one."""
    return F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("doc_id")


def next_ids(docs: DataFrame) -> DataFrame:
    """For every ``doc_id`` the next smaller one; the smallest is followed by the largest."""
    ids = docs.select(_known_id()).distinct().withColumn("range", id_bucket("doc_id", ID_RANGE))
    linked = neighbour_values(ids, [], [F.col("range")], ["range"], "doc_id", "doc_id", "smaller", "larger")
    largest = ids.agg(F.max("doc_id")).first()[0]
    return linked.select(F.col("doc_id").alias("_id"), F.coalesce("smaller", F.lit(largest)).alias("next_id"))


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is another text.

    The other text is the beginning of the next document by falling id. If an id
    repeats, its smallest text is the next document.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    links = stored(next_ids(docs), "next-documents")
    texts = docs.select(_known_id(), F.coalesce("text", F.lit("")).alias("text")).withColumn("numbers", fingerprint("text"))
    length = F.length("text")
    # Both joins take the texts from one shuffle by id, so fingerprints are made once.
    own = texts.join(links.hint("merge"), F.col("doc_id") == F.col("_id")).select(
        "doc_id",
        "next_id",
        "numbers",
        length.cast("long").alias("n_chars"),
        F.expr("left(text, length(text) - length(text) div 2)").alias("head"),
    )
    same_id = Window.partitionBy("doc_id").orderBy("text")
    following = texts.withColumn("_earlier", F.lag(F.lit(1)).over(same_id)).filter(F.col("_earlier").isNull())
    following = following.select(
        F.col("doc_id").alias("_next"), F.col("text").alias("next_text"), F.col("numbers").alias("next_numbers")
    )
    edited = F.expr("concat(head, left(next_text, int(n_chars div 2)))")
    pairs = own.join(following.hint("merge"), F.col("next_id") == F.col("_next")).withColumn("edited", edited)
    pairs = pairs.withColumn("edited_numbers", fingerprint("edited"))
    return pairs.select(
        F.nullif("doc_id", F.lit(-(2**63))).alias("doc_id"),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("numbers")).alias("fingerprint"),
        as_text(F.col("edited_numbers")).alias("edited_fingerprint"),
        likeness(F.col("numbers"), F.col("edited_numbers")).alias("near_edited"),
        likeness(F.col("numbers"), F.col("next_numbers")).alias("near_next"),
    )
