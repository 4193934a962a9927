"""Mine hard negatives: unlike vectors that score nearly as high as a like one.

An anchor's positives are the rows of its label with the highest inner products.
Each positive opens a window from a share of its score up to the score itself, and
the best rows of other labels in that window are its hard negatives.

Anchors and rows are cut into blocks, and each pair of blocks is one task. Scores
never leave it, except those that can still matter: the best few of an anchor's
label in the first pass, and in the second the first few in each of its windows.
What is left is packed into keys of anchor, descending score and id. One shuffle
sorts them, and an iterator reads each anchor's rows from the top, opens a window
at a positive, gives out negatives, and holds no more than the open windows.

Defined results: rows without an id, a label or a vector, or with a null or
non-finite component, take no part. Rows that share an id are one row, the least
by label and vector. Vectors may differ in length; missing components count as 0.
An anchor without positives, and a positive without negatives in its window, give
no row. An empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.llm.tables import corpus_table, stored
from storeledger.llm.vectors import usable, whole_components

POSITIVES = 5
NEGATIVES = 5
#: Percent of a positive's score at which its window ends.
FLOOR_PERCENT = 80
#: Rows and anchors in a block, and scores held at a time.
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 65_536
CHUNK_SCORES = 4_000_000
#: Rows are cut into at most so many blocks. Larger blocks are read in chunks.
MOST_BLOCKS = 64

_SIGN = 1 << 63
_PAIR = "anchor_id long, id long, score long"


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; by floating-point arithmetic where it can't round."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _first(anchor: np.ndarray, score: np.ndarray, ids: np.ndarray, tops: list[tuple[np.ndarray, np.ndarray]], many: int):
    """Places of the first ``many`` rows at or below each top score, by descending score and then id.

    ``tops`` holds pairs of arrays: anchors, and a top score for each.
    """
    order = np.lexsort((ids, -score, anchor))
    # Ranks in place of scores, so that anchor and score fit one sortable number.
    values, rank = np.unique(np.concatenate([score, *[top for _, top in tops]]), return_inverse=True)
    span = len(values)
    key = (anchor * span + (span - 1 - rank[: len(score)]))[order]
    taken = np.zeros(len(order), bool)
    begin = len(score)
    for anchors, top in tops:
        start = np.searchsorted(key, anchors * span + (span - 1 - rank[begin : begin + len(top)]))
        begin += len(top)
        end = np.minimum(start + many, np.searchsorted(key, (anchors + 1) * span))
        for step in range(many):
            at = start + step
            taken[at[at < end]] = True
    return order[taken]


class _Best:
    """The rows of a pair of blocks that can still matter, kept from chunk to chunk."""

    def __init__(self, select: Callable):
        self.select = select
        self.kept = tuple(np.zeros(0, np.int64) for _ in range(3))  # anchor, score, id

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        found = tuple(np.concatenate(pair) for pair in zip(self.kept, (anchor, score, ids), strict=True))
        if len(found[0]):
            places = self.select(*found)
            found = tuple(column[places] for column in found)
        self.kept = found


def _pairs_of_blocks(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every row beside every block of anchors and every anchor beside every block of rows, anchors first."""
    n_rows, n_anchors = rows.count(), anchors.count()
    blocks = min(MOST_BLOCKS, -(-n_rows // BLOCK_ROWS) or 1)
    groups = -(-n_anchors // BLOCK_ANCHORS) or 1

    def placed(df: DataFrame, is_row: bool) -> DataFrame:
        def dealt(count: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

        every = F.explode(F.sequence(F.lit(0), F.lit((groups if is_row else blocks) - 1)))
        at = [every.alias("_group"), dealt(blocks).alias("_block")] if is_row else [
            dealt(groups).alias("_group"), every.alias("_block")]
        return df.select(*at, F.lit(is_row).alias("_is_row"), "id", "label", "vector", "tops")

    both = placed(anchors, False).unionByName(placed(rows.withColumn("tops", F.lit(None).cast("array<long>")), True))
    keys = ["_group", "_block"]
    return both.repartition(groups * blocks, *keys).sortWithinPartitions(*keys, "_is_row")


def _compare(pieces: DataFrame, scale: int, width: int, pick: Callable) -> DataFrame:
    """Rows ``(anchor_id, id, score)`` that ``pick`` keeps of every pair of blocks."""

    def chunks(batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            at = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                if end > begin:
                    yield tuple(at[:, begin].tolist()), batch.slice(begin, end - begin)

    def read(batch: pa.RecordBatch):
        ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
        return ids, labels, whole_components(batch.column("vector"), scale, width)

    def compare(batches):
        for _, piece in groupby(chunks(batches), key=lambda item: item[0][:2]):
            waiting, picker = [], None
            for (_, _, is_row), batch in piece:
                if not is_row:
                    waiting.append(batch)
                    continue
                if picker is None:
                    if not waiting:
                        break
                    anchors = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    ids, labels, vectors = read(anchors)
                    picker = pick(ids, labels, anchors.column("tops").to_pylist())
                row_ids, row_labels, row_vectors = read(batch)
                step = max(1, CHUNK_SCORES // len(row_ids))
                for begin in range(0, len(ids), step):
                    scores = _scores(vectors[begin : begin + step], row_vectors)
                    picker.add(begin, scores, row_ids, row_labels)
            if picker is not None:
                anchor, score, found = picker.kept()
                columns = [pa.array(c, pa.int64()) for c in (ids[anchor], found, score)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "id", "score"])

    return pieces.mapInArrow(compare, _PAIR)


class _LikeRows:
    """Picks the best rows of each anchor's own label."""

    def __init__(self, ids, labels, tops, many: int = POSITIVES):
        self.ids, self.labels, self.many = ids, labels, many
        self.best = _Best(self._select)

    def _select(self, anchor, score, ids):
        every = np.unique(anchor)
        return _first(anchor, score, ids, [(every, np.full(len(every), score.max()))], self.many)

    def add(self, begin, scores, row_ids, row_labels):
        like = (self.labels[begin : begin + len(scores), None] == row_labels) & (
            self.ids[begin : begin + len(scores), None] != row_ids)
        if len(row_ids) > self.many:
            # No row below the last of the best scores can be among the first.
            masked = np.where(like, scores, np.iinfo(np.int64).min)
            least = np.partition(masked, -self.many, axis=1)[:, -self.many]
            like &= scores >= least[:, None]
        anchor, row = np.nonzero(like)
        self.best.add(anchor + begin, scores[anchor, row], row_ids[row])

    def kept(self):
        return self.best.kept


class _WindowRows:
    """Picks the first rows of other labels in each window of an anchor."""

    def __init__(self, ids, labels, tops, many: int = NEGATIVES, percent: int = FLOOR_PERCENT):
        self.labels, self.many, self.percent = labels, many, percent
        most = max(map(len, tops), default=0)
        self.tops = []
        for place in range(most):
            held = np.array([i for i, t in enumerate(tops) if len(t) > place], np.int64)
            self.tops.append((held, np.array([tops[i][place] for i in held], np.int64)))
        self.highest = np.array([max(t) for t in tops], np.int64)
        self.lowest = np.array([min(t) for t in tops], np.int64)
        self.best = _Best(self._select)

    def _select(self, anchor, score, ids):
        return _first(anchor, score, ids, self.tops, self.many)

    def add(self, begin, scores, row_ids, row_labels):
        rows = slice(begin, begin + len(scores))
        inside = (scores <= self.highest[rows, None]) & (100 * scores >= self.percent * self.lowest[rows, None])
        anchor, row = np.nonzero(inside & (self.labels[rows, None] != row_labels))
        self.best.add(anchor + begin, scores[anchor, row], row_ids[row])

    def kept(self):
        return self.best.kept


def _key(anchor: int, score: int, is_negative: int, row: int) -> bytes:
    """Bytes that sort by anchor, descending score, positives before negatives, and id."""
    return struct.pack(">QQBQ", anchor + _SIGN, _SIGN - 1 - score, is_negative, row + _SIGN)


def _mined(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
    """Give out negatives while windows are open, from keys in order."""
    anchor, windows = None, []
    for key, _ in keys:
        at, score, is_negative, row = struct.unpack(">QQBQ", key)
        score, row = _SIGN - 1 - score, row - _SIGN
        if at != anchor:
            anchor, windows = at, []
        if not is_negative:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < NEGATIVES and 100 * score >= FLOOR_PERCENT * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor - _SIGN, window[0], window[2], row, window[1], score


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors among rows ``(id, label, vector)``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row"))
    rows = stored(rows.select("id", F.col("_row.label").cast("long").alias("label"), "_row.vector"), "labelled-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = rows.filter(is_anchor)

    none = F.lit(None).cast("array<long>")
    like = _compare(_pairs_of_blocks(rows, anchors.withColumn("tops", none)), scale, width, _LikeRows)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    positives = like.withColumn("_place", place).filter(F.col("_place") <= POSITIVES).drop("_place")
    positives = stored(positives, "positives")

    tops = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("tops"))
    pieces = _pairs_of_blocks(rows, stored(anchors.join(tops, "id"), "anchors"))
    negatives = stored(_compare(pieces, scale, width, _WindowRows), "negatives")

    both = positives.withColumn("_negative", F.lit(0)).unionByName(negatives.withColumn("_negative", F.lit(1)))
    keys = both.select("anchor_id", "score", "_negative", "id").rdd.map(lambda r: (_key(*r), None))
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, keys.getNumPartitions()))
    ordered = keys.repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(
        ordered.mapPartitions(_mined),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )


def negatives_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, against all others.

    Every seventh embedding takes the next of the ten labels, as mislabelled rows do.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = corpus_table(spark, sf_dir, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
