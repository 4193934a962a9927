"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of the corpus' words by its weight, but at most
``MOST_COPIES`` times its own words; what it can't fill is shared out again by
weight. A source that needs ``k + f`` times its words gives ``k`` whole copies
of every document, and the fraction ``f`` comes from a sample.

The sample ranks documents by their random odds ``u / (1 - u)`` divided by the
odds ``p / (1 - p)`` of their inclusion, and takes them in that order until the
words are filled. ``u`` is a hash of the document's id, so reruns agree. ``p`` is
``f`` times the square root of the document's size over its source's mean size: long
documents are taken more often, and short ones keep a chance.

No source's documents are sorted in one task: words are added up per source and
range of ranks, and only the range in which a source's sample ends is sorted.
The outcome is one row per source with the rank at which its sample ends, and
each document compares its own rank with it.

Defined results: a null text has no words and is taken 0 words; a source without
words has a target of 0; a null source is
a source of its own, the last; rows with one id share a rank, so all or none are
sampled; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.llm.tables import corpus_table, stored
from storeledger.operators.runtime import bounded_broadcast

MOST_COPIES = 3
RANGES = 4096
SEED = 20

_CHANCE = ("size", "fraction", "mean_size")
_BEFORE = (Window.unboundedPreceding, -1)


def words_in(text: Column) -> Column:
    """Number of runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``weight`` and ``target`` to rows with ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn. If
    sources that can't fill their share are met in the order of
    ``most_copies * source_size / weight``, the level of the others, in words
    per unit of weight, follows from running sums.
    """
    everything = Window.partitionBy()
    by_room = Window.orderBy("_room", "_place")
    t = (
        totals.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", (F.col("_place") - 1) % 3 + 1)
        .withColumn("_most", F.lit(most_copies) * F.col("source_size").cast("double"))
        .withColumn("_room", F.col("_most") / F.col("weight"))
        .withColumn("_all", F.sum("source_size").over(everything))
        .withColumn("_full", F.coalesce(F.sum("_most").over(by_room.rowsBetween(*_BEFORE)), F.lit(0.0)))
        .withColumn("_left", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_all") - F.col("_full")) / F.col("_left"))
        .withColumn(
            "_level",
            F.max(F.when(F.col("_level") <= F.col("_room"), F.col("_level"))).over(everything),
        )
    )
    target = F.least("_most", F.coalesce(F.col("_level") * F.col("weight"), F.col("_most")))
    return t.select(*totals.columns, "weight", target.alias("target"))


def _rank(id_col: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1)."""
    u = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(SEED)), 11).cast("double") + 0.5) / F.lit(float(2**53))
    p = F.greatest(F.lit(1e-9), F.least(inclusion, F.lit(1 - 1e-9)))
    odds = (u / (1 - u)) / (p / (1 - p))
    return odds / (1 + odds)


def mix_plan(docs: DataFrame) -> DataFrame:
    """One row per source: its target, whole copies, fraction and where its sample ends.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words.
    """
    sums = F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")
    totals = stored(docs.groupBy("source").agg(*sums), "mix-sources")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = stored(
        source_targets(totals)
        .withColumn("copies", F.floor(copies))
        .withColumn("fraction", copies - F.floor(copies))
        .withColumn("_sampled", F.col("target") - F.col("copies") * F.col("source_size")),
        "mix-targets",
    )
    ranked = _with_plan(docs, plan).withColumn("_rank", _rank(F.col("doc_id"), _inclusion(*map(F.col, _CHANCE))))
    ranked = ranked.withColumn("_range", F.floor(F.col("_rank") * RANGES))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(*_BEFORE)
    ranges = (
        ranked.groupBy("source", "_range", "_sampled")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .filter((F.col("_start") < F.col("_sampled")) & (F.col("_start") + F.col("_words") >= F.col("_sampled")))
        .select(F.col("source").alias("_s"), F.col("_range").alias("_r"), "_start")
    )
    ends = bounded_broadcast(stored(ranges, "mix-ranges"))
    last = ranked.join(ends, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    inside = Window.partitionBy("source").orderBy("_rank", "doc_id").rowsBetween(*_BEFORE)
    middle = F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    cut = (
        last.withColumn("_in", middle <= F.col("_sampled"))
        .groupBy(F.col("source").alias("_s"))
        .agg(
            F.coalesce(F.max(F.when(F.col("_in"), F.col("_rank"))), F.min("_r") / F.lit(RANGES)).alias("sample_end")
        )
    )
    return stored(
        plan.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left")
        .withColumn("sample_end", F.when(F.col("_sampled") > 0, F.coalesce("sample_end", F.lit(1.0))).otherwise(-1.0))
        .drop("_s", "_sampled"),
        "mix-plan",
    )


def _inclusion(size: Column, fraction: Column, mean_size: Column) -> Column:
    """The chance, or nearly so, of a document of ``size`` words to be in the sample."""
    return fraction * F.sqrt(size / F.greatest(mean_size, F.lit(1.0)))


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document with its source's row; a plan has one row per source."""
    renamed = plan.withColumnRenamed("source", "_plan_source")
    joined = docs.join(bounded_broadcast(renamed), docs["source"].eqNullSafe(F.col("_plan_source")), "left")
    return joined.drop("_plan_source")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes each document."""
    rank = _rank(F.col("doc_id"), _inclusion(*map(F.col, _CHANCE)))
    sampled = (rank <= F.col("sample_end")).cast("long")
    return _with_plan(docs, plan).withColumn("copies", F.col("copies") + sampled)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns only."""
    sized = docs.select("doc_id", "source", words_in(docs["text"]).alias("size"))
    plan = mix_plan(stored(sized, "mix-sizes")).select("source", "fraction", "mean_size", "copies", "sample_end")
    keys = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns])
    joined = docs.join(bounded_broadcast(keys), docs["source"].eqNullSafe(F.col("_mix_source")))
    inclusion = _inclusion(words_in(docs["text"]), F.col("_mix_fraction"), F.col("_mix_mean_size"))
    rank = _rank(docs["doc_id"], inclusion)
    copies = F.col("_mix_copies") + (rank <= F.col("_mix_sample_end")).cast("long")
    repeated = joined.withColumn("_mix_times", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
    return repeated.select(*[docs[c] for c in docs.columns])


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that the mix takes of every document, beside its source's target."""
    docs = corpus_table(spark, sf_dir, "documents")
    sized = stored(docs.select("doc_id", "source", words_in(docs["text"]).alias("size")), "mix-sizes")
    return with_copies(sized, mix_plan(sized)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )
