"""From raw documents to a sharded training mix, stage by stage.

``run`` applies every stage to the whole output of the one before it. Each
stage's output is written as Parquet to the cluster's shared folder and read
again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.llm.decontamination import drop_contaminated
from storeledger.llm.mixing import mix_documents
from storeledger.llm.ngram_join import keep_one_of_each
from storeledger.llm.quality import keep_good
from storeledger.llm.sharding import shard_documents
from storeledger.llm.tables import corpus_table, stored


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good(docs, corpus_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold much of a benchmark item."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return shard_documents(docs)


STAGES = [
    ("drop junk", drop_junk),
    ("drop near copies", drop_near_copies),
    ("drop benchmark copies", drop_benchmark_copies),
    ("mix sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, starting from the documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
