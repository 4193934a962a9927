"""Spread records over shards through fixed virtual slots.

Each record hashes into one of thousands of slots by its id, and a small table
maps slots to shards. The bytes of every slot are added up, and the map is
edited, slot by slot, until the shards carry nearly equal bytes. Records never
move between slots, so an edit moves only the records of the slots it names.

Every edit makes a new version of the map. Versions are kept as Parquet rows
``(version, slot, shard)`` in one folder, so a reader can go back to any of them.

Defined results: a null text counts as empty; rows with one id share a slot; an
empty table leaves the map as it is; other columns are not looked at.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from storeledger.llm.tables import corpus_table
from storeledger.operators.runtime import scratch_folder

SLOTS = 4096
SHARDS = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the map: ``shards[slot]`` is the shard of a slot."""

    version: int
    shards: tuple[int, ...]


def first_map(slots: int = SLOTS, shards: int = SHARDS) -> SlotMap:
    """Version 1: slots dealt to the shards in turn."""
    return SlotMap(1, tuple(slot % shards for slot in range(slots)))


def rebalanced(old: SlotMap, slot_bytes: dict[int, int], shards: int = SHARDS) -> SlotMap:
    """The next version, with nearly equal bytes on each of ``shards`` shards.

    A shard keeps its slots, largest first, as long as they fit into an equal
    share. The others go, largest first, to the shard with the fewest bytes.
    """
    share = sum(slot_bytes.values()) / shards
    load = [0] * shards
    new = list(old.shards)
    homeless = []
    for slot in sorted(range(len(new)), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, home = slot_bytes.get(slot, 0), new[slot]
        if home < shards and load[home] + size <= share:
            load[home] += size
        else:
            homeless.append(slot)
    lightest = [(bytes_, shard) for shard, bytes_ in enumerate(load)]
    heapq.heapify(lightest)
    for slot in homeless:
        bytes_, shard = heapq.heappop(lightest)
        new[slot] = shard
        heapq.heappush(lightest, (bytes_ + slot_bytes.get(slot, 0), shard))
    return SlotMap(old.version + 1, tuple(new))


def store_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Append one version of the map to its folder."""
    shards = F.split(F.lit(",".join(map(str, slot_map.shards))), ",")
    rows = spark.range(1).select(
        F.lit(slot_map.version).alias("version"), F.posexplode(shards).alias("slot", "shard")
    )
    rows.withColumn("shard", F.col("shard").cast("int")).coalesce(1).write.mode("append").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """One version of the map, by default the latest."""
    rows = spark.read.parquet(folder)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    found = rows.filter(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, tuple(row["shard"] for row in found))


def slot_of(record_id: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one more for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(1)


def slot_totals(df: DataFrame, id_col: str, text_col: str, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot in use; at most ``slots`` rows reach the driver."""
    found = (
        df.groupBy(slot_of(df[id_col], slots).alias("slot"))
        .agg(F.sum(record_bytes(df[text_col])).alias("size"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    return {row["slot"]: (row["size"], row["rows"]) for row in found}


def by_slot(values, slot: Column, kind: str) -> Column:
    """The entry of a slot in a list that is part of the expression; no join."""
    entries = F.split(F.lit(",".join(map(str, values))), ",").cast(T.ArrayType(T.StringType()))
    return F.element_at(entries.cast(f"array<{kind}>"), slot + F.lit(1))


def balanced_map(df: DataFrame, id_col: str, text_col: str, folder: str, shards: int = SHARDS) -> SlotMap:
    """Balance the map kept in ``folder`` for ``df`` and store the new version there."""
    spark = df.sparkSession
    sizes = {slot: size for slot, (size, _) in slot_totals(df, id_col, text_col).items()}
    store_map(spark, rebalanced(load_map(spark, folder), sizes, shards), folder)
    return load_map(spark, folder)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``virtual_slot`` to every document; nothing is shuffled but slot totals.

    Columns of these names, as from an earlier sharding, are replaced.
    """
    folder = scratch_folder(docs.sparkSession, "slot-map")
    store_map(docs.sparkSession, first_map(shards=shards), folder)
    slot_map = balanced_map(docs, "doc_id", "text", folder, shards)
    slot = slot_of(docs["doc_id"])
    return docs.withColumns({"shard": by_slot(slot_map.shards, slot, "int"), "virtual_slot": slot})


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document and its place in there, numbered from 0."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    folder = scratch_folder(spark, "slot-map")
    store_map(spark, first_map(), folder)
    totals = slot_totals(docs, "doc_id", "text")
    store_map(spark, rebalanced(load_map(spark, folder), {s: size for s, (size, _) in totals.items()}), folder)
    slot_map = load_map(spark, folder)

    starts, filled = [], [0] * SHARDS
    for slot, shard in enumerate(slot_map.shards):
        starts.append(filled[shard])
        filled[shard] += totals.get(slot, (0, 0))[1]

    rows = docs.select(
        "doc_id",
        record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        slot_of(F.col("doc_id")).alias("virtual_slot"),
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    slot = F.col("virtual_slot")
    return rows.withColumn("place", F.row_number().over(inside)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        by_slot(slot_map.shards, slot, "int").alias("shard"),
        (by_slot(starts, slot, "long") + F.col("place") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )
