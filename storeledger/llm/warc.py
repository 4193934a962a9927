"""A content-addressed archive of web pages with exact WARC headers.

The archive is a folder with two tables. ``payloads`` holds each distinct
payload once, under its SHA-256 digest. ``records`` holds the header block of
every record, byte for byte, beside the digest of its payload. Joining the two
gives the original records back. Payloads are verified against their digest
whenever they are read.

A page whose payload of at least ``REVISIT_BYTES`` bytes is also that of a page
with a larger id is a ``revisit`` record that refers to the largest such page;
all other pages are ``response`` records.

Every record bears the time at which it was archived.

Defined results: a null html counts as an empty payload and a null url leaves
out the target header; rows with one id are separate records; a page without an
id can't be referred to; an empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table, stored
from storeledger.operators.runtime import scratch_folder

REVISIT_BYTES = 1000
_END = "\r\n"
_URN = "urn:page:"
#: Names the kind of revisit: the payload is that of the record referred to.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """A header line, or null without a value."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END))


def _header_block() -> Column:
    revisit = F.col("refers_to").isNotNull()
    archived = F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [
        F.lit(f"WARC/1.1{_END}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_URN}"), F.col("page_id"), F.lit(">"))),
        _header("WARC-Date", archived),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_URN}"), F.col("refers_to"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(_END),
    ]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def write_archive(pages: DataFrame, folder: str) -> None:
    """Archive rows ``(page_id, url, html)`` in ``folder``."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    keys = stored(
        full.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes")),
        "warc-keys",
    )
    # The largest page id of every payload; one narrow row for each digest.
    kept = stored(keys.groupBy("digest").agg(F.max("page_id").alias("kept_by")), "warc-kept")
    referred = F.when((F.col("bytes") >= REVISIT_BYTES) & (F.col("page_id") != F.col("kept_by")), F.col("kept_by"))
    records = keys.join(kept, "digest").withColumn("refers_to", referred)
    records.select(_header_block().cast("binary").alias("header"), "digest").write.parquet(f"{folder}/records")

    # Plain keys, never null, so that removing repeated rows needs no other shuffle of payloads.
    no_id = F.lit(-(2**63))
    keepers = kept.select(F.coalesce("kept_by", no_id).alias("_id"), F.col("digest").alias("_digest"))
    known = full.select("digest", "payload", F.coalesce("page_id", no_id).alias("_page"))
    same = (known["_page"] == keepers["_id"]) & (known["digest"] == keepers["_digest"])
    once = known.join(keepers, same).dropDuplicates(["_id", "_digest"])
    once.select("digest", "payload").write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The header block of every record, and what it says."""
    text = F.decode("header", "UTF-8")

    def value(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\n{name}: {pattern}\r\n", 1), F.lit(""))

    return spark.read.parquet(f"{folder}/records").select(
        "digest",
        "header",
        value("WARC-Type", "(.*)").alias("record_type"),
        value("WARC-Record-ID", rf"<{_URN}(.*)>").cast("long").alias("page_id"),
        value("WARC-Target-URI", "(.*)").alias("url"),
        value("WARC-Refers-To", rf"<{_URN}(.*)>").cast("long").alias("refers_to"),
        value("WARC-Payload-Digest", "sha1:(.*)").alias("payload_digest"),
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The payloads, each verified against its digest; a damaged one ends the read."""
    damaged = F.raise_error(F.concat(F.lit("payload differs from its digest "), F.col("digest")))
    whole = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged.cast("binary"))
    return spark.read.parquet(f"{folder}/payloads").select("digest", whole.alias("payload"))


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its header block and full payload, revisits included."""
    return read_records(spark, folder).join(read_payloads(spark, folder), "digest").drop("digest")


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report every record."""
    folder = scratch_folder(spark, "warc")
    write_archive(corpus_table(spark, sf_dir, "pages"), folder)
    sizes = stored(
        read_payloads(spark, folder).select(
            "digest", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1")
        ),
        "warc-sizes",
    )
    return read_records(spark, folder).join(sizes, "digest").select(
        "page_id",
        "payload_bytes",
        F.col("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
