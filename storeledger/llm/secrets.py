"""Find credentials in texts, also those that only their company gives away.

Strong patterns are reported wherever they stand: assignments to a name such as
``password``, cloud access keys and long hexadecimal strings. Weak candidates,
such as a short password or a bare 40-character key, look like much other text.
They are reported only if a complementary part stands within ``SCOPE`` characters:
a user or access identifier, or an endpoint such as a URL or host name. A candidate
that overlaps a strong span is the same secret and not reported again.

Parts are joined by intervals: the text is cut into cells as wide as the scope.
A part of any length lies in every cell that it touches, and a candidate meets the
parts in the cells that it touches when widened by the scope. No cell holds more
parts than its characters allow, however many a text has.

Defined results: null and empty texts have no secrets; equal rows get equal
results; positions count code points, and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table, match_spans, quoted, stored

SCOPE = 300

_GLUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Kind: pattern, group that holds the value, least length of the value, and characters of
#: which a text must have one before it is searched.
STRONG = {
    "assign": (rf"(?i:(password|passwd|secret|token|api_?key)){_GLUE}([A-Za-z0-9+/_.=-]+)", 2, 12, [":", "="]),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, ["AKIA"]),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16, []),
}
#: Candidates that count only beside a complementary part.
WEAK = {
    "password": (rf"(?i:\b(pass|pwd|password|passwd|passphrase|credential|auth)){_GLUE}([^\s\"',;]+)", 2, 6, [":", "="]),
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, []),
}
COMPLEMENTS = {
    "identifier": (rf"(?i:\b(user|username|login|account|client_?id|access_?key_?id)){_GLUE}([A-Za-z0-9._@-]+)", 2, 3, [":", "="]),
    "endpoint": (r"(?i:\b(?:https?|ftp|jdbc|postgres|mysql|redis|amqp)[a-z:]*://)([^\s\"'<>]+)", 1, 4, ["://"]),
    "host": (rf"(?i:\b(host|hostname|server|endpoint)){_GLUE}([A-Za-z0-9._:-]+)", 2, 4, [":", "="]),
}
_ORDER = {kind: place for place, kind in enumerate([*STRONG, *WEAK])}


def _found(patterns: dict[str, tuple]) -> Column:
    """All matches in ``text`` with a long enough value, as ``(start, place, end, kind)``."""
    kinds = []
    for kind, (pattern, group, least, signs) in patterns.items():
        gate = " OR ".join(f"contains(text, {quoted(sign)})" for sign in signs) or "true"
        kinds.append(f"""
            transform(
              filter({match_spans("text", pattern, group, f"({gate})")}, m -> length(m.value) >= {least}),
              m -> struct(m.start, {_ORDER.get(kind, len(_ORDER))} AS place, m.`end`, '{kind}' AS kind))""")
    return F.expr(f"concat({', '.join(kinds)})")


def _of_kind(spans: str, kind: str) -> Column:
    return F.expr(f"filter({spans}, s -> s.kind = '{kind}')")


def _joined(spans: str) -> Column:
    return F.expr(f"array_join(transform(array_sort({spans}), s -> concat_ws(':', s.kind, s.start, s.`end`)), ',')")


def linked_candidates(parts: DataFrame, keys: list[str], scope: int = SCOPE) -> DataFrame:
    """The weak candidates of each text that have a complement within ``scope``.

    ``parts`` has the columns ``keys``, ``weak`` and ``complements``.
    """

    def cells(around: int) -> Column:
        first, last = F.col("part.start") - around, F.col("part.end") + around
        return F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))

    weak = parts.select(*keys, F.explode("weak").alias("part"))
    weak = weak.select("*", cells(scope).alias("_cell"))
    others = parts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.explode("complements").alias("part"))
    others = others.select("*", cells(0).alias("_at"), F.col("part").alias("_other")).drop("part")
    near = (F.col("_other.start") <= F.col("part.end") + scope) & (F.col("_other.end") >= F.col("part.start") - scope)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    linked = weak.join(others, [*same, F.col("_cell") == F.col("_at"), near], "left_semi")
    return linked.groupBy(*keys).agg(F.collect_set("part").alias("linked"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``(doc_id, text)``: ``strong`` and ``linked`` spans."""
    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"strong": _found(STRONG), "others": _found(COMPLEMENTS)})
        .withColumn("complements", F.concat("others", _of_kind("strong", "access")))
    )
    # A weak candidate needs a complement, so only texts that have one are searched.
    nothing = F.array().cast(found.schema["others"].dataType)
    weak = F.when(F.size("complements") > 0, _found(WEAK)).otherwise(nothing)
    found = found.select("doc_id", F.xxhash64("text").alias("text_key"), "strong", "complements", weak.alias("weak"))
    found = stored(found, "secret-parts")
    keys = ["doc_id", "text_key"]
    parts = found.filter(F.size("weak") > 0)
    linked = linked_candidates(parts, keys).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "linked"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    new = F.expr("filter(linked, w -> NOT exists(strong, s -> s.start < w.`end` AND s.`end` > w.start))")
    return found.join(linked, same, "left").select("doc_id", "strong", F.coalesce(new, nothing).alias("linked"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document."""
    found = secret_spans(corpus_table(spark, sf_dir, "documents"))
    counts = [F.size(_of_kind("strong", kind)).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined("strong"), 256).alias("base_sha256"),
        _joined("concat(strong, linked)").alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )
