"""Find personal data in texts, also numbers that only the words before them give away.

Emails, IP addresses, card numbers that pass the Luhn test and international phone
numbers are found by their form. They are the seeds: the one or two words before
them become lexical patterns, such as "call" or "card no". Other numbers after the
same words are instances of these patterns as well.

Patterns and instances form a graph that is scored in turns. A pattern is worth the
share of its different instances that are known or believed to be of a kind, and an
unseen instance is believed as far as its patterns together speak for it. Numbers
that end above a threshold are reported, as the kind that their patterns lead to.
An instance counts once per pattern, however many texts repeat it.

Defined results: null and empty texts hold no personal data; equal rows get equal
results; rows without an id are searched as well; an empty table gives an empty
result; positions count code points, and ends are exclusive; columns other than the
id and the text are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import corpus_table, match_spans, quoted, stored

_LOCAL = "A-Za-z0-9._%+-"
_DIGITS = "translate({v}, ' ().+-/', '')"
_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (d, i) -> IF(i % 2 = 0, int(d), int(d) * 2 - IF(d > '4', 9, 0))),
    0, (a, b) -> a + b) % 10 = 0"""
_PART = "ltrim('0', part)"
#: Kind: pattern, cheap test of a text that may hold it, and test of a match ``{v}``. Repetitions
#: are possessive and begin where a run of their characters does, so long runs are read only once.
KINDS = {
    "email": (rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "contains(text, '@')", "true"),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "contains(text, '.')",
        f"forall(split({{v}}, '[.]'), part -> length({_PART}) < 3 OR (length({_PART}) = 3 AND {_PART} <= '255'))",
    ),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", "true", f"IF(length({_DIGITS}) BETWEEN 13 AND 19, {_LUHN}, false)"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "contains(text, '+')", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}

_WORDS = r"(?:\p{L}{1,30}+[^\p{L}\p{N}\s]{0,2}+\s{1,2}+){1,2}"
#: One or two words, and an email or a number with the signs that people put between digits.
_MENTION = (
    rf"(?<![\p{{L}}\p{{N}}]){_WORDS}"
    rf"(?:[{_LOCAL}]++@[A-Za-z0-9.-]++|[+(]?[0-9](?:[\x20()./-]{{0,2}}+[0-9])++(?![\p{{L}}\p{{N}}_@]))"
)
#: Digits of a number that may be an identifier.
LEAST_DIGITS, MOST_DIGITS = 6, 19

#: Different seeds that a pattern needs, and turns of scoring.
LEAST_SEEDS = 3
TURNS = 4
#: Instances that speak against every pattern, beside those seen.
DOUBT = 1.0
#: How far patterns can be believed, and the least score of a number that is reported.
TRUST = 0.8
THRESHOLD = 0.55


def _base_spans() -> Column:
    """All spans found by form, with the place of their kind in the list."""
    kinds = []
    for place, (kind, (pattern, gate, test)) in enumerate(KINDS.items()):
        kinds.append(f"""
            transform(
              filter({match_spans("text", pattern, gate=gate)}, m -> {test.format(v="m.value")}),
              m -> struct({place} AS place, m.start, m.`end`, '{kind}' AS kind))""")
    return F.expr(f"concat({', '.join(kinds)})")


def _mentions() -> Column:
    """Emails and numbers after words: their place, what names them, the kind that their form shows, and patterns."""
    # An email or a phone number may hold digits that look like a card.
    forms = " ".join(
        f"WHEN exists(regexp_extract_all(found.name, {quoted(KINDS[k][0])}, 0), x -> {KINDS[k][2].format(v='x')}) THEN '{k}'"
        for k in ("email", "ip", "phone", "card")
    )
    words = quoted(rf"(?s)^({_WORDS}).*$")
    return F.expr(f"""
        transform(
          transform(
            {match_spans("text", _MENTION, gate="rlike(text, '[0-9@]')")},
            m -> struct(
              m.`end`,
              regexp_replace(m.value, {quoted("^" + _WORDS)}, '') AS name,
              regexp_extract_all(lower(regexp_extract(m.value, {words}, 1)), '\\\\p{{L}}+', 0) AS words)),
          found -> struct(
            int(found.`end` - length(found.name)) AS start,
            found.`end`,
            IF(contains(found.name, '@'), lower(found.name), {_DIGITS.format(v="found.name")}) AS name,
            CASE {forms} END AS kind,
            array_distinct(array(element_at(found.words, -1), array_join(found.words, ' '))) AS patterns))""")


def believed_instances(mentions: DataFrame) -> DataFrame:
    """Score the graph of patterns and instances; return ``(name, kind)`` of unseen instances that are believed.

    ``mentions`` has the columns ``name``, ``kind`` (null if unseen) and ``patterns``.
    """
    edges = mentions.select("name", "kind", F.explode("patterns").alias("pattern")).distinct()
    edges = stored(edges, "pattern-instances")
    totals = edges.groupBy("pattern").agg(F.count("name").alias("total"))
    seeds = edges.filter("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count("name").alias("seeds"))
    patterns = stored(seeds.filter(F.col("seeds") >= LEAST_SEEDS).join(totals, "pattern"), "seeded-patterns")
    unseen = edges.filter("kind IS NULL").select("name", "pattern")
    links = stored(unseen.join(patterns, "pattern"), "unseen-instances")

    believed = None
    for _ in range(TURNS):
        held = links.withColumn("belief", F.lit(0.0))
        if believed is not None:
            held = links.join(believed, ["name", "kind"])
        scored = held.groupBy("pattern", "kind", "seeds", "total").agg(F.sum("belief").alias("belief"))
        worth = (F.col("seeds") + F.col("belief")) / (F.col("total") + DOUBT)
        scored = stored(scored.select("pattern", "kind", worth.alias("worth")), "pattern-scores")
        together = F.lit(TRUST) * (1 - F.exp(F.sum(F.log1p(-F.col("worth")))))
        believed = links.join(scored, ["pattern", "kind"]).groupBy("name", "kind").agg(together.alias("belief"))
        believed = stored(believed, "instance-scores")
    best = believed.groupBy("name").agg(F.max(F.struct("belief", "kind")).alias("best"))
    return best.filter(F.col("best.belief") >= THRESHOLD).select("name", "best.kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``(doc_id, text)``: the spans found by ``form`` and those found by ``context``."""
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), _base_spans().alias("form"), _mentions().alias("mentions")
    )
    many = f"m.kind IS NOT NULL OR length(m.name) BETWEEN {LEAST_DIGITS} AND {MOST_DIGITS}"
    found = found.withColumn("mentions", F.expr(f"filter(mentions, m -> {many})"))
    found = stored(found, "personal-data")

    mentions = found.filter(F.size("mentions") > 0).select("doc_id", "text_key", F.inline("mentions"))
    believed = stored(believed_instances(mentions), "believed-instances")
    places = F.expr(f"CASE kind {' '.join(f'''WHEN '{k}' THEN {i}''' for i, k in enumerate(KINDS))} END")
    spans = (
        mentions.filter("kind IS NULL")
        .drop("kind", "patterns")
        .join(believed, "name")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct(places.alias("place"), "start", "end", "kind")).alias("context"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    nothing = F.array().cast(found.schema["form"].dataType)
    return found.join(spans, same, "left").select("doc_id", "form", F.coalesce("context", nothing).alias("context"))


def _joined(spans: str) -> Column:
    return F.expr(f"array_join(transform(array_sort({spans}), s -> concat_ws(':', s.kind, s.start, s.`end`)), ',')")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document."""
    found = personal_data(corpus_table(spark, sf_dir, "documents"))
    counts = [F.expr(f"bigint(size(filter(form, s -> s.kind = '{kind}'))) AS n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined("form"), 256).alias("base_sha256"),
        _joined("concat(form, context)").alias("spans"),
        F.size("context").cast("long").alias("n_by_context"),
    )
