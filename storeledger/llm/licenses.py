"""Find license statements in texts by ordered signature rules.

Texts are read as words, A-Z in lower case. A few keywords, such as *license* or
*spdx*, decide which places are looked at: only the rules of the keyword that
stands there are tried, on the words around it. Rules are regular expressions in
which the keyword is put in angle brackets. Sentences of the common license texts
have rules of their own. The others are made of each form of statement and each
license's name and version, which may stand on either side of the word *license*.
They are in order of how sure they are.

Of overlapping detections, those that lie within one of a surer rule are left
out. Base phrases always stay.

Defined results: null and empty texts have no words and no licenses; equal rows
get equal results; places count words from 0.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.llm.tables import corpus_table, quoted, stored

#: Phrases that are reported at every place: rule and label.
BASE = [
    ("under the mit <license>", "mit"),
    ("apache <license> version 2", "apache-2"),
    ("<cc> by nc", "cc-by-nc"),
]

#: Sentences of the license texts themselves.
TEXTS = [
    ("permission is hereby <granted> free of charge to any person obtaining", "mit"),
    ("permission is hereby <granted> free of charge to any person or organization obtaining", "bsl-1"),
    ("permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby <granted>", "isc"),
    ("<redistribution> and use in source and binary forms with or without modification are permitted", "bsd"),
    ("may be used to <endorse> or promote products derived from", "bsd-3-clause"),
    ("free and <unencumbered> software released into the public domain", "unlicense"),
]

#: Forms of a statement, surest first: what stands before the name, what may follow it, and score.
FORMS = [
    ("spdx license <identifier> ", "( license)?", 1.0),
    ("<licensed> under( the)?( terms of( the)?)? ", "(( software)? license)?", 0.9),
    ("under( the)?( terms( and conditions)? of( the)?)? ", "( software)? <license>", 0.9),
    ("subject to( the)?( terms of( the)?)? ", "( software)? <license>", 0.8),
    ("", "( software)? <license>", 0.6),
    ("<license> ", "(( software)? license)?", 0.5),
]

#: Names of licenses, in words as texts have them, and the label of each version. The first
#: version is meant where none is given. A name that holds another one comes before it.
VERSIONED = [
    ("(agpl|affero general public)", {"agpl-3": "3", "agpl-1": "1"}),
    ("library general public", {"lgpl-2": "2"}),
    ("(lgpl|lesser general public)", {"lgpl-3": "3", "lgpl-2": "2"}),
    ("(gpl|(?<!affero )(?<!lesser )(?<!library )general public)", {"gpl-3": "3", "gpl-2": "2", "gpl-1": "1"}),
    ("(gfdl|free documentation)", {"gfdl-1": "1"}),
    ("apache", {"apache-2": "2", "apache-1": "1"}),
    ("(mpl|mozilla public)", {"mpl-2": "2", "mpl-1": "1"}),
    ("(epl|eclipse public)", {"epl-2": "2", "epl-1": "1"}),
]

#: Labels and names of licenses whose version makes no difference.
NAMES = {
    "0bsd": "(0bsd|zero clause bsd)",
    "afl-3": "(afl 3 0|academic free)",
    "apsl-2": "(apsl 2 0|apple public source)",
    "artistic-2": "artistic( 2 0)?",
    "beerware": "beerware",
    "bsd-2-clause": "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": "(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": "(bsd 4 clause|4 clause bsd|original bsd)",
    "bsl-1": "(bsl 1 0|boost software)",
    "busl-1": "(busl 1 1|business source)",
    "cc0-1": "(cc0( 1 0)?|creative commons zero)",
    "cc-by": "(cc by|creative commons attribution)( [1-4] 0)?(?! n[cd]| sa| non| no| share)",
    "cc-by-nc": "(cc by nc|creative commons attribution noncommercial)( [1-4] 0)?",
    "cc-by-nd": "(cc by nd|creative commons attribution noderivatives)( [1-4] 0)?",
    "cc-by-sa": "(cc by sa|creative commons attribution sharealike)( [1-4] 0)?",
    "cddl-1": "(cddl( 1 [01])?|common development and distribution)",
    "cecill-2": "cecill( 2 [01])?",
    "cpl-1": "(cpl 1 0|common public)",
    "ecl-2": "(ecl 2 0|educational community)",
    "eupl-1": "(eupl( 1 [0-2])?|european union public)",
    "isc": "isc",
    "lppl-1": "(lppl( 1 3[ac])?|latex project public)",
    "mit": "(mit|expat|x11)",
    "ms-pl": "(ms pl|microsoft public)",
    "ms-rl": "(ms rl|microsoft reciprocal)",
    "ncsa": "(ncsa|university of illinois( ncsa)?)",
    "odbl-1": "(odbl( 1 0)?|open database)",
    "ofl-1": "(ofl 1 1|sil open font)",
    "openssl": "openssl",
    "osl-3": "(osl 3 0|open software)",
    "php-3": "php( 3 01?)?",
    "postgresql": "postgresql",
    "proprietary": "(proprietary|commercial|end user)",
    "psf-2": "(psf( 2 0)?|python software foundation)",
    "ruby": "ruby",
    "sspl-1": "(sspl 1 0|server side public)",
    "unlicense": "unlicense",
    "upl-1": "(upl 1 0|universal permissive)",
    "vim": "vim",
    "w3c": "w3c( software)?",
    "wtfpl": "(wtfpl|do what the fuck you want to public)",
    "zlib": "zlib( libpng)?",
    "zpl-2": "(zpl 2 [01]|zope public)",
}

#: Words on either side of a keyword that rules can see.
AROUND = 24

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD, _GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _version(number: str) -> str:
    """A version as it follows a name, also in '..., either version 2 of the License'."""
    published = "( as published by the free software foundation)?( either)?"
    return f"({published}( version| ver| v)? ?v?{number}(?![0-9a-z])( [0-9](?![0-9a-z]))?( only| or later)?)"


def _statements(before: str, after: str) -> list[tuple[str, str]]:
    """The rules of one form: pattern and label."""
    found = []
    for name, versions in VERSIONED:
        for place, (label, number) in enumerate(versions.items()):
            own, ahead = _version(number), f"version {number}( [0-9])? of( the)? "
            if place:
                stated = f"(gnu )?{name}({own}{after}|{after}{own})"
                found.append((f"{before}({ahead}(gnu )?{name}{after}|{stated})", label))
                continue
            others = f"[{''.join(versions.values()).replace(number, '')}]"
            lead = free = ""
            if len(versions) > 1:  # No other version stands on either side of the name.
                lead = f"(?<!version {others}( [0-9])? of( the)?( gnu)? )"
                free = f"(?!(( software)? <?license>?)?{_version(others)})"
            found.append((f"{before}({ahead})?(gnu )?{lead}{name}{free}{own}?{after}{own}?", label))
    return found + [(f"{before}{name}{after}", label) for label, name in NAMES.items()]


def rules() -> list[dict]:
    """All rules in order: place in the order, keyword, pattern, label, score and whether it is a base phrase."""
    signatures = [(rule, label, 1.0, True) for rule, label in BASE]
    signatures += [(rule, label, 1.0, False) for rule, label in TEXTS]
    for before, after, score in FORMS:
        signatures += [(rule, label, score, False) for rule, label in _statements(before, after)]
    return [
        {
            "rule": place,
            "keyword": re.search("<([a-z]+)>", rule)[1],
            "pattern": f"(?<= ){rule}(?= )",
            "label": label,
            "score": score,
            "base": base,
        }
        for place, (rule, label, score, base) in enumerate(signatures)
    ]


def _rule_table(spark: SparkSession) -> DataFrame:
    kind = "array<struct<rule: int, keyword: string, pattern: string, label: string, score: double, base: boolean>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rules())), kind)))


def keyword_places() -> Column:
    """Every keyword in ``text`` as ``(at, keyword, around)``; ``around`` marks it with brackets."""
    keywords = sorted({rule["keyword"] for rule in rules()})
    listed = ", ".join(map(quoted, keywords))
    gate = quoted(f"(?i){'|'.join(keywords)}")
    lower = f"translate(text, '{_UPPER}', '{_LOWER}')"
    words = f"filter(split({lower}, {quoted(_GAP)}), w -> w <> '')"
    return F.expr(f"""
        CASE WHEN rlike(text, {gate}) THEN
          transform(array({words}), words -> transform(
            filter(transform(words, (w, i) -> struct(i AS at, w AS keyword)), p -> p.keyword IN ({listed})),
            p -> struct(p.at, p.keyword, concat(' ', concat_ws(' ',
              slice(words, greatest(p.at - {AROUND - 1}, 1), least(p.at, {AROUND})),
              concat('<', p.keyword, '>'),
              slice(words, p.at + 2, {AROUND})), ' ') AS around)))[0]
        ELSE CAST(array() AS array<struct<at: int, keyword: string, around: string>>) END""")


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def detections(places: DataFrame, keys: list[str]) -> DataFrame:
    """All rules that hold at the keywords in ``places``, without those inside a surer one.

    The result has ``keys``, ``first`` and ``last`` word, ``rule``, ``label``, ``score`` and ``base``.
    """
    spots = places.select(*keys, F.inline("places")).distinct()
    held = spots.join(F.broadcast(_rule_table(places.sparkSession)), "keyword").filter("rlike(around, pattern)")
    found = held.withColumn("hit", F.expr("regexp_extract(around, pattern, 0)")).select(
        *keys,
        F.expr(f"at - {_spaces("substring_index(hit, '<', 1)")}").alias("first"),
        F.expr(f"at + {_spaces("substring_index(hit, '>', -1)")}").alias("last"),
        "rule",
        "label",
        "score",
        "base",
    )
    # What holds a detection begins at most as many words before it as rules can see.
    near = Window.partitionBy(*keys).orderBy("first").rangeBetween(-2 * AROUND, 0)
    surer = F.expr("exists(near, n -> n.rule < rule AND n.first <= first AND n.last >= last)")
    near_rules = F.collect_set(F.struct("rule", "first", "last")).over(near)
    return found.withColumn("near", near_rules).filter(F.col("base") | ~surer).drop("near")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, base phrases and license labels of every document."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    read = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        keyword_places().alias("places"),
    )
    read = stored(read, "license-keywords")
    base = F.col("base")
    keys = [F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")]
    found = (
        detections(read.filter(F.size("places") > 0), ["doc_id", "text_key"])
        .groupBy(*keys)
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return read.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
