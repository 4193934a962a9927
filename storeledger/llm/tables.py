"""Reading corpus tables and searching texts in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators.runtime import stored


__all__ = ["corpus_table", "match_spans", "quoted", "stored"]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(text: str) -> str:
    """A text as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: For an array ``steps`` of lengths, the sum of all lengths before each entry. Sums are kept per
#: block of 128 entries, so that long arrays don't cost a square of their length.
_STARTS = """
element_at(transform(
  array(transform(
    array(transform(
      sequence(0, greatest(size(steps) - 1, 0), 128),
      b -> aggregate(slice(steps, b + 1, 128), 0, (x, y) -> x + y))),
    sums -> transform(sums, (_, i) -> aggregate(slice(sums, 1, i), 0, (x, y) -> x + y)))[0]),
  blocks -> transform(steps, (_, i) ->
    blocks[i div 128] + aggregate(slice(steps, int(i - i % 128 + 1), i % 128), 0, (x, y) -> x + y))), 1)
"""

#: The texts between matches give the places of the matches.
_SPANS = f"""
CASE WHEN {{gate}} AND rlike({{text}}, {{pattern}}) THEN
  transform(
    array(regexp_extract_all({{text}}, {{pattern}}, 0)),
    found -> transform(
      array(zip_with(split({{text}}, {{pattern}}, -1), found, (gap, m) -> length(gap) + coalesce(length(m), 0))),
      steps -> transform(
        array(struct(zip_with(steps, {_STARTS}, (step, start) -> start + step) AS stops, {{values}} AS parts)),
        s -> transform(found, (m, i) ->
          struct(s.stops[i] - length(m) AS start, s.stops[i] AS `end`, s.parts[i] AS value)))[0])[0])[0]
ELSE CAST(array() AS array<struct<start: int, `end`: int, value: string>>) END
"""


def match_spans(text: str, pattern: str, group: int = 0, gate: str = "true") -> str:
    """SQL for every match of a pattern as ``(start, end, value)``, in code points.

    Matches are leftmost and don't overlap; ``value`` is the text of ``group``.
    Patterns must not match an empty text. ``text`` is SQL, and so is ``gate``, a
    cheap test that every text with a match passes; others are not searched.
    """
    regex = quoted(pattern)
    values = f"regexp_extract_all({text}, {regex}, {group})" if group else "found"
    return _SPANS.format(text=text, pattern=regex, values=values, gate=gate)
