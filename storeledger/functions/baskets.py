"""Parsing JSON basket text into request lines, as Column expressions.

A basket is a JSON object mapping product ids (digit strings) to quantities
(JSON numbers), for example ``{"12": 2, "305": 1}``. Parsing is done with
JVM-side regular expressions and array functions, one row at a time, so it
needs no shuffle and no Python worker.

Rules:

* a null basket or an object without entries has no lines (``no_lines``);
* anything else that is not exactly one such object is ``bad_basket``: text
  that is not one JSON object, a non-digit key, a string, null, boolean or
  nested value, a quantity outside int, or two keys naming one number
  (``"7"`` and ``"07"``);
* a key given twice keeps its last value (digits written as JSON escapes
  such as ``\\u0031`` are decoded first);
* quantities are rounded half away from zero (2.5 gives 3);
* lines are numbered 1, 2, ... by key length, then key bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r]*"
_NUMBER = "-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A key character: a digit, or a digit written as a JSON escape (\u0030 to \u0039).
_KEY_CHAR = "(?:[0-9]|\\\\u003[0-9])"
# Repeats are possessive (``++``, ``*+``): a basket of any length is matched without recursion.
_ENTRY = f'"{_KEY_CHAR}++"{_WS}:{_WS}{_NUMBER}'
# The whole text is one object of digit-string keys and number values.
BASKET_SHAPE = f"^{_WS}[{{]{_WS}(?:{_ENTRY}(?:{_WS},{_WS}{_ENTRY})*+)?{_WS}[}}]{_WS}$"
# One entry, capturing the key digits and the number text.
BASKET_ENTRY = f'"({_KEY_CHAR}++)"{_WS}:{_WS}({_NUMBER})'

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

LINE_TYPE = "array<struct<line_no:int,product_id:bigint,quantity:int>>"


def parse_baskets(df: DataFrame, basket: str = "basket") -> DataFrame:
    """Add ``basket_error`` (string) and ``basket_lines`` (array of line structs).

    ``basket_error`` is null for a readable basket with at least one line;
    then ``basket_lines`` holds ``(line_no, product_id, quantity)`` structs.
    Otherwise it is ``no_lines`` or ``bad_basket`` and ``basket_lines`` is
    null. Each step is its own projection so every intermediate array is
    computed once per row.
    """
    text = F.col(basket)
    entry = F.lit(BASKET_ENTRY)
    step1 = df.withColumns(
        {
            "_keys": F.transform(
                F.regexp_extract_all(text, entry, F.lit(1)),
                lambda k: F.regexp_replace(k, "\\\\u003([0-9])", "$1"),
            ),
            "_values": F.regexp_extract_all(text, entry, F.lit(2)),
            "_shape_ok": text.rlike(BASKET_SHAPE),
        }
    )
    # (key length, key, -position, value): sorting puts a key's last value first.
    step2 = step1.withColumn(
        "_ordered",
        F.array_sort(
            F.transform(
                F.col("_keys"),
                lambda k, i: F.struct(
                    F.length(k).alias("klen"),
                    k.alias("key"),
                    (-i).alias("neg_pos"),
                    F.element_at(F.col("_values"), i + 1).alias("value"),
                ),
            )
        ),
    )
    step3 = step2.withColumn(
        "_latest",
        F.filter(
            F.col("_ordered"),
            lambda e, i: F.coalesce(e["key"] != F.get(F.col("_ordered"), i - 1)["key"], F.lit(True)),
        ),
    )
    step4 = step3.withColumn(
        "_lines",
        F.transform(
            F.col("_latest"),
            lambda e, i: F.struct(
                (i + 1).cast("int").alias("line_no"),
                F.regexp_replace(e["key"], "^0+(?=[0-9])", "").try_cast("bigint").alias("product_id"),
                F.round(e["value"].try_cast("decimal(38,18)"), 0).alias("amount"),
            ),
        ),
    )
    lines = F.col("_lines")
    ids_bad = F.exists(lines, lambda ln: ln["product_id"].isNull())
    aliased = F.size(F.array_distinct(F.transform(lines, lambda ln: ln["product_id"]))) < F.size(lines)
    amount_bad = F.exists(
        lines,
        lambda ln: ln["amount"].isNull() | (ln["amount"] < F.lit(INT_MIN)) | (ln["amount"] > F.lit(INT_MAX)),
    )
    error = (
        F.when(text.isNull(), F.lit("no_lines"))
        .when(~F.col("_shape_ok"), F.lit("bad_basket"))
        .when(F.size(F.col("_keys")) == 0, F.lit("no_lines"))
        .when(ids_bad | aliased | amount_bad, F.lit("bad_basket"))
    )
    step5 = step4.withColumn("basket_error", error)
    typed = F.transform(
        lines,
        lambda ln: F.struct(
            ln["line_no"].alias("line_no"),
            ln["product_id"].alias("product_id"),
            ln["amount"].cast("int").alias("quantity"),
        ),
    )
    return step5.withColumn("basket_lines", F.when(F.col("basket_error").isNull(), typed)).drop(
        "_keys", "_values", "_shape_ok", "_ordered", "_latest", "_lines"
    )
