"""Row rules of the store tables as Column predicates.

Each rule is ``(name, fails)`` where ``fails`` is a Column that is true exactly
when a row breaks the rule. A null input passes every rule except
``not_null``, so every ``fails`` is null-safe (never null itself).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.sources.schemas import NON_NEGATIVE, REQUIRED, TEXT_LIMITS

# '@' followed, anywhere later, by '.'; '(?s)' lets '.*' cross line breaks.
EMAIL_SHAPE = "(?s)@.*[.]"


def email_fails(email: Column) -> Column:
    """True for a non-null email without an '@' that has a '.' somewhere after it."""
    return F.coalesce(~email.rlike(EMAIL_SHAPE), F.lit(False))


def too_long(text: Column, limit: int) -> Column:
    """True for a non-null text of more than ``limit`` characters (code points)."""
    return F.coalesce(F.length(text) > F.lit(limit), F.lit(False))


def negative(value: Column) -> Column:
    return F.coalesce(value < F.lit(0), F.lit(False))


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(table, ())]


def non_negative_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"non_negative:{c}", negative(F.col(c))) for c in NON_NEGATIVE.get(table, ())]


def email_pattern_rules(table: str) -> list[tuple[str, Column]]:
    return [("email_pattern", email_fails(F.col("email")))] if table == "customers" else []


def type_bound_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"too_long:{c}", too_long(F.col(c), n)) for c, n in TEXT_LIMITS.get(table, ())]


ROW_RULE_FAMILIES = {
    "not_null": not_null_rules,
    "non_negative": non_negative_rules,
    "email_pattern": email_pattern_rules,
    "type_bounds": type_bound_rules,
}


def row_rules(table: str, families=tuple(ROW_RULE_FAMILIES)) -> list[tuple[str, Column]]:
    """All row rules of ``table`` from the given families."""
    return [rule for fam in families for rule in ROW_RULE_FAMILIES[fam](table)]


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """An array with the names of the rules a row breaks (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in rules]))
