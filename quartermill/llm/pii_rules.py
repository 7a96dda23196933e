"""Column expressions for rule-based PII detection.

The regexes use possessive quantifiers and match only at the start of a run. They return the same
matches as their backtracking equivalents, but in linear time and constant stack space on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.llm.spans import find_matches, let


class Rule(NamedTuple):
    """A regex `pattern`, a cheap prefilter (`clue`) that every match satisfies, and a validator."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
        )
        is_valid = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        return F.when(F.length(digits).between(13, 19), is_valid).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++"

RULES = (
    Rule("email", "@", _EMAIL_PATTERN, lambda value: F.lit(True)),
    Rule("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    Rule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


def span(kind: Column, match: Column) -> Column:
    """Build a `kind, start, end` struct from a match."""
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def rule_spans(text: Column) -> Column:
    """Return all rule spans, ordered by rule and then start. Invalid matches are not retried."""

    def apply_rule(rule: Rule) -> Column:
        matches = find_matches(text, rule.pattern)
        valid_matches = F.filter(matches, lambda match: rule.is_valid(match["value"]))
        spans = F.transform(valid_matches, lambda match: span(F.lit(rule.kind), match))
        return F.when(text.rlike(rule.clue), spans).otherwise(F.array())

    return F.when(text.rlike("[0-9@]"), F.concat(*map(apply_rule, RULES))).otherwise(
        F.array()
    )


def rule_kind(value: Column) -> Column:
    """Return the kind of the first rule that fully matches and validates `value`, or null."""
    kinds = (
        F.when(value.rlike(rf"^(?:{rule.pattern})\z") & rule.is_valid(value), rule.kind)
        for rule in RULES
    )
    return F.coalesce(*kinds)
