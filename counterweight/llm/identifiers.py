"""Detectors for fixed-format PII, defined as SQL expressions. The patterns run in linear time on any input."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from counterweight.functions.sql import bind

_DIGITS_EXPR = "regexp_replace(hit.value, '[^0-9]', '')"
_LUHN_SUM_EXPR = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(
    IF(place % 2 = 1, substring(digits, -place, 1), translate(substring(digits, -place, 1), '123456789', '246813579'))
))"""


@dataclass(frozen=True)
class Detector:
    """A regex detector for one identifier type. Invalid matches are dropped, and their text is not rescanned.

    Attributes:
        is_valid, entity: SQL expressions over ``hit.value`` that validate the match and normalize it for comparison.
        may_occur: A cheap prefilter on ``text`` that avoids running the regex unnecessarily.
        group: SQL expression over ``hit.value`` for its grouping key: the organisation or network it belongs to.
    """

    kind: str
    pattern: str
    is_valid: str = "true"
    entity: str = "lower(hit.value)"
    may_occur: str = "true"
    group: str = "NULL"


BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_occur="contains(text, '@')",
        group="lower(substring_index(hit.value, '@', -1))",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        group="substring_index(hit.value, '.', 3)",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        bind(
            "digits",
            _DIGITS_EXPR,
            f"IF(length(digits) >= 14 AND length(digits) <= 19, {_LUHN_SUM_EXPR} % 10 = 0, false)",
        ),
        entity=_DIGITS_EXPR,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_DIGITS_EXPR} RLIKE '^.{{10,15}}$'",
        entity=_DIGITS_EXPR,
        may_occur="contains(text, '+')",
    ),
)


def build_phrase_detector(phrases: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for a list of names, diagnoses or other phrases."""
    if not phrases or not all(phrases):
        raise ValueError("Give at least one name, and no empty ones")
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Detector(
        "entity", rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )
