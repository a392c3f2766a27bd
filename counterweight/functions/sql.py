"""Small helpers for composing SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | float | date | datetime) -> str:
    """Format a Python value as a SQL literal. Numbers become full-precision doubles."""
    if isinstance(value, str):
        return (
            f"CAST(X'{value.encode().hex()}' AS STRING)"
            if set(value) & set("'\\$")
            else f"'{value}'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"({float(value)!r}D)"


def array_of(values: Iterable[str | float | date]) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns for use with ``agg``."""
    return [expr(expression) for expression in expressions]


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND abs({value}) < double('inf'))"


def is_finite_positive(value: str) -> str:
    """Build a predicate that is true for finite positive values and never evaluates to null."""
    return f"({is_finite(value)} AND {value} > 0)"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def first_failed_check(checks: dict[str, str]) -> str:
    """Return the label of the first check that is false or null, or null if all checks pass."""
    cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{label}'" for label, check in checks.items()
    )
    return f"CASE {cases} END"


def safe_folder_name(text: str) -> str:
    """Convert free text to a folder name: a readable prefix, plus a hash so similar texts don't collide."""
    prefix = f"translate(left(url_encode({text}), 48), '%*', '__')"
    return f"concat({prefix}, '-', hex(xxhash64({text})))"
