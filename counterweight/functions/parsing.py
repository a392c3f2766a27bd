"""Strict parsers for the fields of comma-separated lines. Each returns null for invalid input."""

from counterweight.functions.sql import is_finite

# Space, tab, carriage return and byte-order mark.
TRIM_CHARS = " \t\r\ufeff"

_NUMBER = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_ISO_DATE = r"^(?!1900)(?:19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-(?!1900)((?:19|20|21)[0-9]{2})\z"
_SHORT_YEAR_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def get_field(fields: str, index: int | str) -> str:
    """Return the trimmed field at a zero-based index of a split line, or an empty string if out of range."""
    return f"btrim(coalesce(get({fields}, {index}), ''), '{TRIM_CHARS}')"


def parse_number(text: str) -> str:
    """Parse a finite decimal number. A plain cast would also accept ``5D``, ``nan`` and ``1e999``."""
    value = f"try_cast({text} AS DOUBLE)"
    return (
        f"CASE WHEN {text} RLIKE r'{_NUMBER}' AND {is_finite(value)} THEN {value} END"
    )


def parse_date(text: str) -> str:
    """Parse a date in the years 1901 to 2199, formatted as ``yyyy-MM-dd``, ``d-M-yyyy`` or ``d/M/yy``."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_DATE}' THEN {text}
        WHEN {text} RLIKE r'{_DAY_FIRST_DATE}' THEN regexp_replace({text}, r'{_DAY_FIRST_DATE}', '$3-$2-$1')
        WHEN {text} RLIKE r'{_SHORT_YEAR_DATE}' THEN regexp_replace({text}, r'{_SHORT_YEAR_DATE}', '20$3-$2-$1')
    END AS DATE)"""


def parse_tenor(text: str, units: str = "WMY") -> str:
    """Parse a tenor (1 to 99 followed by a unit) and normalize it to upper case with no leading zero."""
    pattern = rf"^(?:0?[1-9]|[1-9][0-9])[{units}{units.lower()}]\z"
    upper_case = f"translate({text}, '{units.lower()}', '{units}')"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN trim(LEADING '0' FROM {upper_case}) END"


def parse_counterparty(text: str) -> str:
    """Parse a counterparty id: a positive integer of up to 18 digits."""
    return rf"CASE WHEN {text} RLIKE r'^(?!0++\z)[0-9]{{1,18}}\z' THEN try_cast({text} AS BIGINT) END"


def parse_count(text: str) -> str:
    """Parse a non-negative integer of up to nine digits."""
    return (
        rf"CASE WHEN {text} RLIKE r'^[0-9]{{1,9}}\z' THEN try_cast({text} AS INT) END"
    )


def parse_side(text: str) -> str:
    """Parse the trade side: ``Payer`` or ``Receiver`` of the fixed rate."""
    return f"CASE WHEN {text} IN ('Payer', 'Receiver') THEN {text} END"


def optional_text(text: str) -> str:
    """Return the text unchanged, or null if it is empty."""
    return f"CASE WHEN {text} != '' THEN {text} END"
