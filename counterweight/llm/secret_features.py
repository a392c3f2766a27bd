"""Patterns that find candidate secrets, and the features used to separate real secrets from false positives."""

from typing import NamedTuple

from counterweight.functions.sql import bind, literal
from counterweight.llm.spans import find_all, with_context

CONTEXT_CHARS = 48

# Words commonly found in identifiers and placeholders.
DICTIONARY = """access account admin api app auth base build cache change class client code config connect content
    create data default delete dummy environ error event example factory field file first from get group handler
    header here host index info input insert item key last length list load local login manager message model name
    none number object option output page pass path private public query read replace request response result
    sample secret server service session set size source string system table test text the this time token type
    update user value version view with word write your""".split()

# Documented prefixes of access keys, web tokens and private key files.
KNOWN_FORMATS = r"(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|npm_|eyJ|-----BEGIN)"

# Keywords that indicate a credential, a harmless digest or id, and a placeholder value, respectively.
_CREDENTIAL_KEYWORDS = (
    r"secret|token|passw|passphrase|pwd|credential|bearer|authoriz|auth\b|key"
)
_DIGEST_KEYWORDS = r"sha-?[0-9]|md5|hash|digest|checksum|commit|revision|etag|integrity|fingerprint|uuid|guid|(\b|_)id\b|public"
_PLACEHOLDER_PATTERN = r"example|sample|dummy|placeholder|change.?me|your|redacted|xxxx|\*\*\*\*|00000000|^[$<{]|environ|getenv"

_ASSIGNMENT_OPERATOR = r"(?:=>?|:=?(?!//))[ \t]*+"
_CREDENTIAL_NAME = rf"(?i:(?=[abckpst])(?:{_CREDENTIAL_KEYWORDS}))[\w-]{{0,32}}+"
_CREDENTIAL_PREFIX = rf"""{_CREDENTIAL_NAME}(?:["']?+[ \t]*+{_ASSIGNMENT_OPERATOR}|[ \t]++(?:is[ \t]++)?+|>)"""
_QUOTE = "[\"'`]"
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'`"
)
# An unquoted value ends at whitespace, the next field, a closing tag or trailing punctuation.
_UNQUOTED_VALUE = r"""(?:(?![&;,][\w-]{1,32}=|</|[,;.)\]}]{1,4}(?!\S))[^\s"'`])++"""
_PRIVATE_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|[\s\w+/=]*+)"


class SecretPattern(NamedTuple):
    """A prefix regex (``lead``), a ``value`` regex, and a substring the text must contain (``needs``)."""

    lead: str
    value: str
    needs: str = ""


# Each pattern is matched separately so that a candidate can't mask another nested inside it. A minimum length is
# only needed when nothing else suggests that the value is a secret.
SECRET_PATTERNS = (
    SecretPattern("", _PRIVATE_KEY_BLOCK, needs="-----BEGIN"),
    SecretPattern("", rf"\b{KNOWN_FORMATS}[\w-]++(?:\.[\w-]{{6,}}+)*+"),
    SecretPattern(
        f"(?:{_ASSIGNMENT_OPERATOR}|{_CREDENTIAL_PREFIX}){_QUOTE}", _QUOTED_VALUE
    ),
    SecretPattern(
        rf"{_CREDENTIAL_PREFIX}(?i:(?:basic|bearer|token)[ \t]++)?+", _UNQUOTED_VALUE
    ),
    SecretPattern(r"://[^\s/:@]*+:", r"[^\s/]+(?=@)", needs="://"),
    SecretPattern(
        f"{_ASSIGNMENT_OPERATOR}{_QUOTE}?+", r"""[^\s"'`,;<>()\[\]{}]{8,}+"""
    ),
    SecretPattern(
        "",
        r"""(?<![\w+-])[\w+-][\w+/-]{19,}+(?:\.[\w-]{20,}+)*+(?:==?+(?![\w+/"'-]))?""",
    ),
)


def candidates(text: str, path: str) -> str:
    """Build SQL for the deduplicated matches of ``SECRET_PATTERNS``, sorted by start and then longest first.

    Each is a struct of ``start``, ``end``, ``value``, the context ``before`` and ``after`` it, and ``path``.
    Candidates may overlap.
    """
    value_span = "named_struct('start', hit.start + lead, 'end', hit.end, 'value', substring(hit.value, lead + 1))"
    match_exprs = []
    for pattern in SECRET_PATTERNS:
        prefix_length = (
            f"length(regexp_extract(hit.value, {literal(f'^(?:{pattern.lead})')}, 0))"
        )
        hits = find_all(text, f"(?>{pattern.lead})(?:{pattern.value})")
        value_spans = (
            f"transform({hits}, hit -> {bind('lead', prefix_length, value_span)})"
        )
        match_exprs.append(
            f"IF(contains({text}, '{pattern.needs}'), {value_spans}, array())"
        )
    comparator = "(a, b) -> IF(a.start = b.start, b.end - a.end, a.start - b.start)"
    sorted_hits = f"array_sort(concat({', '.join(match_exprs)}), {comparator})"
    is_new = "hit IS DISTINCT FROM get(every, i - 1)"
    distinct_hits = with_context(
        text,
        bind("every", sorted_hits, f"filter(every, (hit, i) -> {is_new})"),
        CONTEXT_CHARS,
    )
    fields = ", ".join(
        f"'{name}', hit.{name}" for name in ("start", "end", "value", "before", "after")
    )
    return f"transform({distinct_hits}, hit -> named_struct({fields}, 'path', {path}))"


def _char_fraction(pattern: str, value: str = "c.value") -> str:
    return f"1 - length(regexp_replace({value}, {literal(pattern)}, '')) / greatest(length(c.value), 1)"


def _match_rate(pattern: str) -> str:
    return f"regexp_count(c.value, {literal(pattern)}) / greatest(length(c.value), 1)"


def _field_matches(field: str, pattern: str) -> str:
    return f"coalesce(c.{field} RLIKE {literal(pattern)}, false)"


def _preceded_by(keywords: str) -> str:
    """Build a predicate for a keyword just before the candidate, allowing a short word such as "is" in between."""
    return _field_matches(
        "before", rf"(?i)({keywords})[\w-]*\W{{1,8}}(([a-z]{{2,3}}|basic)\W{{1,4}})?$"
    )


# SQL expression for each feature of a candidate struct ``c``.
FEATURES = {
    "length": "length(c.value)",
    "class_transitions": _match_rate(
        r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"
    ),
    "repeat_transitions": _match_rate(r"(.)(?=\1)"),
    "digit_share": _char_fraction("[0-9]"),
    "punctuation_share": _char_fraction(r"\p{Punct}"),
    "dictionary_coverage": _char_fraction(
        f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"
    ),
    "known_format": _field_matches("value", f"^{KNOWN_FORMATS}"),
    "wraps_another": _field_matches(
        "value", r"://|^[\w-]+=[^=]|[&?][\w-]+=|^(?i:basic|bearer|token) "
    ),
    "blank_share": _char_fraction(r"\s"),
    "stand_in": _field_matches("value", f"(?i){_PLACEHOLDER_PATTERN}"),
    "sample_path": _field_matches(
        "path",
        r"(?i)(^|[/_.-])(tests?|fixtures?|examples?|samples?|docs?|mocks?)[/_.-]",
    ),
    "settings_path": _field_matches(
        "path", r"(?i)\.(env|ini|cfg|conf|toml|ya?ml|properties)$|config|settings"
    ),
    "assigned": _field_matches("before", rf"[=:>][ \t]*{_QUOTE}?$"),
    "quoted": _field_matches("after", f"^{_QUOTE}"),
    "named_credential": _preceded_by(_CREDENTIAL_KEYWORDS),
    "named_password": _preceded_by("passw|passphrase|pwd"),
    "named_digest": _preceded_by(_DIGEST_KEYWORDS),
    "url_user": _field_matches("before", r"://[^\s/:]*:$"),
}
FEATURE_ARRAY = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)
