"""Labelled training data for the secret scanner, with synthetic texts to use until reviewed findings are available.

All values in the synthetic texts are fake and generated from hashes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import array_of
from counterweight.llm.batches import CLEAN_TEXT_EXPR
from counterweight.llm.secret_features import DICTIONARY, candidates

# Key names, assignment templates and file paths used to generate examples.
_PASSWORD_NAMES = ("password", "DB_PWD", "Passphrase", "admin_passwd")
_CREDENTIAL_NAMES = (
    "token",
    "api_key",
    "SECRET_KEY",
    "clientSecret",
    "access-token",
    "Bearer",
    *_PASSWORD_NAMES,
)
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "ETag",
    "request_id",
    "integrity",
    "public_key",
    "password_hash",
)
_OTHER_NAMES = (
    "name",
    "class",
    "title",
    "Note",
    "href",
    "see",
    "image",
    "und",
    "de la",
    "returns",
)
_QUOTED_TEMPLATES = ('%s = "%s"', "%s='%s',", '{"%s": "%s"}')
_UNQUOTED_TEMPLATES = (
    "%s=%s",
    "%s: %s",
    "%s = %s;",
    "%s %s",
    "%s is %s.",
    "env: %s=%s",
    'url = "https://a.test/b?%s=%s&n=1"',
)
_URL_TEMPLATES = (
    "%s=db://app:%s@host/main",
    '%s: "amqp://:%s@queue.test:5672"',
    "%s https://me:%s@code.test/a.git",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "spec/fixtures/users.yml",
)
_OTHER_PATHS = (
    "",
    "",
    "web",
    "src/client.py",
    "config/production.yaml",
    ".env",
    "blog/post.html",
    "notes.txt",
)
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "xoxb-", "sk_live_", "eyJ")
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "changeme123",
    "$ACCESS_TOKEN",
    "os.environ.get",
    "example-secret-1",
    "REDACTED",
)
_CONFIG_VALUES = (
    "None",
    "true",
    "null",
    "<value>",
    "{{ vault }}",
    "4096",
    "0",
    "60s",
    "of",
    "self.load(name)",
    "args[2]",
)
_SYLLABLES = (
    "an",
    "be",
    "cho",
    "de",
    "ein",
    "fu",
    "ge",
    "heit",
    "io",
    "ka",
    "lo",
    "ment",
    "ni",
    "que",
    "ra",
    "sch",
)


def label_candidates(texts: DataFrame) -> DataFrame:
    """Build labelled findings for ``SecretScanner.train`` from rows of ``text``, ``path`` and a ``secrets`` array.

    Candidates are extracted exactly as in a scan. Partial matches of a secret give no useful signal and are dropped.
    """
    cleaned = texts.selectExpr(
        f"{CLEAN_TEXT_EXPR} AS text",
        "string(path) AS origin",
        "array_compact(secrets) AS secrets",
    )
    findings = cleaned.selectExpr("secrets", f"inline({candidates('text', 'origin')})")
    labelled = findings.selectExpr(
        "*", "array_contains(secrets, value) IS TRUE AS is_secret"
    )
    return labelled.filter(
        "is_secret OR exists(secrets, secret -> contains(secret, value)) IS NOT TRUE"
    ).drop("secrets")


def generate_synthetic_findings(
    spark: SparkSession, n_texts: int = 9000, seed: int = 0
) -> DataFrame:
    """Return the labelled candidates from ``generate_synthetic_texts``."""
    return label_candidates(generate_synthetic_texts(spark, n_texts, seed))


def _random_int(salt: int, n: int) -> str:
    return f"int(pmod(xxhash64(id, seed, {salt}), {n}))"


def _random_choice(salt: int, values: Sequence[str]) -> str:
    return f"{array_of(values)}[{_random_int(salt, len(values))}]"


def _is_in(column: str, values: Sequence[str]) -> str:
    return f"array_contains({array_of(values)}, {column})"


def _random_expr(salt: int, *expressions: str) -> str:
    return f"elt(1 + {_random_int(salt, len(expressions))}, {', '.join(expressions)})"


def _random_choices(
    salt: int, values: Sequence[str], min_size: int, max_size: int
) -> str:
    element = (
        f"{array_of(values)}[int(pmod(xxhash64(id, seed, {salt}, n), {len(values)}))]"
    )
    return f"transform(sequence(1, {min_size} + {_random_int(salt, max_size - min_size + 1)}), n -> {element})"


def generate_synthetic_texts(
    spark: SparkSession, n_texts: int, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text``, ``path`` and ``secrets`` that cover every kind of value in every context.

    A key in a known format is always labelled secret. A random string is secret under a credential name or in a URL,
    but not as a digest or in prose. The same applies to human-style passwords, except in test and sample files. Plain
    words count as a password only when quoted after a password name. Identifiers, config values, numbers and
    placeholders are never secret.
    """
    components = (
        spark.range(n_texts, numPartitions=4)
        .selectExpr("id", f"{seed} AS seed")
        .selectExpr(
            "*",
            "sha2(concat(id, '/', seed), 512) AS hex",
            "base64(unhex(sha2(concat(seed, '/', id), 384))) AS mixed",
            f"{_random_choices(1, DICTIONARY, 1, 6)} AS words",
            f"{_random_choices(2, _SYLLABLES, 2, 11)} AS syllables",
            f"array_join({_random_choices(3, (*DICTIONARY, *_SYLLABLES * 8), 1, 9)}, ' ') AS prose",
            f"array(8, 12, 16, 20, 24, 32, 32, 40, 40, 64)[{_random_int(4, 10)}] AS width",
            f"{_random_choice(5, ('random', 'plain') * 3 + ('known', 'password', 'password', 'words'))} AS kind",
            f"{_random_choice(6, ('credential',) * 5 + ('digest', 'other') * 2 + ('url',))} AS setting",
            f"{_random_choice(7, _SAMPLE_PATHS + _OTHER_PATHS)} AS path",
        )
    )
    uuid = r"regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
    hex_key = "left(hex, width)"
    alnum_key = "translate(left(mixed, width), '+/', 'Qz')"
    random_value = _random_expr(
        9, hex_key, hex_key, f"upper({hex_key})", "left(mixed, width)", alnum_key, uuid
    )
    benign_value = _random_expr(
        10,
        f"array_join(words, {_random_choice(11, '_-/.')})",
        "array_join(transform(words, word -> initcap(word)), '')",
        "upper(array_join(words, '_'))",
        "left(repeat(string(abs(xxhash64(hex))), 4), width)",
        _random_choice(12, _CONFIG_VALUES),
        _random_choice(13, _PLACEHOLDERS),
        f"repeat({_random_choice(14, 'xX0*')}, width)",
        f"concat({_random_choice(15, _KEY_PREFIXES)}, {_random_expr(16, "upper(left(hex, 9)) || 'EXAMPLE'", 'words[0]')})",
    )
    token = (
        f"concat({_random_choice(15, _KEY_PREFIXES)}, {alnum_key}, upper(left(hex, 8)))"
    )
    pem_block = (
        r"concat('-----BEGIN PRIVATE KEY-----\n', mixed, '\n-----END PRIVATE KEY-----')"
    )
    stem = f"left(array_join(syllables, ''), 3 + {_random_int(16, 8)})"
    suffix = _random_expr(
        18,
        _random_choice(20, "!#@"),
        "''",
        f"concat({_random_choice(20, '(;,#-_!')}, left({alnum_key}, 1 + width div 8))",
    )
    digits = f"left(string(abs(xxhash64(hex))), 1 + {_random_int(21, 4)})"
    styled_stem = _random_expr(
        17, stem, f"initcap({stem})", f"translate({stem}, 'aeio', '4310')"
    )
    password = f"concat({styled_stem}, {digits}, {suffix})"
    value = f"""CASE kind WHEN 'random' THEN {random_value} WHEN 'known' THEN {_random_expr(22, token, token, token, pem_block)}
        WHEN 'password' THEN {password} WHEN 'words' THEN array_join(syllables, {_random_choice(23, ("", "", " "))})
        ELSE {benign_value} END"""
    name = f"""CASE setting WHEN 'credential' THEN {_random_choice(19, _CREDENTIAL_NAMES)}
        WHEN 'digest' THEN {_random_choice(19, _DIGEST_NAMES)} ELSE {_random_choice(19, _OTHER_NAMES)} END"""
    template = f"IF(setting = 'url', {_random_choice(8, _URL_TEMPLATES)}, {_random_choice(8, _QUOTED_TEMPLATES * 2 + _UNQUOTED_TEMPLATES)})"
    is_passphrase = (
        f"{_is_in('name', _PASSWORD_NAMES)} AND {_is_in('line', _QUOTED_TEMPLATES)}"
    )
    is_secret = f"""kind = 'known' OR setting IN ('credential', 'url') AND (kind = 'random'
        OR (kind = 'password' OR kind = 'words' AND {is_passphrase}) AND NOT {_is_in("path", _SAMPLE_PATHS)})"""
    return components.selectExpr(
        "*", f"{value} AS value", f"{name} AS name", f"{template} AS line"
    ).selectExpr(
        "concat(prose, ', ', format_string(line, name, value), ' ', prose) AS text",
        "path",
        f"IF({is_secret}, array(value), array()) AS secrets",
    )
