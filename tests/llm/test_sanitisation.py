"""Tests for PII detection against Python regexes, and for disclosure scores on known term-entity associations.

All addresses, numbers and names are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from counterweight.llm import tables
from counterweight.llm.identifiers import build_phrase_detector
from counterweight.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    sanitise,
)
from tests.llm.corpus import documents, text, with_edge_case_rows

EMPTY_TERMS_SQL = "SELECT '' AS term, '' AS replacement WHERE false"
FRAGMENTS = (
    *(
        "ann@mail.example",
        "a@b.c_d@e.f",
        "x@y",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4.5",
        "4111 1111 1111 1111",
    ),
    *(
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+30569309025904",
        "+12345",
        *" .-@+7é😀﻿\n",
        "  ",
        "word",
    ),
)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_redact(content):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, content)
    )
    spans = sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if PII_RULES[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )
    segments, cursor = [], 0
    for kind, start, end in spans:
        segments += (
            [content[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
        )
        cursor = max(cursor, end)
    return tuple(spans), "".join(segments) + content[cursor:]


def test_pii_redaction_matches_python_regex_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 9))) for _ in range(500)
    ]
    rows = with_edge_case_rows(
        [*random_texts, "é bob@mail.example 10.0.0.1 and" * 1024]
    )
    sanitised_df = sanitise(documents(spark, rows), terms=spark.sql(EMPTY_TERMS_SQL))
    actual = Counter(
        (r.doc_id, tuple(tuple(span[:3]) for span in r.spans), r.sanitised)
        for r in sanitised_df.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_redact(content or "")) for doc_id, content in rows
    )
    assert "Python" not in sanitised_df._jdf.queryExecution().executedPlan().toString()


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 300_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "a@b" + ".c" * 300_000,
    ]
    actual = (
        sanitise(
            documents(spark, list(enumerate(texts))), terms=spark.sql(EMPTY_TERMS_SQL)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in actual] == [*texts[:-1], "[EMAIL]"]


@pytest.fixture(scope="module")
def linked(spark):
    texts = [
        f"the Quillfeather of 90210 on zx9 is at ann@mail.example note{n}"
        for n in range(3)
    ]
    texts += [
        "only QUILLFEATHER is here",
        "the lonely bob@mail.example",
        "the lonely bob@mail.example",
    ]
    texts += [f"the town of 902{n} is at {text(n, 20)} on" for n in range(20, 60)]
    return texts, documents(spark, list(enumerate(texts)))


def test_disclosing_terms_are_generalised_or_removed(linked):
    texts, docs = linked
    actual = sanitise(docs).orderBy("doc_id").collect()
    assert (
        actual[0].sanitised == "the [REMOVED] of 902* on [REMOVED] is at [EMAIL] note0"
    )
    assert [tuple(span) for span in actual[3].spans] == [("term", 5, 17, "[REMOVED]")]
    assert [row.sanitised for row in actual[4:]] == ["the lonely [EMAIL]"] * 2 + texts[
        6:
    ]


def test_disclosure_is_fraction_of_entity_information_content(spark, linked):
    texts, docs = linked
    taxonomy_df = spark.sql(
        "SELECT * FROM VALUES ('Quillfeather', 'place'), ('town', 'place') AS t(term, broader)"
    )
    terms_df = find_disclosing_terms(
        docs,
        SanitisationPolicy((build_phrase_detector(["ANN@mail.example"]),)),
        taxonomy_df,
    )
    prior = 27 / sum(len(set(re.findall(r"\w+", content.lower()))) for content in texts)
    assert {row.term: tuple(row[1:]) for row in terms_df.collect()} == {
        "quillfeather": (
            pytest.approx(math.log(0.75 / prior) / -math.log(prior)),
            "place",
        ),
        "90210": (pytest.approx(1), "902*"),
        "zx9": (pytest.approx(1), "[REMOVED]"),
    }


def reference_disclosures(texts, policy):
    term_counts = Counter(
        term for content in texts for term in set(re.findall("[a-z0-9]+", content))
    )
    cooccurrences = defaultdict(set)
    for doc_id, content in enumerate(texts):
        terms = list(re.finditer("[a-z0-9]+", content))
        for _, start, end in reference_redact(content)[0]:
            terms_outside_span = (
                term for term in terms if term.end() <= start or term.start() >= end
            )
            for term in terms_outside_span:
                if (
                    start - policy.context_chars < term.start()
                    and term.end() < end + policy.context_chars
                ):
                    cooccurrences[content[start:end], term[0]].add(doc_id)
                    cooccurrences[content[start:end].partition("@")[2], term[0]].add(
                        doc_id
                    )
    entity_counts, scores = Counter(), {}
    for (entity, _), doc_ids in cooccurrences.items():
        entity_counts[entity] += len(doc_ids)
    for (entity, term), doc_ids in cooccurrences.items():
        prior = entity_counts[entity] / term_counts.total()
        disclosure = math.log(len(doc_ids) / term_counts[term] / prior) / -math.log(
            prior
        )
        if (
            len({texts[doc_id] for doc_id in doc_ids}) >= policy.min_texts
            and disclosure > policy.max_disclosure
        ):
            scores[term] = max(scores.get(term, 0), disclosure)
    return scores


def test_disclosure_matches_reference_within_email_lists(spark):
    rng = random.Random(4)
    policy = SanitisationPolicy(
        max_disclosure=0.7, context_chars=60, protect_groups=True
    )
    addresses = [f"p{person}@firm{person % 9}.test" for person in range(40)]
    texts = [
        " ".join(rng.choices(addresses * 2 + [f"w{n}" for n in range(500)], k=40))
        for _ in range(90)
    ]
    actual = find_disclosing_terms(
        documents(spark, list(enumerate(texts + texts[:9]))), policy
    ).collect()
    expected = reference_disclosures(texts + texts[:9], policy)
    assert {row.term: row.disclosure for row in actual} == pytest.approx(
        expected
    ) and 50 < len(expected) < 450


def test_unicode_lowercasing_preserves_term_offsets(spark):
    uppercase_chars = [
        chr(code) for code in range(0x110000) if chr(code).lower() != chr(code)
    ] + ["\ua7cb", "\ua7dc"]
    texts = [f"{char} quill safe {char} Quill" for char in uppercase_chars]
    sanitised_df = sanitise(
        documents(spark, list(enumerate(texts))),
        terms=spark.sql("SELECT 'quill' term, '?' replacement"),
    )
    assert [row.sanitised for row in sanitised_df.orderBy("doc_id").collect()] == [
        f"{c} ? safe {c} ?" for c in uppercase_chars
    ]


def test_redacts_terms_when_list_is_too_large_to_broadcast(spark, linked, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    texts, docs = linked
    sanitised_df = sanitise(
        docs,
        SanitisationPolicy((build_phrase_detector(["absent"]),)),
        spark.sql("SELECT 'town' AS term, '?' replacement"),
    )
    assert [row.sanitised for row in sanitised_df.orderBy("doc_id").collect()] == [
        content.replace("town", "?") for content in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).count() == 0
