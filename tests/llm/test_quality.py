"""Tests for quality metrics against a Python reference, and for cascade ordering and short-circuiting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm.batches import BATCH_BYTES, configure_arrow_batch_size
from counterweight.llm.quality import (
    Cascade,
    RuleProfile,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from counterweight.llm.quality_rules import TEXT_METRICS, STANDARD_RULES
from counterweight.llm.queries import quality_verdicts
from tests.llm.corpus import documents, generate_words, text, with_edge_case_rows

# Synthetic low-quality texts, each designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_short": text(1, 19),
    "repeated_passages": text(2, 40) + " " + text(2, 12),
    "repeated_lines": "".join(
        f"{text(n, 3)}\nsubscribe to our newsletter\n" for n in range(12)
    ),
    "symbol_heavy": " | ".join(generate_words(3, 40)),
    "shouting": text(4).upper(),
    "odd_word_length": " ".join("".join(generate_words(n, 6)) for n in range(30)),
    "few_letters": " ".join(str(7919 * n) for n in range(1, 40)),
    "garbled": text(5).replace("a", "�"),
}


def measured(content):
    words = re.findall(r"[^\x20\x09-\x0D]+", content)
    lines = [line for line in content.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in content)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


FRAGMENTS = st.sampled_from(
    [
        "a ",
        "a ",
        "b\n",
        "a b a b ",
        "é😀",
        "#",
        "\x0b",
        "\x00",
        " ",
        "sixteen-byte-word",
    ]
)


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5))
def test_metrics_match_python_reference(texts):
    sliced = pa.array(["skipped", *texts]).slice(1)
    assert list(zip(*(metric(sliced) for metric in TEXT_METRICS))) == list(
        map(measured, texts)
    )


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    for name, rule in STANDARD_RULES.items():
        assert rule(
            pa.array([LOW_QUALITY_TEXTS[name], text(0), text(9, 5000)])
        ).tolist() == [True, False, False], name


def test_orders_rules_by_marginal_rejections_per_cost():
    seconds = {"costly": 10.0, "echo": 1.5, "cheap": 1.0, "idle": 0.1}
    outcomes = {
        frozenset({"cheap", "echo"}): 30,
        frozenset({"costly"}): 50,
        frozenset(): 20,
    }
    assert RuleProfile(seconds, outcomes).order() == ["cheap", "costly", "idle", "echo"]


def test_cascade_short_circuits_on_first_failure():
    seen = []

    def spy_rule(texts):
        seen.extend(texts.to_pylist())
        return np.zeros(len(texts), bool)

    cascade = Cascade({"too_short": STANDARD_RULES["too_short"], "watching": spy_rule})
    assert cascade.first_failures(pa.array(["short", text(0)])).to_pylist() == [
        "too_short",
        None,
    ]
    assert seen == [text(0)]


def test_evaluates_edge_case_rows_independently_in_any_rule_order(spark):
    rows = with_edge_case_rows([text(0), text(7, 200_000), *LOW_QUALITY_TEXTS.values()])
    docs = documents(spark, rows)
    profile = profile_rules(docs, STANDARD_RULES)
    assert (
        sum(profile.outcomes.values()) == len(rows)
        and min(profile.seconds.values()) > 0
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {0: 2, 1: 1, None: 1}
    reversed_rules_df = evaluate_quality(
        docs.selectExpr("*", "1 AS rejected_by"),
        Cascade(dict(reversed(STANDARD_RULES.items()))),
    )
    assert reversed_rules_df.filter("rejected_by IS NULL").count() == 4
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    tables = [
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    rows = (
        quality_verdicts(spark, sample_dir)
        .join(tables[0], "doc_id")
        .join(tables[1], "doc_id", "left")
        .collect()
    )
    assert all(
        tuple(row[1:6]) == measured(row.text) and not (row.kept and row.base_failed)
        for row in rows
    )
    label_matches = [
        row.kept == row.quality
        for row in rows
        if row.quality is not None and not row.base_failed
    ]
    assert np.mean(label_matches) > 0.97


def test_limits_arrow_batch_size_without_splitting_texts(spark):
    configure_arrow_batch_size(spark)
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word ', IF(id = 2999, 1000000, 1000)) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    *regular_sizes, last_size = (row.n for row in sizes_df.collect())
    assert max(regular_sizes) < 1.1 * BATCH_BYTES and last_size >= 5_000_000
