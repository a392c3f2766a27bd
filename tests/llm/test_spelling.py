"""Tests for spelling groups against a brute-force all-pairs comparison. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from counterweight.llm import spelling
from counterweight.llm.spelling import (
    count_words,
    group_spellings,
    find_single_edit_pairs,
    explode_words,
)
from tests.llm.corpus import documents, text, with_edge_case_rows

SCHEMA = "word STRING, n BIGINT"


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:mismatch_index] + longer[mismatch_index + 1 :] == shorter


def brute_force_corrections(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w in sorted(counts)
    ]


def extract_words(content):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\u00c0-\u00ff]+", content or "")
    ]


@pytest.mark.parametrize("bucket_words", [2, 1000])
def test_groups_match_brute_force_with_and_without_bucket_splitting(
    spark, bucket_words
):
    rng, long_word = random.Random(3), "lorem" * 4000
    words = {
        "".join(rng.choices("abé😀", (5, 3, 1, 1), k=rng.randint(0, 9)))
        for _ in range(900)
    }
    counts = {word: rng.choice((3, 3, 6, 12, 25, 50, 400)) for word in sorted(words)}
    counts |= {
        long_word: 9,
        long_word[1:]: 4,
        long_word + "x": 3,
        long_word[:9000] + "y" + long_word[9001:]: 20,
    }
    groups_df = group_spellings(
        spark.createDataFrame(list(counts.items()), SCHEMA), bucket_words=bucket_words
    )
    assert sorted(groups_df.collect()) == brute_force_corrections(counts)


def test_finds_each_pair_exactly_once_when_all_words_share_prefix(spark):
    words = ["interna" + "".join(suffix) for suffix in product("abc", repeat=7)]
    pairs = find_single_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], SCHEMA)
    ).collect()
    assert all(is_one_edit_apart(row.word, row.other) for row in pairs)
    assert (
        len({frozenset((row.word, row.other)) for row in pairs})
        == len(pairs)
        == 7 * len(words)
    )


def test_splits_skewed_ngram_bucket_before_join(spark, monkeypatch):
    # The longer words have varying halves, but all start with the first chunk of the only short word.
    words = [
        "abcde",
        *("ab" + "".join(suffix) for suffix in product("cdefghijkl", "cd", "de", "ef")),
    ]
    join_inputs = []
    original_verify = spelling._verified
    monkeypatch.setattr(
        spelling,
        "_verified",
        lambda signatures_df: join_inputs.append(signatures_df)
        or original_verify(signatures_df),
    )
    pairs = find_single_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], SCHEMA), bucket_words=20
    ).collect()
    expected = [
        [left, right]
        for left in words
        for right in words
        if left < right and is_one_edit_apart(left, right)
    ]
    assert sorted(sorted((row.word, row.other)) for row in pairs) == sorted(expected)
    assert (
        max(
            n
            for signatures_df in join_inputs
            for _, n in signatures_df.groupBy("bucket").count().collect()
        )
        <= 2 * 20
    )


def test_handles_long_chains_ties_and_edge_case_rows(spark):
    chain = [("a" * (5 + n), 3 * 2**n) for n in range(20)]
    ties = [
        ("house", 3),
        ("mouse", 4),
        ("mouse", 2),
        ("louse", 6),
        (None, 9),
        ("rouse", None),
        ("douse", 0),
    ]
    vocabulary_df = spark.createDataFrame(chain + ties, SCHEMA).selectExpr(
        "*", "'extra' AS root", "1 AS size"
    )
    groups = {row.word: row for row in group_spellings(vocabulary_df).collect()}
    assert {groups[word].root for word, _ in chain} == {chain[-1][0]}
    assert groups["house"] == ("house", "louse", "louse", 3, 2, 6)
    assert groups["mouse"] == ("mouse", None, "mouse", 6, 2, None)
    assert len(groups) == 23


def test_counts_words_over_full_documents(spark):
    rows = with_edge_case_rows(
        [text(1, 30_000), "ÉCOLE École école éCOLE, éCoLe×2 " * 3]
    )
    counts = Counter(word for _, content in rows for word in extract_words(content))
    expected = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert (
        dict(count_words(explode_words(documents(spark, rows))).collect()) == expected
    )
    assert expected["École"] == expected["école"] == 6


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    empty_df = count_words(explode_words(documents(spark, [])))
    assert group_spellings(empty_df).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(empty_df, ratio=1)
