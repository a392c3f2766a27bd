"""Tests for queries with production settings against Python references on the sample corpus."""

import hashlib
import re
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from counterweight.llm import queries
from counterweight.session import run_concurrently
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_near_duplicates import shingle_set, smallest_reachable
from tests.llm.test_packing import naive_bin_loads
from tests.llm.test_sanitisation import PII_RULES, reference_redact
from tests.llm.test_tokens import BYTES, WORDS, library_encoder

QUERIES = (
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.token_counts,
    queries.near_duplicate_classes,
    queries.packed_sequences,
    queries.training_shards,
)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    jobs = (lambda query=query: query(spark, sample_dir).collect() for query in QUERIES)
    return dict(zip(QUERIES, run_concurrently(spark, *jobs)))


def read_texts_by_id(path):
    return dict(
        zip(*(column.to_pylist() for column in pq.read_table(path).columns[:2]))
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_texts_by_id(f"{sample_dir}/documents.parquet")


def test_secret_findings(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.01"))
    texts = read_texts_by_id(f"{larger_sample_dir}/documents.parquet")
    expected = {
        (doc_id, *match.span(1))
        for doc_id in texts
        for match in re.finditer(r'(?i)token = "(\w+)"', texts[doc_id])
    }
    assert (
        {
            row[:3]
            for row in queries.secret_findings(spark, larger_sample_dir).collect()
            if row.is_secret
        }
        == expected
        != set()
    )


def test_benchmark_leaks(rows, texts, sample_dir):
    expected = brute_force_matches(
        texts.items(), read_texts_by_id(f"{sample_dir}/benchmark.parquet").items()
    )
    assert (
        sorted(row[:4] for row in rows[queries.benchmark_leaks])
        == sorted(expected)
        != []
    )


def test_personal_data_spans(rows, texts):
    assert len(rows[queries.personal_data_spans]) == len(texts)
    for row in rows[queries.personal_data_spans]:
        spans = [
            ":".join(map(str, span)) for span in reference_redact(texts[row.doc_id])[0]
        ]
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_RULES)
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(PII_RULES))
        ] == spans


def test_token_counts(rows, texts):
    counts = {doc_id: len(library_encoder(BYTES)(texts[doc_id])) for doc_id in texts}
    expected = [
        (doc_id, len(texts[doc_id].encode()), counts[doc_id], counts[doc_id] > 1024)
        for doc_id in sorted(texts)
    ]
    assert sorted(row[:4] for row in rows[queries.token_counts]) == expected
    assert len(rows[queries.training_shards]) == -(
        -(sum(counts.values()) + len(texts)) // 2048
    )


def test_near_duplicate_classes(rows, texts):
    shingles = {doc_id: shingle_set(texts[doc_id], 3) for doc_id in sorted(texts)}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 185 * len(shingles[a] & shingles[b])
        >= 85 * (len(shingles[a]) + len(shingles[b]))
        > 0
    ]
    expected = [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in smallest_reachable(shingles, edges).items()
    ]
    assert sorted(rows[queries.near_duplicate_classes]) == expected


def test_packed_sequences(rows, texts):
    expected = []
    for doc_id in sorted(texts):
        ids = np.array([*library_encoder(WORDS)(texts[doc_id]), 0], "<u4")
        pieces = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    packed = rows[queries.packed_sequences]
    assert sorted(row[:5] for row in packed) == expected
    assert len({row.sequence_id for row in packed}) == len(
        naive_bin_loads([row.length for row in packed], 2048)
    )
