"""Tests for sequence packing against a naive best-fit decreasing implementation."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
)
from counterweight.llm.tokenizer import TokenFormat, Vocabulary, tokenize_to_pieces
from tests.llm.corpus import documents, text, with_edge_case_rows
from tests.llm.test_tokens import WORDS, library_encoder


def naive_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 12)), st.integers(32, 70))
def test_batched_placement_matches_naive_best_fit(histogram, capacity):
    loads, rank = Counter(), 0
    for step in best_fit_decreasing(histogram, capacity):
        assert step.first_rank == rank
        rank += step.n_pieces
        for piece_index in range(step.n_pieces):
            bin_id = step.first_bin + piece_index // step.per_bin
            assert (
                loads[bin_id]
                == step.first_offset + piece_index % step.per_bin * step.length
            )
            loads[bin_id] += step.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == naive_bin_loads(
        Counter(histogram).elements(), capacity
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert (
        len(list(best_fit_decreasing(dict(enumerate(counts, start=1)), 2048)))
        < 4 * 2048
    )


def test_packs_all_documents_and_splits_only_oversized_ones(spark):
    rows = with_edge_case_rows(
        [*(text(n, 1 + n % 23) for n in range(80)), text(99, 3000)]
    )
    token_format = TokenFormat(Vocabulary.load(WORDS), end_id=0, sequence_length=64)
    packed_df = pack_pieces(
        tokenize_to_pieces(documents(spark, rows), token_format).selectExpr(
            "*", "1 AS rank", "2 AS offset"
        ),
        64,
    )
    expected = Counter()
    for doc_id, content in rows:
        ids = [*library_encoder(WORDS)(content or ""), 0]
        for start in range(0, len(ids), 64):
            expected[
                doc_id,
                start // 64,
                start,
                np.array(ids[start : start + 64], "<u4").tobytes(),
            ] += 1
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = defaultdict(bytes)
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces)
        == expected
    )
    for row in pieces:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert sorted(len(ids) // 4 for ids in sequences.values()) == naive_bin_loads(
        [row.length for row in pieces], 64
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
