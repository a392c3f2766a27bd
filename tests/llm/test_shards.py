"""Tests for the keyed Feistel permutation and shard write/read round trips."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest

from counterweight.llm.permutation import FeistelPermutation
from counterweight.llm.shards import (
    concatenate_documents,
    read_sequences,
    read_shards,
    shard_name,
    write_shards,
)
from counterweight.llm.tokenizer import TokenFormat, Vocabulary
from tests.llm.corpus import documents, text, with_edge_case_rows
from tests.llm.test_tokens import BYTES, library_encoder

END = 50256


@pytest.fixture(scope="module")
def tokens():
    return TokenFormat(Vocabulary.load(BYTES), END, sequence_length=32, id_bytes=2)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def reference_shuffle_index(index, size, key):
    half_bits = ((size - 1).bit_length() + 1) // 2
    round_key_bytes = hashlib.shake_128(key.encode()).digest(64)
    left, right = divmod(index, 2**half_bits)
    for start in range(0, 64, 8):
        mixed = (
            right + int.from_bytes(round_key_bytes[start : start + 8], "little")
        ) % 2**64
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * multiplier % 2**64
        left, right = right, left ^ mixed % 2**half_bits
    slot = right * 2**half_bits + left
    return slot if slot < size else reference_shuffle_index(slot, size, key)


@pytest.mark.parametrize("size", [300, 10**13 + 7])
def test_permutation_matches_reference_feistel_network(size):
    slots = FeistelPermutation(size, "key").forward(np.arange(300))
    assert slots.tolist() == [
        reference_shuffle_index(index, size, "key") for index in range(300)
    ]


def test_writes_all_texts_with_duplicate_id_in_deterministic_order(
    spark, tokens, tmp_path
):
    rows = [(1, text(n, 20)) for n in range(4)]
    streams = []
    for name, input_rows in (("a", rows), ("b", rows[::-1])):
        write_shards(
            concatenate_documents(documents(spark, input_rows), tokens),
            f"{tmp_path}/{name}",
            tokens,
            "key",
        )
        streams.append(
            [
                token
                for ids in read_sequences(f"{tmp_path}/{name}")
                for token in ids
                if token != END
            ]
        )
    assert streams[0] == streams[1]
    assert sorted(streams[0]) == sorted(
        token for _, content in rows for token in library_encoder(BYTES)(content)
    )


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(20_000)
    permutations = [
        FeistelPermutation(10**13 + 7, key).forward(indices) for key in ("a", "b")
    ]
    assert (
        np.abs(
            np.corrcoef([indices, *permutations, np.roll(permutations[0], 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_shards_round_trip_and_support_resume(spark, tokens, tmp_path):
    rows = with_edge_case_rows([*(text(n, n) for n in range(1, 30)), text(99, 2000)])
    output_dir = str(tmp_path)
    parts_df = concatenate_documents(documents(spark, rows), tokens)
    layout = write_shards(
        parts_df, output_dir, tokens, "key", sequences_per_shard=50, waves=2
    )
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    stream = [
        token
        for _, content in sorted_rows
        for token in [*library_encoder(BYTES)(content or ""), END]
    ]
    expected = np.array(stream + [END] * (-len(stream) % 32)).reshape(-1, 32)
    written = np.array(list(read_sequences(output_dir)))
    assert (
        written[layout.permutation.forward(np.arange(len(expected)))] == expected
    ).all()
    assert (tmp_path / shard_name(1)).read_bytes() == written[50:100].tobytes()
    assert (
        np.array(list(read_sequences(output_dir, from_slot=73))) == written[73:]
    ).all()
    resumed_rows = read_shards(spark, output_dir, from_slot=73).collect()
    assert sorted(row.slot for row in resumed_rows) == list(range(73, len(expected)))
    assert all(
        row.ids == expected[row.sequence_id].astype("<u2").tobytes()
        for row in resumed_rows
    )

    (tmp_path / shard_name(2)).unlink()
    original_mtime = (tmp_path / shard_name(1)).stat().st_mtime_ns
    write_shards(
        parts_df.repartition(5), output_dir, tokens, "key", sequences_per_shard=50
    )
    assert (np.array(list(read_sequences(output_dir))) == written).all()
    assert (tmp_path / shard_name(1)).stat().st_mtime_ns == original_mtime
    with pytest.raises(FileExistsError):
        write_shards(
            parts_df.filter("doc_id IS DISTINCT FROM 2"),
            output_dir,
            tokens,
            "key",
            sequences_per_shard=50,
        )


def test_pads_gaps_and_tolerates_duplicate_and_null_parts(spark, tokens, tmp_path):
    values = "(0, 1, X'0700'), (0, 1, X'0700'), (NULL, 0, X'0100'), (0, 0, NULL)"
    parts_df = spark.sql(
        f"SELECT * FROM VALUES {values} AS parts(sequence_id, offset, ids)"
    )
    write_shards(parts_df, str(tmp_path), replace(tokens, sequence_length=3), "key")
    assert [ids.tolist() for ids in read_sequences(str(tmp_path))] == [[END, 7, END]]
    with pytest.raises(ValueError, match="gapless"):
        write_shards(
            parts_df.selectExpr("sequence_id + 1 AS sequence_id", "offset", "ids"),
            str(tmp_path),
            tokens,
            "key",
        )


def test_empty_corpus_has_no_shards(spark, tokens, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path))
    write_shards(
        concatenate_documents(documents(spark, []), tokens),
        str(tmp_path),
        tokens,
        "key",
    )
    assert read_shards(spark, str(tmp_path)).count() == 0
