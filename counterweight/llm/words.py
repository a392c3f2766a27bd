"""Vectorized tokenization and word shingling of text batches, using 64-bit fingerprints.

For a pair of 100,000-word texts, the probability of a hash collision between distinct shingles is about one in a billion.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from counterweight.llm.batches import (
    counts_to_offsets,
    expand_segments,
    get_data_and_offsets,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def among(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[np.frombuffer(byte_set, np.uint8)] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class Words:
    """A batch of texts tokenized into words, which are runs of characters other than ``separators``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self._data, text_offsets = get_data_and_offsets(texts)
        is_word_byte = ~among(self._data, separators)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[text_offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self._is_last = is_word_byte & ~is_continuation[1:]
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate((self._data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))
        lengths = np.flatnonzero(self._is_last) + 1 - self._starts
        hashes = mix64(
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        word_idx, chunk_idx = expand_segments((lengths - 1) >> 3)
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[self._starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + byte_offsets.view(np.uint64) * GOLDEN),
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN)

    def shingles(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all ``width``-word shingles in text order, and each text's offsets into them.

        With ``whole_if_short``, a text with at least one but fewer than ``width`` words yields one shingle of them all.
        """
        padding_offsets = (width - 1) * np.arange(len(self.counts) + 1)
        n_positions = len(self._starts) + padding_offsets[-1]
        padded_hashes = np.zeros(n_positions + width - 1, np.uint64)
        padded_hashes[
            np.arange(len(self._starts)) + np.repeat(padding_offsets[:-1], self.counts)
        ] = self.fingerprints()
        rolling_hashes = padded_hashes[:n_positions].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN
            rolling_hashes += padded_hashes[shift : shift + n_positions]
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & whole_if_short)
        offsets = counts_to_offsets(counts)
        positions = np.arange(offsets[-1]) + np.repeat(
            (self.bounds + padding_offsets - offsets)[:-1], counts
        )
        return mix64(rolling_hashes[positions]), offsets

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingles and their offsets. A short text yields one shingle."""
        hashes, offsets = self.shingles(width, whole_if_short=True)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], counts_to_offsets(
            segment_sums(is_first[:-1], offsets)
        )
