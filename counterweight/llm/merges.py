"""Batched byte-pair encoding of plain words, producing the same token ids as the original tokenizer.

Calling ``tokenizers`` once per word costs several times as much as the merges themselves. A *plain* word is a run of
letters preceded by at most one space or newline. It can skip the normalizer and pre-tokenizer, because their output
for each letter can be looked up. ``tiktoken`` then applies the same merges to all such words in one call.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from counterweight.llm.batches import get_data_and_offsets

# Characters of up to two bytes in UTF-8. Letters in this range never combine with one another.
SHORT_CHARACTERS = [chr(code) for code in range(0x800)]

# Sentinels outside the byte-level alphabet that mark the end of a pre-token and the end of a word.
_PART_END, _WORD_END = "\x01", "\x02"
_LEADS = ("", " ", "\n")
# Maximum length of a plain word in bytes, because merging by rank is quadratic in word length.
_BASE_VOCAB_SIZE = 256
_UNSUPPORTED_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class PlainWords:
    """Detects and encodes plain words for a byte-level BPE tokenizer."""

    def __init__(self, tokenizer: Tokenizer, ids_by_rank: dict[str, int]) -> None:
        char_map = _spellings(tokenizer)
        self._pattern = (
            f"^[{''.join(_LEADS)}]?[{''.join(filter(str.isalpha, char_map))}]+$"
        )
        char_map[_WORD_END] = _PART_END + _WORD_END
        self._spellings = np.array(
            [char_map.get(character, "").encode() for character in SHORT_CHARACTERS]
        )
        self._ids = np.array(list(ids_by_rank.values()), np.uint32)
        ranks = {
            token.encode(): rank
            for rank, token in enumerate([*ids_by_rank, _WORD_END, _PART_END])
        }
        self._merger = Encoding(
            "words",
            pat_str=f"[^{_WORD_END}]*.",
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "PlainWords | None":
        """Build an encoder for the tokenizer, or return None if this fast path could produce different ids."""
        ids_by_rank = _ids_by_rank(json.loads(tokenizer.to_str())["model"])
        return (
            cls(tokenizer, ids_by_rank)
            if ids_by_rank and _pre_tokenize(tokenizer, "aa") == "aa"
            else None
        )

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the plain words."""
        is_short = pc.less_equal(pc.binary_length(words), _BASE_VOCAB_SIZE)
        return pc.and_(
            is_short, pc.match_substring_regex(words, self._pattern)
        ).to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words, returning the concatenated token ids and per-word offsets."""
        data, offsets = get_data_and_offsets(words)
        delimited = np.insert(data, offsets[1:], ord(_WORD_END)).tobytes().decode()
        padded = self._spellings.take(
            np.frombuffer(delimited.encode("utf-16-le"), "<u2")
        )
        ranks = np.array(
            self._merger.encode_ordinary(
                padded.tobytes().translate(None, b"\0").decode()
            ),
            np.int64,
        )
        ranks = ranks[ranks <= len(self._ids)]
        word_ends = np.flatnonzero(ranks == len(self._ids))
        return self._ids[np.delete(ranks, word_ends)], np.concatenate(
            ([0], word_ends - np.arange(len(word_ends)))
        )


def _ids_by_rank(model: dict) -> dict[str, int] | None:
    """Map each token to its id in merge order, or return None if ranks alone can't reproduce the model.

    ``tiktoken`` merges any adjacent pair that forms a token, while ``tokenizers`` merges only the listed pairs.
    They agree if every token is listed once and its own characters merge back into it, as after any BPE training.
    """
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_BPE_OPTIONS
    ):
        return None
    suffix = model["end_of_word_suffix"] or ""
    alphabet = sorted(ByteLevel.alphabet())
    pairs = [(left, right) for left, right in model["merges"]]
    if suffix:
        suffix_pairs = [(letter, suffix) for letter in alphabet]
        pairs = [
            (left, right.replace(suffix, _PART_END))
            for left, right in suffix_pairs + pairs
        ]
    tokens = [*alphabet, *map("".join, pairs)]
    ids = {
        token: model["vocab"].get(token.replace(_PART_END, suffix)) for token in tokens
    }
    ranks = {token: rank for rank, token in enumerate([*ids, _PART_END])}
    if (
        len(ids) < len(tokens)
        or None in ids.values()
        or any(part not in ranks for pair in pairs for part in pair)
    ):
        return None
    reference_bpe = BPE(ranks, pairs, cache_capacity=0)
    return (
        ids
        if all(len(reference_bpe.tokenize(token)) == 1 for token in tokens)
        else None
    )


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each word prefix, and each letter whose output is context-independent, to its pre-tokenized form."""
    prefixes = {
        prefix: _pre_tokenize(tokenizer, f"{prefix}a")[:-1] for prefix in _LEADS
    }
    alphabet = set(ByteLevel.alphabet())

    def is_context_independent(letter: str, mapped: str) -> bool:
        return all(
            _pre_tokenize(tokenizer, prefix + template.format(letter))
            == mapped_prefix + template.format(mapped)
            for prefix, mapped_prefix in prefixes.items()
            for template in ("{}", "a{}", "{}a", "a{0}{0}a")
        )

    letters = (
        (letter, _pre_tokenize(tokenizer, letter))
        for letter in filter(str.isalpha, SHORT_CHARACTERS)
    )
    return prefixes | {
        letter: mapped
        for letter, mapped in letters
        if mapped
        and alphabet.issuperset(mapped)
        and is_context_independent(letter, mapped)
    }


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> str:
    """Apply the normalizer and pre-tokenizer, joining the pre-tokens with ``_PART_END``."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return _PART_END.join(
        part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    )
