"""Measures of text quality, and the standard rules on them. Each takes many texts and gives one value per text."""

import string
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    iter_chunks,
    get_data_and_offsets,
    segment_sums,
)
from counterweight.llm.words import GOLDEN, WHITE_SPACE, Words, among

Rule = Callable[[pa.Array], np.ndarray]

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Classes of bytes in UTF-8 text. A character beyond ASCII is one lead byte and some continuation bytes.
_SYMBOL_BYTES = b"#*$%&|<>"
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_CONTROL_BYTES = bytes([*range(9), *range(14, 32)])
_CONTINUATION = bytes(range(0x80, 0xC0))
_LEAD = bytes(range(0xC0, 0x100))


def _count_bytes(texts: pa.Array, members: bytes) -> np.ndarray:
    data, bounds = get_data_and_offsets(texts)
    return segment_sums(among(data, members), bounds)


def _non_blank_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def n_words(texts: pa.Array) -> np.ndarray:
    """Runs of characters other than ASCII white space."""
    return Words(texts).counts


def word_chars(texts: pa.Array) -> np.ndarray:
    """Code points in words."""
    return np.diff(get_data_and_offsets(texts)[1]) - _count_bytes(
        texts, WHITE_SPACE + _CONTINUATION
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Characters that are common in markup and menus but rare in prose."""
    return _count_bytes(texts, _SYMBOL_BYTES)


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in _non_blank_lines(texts)], np.int64
    )


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Words inside a window of eight that occurs more than once in its text, the first occurrence included."""
    words = Words(texts)
    windows, bounds = words.shingles(REPEAT_WINDOW)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    windows += text.view(np.uint64) * GOLDEN
    ordered = np.sort(windows)
    repeated = np.flatnonzero(
        pc.is_in(pa.array(windows), pa.array(ordered[1:][ordered[1:] == ordered[:-1]]))
    )
    first_words = repeated + (words.bounds - bounds)[text[repeated]]
    covered = np.zeros(words.bounds[-1], bool)
    for shift in range(REPEAT_WINDOW):
        covered[first_words + shift] = True
    return segment_sums(covered, words.bounds)


TEXT_METRICS = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


def compute_text_metrics() -> Column:
    """A struct of all ``MEASURES`` of the column ``text``. They are zero for a null or empty text."""
    names = [measure.__name__ for measure in TEXT_METRICS]

    @arrow_udf(", ".join(f"{name} long" for name in names))
    def measure_texts(texts: pa.Array) -> pa.Array:
        columns = [
            np.concatenate([measure(chunk) for chunk in iter_chunks(texts)])
            for measure in TEXT_METRICS
        ]
        return pa.StructArray.from_arrays(columns, names)

    return measure_texts(expr(CLEAN_TEXT_EXPR))


def too_short(texts: pa.Array) -> np.ndarray:
    """Fewer than 20 words."""
    return n_words(texts) < MIN_WORDS


def repeated_passages(texts: pa.Array) -> np.ndarray:
    """Over 30% of the words lie in repeated windows."""
    return 100 * n_repeat_words(texts) > MAX_REPEAT_PERCENT * n_words(texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Over 30% of the bytes lie in lines that repeat an earlier one."""
    return np.array(
        [
            sum(map(len, set(lines))) < 0.7 * sum(map(len, lines))
            for lines in _non_blank_lines(texts)
        ]
    )


def symbol_heavy(texts: pa.Array) -> np.ndarray:
    """More than one symbol to five words."""
    return 5 * n_symbols(texts) > n_words(texts)


def shouting(texts: pa.Array) -> np.ndarray:
    """The capitals A to Z are over 60% of the letters."""
    return _count_bytes(texts, _UPPER) > 1.5 * _count_bytes(texts, _LOWER + _LEAD)


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """Words have under 2 or over 15 characters on average. Leave this out for scripts written without spaces."""
    characters = word_chars(texts)
    words = n_words(texts)
    return (characters < 2 * words) | (characters > 15 * words)


def few_letters(texts: pa.Array) -> np.ndarray:
    """ASCII digits and punctuation are over half of the characters in words."""
    return 2 * _count_bytes(texts, _UPPER + _LOWER + _LEAD) < word_chars(texts)


def garbled(texts: pa.Array) -> np.ndarray:
    """Control codes and replacement characters are over 1% of the characters in words."""
    return 100 * (
        _count_bytes(texts, _CONTROL_BYTES)
        + pc.count_substring_regex(texts, "�").to_numpy()
    ) > word_chars(texts)


STANDARD_RULES: Mapping[str, Rule] = {
    rule.__name__: rule
    for rule in (
        too_short,
        repeated_passages,
        repeated_lines,
        symbol_heavy,
        shouting,
        odd_word_length,
        few_letters,
        garbled,
    )
}
