"""Public tokenizers, loaded from a file on the submitting machine and run inside tasks."""

import hashlib
import json
import os
import threading
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    to_binary_array,
    counts_to_offsets,
    iter_chunks,
    expand_segments,
    get_data_and_offsets,
    configure_arrow_batch_size,
)
from counterweight.llm.merges import SHORT_CHARACTERS, PlainWords
from counterweight.llm.words import among

# Gives the ids of some texts end to end, and each text's bounds among them.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

ENCODE_BYTES = 3 * 2**20

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# The characters before which a word ends, and a text on which a tokenizer has to show that it agrees.
_WORD_BOUNDARY_CHARS = ' \n.,;:!?"()+-*=#$%&@'
_PROBE_TEXT = "It's 12, or 3.5: naïve  CAFÉ!\n\nWhy?  Well; I'd say... \n so (a+1)*2=b-3% &c#4$ x@y"
# A larger memo saves no time, as it is hashed again with every chunk.
_MEMO_WORDS = 2**16
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_PER_CHAR_NORMALISERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It travels with the tasks, so executors need no copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` or SentencePiece ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(_LIBRARY_BY_EXTENSION)}, unlike {name}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """Changes whenever the file or the library that reads it does."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @property
    def collapses_white_space(self) -> bool:
        """Whether the tokenizer reads every run of white space as one blank."""
        if self.library != "tokenizers":
            return False
        settings = json.loads(self.content)
        unspaced = all(
            token["content"].split() == [token["content"]]
            for token in settings["added_tokens"]
        )
        return unspaced and _COLLAPSE_WHITE_SPACE in _steps(settings["normalizer"])

    def encoder(self) -> Encoder:
        """Encodes whole texts as the library does, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _flatten_ids(map(model.encode, texts.to_pylist()))
        encode, is_by_word = _load_json_cached(self.content)
        return _CachedWordEncoder(encode).encode if is_by_word else encode


def _load_json_cached(content: bytes) -> tuple[Encoder, bool]:
    """``_load_json``, once per worker. Every task brings its own copy of this module, but the worker's thread stays."""
    kept = vars(threading.current_thread()).setdefault(__name__, {})
    if content not in kept:
        kept.clear()
        kept[content] = _load_json(content)
    return kept[content]


def _load_json(content: bytes) -> tuple[Encoder, bool]:
    """An encoder, and whether it takes single words."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_by_word = _supports_per_word_encoding(tokenizer)
    if is_by_word and (plain := PlainWords.of(tokenizer)):
        return partial(_encode_words, tokenizer, plain), True
    return partial(_encode_each, tokenizer), is_by_word


def _steps(normaliser: dict | None) -> list[dict]:
    return normaliser.get("normalizers", [normaliser]) if normaliser else []


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), [0]
    for some in id_lists:
        ids.extend(some)
        bounds.append(len(ids))
    return np.asarray(ids), np.array(bounds)


def _take_segments(
    ids: np.ndarray, bounds: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The wanted stretches of ``ids`` end to end, and their new bounds."""
    lengths = np.diff(bounds).take(wanted)
    new_bounds = counts_to_offsets(lengths)
    places = np.repeat(bounds.take(wanted) - new_bounds[:-1], lengths)
    places += np.arange(len(places))
    return ids.take(places), new_bounds


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return _flatten_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )


def _encode_words(
    tokenizer: Tokenizer, plain: PlainWords, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """The plain words all at once, and the others one by one."""
    is_plain = plain.among(words)
    ids, bounds = plain.encode(words.filter(is_plain))
    other_ids, other_bounds = _encode_each(tokenizer, words.filter(~is_plain))
    places = (
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )
    return _take_segments(
        np.concatenate((ids, other_ids)),
        np.concatenate((bounds, len(ids) + other_bounds[1:])),
        places,
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Whether no token reaches across the end of a word, so that words can be encoded one by one."""
    added = tokenizer.get_added_tokens_decoder().values()
    if any(
        t.lstrip
        or t.rstrip
        or t.content.isalpha()
        or set(t.content) & set(_WORD_BOUNDARY_CHARS)
        for t in added
    ):
        return False
    steps = _steps(
        None
        if tokenizer.normalizer is None
        else json.loads(tokenizer.normalizer.__getstate__())
    )
    if any(
        step["type"] not in _PER_CHAR_NORMALISERS and step != _COLLAPSE_WHITE_SPACE
        for step in steps
    ):
        return False
    splitter = tokenizer.pre_tokenizer
    if splitter is None or any(
        splitter.pre_tokenize_str(f"a{end}b")[0][1] != (0, 1)
        for end in _WORD_BOUNDARY_CHARS
    ):
        return False
    by_word, _ = _CachedWordEncoder(partial(_encode_each, tokenizer)).encode(
        pa.array([_PROBE_TEXT])
    )
    return (
        by_word.tolist() == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )


class _CachedWordEncoder:
    """Encodes each distinct word once, and assembles texts from the remembered ids."""

    def __init__(self, encode_words: Encoder) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = get_data_and_offsets(texts)
        cuts = _find_word_boundaries(data, text_bounds)
        entries = self._look_up(to_binary_array(data, cuts))
        ids, bounds = _take_segments(self._ids, self._bounds, entries)
        return ids, bounds[np.searchsorted(cuts, text_bounds)]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Each word's entry, made now if need be. A full memo keeps its oldest words, which are the common ones."""
        known = self._words[:_MEMO_WORDS]
        bounds = self._bounds[: _MEMO_WORDS + 1]
        coded = pa.concat_arrays([known, words]).dictionary_encode()
        new_ids, new_bounds = self._encode_words(
            coded.dictionary[len(known) :].cast(pa.string())
        )
        self._words, self._ids = coded.dictionary, np.concatenate(
            (self._ids[: bounds[-1]], new_ids)
        )
        self._bounds = np.concatenate((bounds, bounds[-1] + new_bounds[1:]))
        return coded.indices.to_numpy()[len(known) :]


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """The ends of texts, the starts of white space, and the places between a letter or digit and punctuation."""
    ends = np.flatnonzero(among(data, _WORD_BOUNDARY_CHARS.encode()))
    ends = ends[ends > 1]
    last = data[ends - 1]
    lead = data[ends - 2].astype(np.uint16)
    code = np.where(
        last < 0x80,
        last,
        np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, ord(" ")),
    )
    is_alphanumeric, is_space = (
        np.array(list(map(test, SHORT_CHARACTERS)))
        for test in (str.isalnum, str.isspace)
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[
        ends[np.where(is_space[data[ends]], ~is_space[code], is_alphanumeric[code])]
    ] = is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)


@dataclass(frozen=True)
class TokenFormat:
    """How documents become training tokens: each ends with ``end_id``, and ids are little-endian and unsigned."""

    vocabulary: Vocabulary
    end_id: int
    sequence_length: int = 2048
    id_bytes: int = 4

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.id_bytes not in (2, 4):
            raise ValueError("sequence_length must be positive and id_bytes 2 or 4")

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn batches of ``doc_id`` and ``text`` into the rows of ``token_pieces``."""
        batches = filter(len, batches)
        if (first := next(batches, None)) is None:
            return
        encode = self.vocabulary.encoder()
        for batch in chain([first], batches):
            done = 0
            for texts in iter_chunks(batch["text"], ENCODE_BYTES):
                yield self._pieces(
                    batch["doc_id"].slice(done, len(texts)), *encode(texts)
                )
                done += len(texts)

    def _pieces(
        self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        ids = np.insert(ids, bounds[1:], self.end_id)
        sizes = np.diff(bounds) + 1
        if ids.max() >= 256**self.id_bytes:
            raise ValueError(
                f"Token id {ids.max()} doesn't fit in {self.id_bytes} bytes"
            )
        doc, piece = expand_segments(-(-sizes // self.sequence_length))
        start = piece * self.sequence_length
        length = np.minimum(sizes[doc] - start, self.sequence_length)
        packed = to_binary_array(
            ids.astype(f"<u{self.id_bytes}"), counts_to_offsets(length)
        )
        columns = [doc_ids.take(doc), piece.astype(np.int32), start, length, packed]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_to_pieces(docs: DataFrame, tokens: TokenFormat) -> DataFrame:
    """Encode every row, and cut only those longer than a sequence into full pieces and a rest.

    ``start`` counts the document's ids before the piece. A null or empty text is the end id alone.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_EXPR} AS text"
    ).mapInArrow(tokens.cut, PIECE_SCHEMA)
