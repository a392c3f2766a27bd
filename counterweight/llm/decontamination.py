"""Detect benchmark items in documents with size-partitioned MinHash, then verify them by exact containment.

The Jaccard similarity of a short item and a long document is tiny even when the document contains the entire item.
Items are therefore partitioned by size, and each partition splits documents into windows about as long as its items.
This gives a per-partition lower bound on the probability that an item's MinHash matches that of some window, wherever
its shingles occur in the document. Based on Zhu et al., "LSH Ensemble: Internet-Scale Domain Search", 2016.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    iter_chunks,
    expand_segments,
    configure_arrow_batch_size,
)
from counterweight.llm.minhash import binomial_lower_bound, compute_minhashes
from counterweight.llm.tables import stage_lookup_table
from counterweight.llm.words import Words
from counterweight.operators.relational import salted_join
from counterweight.sources.scratch import stage, stage_with_metrics

# Approximate per-task memory budget for the item index, or for the bitmap filter used when the index is too large.
INDEX_BYTES = 128 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Scripts written without spaces between words. Their characters take at least three bytes in UTF-8.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WINDOW_TO_ITEM_RATIO = 2
_BYTES_PER_MINHASH = 24
_ROW_KEY_EXPR = "struct(bigint(doc_id) AS doc_id, xxhash64({}) AS text_hash) AS row_key"
_ROW_KEY_TYPE = "row_key struct<doc_id: long, text_hash: long>"
_MATCH_SCHEMA = f"{_ROW_KEY_TYPE}, item_id long, n_shingles long, n_shared long"
_SKETCH_SCHEMA = (
    "item_id long, text string, width long, least_size long, keys array<long>"
)


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a document contains an item if it has at least ``percent`` of its distinct word shingles.

    Words are runs of letters and digits, compared after NFKC normalization and case folding; in scripts without spaces,
    each character is a word. An item shorter than a shingle must occur as an exact phrase, even if it is a single word.
    The false negative rate for a document exactly at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words positive"
            )

    @property
    def agreement_chance(self) -> float:
        """Lower bound on MinHash collision probability: c / (q + w) for c of q shingles present and window size w."""
        return self.percent / 100 / (1 + _WINDOW_TO_ITEM_RATIO)

    @property
    def n_hashes(self) -> int:
        """Number of hash functions: enough to require several collisions, which one shared shingle rarely causes."""
        return math.ceil(1.4 * math.log(self.miss_rate, 1 - self.agreement_chance))

    @property
    def n_agreements(self) -> int:
        """Minimum number of MinHash collisions for a document and an item to become a candidate pair."""
        return binomial_lower_bound(
            self.n_hashes, self.agreement_chance, self.miss_rate
        )


def _fold(texts: Sequence[str]) -> pa.Array:
    """NFKC-normalize and case-fold texts, and convert all word separators to ASCII."""
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).casefold().encode() for text in texts]
    ).view(pa.string())
    if (np.frombuffer(normalized.buffers()[2], np.uint8) >= 0xE0).any():
        normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    return pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _shingle_set(normalized: pa.Scalar, width: int) -> set[tuple[bytes, ...]]:
    words = normalized.as_buffer().to_pybytes().translate(_SEPARATORS_TO_SPACES).split()
    return set(zip(*(words[shift:] for shift in range(width))))


def sketch_items(
    items: pa.RecordBatch, rule: ContainmentRule
) -> Iterator[pa.RecordBatch]:
    """Yield each item's normalized text, partition and MinHash ``keys``, skipping items without words.

    Each key packs a hash function index and its MinHash value. A partition holds items with the same shingle ``width``
    and a distinct shingle count in ``[least_size, 2 * least_size)``.
    """
    normalized = _fold(items["text"].to_pylist())
    rows_by_partition = defaultdict(list)
    for row, n_words in enumerate(Words(normalized, _SEPARATORS).counts.tolist()):
        if width := min(n_words, rule.shingle_words):
            rows_by_partition[
                width, 1 << len(_shingle_set(normalized[row], width)).bit_length() - 1
            ].append(row)
    for (width, least_size), rows in rows_by_partition.items():
        shingles, offsets = Words(texts := normalized.take(rows), _SEPARATORS).shingles(
            width
        )
        keys = (
            np.arange(rule.n_hashes) << 32
            | compute_minhashes(shingles, offsets[:-1], rule.n_hashes).T
        )
        partition = {
            "width": [width] * len(rows),
            "least_size": [least_size] * len(rows),
        }
        yield pa.record_batch(
            {
                "item_id": items["item_id"].take(rows),
                "text": texts,
                **partition,
                "keys": list(keys),
            }
        )


def _bitmap_positions(
    minhashes: np.ndarray, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte index and bit mask of each MinHash. The values are always odd, so the lowest bit is ignored."""
    return minhashes >> 4 & (n_bytes - 1), 1 << (minhashes.astype(np.uint8) >> 1 & 7)


def _window_keys(
    shingles: np.ndarray,
    offsets: np.ndarray,
    least_size: int,
    n_hashes: int,
    bitmap: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and key of each window MinHash that passes the bitmap filter. Very few pass."""
    window_size = _WINDOW_TO_ITEM_RATIO * least_size
    doc_idx, window_idx = expand_segments(-(-np.diff(offsets) // window_size))
    minhashes = compute_minhashes(
        shingles, offsets[doc_idx] + window_idx * window_size, n_hashes
    ).ravel()
    byte_idx, bit_mask = _bitmap_positions(minhashes, len(bitmap))
    hits = np.flatnonzero(bitmap.take(byte_idx) & bit_mask > 0)
    hash_idx, hit_windows = np.divmod(hits, len(doc_idx))
    return doc_idx[hit_windows], hash_idx << 32 | minhashes[hits]


class _PartitionIndex:
    """Inverted index from MinHash key to the items of one size partition."""

    def __init__(
        self, items: pa.Table, width: int, least_size: int, rule: ContainmentRule
    ) -> None:
        self.ids = items["item_id"].to_pylist()
        self.texts = items["text"].combine_chunks()
        self.width, self._least_size = width, least_size
        self._n_hashes = rule.n_hashes
        self._needed = rule.n_agreements
        keys = pc.list_flatten(items["keys"]).to_numpy()
        order = np.argsort(keys)
        self._items = (order // rule.n_hashes).astype(np.int32)
        self._keys, starts = np.unique(keys[order], return_index=True)
        self._bounds = np.append(starts, len(keys)).astype(np.int32)
        self._present = np.zeros(
            max(4 << len(self._keys).bit_length(), 2**17), np.uint8
        )
        np.bitwise_or.at(
            self._present,
            *_bitmap_positions(keys.astype(np.uint32), len(self._present)),
        )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (document, item) index pairs with enough MinHash collisions, ordered by document."""
        doc_idx, keys = _window_keys(
            shingles, offsets, self._least_size, self._n_hashes, self._present
        )
        key_idx = np.searchsorted(self._keys[:-1], keys)
        collisions = (doc_idx * len(self._keys) + key_idx)[self._keys[key_idx] == keys]
        doc_idx, key_idx = np.divmod(np.unique(collisions), len(self._keys))
        hit_idx, posting_idx = expand_segments(
            self._bounds[key_idx + 1] - self._bounds[key_idx]
        )
        pairs = (
            doc_idx[hit_idx] * len(self.ids)
            + self._items[self._bounds[key_idx[hit_idx]] + posting_idx]
        )
        pairs, n_collisions = np.unique(pairs, return_counts=True)
        return (
            divmod(pair, len(self.ids))
            for pair in pairs[n_collisions >= self._needed].tolist()
        )


class ItemIndex:
    """Index over the ``sketch_items`` output for a benchmark that fits in memory."""

    def __init__(self, sketches: pa.Table, rule: ContainmentRule) -> None:
        self._percent, self.partitions = rule.percent, []
        for width, size in sorted(
            set(zip(sketches["width"].to_pylist(), sketches["least_size"].to_pylist()))
        ):
            items = sketches.filter(
                (pc.field("width") == width) & (pc.field("least_size") == size)
            )
            self.partitions.append(_PartitionIndex(items, width, size, rule))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, item_id, n_shingles, n_shared)`` for every item contained in a text."""
        normalized = _fold(texts.to_pylist())
        get_shingles = cache(Words(normalized, _SEPARATORS).shingles)
        get_shingle_set = cache(lambda row, width: _shingle_set(normalized[row], width))
        for partition in self.partitions:
            for row, item_idx in partition.candidates(*get_shingles(partition.width)):
                item_shingles = _shingle_set(partition.texts[item_idx], partition.width)
                n_shared = len(item_shingles & get_shingle_set(row, partition.width))
                if 100 * n_shared >= self._percent * len(item_shingles):
                    yield row, partition.ids[item_idx], len(item_shingles), n_shared


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per match, with ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared`` and ``containment``.

    ``benchmark`` has ``item_id`` and ``text`` columns and is sketched on the executors. If its index fits in
    ``index_bytes``, the documents are scanned once without a shuffle. Otherwise the sketches are joined to the
    documents' MinHashes, and a second scan verifies the candidates.

    Texts are never truncated. Null texts and texts without letters or digits match nothing. Null IDs are preserved,
    benchmark items are deduplicated, duplicate documents each produce their own rows, and other columns are ignored.
    If either input is empty, the result is empty.
    """
    return _find_matches(docs, benchmark, rule, index_bytes).selectExpr(
        "row_key.doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    contaminated_keys = stage_lookup_table(
        _find_matches(docs, benchmark, rule, INDEX_BYTES).select("row_key").distinct()
    )
    keyed_docs = docs.selectExpr(
        _ROW_KEY_EXPR.format(CLEAN_TEXT_EXPR), "struct(*) AS given"
    )
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("given.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule, index_bytes: int
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.selectExpr("doc_id", f"{CLEAN_TEXT_EXPR} AS text").selectExpr(
        _ROW_KEY_EXPR.format("text"), "text"
    )
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{CLEAN_TEXT_EXPR} AS text"
    ).distinct()

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sketched
            for batch in filter(len, batches)
            for sketched in sketch_items(batch, rule)
        )

    sketches, metrics = stage_with_metrics(
        items.mapInArrow(sketch_batches, _SKETCH_SCHEMA),
        n_bytes=f"coalesce(sum(octet_length(text) + {_BYTES_PER_MINHASH * rule.n_hashes}L), 0)",
    )
    if metrics["n_bytes"] <= index_bytes:
        return stage(_search_with_broadcast(texts, sketches, rule))
    numbered = stage(
        sketches.selectExpr("*", "monotonically_increasing_id() AS item_no")
    )
    return stage(
        _verify_candidates(
            texts,
            _find_candidate_pairs(texts, numbered, rule, index_bytes),
            numbered,
            rule,
        )
    )


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield row keys and texts in chunks of a few hundred kilobytes."""
    for batch in filter(len, batches):
        offset = 0
        for chunk in iter_chunks(batch["text"], 2**18):
            yield batch["row_key"].slice(offset, len(chunk)), chunk
            offset += len(chunk)


def _to_match_batches(
    row_keys: pa.Array, matches: Iterable[tuple[int, int, int, int]]
) -> Iterator[pa.RecordBatch]:
    if matches := list(matches):
        rows, *match_columns = (
            pa.array(column, pa.int64()) for column in zip(*matches)
        )
        yield pa.record_batch(
            [row_keys.take(rows), *match_columns],
            ["row_key", "item_id", "n_shingles", "n_shared"],
        )


def _search_with_broadcast(
    texts: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    # Spark broadcasts large closures automatically. Unlike a broadcast variable, a closure also ships the index's code.
    index = ItemIndex(sketches.toArrow(), rule)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_keys, chunk in _iter_text_chunks(batches):
            yield from _to_match_batches(row_keys, index.search(chunk))

    return texts.mapInArrow(search_batches, _MATCH_SCHEMA)


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, rule: ContainmentRule, index_bytes: int
) -> DataFrame:
    """Return candidate ``(row_key, item_no)`` pairs. A fixed-size bitmap drops most MinHashes before the shuffle."""
    partitions = [
        tuple(row)
        for row in sketches.select("width", "least_size").distinct().collect()
    ]
    item_keys = sketches.selectExpr(
        "item_no", "width", "least_size", "explode(keys) AS key"
    )
    bitmap = np.zeros(1 << (index_bytes // 64).bit_length(), "<i8")
    positions = item_keys.selectExpr(
        f"shiftright(key & {2**32 - 1}, 1) % {64 * len(bitmap)} AS place"
    )
    bitmasks = (
        positions.groupBy(*exprs("place div 64"))
        .agg(*exprs("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def probe_bitmap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_keys, chunk in _iter_text_chunks(batches):
            get_shingles = cache(Words(_fold(chunk.to_pylist()), _SEPARATORS).shingles)
            for width, size in partitions:
                rows, keys = np.unique(
                    _window_keys(
                        *get_shingles(width), size, rule.n_hashes, bitmap_bc.value
                    ),
                    axis=1,
                )
                partition = {
                    "width": np.full(len(rows), width),
                    "least_size": np.full(len(rows), size),
                }
                yield pa.record_batch(
                    {"row_key": row_keys.take(rows), **partition, "key": keys}
                )

    doc_keys = stage(
        texts.mapInArrow(
            probe_bitmap, f"{_ROW_KEY_TYPE}, width long, least_size long, key long"
        )
    )
    collisions = salted_join(
        doc_keys, item_keys, ["width", "least_size", "key"], "row_key"
    )
    return stage(
        collisions.groupBy("row_key", "item_no")
        .count()
        .filter(f"count >= {rule.n_agreements}")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    items = salted_join(
        candidates, sketches.withColumnRenamed("text", "item"), ["item_no"], "row_key"
    )

    def iter_matches(pairs: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        get_shingle_set = lru_cache(rule.shingle_words)(
            lambda text, width: _shingle_set(_fold([text])[0], width)
        )
        for row, pair in enumerate(
            pairs.select(["text", "width", "item_id"]).to_pylist()
        ):
            item_shingles = _shingle_set(pairs["item"][row], pair["width"])
            n_shared = len(item_shingles & get_shingle_set(pair["text"], pair["width"]))
            if 100 * n_shared >= rule.percent * len(item_shingles):
                yield row, pair["item_id"], len(item_shingles), n_shared

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            matches
            for pairs in batches
            for matches in _to_match_batches(pairs["row_key"], iter_matches(pairs))
        )

    candidate_lookup = stage_lookup_table(
        items.select("row_key", "item_id", "item", "width")
    )
    return texts.join(candidate_lookup, "row_key").mapInArrow(
        verify_batches, _MATCH_SCHEMA
    )
