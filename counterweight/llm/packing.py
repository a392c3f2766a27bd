"""Best-fit-decreasing bin packing of documents into training sequences, so that short documents are never split.

Pieces of equal length are interchangeable under best fit, as are bins with equal remaining capacity. The algorithm
can therefore run on the length histogram, placing a run of equal pieces at each step. The result matches a single
best-fit pass over the whole corpus, with no efficiency lost to sharding. Based on Ding et al., "Fewer Truncations
Improve Language Modeling", 2024.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.operators.ranking import add_sorted_index
from counterweight.sources.scratch import stage


class BinCapacityTree:
    """A segment tree in which each node stores the maximum remaining capacity of the open bins in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Add a range of open bins that each have ``free_space`` remaining."""
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the least free space that still fits ``length``, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


class Placement(NamedTuple):
    """Assigns ``n_pieces`` pieces starting at ``first_rank`` to bins starting at ``first_bin``, ``per_bin`` to each."""

    length: int
    first_rank: int
    n_pieces: int
    first_bin: int
    per_bin: int
    first_offset: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place pieces in descending length order, each in the best-fitting open bin or else in a new one.

    Each length adds at most two bin ranges, and each step either at least halves a range's free space or exhausts a
    length. This gives O(capacity log capacity) placements, regardless of the number of pieces.
    """
    open_bins = BinCapacityTree(capacity)
    rank = 0
    n_bins = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            new_bins = range(
                n_bins, n_bins + max(n_remaining // (capacity // length), 1)
            )
            free_space, bins = open_bins.take_tightest(length) or (capacity, new_bins)
            per_bin = min(free_space // length, n_remaining)
            n_used = min(len(bins), n_remaining // per_bin)
            yield Placement(
                length,
                rank,
                n_used * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space, bins[n_used:])
            open_bins.add(free_space - per_bin * length, bins[:n_used])
            n_remaining = n_remaining - n_used * per_bin
            rank = rank + n_used * per_bin
            n_bins = max(n_bins, bins.stop)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row from ``tokenize_to_pieces`` a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Ties in length are broken by id, nulls first, so the layout doesn't depend on
    partitioning. Duplicate rows are each packed. Rows without a positive length are dropped, and empty input
    returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").filter("length > 0")
    columns = (
        "doc_id",
        "piece",
        "length",
        "-length AS longest_first",
        "monotonically_increasing_id() AS address",
    )
    staged = stage(pieces.selectExpr(*columns, "struct(*) AS given"))
    histogram = dict(
        staged.groupBy(*exprs(f"least(length, {capacity + 1})")).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity}"
        )
    placements = [
        placement._asdict() for placement in best_fit_decreasing(histogram, capacity)
    ]
    plan = pa.Table.from_pylist(
        placements, pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    )
    ranked = add_sorted_index(
        staged.drop("given"), ["longest_first", "doc_id", "piece", "address"], "rank"
    )
    assignments = (
        ranked.join(
            pieces.sparkSession.createDataFrame(plan).hint("broadcast"), "length"
        )
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "address",
            "first_bin + (rank - first_rank) div per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )
    return (
        staged.select("address", "given")
        .join(assignments, "address")
        .select("given.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    parts = packed.groupBy("sequence_id").agg(
        *exprs(
            "sort_array(collect_list(struct(offset, doc_id, length, hex(ids) AS ids))) AS parts"
        )
    )
    return parts.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        "unhex(array_join(parts.ids, '')) AS ids",
    )
