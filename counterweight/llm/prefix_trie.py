"""Build a trie of shared conversation prefixes to measure how much work a prefix cache or tree attention would save.

Each conversation is encoded as a *path* of 128-bit turn digests, so no text is shuffled. Once paths are sorted, the
members of any node are contiguous. Within each bounded block, adjacent paths are linked at the depth of their longest
common prefix (LCP), and union-find runs over those edges, deepest first; every merge is a branching node.

Only nodes on a block's first and last path (its *spines*) can have members in other blocks. All other nodes are
finalized locally and aggregated into totals on the two spines. Spine nodes are themselves weighted paths, so the same
step is repeated to merge them across block boundaries until the remainder fits in one block.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from counterweight.llm.batches import rows_to_batches, configure_arrow_batch_size
from counterweight.llm.conversations import CLEAN_TURNS_EXPR
from counterweight.operators.relational import broadcast_or_salted_join
from counterweight.sources.scratch import stage

BLOCK_PATHS = 2048
WORD_COUNT_EXPR = r"regexp_count(turn.text, r'[^\x20\x09-\x0D]+')"

_ID_BYTES = 16


class _NodeRow(NamedTuple):
    """A finalized node or, if ``path`` is set, an open node that a later pass will merge."""

    conv_id: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    path: bytes | None = None
    tokens: list[int] | None = None
    depth: int | None = None
    node_id: bytes | None = None
    parent_id: bytes | None = None
    parent_conv_id: int | None = None


_OPEN_NODE_COLUMNS = _NodeRow._fields[:8]
_COLUMN_TYPES = {
    "path": pa.binary(),
    "tokens": pa.list_(pa.int64()),
    "node_id": pa.binary(),
    "parent_id": pa.binary(),
}
_NODE_SCHEMA = pa.schema(
    (name, _COLUMN_TYPES.get(name, pa.int64())) for name in _NodeRow._fields
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, rooted at the empty prefix at depth 0.

    Attributes:
        nodes: One row per node, with its smallest member ``conv_id``, ``depth``, ``parent_conv_id``, member count
            ``n_convs``, ``n_children``, subtree totals ``n_leaves`` and ``saved_tokens``, the count ``n_ends`` of
            members that end there, and ``node_id`` and ``parent_id``, which depend only on the turns. A node saves
            the tokens of its last turn once for each member after the first.
        ends: Maps each ``conv_id`` to the ``node_id`` where it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    token_count_expr: str = WORD_COUNT_EXPR,
    block_paths: int = BLOCK_PATHS,
) -> PrefixTrie:
    """Build the prefix trie for conversations in the format returned by ``collect_turns``.

    ``token_count_expr`` is a SQL expression for the size of a ``turn``. Turns are equal if their role and full text
    match, with nulls treated as empty. A conversation with empty or null turns ends at the root, one with a null id is
    excluded, and duplicate rows count as separate members. Other columns are ignored. Empty input produces no nodes,
    not even a root.
    """
    if block_paths < 1:
        raise ValueError(f"block_paths must be at least 1, not {block_paths}")
    digests = f"transform(turns, turn -> {_hex_id("concat(length(turn.role), ':', turn.role, turn.text)")})"
    paths = stage(
        conversations.where("conv_id IS NOT NULL")
        .selectExpr("bigint(conv_id) AS conv_id", f"{CLEAN_TURNS_EXPR} AS turns")
        .selectExpr(
            "conv_id",
            f"unhex(array_join({digests}, '')) AS path",
            f"transform(turns, turn -> bigint({token_count_expr})) tokens",
        )
    )
    initial_counts = (
        "1L AS n_convs",
        "1L AS n_ends",
        "0L AS n_children",
        "0L AS n_leaves",
        "0L AS saved_tokens",
    )
    levels = list(_merge_levels(paths.selectExpr("*", *initial_counts), block_paths))
    metric_columns = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
    nodes = _resolve_parents(levels).select(
        "conv_id", "depth", "parent_conv_id", *metric_columns, "node_id", "parent_id"
    )
    return PrefixTrie(
        nodes, paths.selectExpr("conv_id", f"unhex({_hex_id('path')}) AS node_id")
    )


def _hex_id(value_expr: str) -> str:
    return f"left(sha2({value_expr}, 256), {2 * _ID_BYTES})"


def _merge_levels(pending: DataFrame, block_paths: int) -> Iterator[DataFrame]:
    """Yield the nodes finalized by each pass. The block size doubles each pass, so spines of any length eventually fit."""
    is_last = False
    while not is_last:
        is_last = pending.count() <= block_paths
        partitioned = (
            pending.coalesce(1)
            if is_last
            else pending.repartitionByRange("path", "conv_id")
        )
        merge = partial(_merge_blocks, block_paths=block_paths, is_last=is_last)
        ordered = partitioned.sortWithinPartitions("path").select(*_OPEN_NODE_COLUMNS)
        level = stage(ordered.mapInArrow(merge, from_arrow_schema(_NODE_SCHEMA)))
        yield level.where("path IS NULL").drop("path", "tokens")
        pending = level.where("path IS NOT NULL")
        block_paths = 2 * block_paths


def _resolve_parents(levels: list[DataFrame]) -> DataFrame:
    """Union all levels, filling in ``parent_conv_id`` where the parent was finalized by a later pass."""
    nodes = reduce(DataFrame.union, levels)
    if len(levels) == 1:
        return nodes
    is_orphan = "depth > 0 AND parent_conv_id IS NULL"
    parents = reduce(DataFrame.union, levels[1:]).selectExpr(
        "hex(node_id) AS parent", "conv_id AS parent_conv_id"
    )
    orphans = nodes.where(is_orphan).selectExpr(
        "* EXCEPT (parent_conv_id)", "hex(parent_id) AS parent"
    )
    resolved = broadcast_or_salted_join(orphans, parents, ["parent"], "node_id").drop(
        "parent"
    )
    return nodes.where(f"NOT ({is_orphan})").unionByName(resolved)


def _merge_blocks(
    batches: Iterable[pa.RecordBatch], block_paths: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    nodes = (
        _Node(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    rows = (
        row
        for block in batched(nodes, block_paths)
        for row in _merge_block(block, is_last)
    )
    return rows_to_batches(rows, _NODE_SCHEMA)


@dataclass(slots=True)
class _Node:
    """The subtree root of a union-find component, with totals for members ending here and finalized subtrees below."""

    conv_id: int | None
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    path: bytes
    tokens: list[int]
    on_spine: bool = False
    children: list[_NodeRow] = field(default_factory=list)

    def absorb(self, other: "_Node") -> None:
        """Merge another partial aggregate of the same node into this one."""
        self.conv_id = min(
            (node.conv_id for node in (self, other) if node.n_convs), default=None
        )
        self.n_convs += other.n_convs
        self.n_ends += other.n_ends
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.on_spine |= other.on_spine
        self.children += other.children

    def raised(self, depth: int, out: list[_NodeRow]) -> "_Node":
        """Return the ancestor at ``depth``, emitting this node to ``out`` as nothing else in the block can merge into it."""
        if depth == len(self.tokens):
            return self
        path = self.path[: depth * _ID_BYTES]
        tokens = self.tokens[:depth]
        if self.on_spine:
            out += self.children
            out += (
                [_NodeRow(*(getattr(self, name) for name in _OPEN_NODE_COLUMNS))]
                if self.n_convs
                else []
            )
            return _Node(None, 0, 0, 0, 0, 0, path, tokens, on_spine=True)
        *descendants, child = self._chain(depth + 1)
        out += (
            row._replace(parent_conv_id=self.conv_id)
            for row in (*self.children, *descendants)
        )
        return _Node(
            self.conv_id,
            self.n_convs,
            0,
            1,
            child.n_leaves,
            child.saved_tokens,
            path,
            tokens,
            children=[child],
        )

    def _chain(self, min_depth: int) -> Iterator[_NodeRow]:
        """Yield rows for this node and its ancestors up to ``min_depth``, which all have the same members."""
        ids = _prefix_ids(self.path, max(min_depth - 1, 0))
        saved_tokens = self.saved_tokens
        for depth in range(len(self.tokens), min_depth - 1, -1):
            saved_tokens += (self.n_convs - 1) * self.tokens[depth - 1] if depth else 0
            n_ends, n_children = (
                (self.n_ends, self.n_children) if depth == len(self.tokens) else (0, 1)
            )
            totals = (
                self.conv_id,
                self.n_convs,
                n_ends,
                n_children,
                max(self.n_leaves, 1),
                saved_tokens,
            )
            yield _NodeRow(
                *totals, depth=depth, node_id=ids[depth], parent_id=ids.get(depth - 1)
            )


def _merge_block(block: Sequence[_Node], is_only_block: bool) -> list[_NodeRow]:
    """Run union-find over edges between adjacent paths, deepest first. Spines stay open unless ``is_only_block``."""
    block[0].on_spine = block[-1].on_spine = not is_only_block
    subtrees = list(block)
    parents = list(range(len(block)))
    sizes = [1] * len(block)
    out = []

    def find(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    edges = (
        (_count_shared_turns(left.path, right.path), index)
        for index, (left, right) in enumerate(pairwise(block))
    )
    for depth, index in sorted(edges, reverse=True):
        small, large = sorted((find(index), find(index + 1)), key=sizes.__getitem__)
        subtrees[large] = subtrees[large].raised(depth, out)
        subtrees[large].absorb(subtrees[small].raised(depth, out))
        parents[small] = large
        sizes[large] += sizes[small]
    virtual_root = subtrees[find(0)].raised(-1, out)
    return out + virtual_root.children


def _count_shared_turns(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = (
        i
        for i in range(0, size, _ID_BYTES)
        if left[i : i + _ID_BYTES] != right[i : i + _ID_BYTES]
    )
    return next(mismatches, size) // _ID_BYTES


def _prefix_ids(path: bytes, first_depth: int) -> dict[int, bytes]:
    """Return the node id of each prefix of ``path`` from ``first_depth`` onward, hashing each byte only once."""
    hasher = hashlib.sha256(path[: first_depth * _ID_BYTES])
    ids = {}
    for depth in range(first_depth, len(path) // _ID_BYTES + 1):
        ids[depth] = hasher.digest()[:_ID_BYTES]
        hasher.update(path[depth * _ID_BYTES : (depth + 1) * _ID_BYTES])
    return ids


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node_id`` of ``PrefixTrie.ends``: the hash of its ascending, comma-joined ids.

    Ids are range-partitioned, sorted and serialized across the cluster, even for a skewed node where most
    conversations end. SHA-256 can't be parallelized, so the serialized chunks are then streamed through it in order,
    without ever being collected.
    """
    schema = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})
    chunk_schema = pa.schema(
        [*schema, ("first", pa.int64()), ("last", pa.int64()), ("piece", pa.binary())]
    )

    def hash_or_serialize_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            nodes = [
                (node_id, list(ids))
                for node_id, ids in _group_by_node([batch], "conv_id")
            ]
            for index, (node_id, ids) in enumerate(nodes):
                chunk = ",".join(map(str, ids)).encode()
                # Only the first and last node of a batch can span batch boundaries.
                if 0 < index < len(nodes) - 1:
                    yield node_id, hashlib.sha256(chunk).hexdigest(), None, None, None
                else:
                    yield node_id, None, ids[0], ids[-1], chunk

    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        for node_id, chunks in _group_by_node(batches, "piece"):
            hasher = hashlib.sha256(next(chunks))
            for chunk in chunks:
                hasher.update(b"," + chunk)
            yield node_id, hasher.hexdigest()

    configure_arrow_batch_size(ends.sparkSession)
    sorted_ends = ends.repartitionByRange("node_id", "conv_id").sortWithinPartitions(
        "node_id", "conv_id"
    )
    rows = stage(
        sorted_ends.mapInArrow(
            lambda batches: rows_to_batches(
                hash_or_serialize_ids(batches),
                chunk_schema,
                lambda row: len(row[-1] or b""),
            ),
            from_arrow_schema(chunk_schema),
        )
    )
    sorted_chunks = (
        rows.where("piece IS NOT NULL")
        .repartition("node_id")
        .sortWithinPartitions("node_id", "first", "last")
    )
    streamed_digests = sorted_chunks.mapInArrow(
        lambda batches: rows_to_batches(hash_chunks(batches), schema),
        from_arrow_schema(schema),
    )
    return rows.where("piece IS NULL").select(*schema.names).union(streamed_digests)


def _group_by_node(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[bytes, Iterator]]:
    """Yield each ``node_id`` with its values of ``column``. The batches must be sorted by ``node_id``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["node_id"].to_pylist(), batch[column].to_pylist())
    )
    return (
        (node_id, map(itemgetter(1), group))
        for node_id, group in groupby(rows, itemgetter(0))
    )
