"""Find connected components of matching rows within groups of any size, without materializing all pairs.

Each task processes a bounded block of a group and returns only a spanning forest of its matches. Large groups are
hash-partitioned into blocks, with a few members of each block replicated to another, so a group of near-duplicates
is connected in linear time. Members left outside their group's largest component are then compared against all of
its blocks, so no link is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.llm.batches import group_sorted_batches
from counterweight.llm.components import connected_components
from counterweight.llm.tables import stage_narrow
from counterweight.operators.relational import proportional_salted_join, spread

# Given a row index and candidate row indices within one block, returns a mask of the candidates that match the row.
MatchFn = Callable[[int, np.ndarray], np.ndarray]

_VISITING_ROWS_PER_BLOCK = 16
_SECOND_PASS_SCALE = 4
# Maximum rounds of linking the likeliest matches first, so more members can be pruned before the all-blocks comparison.
_SHORTCUTS = 3


@dataclass(frozen=True)
class BlockConfig:
    """Block size limits. These affect performance but never the result.

    Attributes:
        rows, n_bytes: Approximate maximum size of one block.
        copies: If members would be replicated to more blocks than this, those that can't link are pruned first.
    """

    rows: int = 128
    n_bytes: int = 2**19
    copies: int = 16


def spanning_links(labels: np.ndarray, match_fn: MatchFn) -> Iterator[tuple[int, int]]:
    """Yield an edge from each label to the smallest reachable label. Already connected rows are never compared."""
    unvisited = np.argsort(labels)
    while len(unvisited) > 1:
        root = int(labels[unvisited[0]])
        is_connected = labels[unvisited] == root
        frontier, unvisited = unvisited[is_connected].tolist(), unvisited[~is_connected]
        while frontier and len(unvisited):
            if matched_labels := set(
                labels[unvisited[match_fn(frontier.pop(), unvisited)]].tolist()
            ):
                is_connected = np.array(
                    [label in matched_labels for label in labels[unvisited].tolist()]
                )
                frontier += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
                yield from ((label, root) for label in matched_labels)


@dataclass(frozen=True)
class GroupLinker:
    """Links members within each group using a match function that runs on the executors.

    Attributes:
        payload: The columns that ``matcher`` reads, keyed by ``node``.
        matcher: Builds the match function for a block of payload rows.
        may_link_outside: Candidate filter over rows of ``group``, ``node`` and ``component``. Must return at least
            every group and node with a relevant link to another component of that group, along with a small ``tile``
            likely to contain that link, or null.
    """

    payload: DataFrame
    matcher: Callable[[pa.RecordBatch], MatchFn]
    may_link_outside: Callable[[DataFrame], DataFrame]
    blocks: BlockConfig

    def components(
        self, members: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Return the connected components of ``known`` links and links among ``group``, ``node``, ``n_bytes`` rows."""
        capacity = self.blocks.n_bytes
        members = members.selectExpr(
            "group",
            "node",
            f"greatest(least(n_bytes, {capacity // 4}), {capacity // self.blocks.rows}) AS weight",
        )
        fingerprint = (
            "min(node) AS low",
            "max(node) AS high",
            "bit_xor(xxhash64(node)) AS who",
            "sum(weight) AS total",
        )
        group_stats = (
            members.groupBy("group")
            .agg(*exprs(*fingerprint, "count(*) AS key_rows"))
            .filter("low < high")
        )
        # Deduplicate groups with identical membership so each is processed only once.
        is_first = (
            "group = min(group) OVER (PARTITION BY low, high, who, total) AS is_first"
        )
        groups = stage_narrow(
            group_stats.selectExpr(
                "group", "key_rows", f"ceil(total / {capacity}) AS n_blocks", is_first
            )
        )
        sized_members = stage_narrow(
            proportional_salted_join(members, groups, "group", "node")
            .filter("is_first")
            .drop("is_first")
        )
        primary_tile, replica_tile = (
            f"xxhash64(group, pmod(xxhash64(group, node, {seed}), n_blocks))"
            for seed in (1, 2)
        )
        is_replicated = f"pmod(xxhash64(group, node), {capacity}) < {_VISITING_ROWS_PER_BLOCK} * weight"
        tiles = f"array_distinct(array({primary_tile}, IF({is_replicated}, {replica_tile}, {primary_tile}))) AS tiles"
        links = self._link(sized_members.selectExpr("node", "node AS component", tiles))
        components = connected_components(
            links if known is None else links.unionByName(known)
        )
        multi_block_members = sized_members.filter("n_blocks > 1")
        return (
            components
            if multi_block_members.isEmpty()
            else self._settle(multi_block_members, components)
        )

    def _settle(
        self, members: DataFrame, components: DataFrame, rounds_left: int = _SHORTCUTS
    ) -> DataFrame:
        """Add links between members of the same group that have not yet been compared or connected."""
        labelled = members.join(components, "node", "left")
        labelled = stage_narrow(
            labelled.selectExpr(
                "group", "node", "weight", "coalesce(component, node) component"
            )
        )
        unresolved, n_copies = self._unsettled(labelled)
        if n_copies > self.blocks.copies:
            candidates = stage_narrow(
                labelled.join(self.may_link_outside(unresolved), ["group", "node"])
            )
            unresolved, n_copies = self._unsettled(candidates)
        if n_copies > self.blocks.copies and rounds_left:
            likely_tiles = unresolved.filter("tile IS NOT NULL").selectExpr(
                "node", "component", "array(tile) AS tiles"
            )
            if (links := stage_narrow(self._link(likely_tiles.distinct()))).count():
                return self._settle(
                    candidates.drop("component"),
                    connected_components(components.unionByName(links)),
                    rounds_left - 1,
                )
        if not n_copies:
            return components
        member_hash = "xxhash64(group, node)"
        assignments = unresolved.selectExpr(
            "*",
            f"IF(component = core, n_outer + pmod({member_hash}, n_core), pmod({member_hash}, n_outer)) AS block",
            "sequence(0, IF(component = core, n_outer, n_outer + n_core) - 1) AS partners",
        )
        tiles = "transform(partners, other -> xxhash64(group, least(block, other), greatest(block, other))) AS tiles"
        links = stage_narrow(
            self._link(assignments.selectExpr("node", "component", tiles))
        )
        return (
            connected_components(components.unionByName(links))
            if links.count()
            else components
        )

    def _unsettled(self, labelled: DataFrame) -> tuple[DataFrame, int]:
        """Return members of multi-component groups, and the maximum block count outside a group's largest component."""
        capacity = _SECOND_PASS_SCALE * self.blocks.n_bytes
        component_sizes = labelled.groupBy("group", "component").agg(
            *exprs("sum(weight) AS share", "count(*) AS n")
        )
        groups = component_sizes.groupBy("group").agg(
            *exprs(
                "max_by(component, struct(share, component)) AS core",
                f"ceil(max(share) / {capacity}) AS n_core",
                f"ceil((sum(share) - max(share)) / {capacity}) AS n_outer",
                "sum(n) AS key_rows",
            )
        )
        groups = stage_narrow(groups)
        unresolved = stage_narrow(
            proportional_salted_join(labelled, groups, "group", "node").filter(
                "n_outer > 0"
            )
        )
        return unresolved, groups.selectExpr("coalesce(max(n_outer), 0)").first()[0]

    def _link(self, assignments: DataFrame) -> DataFrame:
        """Shuffle each member's payload to its ``tiles`` and link the matching components within each tile."""
        matcher = self.matcher

        def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = group_sorted_batches(batches, "tile")
            links = (
                link
                for tile in tiles
                for link in spanning_links(tile["component"].to_numpy(), matcher(tile))
            )
            for chunk in batched(links, 10_000):
                yield pa.record_batch(list(zip(*set(chunk))), ["node", "component"])

        rows = assignments.join(self.payload, "node").selectExpr(
            "* EXCEPT (node, tiles)", "explode(tiles) AS tile"
        )
        return (
            spread(rows, "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(link_tiles, "node long, component long")
        )
