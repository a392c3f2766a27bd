"""Near-duplicate detection using b-bit MinHash, verified against full shingle sets.

1. Sketch all texts in one pass. Texts with identical shingle sets are deduplicated to one representative.
2. Compare representatives that share an LSH band by their packed signatures (a few dozen bytes each). Those whose
   estimated similarity could meet the threshold form candidate clusters.
3. Fetch only the candidates' texts and link them by exact Jaccard similarity.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from counterweight.functions.sql import exprs
from counterweight.llm.batches import (
    CLEAN_TEXT_EXPR,
    to_binary_array,
    iter_chunks,
    get_data_and_offsets,
    configure_arrow_batch_size,
)
from counterweight.llm.linking import BlockConfig, GroupLinker, MatchFn
from counterweight.llm.minhash import BBitMinHash
from counterweight.llm.tables import stage_lookup_table, stage_narrow
from counterweight.llm.words import Words
from counterweight.operators.relational import (
    ROWS_PER_SALT,
    proportional_salted_join,
    salted_join,
)
from counterweight.sources.scratch import stage

# A shingle is rare if it occurs in at most this many texts.
_RARE_SHINGLE_MAX_FREQUENCY = 32


@dataclass(frozen=True)
class SimilarityRule:
    """Defines near-duplicates as texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words has a single shingle containing all of them.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 2

    @cached_property
    def minhash(self) -> BBitMinHash:
        """MinHash configured for this similarity threshold."""
        return BBitMinHash(self.percent / 100, self.bits)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sorted shingle sets and their offsets."""
        return Words(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the shingle count, shingle set digest, band keys and packed signature for each ``node``."""
        for batch in filter(len, batches):
            chunk_start = 0
            for texts in iter_chunks(batch["text"]):
                shingles, offsets = self.shingle_sets(texts)
                bands, signatures = self.minhash.sketch(shingles, offsets)
                row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "node": batch["node"].slice(chunk_start, len(texts)),
                        "n_shingles": np.diff(offsets),
                        "digest": [
                            hashlib.sha256(shingles[a:b]).digest()[:16]
                            for a, b in pairwise(offsets.tolist())
                        ],
                        "bands": pa.ListArray.from_arrays(
                            row_offsets * bands.shape[1], bands.ravel().view(np.int64)
                        ),
                        "signature": to_binary_array(
                            signatures.ravel(), row_offsets * signatures.shape[1]
                        ),
                    }
                )
                chunk_start += len(texts)

    def by_signature(self, block: pa.RecordBatch) -> MatchFn:
        """Build an approximate matcher that accepts rows whose estimated similarity meets the MinHash cutoff."""
        signatures = (
            get_data_and_offsets(block["signature"])[0]
            .view(np.uint64)
            .reshape(len(block), -1)
        )
        minhash = self.minhash
        return (
            lambda row, others: minhash.similarity(signatures[row], signatures[others])
            >= minhash.cutoff
        )

    def by_full_sets(self, block: pa.RecordBatch) -> MatchFn:
        """Build an exact Jaccard matcher. Intersections are popcounts over bitmaps of shingles in multiple rows."""
        shingles, offsets = self.shingle_sets(block["text"])
        sizes = np.diff(offsets)
        _, shingle_ids, frequency = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = frequency[shingle_ids] > 1
        row_indices = np.repeat(np.arange(len(block)), sizes)[is_shared]
        bit_indices = np.cumsum(frequency > 1, dtype=np.uint64)[shingle_ids[is_shared]]
        bitmaps = np.zeros(
            (len(block), int(bit_indices.max(initial=0)) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bitmaps, (row_indices, bit_indices // 64), 1 << bit_indices % 64
        )

        def matches(row: int, others: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitmaps[others] & bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            return 100 * intersection >= self.percent * (
                sizes[row] + sizes[others] - intersection
            )

        return matches


def find_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityRule = SimilarityRule(),
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id), ``kept`` and ``n_rows`` per ``doc_id``.

    A text that is null or has no words has an empty shingle set and matches nothing. Rows with the same id are
    treated as one document, which links through any of its texts and reports the largest shingle count. Rows with a
    null id can't be identified and are excluded. Texts are compared in full regardless of length, other columns are
    ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS node", f"{CLEAN_TEXT_EXPR} AS text"
    )
    schema = (
        "node long, n_shingles long, digest binary, bands array<long>, signature binary"
    )
    sketches = stage(texts.mapInArrow(resemblance.sketch, schema))
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        *exprs("min(node) AS component", "count(*) AS key_rows")
    )
    duplicates = proportional_salted_join(
        non_empty, stage_narrow(digest_groups.filter("key_rows > 1")), "digest", "node"
    )
    duplicates = stage_narrow(
        duplicates.filter("node != component").select("digest", "node", "component")
    )
    representatives = stage_narrow(
        non_empty.join(duplicates, ["digest", "node"], "left_anti").dropDuplicates(
            ["digest", "node"]
        )
    )

    buckets = representatives.selectExpr(
        "explode(bands) AS group", "node", "0 AS n_bytes"
    )
    signatures = representatives.select("node", "signature")
    prune = partial(_filter_linkable_members, resemblance)
    clusters = GroupLinker(
        signatures, resemblance.by_signature, partial(prune, texts), blocks
    ).components(buckets)

    candidates = clusters.selectExpr(
        "component AS group", "explode(array(node, component)) AS node"
    ).distinct()
    candidates = stage(
        texts.join(stage_lookup_table(candidates), "node")
        .distinct()
        .selectExpr("*", "octet_length(text) n_bytes")
    )
    linker = GroupLinker(
        candidates.select("node", "text"),
        resemblance.by_full_sets,
        partial(prune, candidates),
        blocks,
    )
    components = linker.components(candidates, known=duplicates.drop("digest"))

    doc_stats = sketches.groupBy("node").agg(
        *exprs("max(n_shingles) AS n_shingles", "count(*) AS n_rows")
    )
    return doc_stats.join(components, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "component IS NULL AS kept",
        "n_rows",
    )


def _filter_linkable_members(
    resemblance: SimilarityRule, texts: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Keep the group members that share enough shingles with other components to possibly meet the threshold.

    Shingles found in no other component lower the upper bound on a member's cross-component similarity. So do the
    other member's unshared shingles, which number at least the group minimum. The filter runs in linear time and has
    no false negatives. It prunes buckets of unrelated texts that share a passage, and of templated pages that all
    fall just below the threshold. A member's ``tile`` identifies its rarest shared shingle.
    """

    @arrow_udf("array<long>")
    def shingle_sets(batch: pa.Array) -> pa.Array:
        sets = map(resemblance.shingle_sets, iter_chunks(batch))
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, values.view(np.int64))
                for values, offsets in sets
            ]
        )

    members = texts.join(
        stage_lookup_table(labelled.select("node", "component").distinct()), "node"
    )
    sets = stage(members.select("node", "component", shingle_sets("text").alias("own")))
    shingles = sets.selectExpr(
        "node", "component", "bigint(size(own)) AS n", "explode(own) AS shingle"
    )
    rarity_expr = f"shiftleft(least(count(*), {_RARE_SHINGLE_MAX_FREQUENCY + 1}), 56) | shiftrightunsigned(shingle, 8) AS rarity"
    agg_exprs = exprs(
        "min(component) < max(component) AS shared", rarity_expr, "count(*) AS key_rows"
    )
    shared_or_hot = stage_narrow(
        shingles.groupBy("shingle")
        .agg(*agg_exprs)
        .filter(f"shared OR key_rows > {ROWS_PER_SALT}")
    )
    per_node = (
        proportional_salted_join(shingles, shared_or_hot, "shingle", "node")
        .filter("shared")
        .groupBy("node", "n")
    )
    shared_counts = per_node.agg(
        *exprs(
            "count(*) AS count",
            f"min(IF(rarity >> 56 <= {_RARE_SHINGLE_MAX_FREQUENCY}, rarity, NULL)) tile",
        )
    )
    eligible_nodes = shared_counts.filter(f"100 * count >= {resemblance.percent} * n")
    candidates = stage_narrow(
        labelled.select("group", "node").join(eligible_nodes, "node")
    )
    min_unshared = candidates.groupBy("group").agg(
        *exprs("greatest(min(n - count), 0) AS n_foreign")
    )
    with_bounds = salted_join(candidates, min_unshared, ["group"], "node")
    return with_bounds.filter(
        f"100 * count >= {resemblance.percent} * (n + n_foreign)"
    ).select("group", "node", "tile")


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each component unchanged.

    Among rows with the same id, the one with the longest text is kept; ties are broken by content, not row order.
    Rows with a null id or no words are all kept.
    """
    flagged = find_near_duplicates(docs, resemblance).filter("NOT kept OR n_rows > 1")
    affected_ids = stage_lookup_table(flagged.select("doc_id", "kept"))
    result = docs.join(affected_ids, "doc_id", "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.count():
        result = result.unionByName(
            _keep_longest_per_id(docs.join(repeated_ids, "doc_id", "left_semi"))
        )
    return result.to(docs.schema.toNullable())


def _keep_longest_per_id(docs: DataFrame) -> DataFrame:
    rows = docs.selectExpr(
        "doc_id", f"length({CLEAN_TEXT_EXPR}) AS size", "struct(*) AS given"
    )
    return (
        rows.groupBy("doc_id")
        .agg(*exprs("max_by(given, struct(size, to_json(given))) AS best"))
        .select("best.*")
    )
