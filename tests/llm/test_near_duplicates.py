"""Tests for near-duplicate detection against an all-pairs baseline, and for its underlying algorithms."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from counterweight.llm.components import connected_components
from counterweight.llm.linking import BlockConfig, GroupLinker
from counterweight.llm.minhash import BBitMinHash
from counterweight.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import documents, generate_words, text, with_edge_case_rows


def shingle_set(content, width):
    words = (content or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def smallest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def replace_random_words(words, n_edits, seed):
    edit_positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def rows():
    long_text = generate_words(1, 400)
    return with_edge_case_rows(
        [
            text(0),
            "  " + text(0).replace("a", "A").replace(" ", "\n"),
            *(
                replace_random_words(generate_words(2, 120), 1 + seed % 5, seed)
                for seed in range(70)
            ),
            *(" ".join(long_text[start : start + 100]) for start in range(0, 200, 7)),
            *(
                f"{text(3, 100)} {text(100 + seed, 9 + seed % 16)}"
                for seed in range(50)
            ),
            *(text(4, n_words) for n_words in (22, 19, 16)),
            *(text(5, 30_000) + suffix for suffix in ("", " more")),
            "two WORDS",
            "",
        ]
    )


@pytest.mark.parametrize(
    "blocks", [BlockConfig(), BlockConfig(rows=4, n_bytes=2048, copies=0)]
)
def test_components_match_all_pairs_baseline(spark, rows, blocks):
    shingles = {
        doc_id: shingle_set(content, 3)
        for doc_id, content in rows
        if doc_id is not None
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 185 * len(shingles[a] & shingles[b])
        >= 85 * (len(shingles[a]) + len(shingles[b]))
    ]
    expected = [
        (n, len(shingles[n]), label, n == label)
        for n, label in smallest_reachable(shingles, edges).items()
    ]
    components_df = find_near_duplicates(
        documents(spark, rows), SimilarityRule(3, 85), blocks
    )
    assert sorted(map(tuple, components_df.drop("n_rows").collect())) == expected


def test_preserves_cross_block_edges_in_large_group(spark):
    def make_pair_matcher(block):
        pair_ids = block["half"].to_numpy()
        return lambda row, candidates: pair_ids[candidates] == pair_ids[row]

    def select_all_nodes(labelled_df):
        return labelled_df.selectExpr("group", "node", "bigint(NULL) AS tile")

    nodes_df = spark.range(1500).selectExpr(
        "id AS node", "id div 2 AS half", "0 AS group", "0 AS n_bytes"
    )
    linker = GroupLinker(
        nodes_df.select("node", "half"),
        make_pair_matcher,
        select_all_nodes,
        BlockConfig(64),
    )
    assert sorted(map(tuple, linker.components(nodes_df).collect())) == [
        (n + 1, n) for n in range(0, 1500, 2)
    ]


def test_templated_pages_just_below_threshold_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    pages = [f"{text(1, 300)} {text(1000 + n, 29)}" for n in range(400)]
    pages += [f"{page} more" for page in pages[:100]]
    original_link = GroupLinker._link
    max_tile_counts = []

    def spy_link(linker, tiled_df):
        max_tile_counts.append(
            tiled_df.selectExpr("coalesce(max(size(tiles)), 0)").first()[0]
        )
        return original_link(linker, tiled_df)

    monkeypatch.setattr(GroupLinker, "_link", spy_link)
    components_df = find_near_duplicates(
        documents(spark, list(enumerate(pages))),
        SimilarityRule(3, 85),
        BlockConfig(n_bytes=8192),
    )
    assert {row.doc_id: row.component_id for row in components_df.collect()} == {
        n: n % 400 for n in range(500)
    }
    assert max(max_tile_counts) <= 2


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["node", "component"]))
    assert Counter(
        row.component for row in connected_components(edges_df).collect()
    ) == {0: 39, 100: 200}


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_minhash_estimates_correct_for_random_collisions(bits):
    minhash = BBitMinHash(0.8, bits)
    rng = np.random.default_rng(0)
    for n_shared, similarity in ((0, 0), (60, 0.5), (80, 0.8)):
        hashes = rng.integers(2**63, size=(400, 180), dtype=np.uint64)
        pairs = np.hstack([hashes[:, :90], hashes[:, 90 - n_shared : 180 - n_shared]])
        bands, signatures = minhash.sketch(pairs.ravel(), np.arange(801) * 90)
        estimates = minhash.similarity(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(similarity, abs=0.012)
    assert signatures[0].nbytes * 8 == minhash.n_hashes * bits
    assert (
        estimates.min() >= minhash.cutoff
        and (bands[::2] == bands[1::2]).any(axis=1).all()
    )


def test_keeps_one_document_per_component(spark):
    rows = with_edge_case_rows([text(0), text(0) + " tail", text(1), text(1)])
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.schema == docs_df.schema
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == {
        row: 1 for row in rows if row[0] not in (1, 3)
    }


def test_keeps_longest_text_for_duplicate_id_regardless_of_row_order(spark):
    versions = [
        (1, None),
        (1, text(0, 30)),
        (1, text(1, 90) + " a"),
        (1, text(1, 90) + " b"),
        (1, text(2, 40)),
    ]
    for input_rows in (versions, versions[::-1]):
        docs_df = documents(spark, input_rows).selectExpr("*", "map('tag', 1) AS tags")
        assert [row.text for row in drop_near_duplicates(docs_df).collect()] == [
            text(1, 90) + " b"
        ]
