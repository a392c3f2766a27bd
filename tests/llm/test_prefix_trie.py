"""Tests for the conversation trie against brute-force prefix enumeration. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from counterweight.llm.conversations import collect_turns
from counterweight.llm.prefix_trie import build_prefix_trie, compute_end_digests
from counterweight.sources import scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, text

SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
ROW_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def brute_force_trie_rows(conversations):
    members = defaultdict(list)
    ends = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((role or "", content or "") for role, content in turns or ())
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]] |= {turns[: depth + 1]} - {turns[:depth]}
    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n_words = len(node[-1][1].encode().split()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        words_saved[node] = (len(members[node]) - 1) * n_words + sum(
            words_saved[child] for child in children[node]
        )
        digest = hashlib.sha256(
            ",".join(map(str, sorted(ends[node]))).encode()
        ).hexdigest()
        node_key = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
        )
        rows.append(
            (
                *node_key,
                len(members[node]),
                len(children[node]),
                leaf_counts[node],
                words_saved[node],
                digest,
            )
        )
    return sorted(rows)


def collect_node_rows(trie):
    digests = dict(compute_end_digests(trie.ends).collect())
    empty_digest = hashlib.sha256().hexdigest()
    return sorted(
        (*row[:7], digests.get(row.node_id, empty_digest))
        for row in trie.nodes.collect()
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    turns = [
        ("user", "a b"),
        ("user", "a"),
        ("usera", ""),
        ("bot", "a b"),
        (None, None),
        ("", ""),
        ("bot", "c d e"),
    ]
    chats = [
        rng.choices(turns, (9, 4, 1, 1, 1, 1, 1), k=rng.randint(0, 7))
        for _ in range(400)
    ]
    chats += (
        [turns[:3]] * 200
        + [None]
        + [[("user", content)] * 2 for content in (*EDGE_CASE_TEXTS, text(1, 20_000))]
        * 2
    )
    rows = list(zip(rng.sample(range(-300, 10**4), len(chats)), chats))
    return [*rows, rows[0]]


@pytest.mark.parametrize("block_paths", [3, 50, 1000])
def test_nodes_match_brute_force_for_any_block_size(spark, conversations, block_paths):
    conversations_df = spark.createDataFrame(
        [*conversations, (None, [("user", "lost")])], SCHEMA
    )
    conflicting_columns_df = conversations_df.selectExpr(
        "*", "'extra' AS path", "1 AS depth", "2 AS turn"
    )
    trie = build_prefix_trie(conflicting_columns_df, block_paths=block_paths)
    assert collect_node_rows(trie) == brute_force_trie_rows(conversations)
    nodes = {row.node_id: row for row in trie.nodes.collect()}
    assert all(
        nodes[row.parent_id][:2] == (row.parent_conv_id, row.depth - 1)
        for row in nodes.values()
        if row.depth
    )
    assert sum(row.n_ends for row in nodes.values()) == len(conversations)


def test_builds_deep_trie_branching_at_every_level_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    shared_turns = [("user", f"turn {n}") for n in range(60)]
    chats = list(
        enumerate(
            [
                shared_turns[:n] + suffix
                for n in range(1, 61)
                for suffix in ([], [("bot", "bye")])
            ]
        )
    )
    assert collect_node_rows(
        build_prefix_trie(spark.createDataFrame(chats, SCHEMA), block_paths=16)
    ) == brute_force_trie_rows(chats)


def test_end_digests_handle_hot_node_spanning_multiple_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    members = {
        b"hot": [*range(-500, 1500), *[9] * 30],
        **{b"%x" % n: [n, -n] for n in range(300)},
    }
    rows = [(conv_id, node_id) for node_id, ids in members.items() for conv_id in ids]
    digests = compute_end_digests(
        session.createDataFrame(rows, "conv_id BIGINT, node_id BINARY")
    ).collect()
    serialised_ids = {
        node_id: ",".join(map(str, sorted(ids))).encode()
        for node_id, ids in members.items()
    }
    assert sorted(digests) == sorted(
        (node_id, hashlib.sha256(ids).hexdigest())
        for node_id, ids in serialised_ids.items()
    )


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, 1, "b", "x"),
        (1, 1, "a", "y"),
        (1, None, None, None),
        (1, 0, "a", "z"),
        (1, 0, "a", "z"),
    ]
    turns_df = spark.createDataFrame([*rows, (None, 0, "a", "lost")], ROW_SCHEMA)
    turns_df = turns_df.selectExpr("*", "1 AS said", "2 AS turns")
    assert collect_turns(turns_df).collect() == [
        (1, [("", ""), ("a", "z"), ("a", "z"), ("a", "y"), ("b", "x")])
    ]


def test_empty_input_has_no_root_node(spark):
    assert (
        collect_node_rows(
            build_prefix_trie(collect_turns(spark.createDataFrame([], ROW_SCHEMA)))
        )
        == []
    )
