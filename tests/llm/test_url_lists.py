"""Test time-versioned URL lists against a replay up to each fetch time. All hosts and entries are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest

from counterweight.llm.url_lists import (
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)

ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(("list_name", "pattern", "action"), pa.string())
    | dict.fromkeys(("listed_on", "expires_on"), pa.timestamp("us", "UTC"))
)
CAPTURE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "fetched_at": pa.timestamp("us", "UTC")}
)
ACTION_PRECEDENCE = ("remove", "allow", "block")


def day(offset):
    return (
        None if offset is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(offset)
    )


def table(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def entries(spark, rows):
    return table(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRY_SCHEMA
    )


def make_captures_df(spark, rows):
    captures_df = table(
        spark, [(*row[:2], day(row[2])) for row in rows], CAPTURE_SCHEMA
    )
    return captures_df.selectExpr("*", "1 AS capture", "2 AS hour")


def test_builds_validity_intervals_from_entries(spark):
    entry_rows = [
        *[("bad", "Shop.example.", "block", 1, None)] * 2,
        ("bad", "shop.example", "remove", 5, None),
        ("bad", "http://shop.example/", "block", 9, 12),
        ("bad", "shop.example", "remove", 9, None),
        (None, "shop.example/a//b/", "allow", 2, None),
        *(
            ("bad", None, "block", 1, None),
            ("bad", "x", None, 1, None),
            ("bad", "x", "block", None, None),
        ),
        ("bad", "expired.example", "block", 3, 3),
    ]
    intervals = (
        build_validity_intervals(entries(spark, entry_rows)).toArrow().to_pylist()
    )
    assert sorted(tuple(row.values())[:5] for row in intervals) == [
        ("", "shop.example/a/b", "allow", day(2), None),
        ("bad", "shop.example", "block", day(1), day(5)),
        ("bad", "shop.example", "block", day(9), day(12)),
    ]


def is_blocked_by_replay(entry_rows, url, fetched_at):
    host, *path = url.split("/")
    state = {}
    for name, pattern, action, listed_on, expires_on in sorted(
        entry_rows, key=lambda e: (e[3], ACTION_PRECEDENCE.index(e[2]), e[4] or 999)
    ):
        if listed_on <= fetched_at:
            state[name, pattern] = (
                action if fetched_at < (expires_on or 999) else "remove"
            )
    matches = []
    for (_, pattern), action in state.items():
        listed_host, *listed_path = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{listed_host}")
            and path[: len(listed_path)] == listed_path
        ):
            matches.append((len(listed_path), len(listed_host), action))
    return bool(matches) and max(matches)[2] == "block"


def test_blocking_respects_time_of_day(spark):
    entry_rows = [
        ("a", "brief.test", "block", 9 / 24, None),
        ("a", "brief.test", "remove", 17 / 24, None),
    ]
    entry_rows.append(("a", "late.test", "block", 23 / 24, None))
    fetches = [
        ("brief.test", 8.9),
        ("brief.test", 9),
        ("brief.test", 3600),
        ("late.test", 1),
        ("late.test", 23.5),
    ]
    captures_df = make_captures_df(
        spark, [(n, host, hours / 24) for n, (host, hours) in enumerate(fetches)]
    )
    assert {
        row.page_id
        for row in evaluate_captures(captures_df, entries(spark, entry_rows)).collect()
        if row.blocked
    } == {1, 4}


@pytest.mark.parametrize("days_per_tick", [1, 1 / 128])
def test_blocked_flags_match_list_replay(spark, days_per_tick):
    rng = random.Random(0)
    hosts = ("a.example", "www.a.example", "ba.example", "b.test")
    paths = ("", "", "/x", "/x/y", "/xy")

    def random_url():
        return rng.choice(hosts) + rng.choice(paths)

    expiries = (None, 30)
    entry_rows = [
        (
            rng.choice("pq"),
            random_url(),
            rng.choice(ACTION_PRECEDENCE),
            rng.randrange(40),
            rng.choice(expiries),
        )
        for _ in range(90)
    ]
    fetches = [(n, random_url(), rng.randrange(45)) for n in range(1500)]
    evaluated_df = evaluate_captures(
        make_captures_df(
            spark,
            [
                (n, f"https://{url}?q=/x", tick * days_per_tick)
                for n, url, tick in fetches
            ],
        ),
        entries(
            spark,
            [
                (*entry[:3], *(tick and tick * days_per_tick for tick in entry[3:]))
                for entry in entry_rows
            ],
        ),
    )
    expected = {
        n: is_blocked_by_replay(entry_rows, url, fetched_at)
        for n, url, fetched_at in fetches
    }
    assert {row.page_id: row.blocked for row in evaluated_df.collect()} == expected
    assert 300 < sum(expected.values()) < 1200


def test_handles_edge_case_captures_and_empty_inputs(spark):
    entries_df = entries(
        spark,
        [
            ("bad", "bad.example/a b", "block", 0, None),
            ("bad", "[::1]", "block", 0, None),
        ],
    )
    blocked = [
        *[(1, " HTTP://me:pw@WWW.Bad.example.:8080//a%20b/c#d", 1)] * 2,
        (None, "http://[::1]:80/%zz", 1),
    ]
    blocked.append((2, "sub." * 5000 + "bad.example/a%20b" + "/deep" * 20_000, 1))
    allowed = [*[(None, None, 1)] * 2, (4, "", 1), (5, "bad.example/a%20b", None)]
    allowed.append((6, "http://bad.example@ok.test/a%20b", 1))
    captures_df = make_captures_df(spark, blocked + allowed)
    allowed_df = drop_blocked(captures_df, entries_df)
    assert allowed_df.columns == captures_df.columns
    assert Counter(tuple(row[:2]) for row in allowed_df.collect()) == Counter(
        row[:2] for row in allowed
    )
    assert [
        row.blocked
        for row in evaluate_captures(captures_df, entries_df.limit(0)).collect()
    ] == [False] * 9
    assert evaluate_captures(captures_df.limit(0), entries_df).count() == 0
