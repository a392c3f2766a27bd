"""Test keyed tables against a reference dict, and check read and write costs as key counts and history grow."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from counterweight.operators.ranking import MAX_GROUP_ROWS, filter_ranges_containing
from counterweight.sources import keyed_table
from counterweight.sources.files import Folder
from counterweight.sources.outputs import Outputs
from counterweight.sources.versions import ConcurrentWriteError, VersionLog

SCHEMA = "batch STRING, party BIGINT, step BIGINT, value INT"


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


@pytest.fixture
def table(outputs, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 100)
    return outputs.keyed(
        "table", SCHEMA, ["batch", "party", "step"], partition_by="batch"
    )


def cells(spark, n_parties, batch_expr="'day*1'", value=1):
    return spark.range(4 * n_parties).selectExpr(
        f"{batch_expr} AS batch", "id div 4 party", "id % 4 step", f"{value} value"
    )


def count_parquet_rows(files):
    return sum(pq.read_metadata(uri.removeprefix("file:")).num_rows for uri in files)


@pytest.fixture
def storage_calls(monkeypatch):
    """Record file listings, existence checks and small reads made outside Spark's own readers."""
    calls = []

    def make_spy(name, method):
        return lambda *args: calls.append(name) or method(*args)

    for name in ("glob", "exists", "read_text"):
        monkeypatch.setattr(Folder, name, make_spy(name, getattr(Folder, name)))
    return calls


def test_upsert_keeps_highest_order_value_and_breaks_ties_by_latest_write(
    spark, outputs
):
    schema = "key INT, rank INT, value STRING"
    table = outputs.keyed("table", schema, ["key"], ["rank"])
    assert table.read().isEmpty()
    initial_rows = [(1, 5, "a"), (2, 1, "b"), (2, 2, "z"), (None, 1, "x")]
    for rows in (
        initial_rows,
        [(1, 4, "stale")],
        [],
        [(2, 2, "tie")],
        [(3, 0, None)],
        [(None, 1, "no key")],
    ):
        table.upsert(spark.createDataFrame(rows, schema))
    assert table.read().orderBy("key").collect() == [
        (None, 1, "no key"),
        (1, 5, "a"),
        (2, 2, "tie"),
        (3, 0, None),
    ]


def test_random_upserts_match_reference_dict(spark, table):
    rng, expected = random.Random(1), {}
    for upsert_index, size in enumerate((900, 4, 3, 5, 60, 2, 300, 1)):
        low = rng.randrange(200)
        keys = {
            (rng.choice("ab"), rng.randint(low, low + size), rng.randrange(3))
            for _ in range(size)
        }
        table.upsert(
            spark.createDataFrame([(*key, -upsert_index) for key in keys], SCHEMA)
        )
        expected |= dict.fromkeys(keys, -upsert_index)
        assert sorted(table.read().collect()) == sorted(
            (*key, value) for key, value in expected.items()
        )
    lookup_keys = [(rng.choice("abc"), rng.randrange(1200)) for _ in range(30)] + [
        ("a", None),
        (None, 7),
    ]
    lookup_df = spark.createDataFrame(
        pa.table(list(zip(*lookup_keys * 2)), ["batch", "party"])
    )
    for key_slice in (slice(0, 2), slice(0, 1), slice(1, 2)):
        actual = table.read(lookup_df.select(lookup_df.columns[key_slice])).collect()
        partial_keys = {key[key_slice] for key in lookup_keys}
        assert sorted(actual) == sorted(
            (*key, value)
            for key, value in expected.items()
            if key[key_slice] in partial_keys
        )
    assert table.read(lookup_df.limit(0)).isEmpty()


def test_timestamp_lookup_is_independent_of_session_time_zone(spark, tmp_path):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    hourly_df = non_utc_session.range(48).selectExpr(
        "timestampadd(HOUR, id, TIMESTAMP_NTZ'2020-04-07 00:00:00.000001') AS at", "id"
    )
    table = Outputs(non_utc_session, str(tmp_path)).keyed(
        "table", hourly_df.schema, ["at"]
    )
    table.upsert(hourly_df)
    assert sorted(
        row.id
        for row in table.read(hourly_df.filter("id IN (20, 22)").select("at")).collect()
    ) == [20, 22]


def test_lookup_scan_size_does_not_grow_with_key_count(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 400)
    table.upsert(cells(spark, 100, "'few'"), keys_are_unique=True)
    table.upsert(cells(spark, 10_000, "'many'").repartition(5), keys_are_unique=True)
    small_batch_df, large_batch_df = (
        table.read_key({"batch": f"'{batch}'", "party": "42L"})
        for batch in ("few", "many")
    )
    assert small_batch_df.count() == large_batch_df.count() == 4
    assert len(small_batch_df.inputFiles()) == len(large_batch_df.inputFiles()) == 1
    assert count_parquet_rows(small_batch_df.inputFiles()) == count_parquet_rows(
        large_batch_df.inputFiles()
    )
    sparse_lookup_df = table.read(
        spark.sql("SELECT 'many' AS batch, explode(array(1L, 5050L, 9999L)) AS party")
    )
    assert (
        sparse_lookup_df.count() == 12
        and len(sparse_lookup_df.inputFiles()) <= 5
        and len(table.read().inputFiles()) > 100
    )


def test_lookup_prunes_files_when_keys_exceed_single_task_sort_limit(spark, table):
    table.upsert(cells(spark, 500), keys_are_unique=True)
    missing_keys_df = spark.range(1000, 1000 + MAX_GROUP_ROWS).toDF("party")
    matched_df = table.read(
        missing_keys_df.union(
            spark.sql("SELECT explode(array(-1L, 3L, 3L, 260L, NULL))")
        )
    )
    assert sorted(row.party for row in matched_df.collect()) == [3] * 4 + [260] * 4
    assert len(matched_df.inputFiles()) == 2


@pytest.mark.parametrize("n_values", [100, MAX_GROUP_ROWS + 1])
def test_single_task_and_distributed_range_filters_match(spark, n_values):
    rng = random.Random(2)
    ranges = [
        (n, rng.choice("ab"), low := rng.randrange(200), low + rng.randint(-1, 6))
        for n in range(300)
    ]
    values = [(rng.choice("abc"), rng.randrange(200)) for _ in range(40)]
    ranges_df = spark.createDataFrame(
        [*ranges, (-1, "a", None, 200)], "id INT, part STRING, low INT, high INT"
    )
    lookup_df = spark.createDataFrame(
        [*values, *values, ("a", None)], "part STRING, value INT"
    )
    for columns, ignore_partition in ((["part", "value"], False), (["value"], True)):
        expected = [
            (n, part, low, high)
            for n, part, low, high in ranges
            if any(
                low <= value <= high and (ignore_partition or part == lookup_part)
                for lookup_part, value in values
            )
        ]
        assert (
            sorted(
                filter_ranges_containing(
                    ranges_df, lookup_df.select(columns), n_values
                ).collect()
            )
            == expected
        )


def test_upsert_and_lookup_cost_does_not_grow_with_version_count(
    spark, table, storage_calls
):
    def measure_upsert_and_lookup(value):
        storage_calls.clear()
        table.upsert(cells(spark, 8, value=value).filter("party = 7"))
        matched_df = table.read_key({"batch": "'day*1'", "party": "7L"})
        assert {row.value for row in matched_df.collect()} == {value}
        return sorted(storage_calls), len(matched_df.inputFiles())

    table.upsert(cells(spark, 200))
    baseline_cost = measure_upsert_and_lookup(2)
    assert [measure_upsert_and_lookup(value) for value in (3, 4, 5)] == [
        baseline_cost
    ] * 3
    # Simulate the intermediate upserts with no-op commits.
    versions = VersionLog(spark, table._root.path)
    while (latest := versions.latest()).number < 199:
        versions.commit(latest, latest.content)
    assert measure_upsert_and_lookup(200) == baseline_cost


def test_compaction_rewrites_only_files_overlapping_an_upsert(spark, table):
    table.upsert(cells(spark, 600, "concat('day*', id div 800)"))
    original_files = set(table.read().inputFiles())
    updates_df = cells(spark, 402, "'day*2'", value=2).filter("party >= 400")
    table.upsert(updates_df)
    assert len(table.read(updates_df.drop("value")).inputFiles()) == 2
    assert table.stored_rows().count() == 2408
    assert (table.compact(), table.compact()) == (1, 0)
    assert (
        len(original_files) >= 24
        and len(original_files - set(table.read().inputFiles())) == 1
    )
    assert table.stored_rows().selectExpr("count(*)", "sum(value)").first() == (
        2400,
        2408,
    )


def test_conflicting_write_fails_and_can_be_retried(spark, outputs, table, monkeypatch):
    other_writer = outputs.keyed("table", SCHEMA, table.keys, partition_by="batch")
    original_write = table._write
    with monkeypatch.context() as patch, pytest.raises(
        ConcurrentWriteError, match="Another writer made version 1"
    ):
        patch.setattr(
            table,
            "_write",
            lambda *args: other_writer.upsert(cells(spark, 1)) or original_write(*args),
        )
        table.upsert(cells(spark, 2, "'late'"))
    assert table.read().count() == 4
    table.upsert(cells(spark, 2, "'late'"))
    assert table.read().count() == 12


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    versions = VersionLog(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for version_number in range(1, 11):
            commit = partial(versions.commit, versions.latest())
            errors = [
                future.exception()
                for future in [pool.submit(commit, writer_id) for writer_id in range(8)]
            ]
            assert sum(isinstance(error, ConcurrentWriteError) for error in errors) == 7
            assert versions.latest() == (version_number, errors.index(None))


@pytest.mark.parametrize("hint", ["", "1"])
def test_finds_latest_version_despite_truncated_or_stale_hint(spark, tmp_path, hint):
    versions = VersionLog(spark, str(tmp_path))
    for content in "abc":
        versions.commit(versions.latest(), content)
    versions.root.write_text("_commits/latest", hint)
    assert versions.latest() == (3, "c")
