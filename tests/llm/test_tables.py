"""Tests that file layout and join strategy adapt to data size without changing results."""

from collections import Counter

import pytest

from counterweight.llm import tables
from counterweight.llm.components import connected_components
from counterweight.llm.decontamination import drop_contaminated
from counterweight.llm.linking import BlockConfig
from counterweight.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from counterweight.llm.token_cache import TokenCache
from counterweight.llm.tokenizer import Vocabulary
from counterweight.operators import relational
from counterweight.sources.scratch import stage
from tests.llm.corpus import documents, text, with_edge_case_rows
from tests.llm.test_tokens import WORDS, library_encoder

BENCHMARK_ITEM = text(9, 30)
ROWS = with_edge_case_rows(
    [text(0), text(0), f"{text(0)} tail", f"{text(1)} {BENCHMARK_ITEM}"]
)


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    return documents(spark, ROWS)


@pytest.fixture
def hot_from_four_rows(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 3)


def test_narrow_table_file_count_scales_with_input_size(spark, monkeypatch):
    source_df = stage(spark.range(10_000))
    cores = spark.sparkContext.defaultParallelism
    shuffled_df = source_df.repartition(10 * cores, "id")
    assert len(tables.stage_narrow(shuffled_df).inputFiles()) == cores
    monkeypatch.setattr(
        tables,
        "SMALL_FILE_BYTES",
        tables.estimate_source_bytes(source_df) // (5 * cores),
    )
    staged_df = tables.stage_narrow(shuffled_df)
    assert (len(staged_df.inputFiles()), staged_df.count()) == (5 * cores, 10_000)


def test_reads_large_single_file_without_shuffle(spark, tmp_path, monkeypatch, capsys):
    documents(spark, ROWS).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    tables.read_documents(spark, str(tmp_path)).explain()
    assert "Exchange" in capsys.readouterr().out
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 1)
    tables.read_documents(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_drops_contaminated_documents_with_shuffle_join(spark, too_large_to_broadcast):
    benchmark_df = documents(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    clean_df = drop_contaminated(too_large_to_broadcast, benchmark_df)
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        row for row in ROWS if row[0] != 3
    )


def test_drops_near_duplicates_with_shuffle_join(too_large_to_broadcast):
    deduplicated_df = drop_near_duplicates(too_large_to_broadcast)
    assert Counter((row.doc_id, row.text) for row in deduplicated_df.collect()) == {
        row: 1 for row in ROWS if row[0] not in (1, 2)
    }


def test_finds_cache_misses_with_shuffle_join(spark, too_large_to_broadcast, tmp_path):
    counts_df = TokenCache(spark, str(tmp_path), Vocabulary.load(WORDS)).count_tokens(
        too_large_to_broadcast
    )
    encode = library_encoder(WORDS)
    expected = Counter((doc_id, len(encode(content or ""))) for doc_id, content in ROWS)
    assert (
        Counter((row.doc_id, row.n_tokens) for row in counts_df.collect()) == expected
    )


def test_salts_high_degree_nodes_without_losing_edges(spark, hot_from_four_rows):
    edges = [
        (hub, start + n)
        for hub, start in ((0, 1), (150, 100), (260, 200))
        for n in range(60)
    ] + [(159, 200)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node BIGINT, component BIGINT")
    )
    expected = {
        node: 0 if node < 100 else 100
        for edge in edges
        for node in edge
        if node not in (0, 100)
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_salts_large_duplicate_groups_and_common_passages(spark, hot_from_four_rows):
    near_duplicates = [f"{text(1, 200)} ending{n}" for n in range(30)]
    non_duplicates = [f"{text(2, 150)} {text(10 + n, 25)}" for n in range(40)]
    docs = documents(
        spark, list(enumerate([text(0)] * 30 + near_duplicates + non_duplicates))
    )
    components_df = find_near_duplicates(
        docs, blocks=BlockConfig(rows=4, copies=1)
    ).orderBy("doc_id")
    assert [row.component_id for row in components_df.collect()] == [0] * 30 + [
        30
    ] * 30 + list(range(60, 100))


def test_token_count_join_spreads_duplicates_across_partitions(
    spark, hot_from_four_rows, tmp_path
):
    session = spark.newSession()
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    docs = documents(session, list(enumerate([text(0)] * 300)))
    counts_df = TokenCache(session, str(tmp_path), Vocabulary.load(WORDS)).count_tokens(
        docs
    )
    partition_sizes = Counter(
        counts_df.selectExpr("n_tokens", "spark_partition_id()").collect()
    )
    assert {n_tokens for n_tokens, _ in partition_sizes} == {
        len(library_encoder(WORDS)(text(0)))
    }
    assert partition_sizes.total() == 300 and max(partition_sizes.values()) < 150
