"""Tests for output tables, the record store, CSV and text exports, and scratch storage."""

from types import SimpleNamespace

import pytest

from counterweight.operators.records import get_latest_cells
from counterweight.sources import scratch
from counterweight.sources.inputs import read_table
from counterweight.sources.outputs import Outputs


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return read_table(spark, data_dir, "exposure_records")


def test_failed_write_is_not_visible_to_readers(spark, outputs):
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.publish("numbers", spark.range(3))
    with pytest.raises(InterruptedError), outputs.new_snapshot(
        "numbers"
    ) as snapshot_dir:
        spark.range(9).write.parquet(snapshot_dir)
        raise InterruptedError
    assert outputs.read("numbers").count() == 3
    outputs.publish("numbers", spark.range(5))
    assert outputs.read("numbers").count() == 5


def overlapping_batches(spark):
    for batch_id in range(8):
        yield spark.range(batch_id, batch_id + 2).selectExpr(
            "id AS party", f"{batch_id} AS value"
        )
    yield spark.range(3).selectExpr("id AS party", "-1 AS value")


def test_grouped_read_uses_one_join_and_skips_superseded_versions(
    spark, outputs, capsys
):
    table = outputs.grouped("values", ["party"])
    for batch_df in overlapping_batches(spark):
        with table.replace(batch_df.select("party")) as version_dir:
            batch_df.write.csv(f"{version_dir}/records")
    df = table.read(
        lambda paths: spark.read.csv(
            [f"{path}/records" for path in paths], batch_df.schema
        )
    )
    df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Join"), plan.count("FileScan csv")) == (1, 2)
    assert len({path.split("/records/")[0] for path in df.inputFiles()}) == 6
    assert sorted(df.collect()) == list(enumerate([-1, -1, -1, 3, 4, 5, 6, 7, 7]))


def test_null_key_group_is_preserved_when_another_group_is_replaced(spark, outputs):
    table = outputs.grouped("values", ["party"])
    schema = "party BIGINT, value INT"
    for rows in ([(None, 1), (7, 1)], [(7, 2)]):
        batch_df = spark.createDataFrame(rows, schema)
        with table.replace(batch_df.select("party")) as version_dir:
            batch_df.write.csv(f"{version_dir}/records")
    current_df = table.read(
        lambda paths: spark.read.csv([f"{path}/records" for path in paths], schema)
    )
    assert current_df.orderBy("party").collect() == [(None, 1), (7, 2)]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (5_000, "SortMergeJoin")]
)
def test_lookup_tables_are_broadcast_only_when_small(
    spark, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", limit)
    lookup = scratch.stage_lookup_table(
        spark.range(10).selectExpr("id", "sequence(1, 100) AS wide")
    )
    spark.range(10**9).join(lookup, "id").explain()
    assert strategy in capsys.readouterr().out


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)
