"""Streams end at the batch answer, however their input is split and wherever they are stopped."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from counterweight.sources.keyed_table import KeyedTable
from counterweight.sources.outputs import Outputs
from counterweight.streaming.fixings import stream_latest_fixings
from counterweight.streaming.records import (
    stream_batch_progress,
    stream_exposure_profile,
    stream_limit_alerts,
)
from counterweight.streaming.trades import stream_trade_intake
from tests.expected import assert_same_rows

TABLE_BY_STREAM = {
    stream_trade_intake: "instrument_lines",
    stream_latest_fixings: "fixing_lines",
    stream_exposure_profile: "exposure_records",
    stream_batch_progress: "exposure_records",
    stream_limit_alerts: "exposure_records",
}


@pytest.fixture(scope="module")
def after_three_deliveries(spark, data_dir, tmp_path_factory):
    """Each job's future result. The jobs run side by side, and each crashes in its second delivery."""
    upsert = KeyedTable.upsert
    crashing = set()
    root = tmp_path_factory.mktemp("streams")

    def upsert_and_crash(table, *arguments, **options):
        upsert(table, *arguments, **options)
        if table._root.path.rpartition("/")[0] in crashing:
            raise InterruptedError

    def feed(job, table):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        first, second, third = np.array_split(
            np.random.default_rng(2).permutation(rows.num_rows), 3
        )
        inbox = root / job.__name__ / "in"
        output = str(root / job.__name__ / "out")
        (inbox / f"{table}.parquet").mkdir(parents=True)
        shutil.copy(f"{data_dir}/csa_terms.parquet", inbox)

        def deliver(name, positions):
            pq.write_table(rows.take(positions), inbox / f"{table}.parquet" / name)
            return job(spark, str(inbox), output)

        deliver("first", first)
        crashing.add(output)
        with pytest.raises(StreamingQueryException):
            deliver("second", second)
        crashing.remove(output)
        return deliver("third", np.concatenate([third, first]))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(TABLE_BY_STREAM)
    ) as pool:
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        return {
            job: pool.submit(feed, job, table) for job, table in TABLE_BY_STREAM.items()
        }


@pytest.mark.parametrize("job", TABLE_BY_STREAM)
def test_shuffled_deliveries_with_repeats_and_a_crash(
    after_three_deliveries, restated, job
):
    assert_same_rows(after_three_deliveries[job].result(), restated[job.__name__])


@pytest.mark.parametrize("name", ["stream_batch_progress", "stream_limit_alerts"])
def test_the_write_log_leaves_no_state_in_the_stream(result, output_root, name):
    result(name)
    assert {"commits", "state"} & {
        path.name for path in Path(output_root, name, "checkpoint").iterdir()
    } == {"commits"}


def test_intake_keeps_typed_books(spark, result, restated, output_root):
    result("stream_trade_intake")
    schema = spark.createDataFrame(restated["swap_book_load"]).schema
    swaps = Outputs(spark, f"{output_root}/stream_trade_intake").keyed(
        "swap_book", schema, ["trade_id"]
    )
    assert_same_rows(swaps.read(), restated["swap_book_load"])
