"""Share cube records via an external table, specified by the ``format``, ``path`` and options of a Spark data source."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import exprs
from counterweight.operators.records import (
    CUBE_KEYS,
    EXPOSURE_TOTAL_EXPRS,
    union_batches,
)
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.sources.outside_store import OutsideStore
from counterweight.sources.record_store import cube_key, lookup_results


def share_records_job(
    spark: SparkSession,
    data: Data,
    outside: Mapping[str, str],
    batch_key: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Append the write log's valid records to an external table, then return totals for each cube in that table.

    ``read_kind`` distinguishes totals over ``all`` cells from those for one ``batch`` or one ``day``, if requested.
    """
    store = OutsideStore(spark, outside)
    store.append(Inputs.of(spark, data)["exposure_records"])
    cells_by_kind = {"all": store.read()}
    if batch_key is not None:
        cells_by_kind["batch"] = lookup_results(store, batch_key)
    if day is not None:
        cells_by_kind["day"] = store.read(day)
    agg_exprs = exprs(
        "count(*) AS n_cells", *EXPOSURE_TOTAL_EXPRS, "max(written_at) AS last_written"
    )
    totals_by_kind = {
        kind: cells.groupBy(*CUBE_KEYS).agg(*agg_exprs)
        for kind, cells in cells_by_kind.items()
    }
    return union_batches(
        [
            totals.selectExpr(f"'{kind}' AS read_kind", "*")
            for kind, totals in totals_by_kind.items()
        ]
    )


def fetch_outside_records(
    spark: SparkSession,
    output: str,
    outside: Mapping[str, str],
    batch_key: str | None = None,
    counterparty: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish an external table's current cells, optionally filtered by batch key, counterparty and write date."""
    cells = OutsideStore(spark, outside).read_key(
        cube_key(batch_key, counterparty), day
    )
    return Outputs(spark, output).publish("outside_records", cells)
