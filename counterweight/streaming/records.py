"""Monitor valuation runs while they are still writing cube records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import exprs
from counterweight.model import AS_OF
from counterweight.operators import records
from counterweight.operators.collateral import get_credit_limits
from counterweight.operators.exposure import compute_exposure_profile
from counterweight.operators.records import CUBE_KEYS, STEP_KEYS
from counterweight.operators.relational import broadcast_or_salted_join
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.sources.record_store import record_store
from counterweight.sources.scratch import stage_lookup_table, stage
from counterweight.streaming.runner import process_available_batches

_PROFILE_SCHEMA = """
    batch_key STRING, counterparty BIGINT, step INT, n_paths BIGINT, ee DOUBLE, ee_coll DOUBLE,
    pfe DOUBLE, pfe_coll DOUBLE"""
_WINDOW_KEYS = ("batch_key", "window_start")
_PROGRESS_SCHEMA = "batch_key STRING, window_start TIMESTAMP_NTZ, n_records BIGINT, n_counterparties BIGINT"
_SEEN_SCHEMA = "batch_key STRING, window_start TIMESTAMP_NTZ, record_id BIGINT, counterparty BIGINT"
_PATH_KEYS = (*CUBE_KEYS, "path_id")
_ALERT_SCHEMA = """
    batch_key STRING, counterparty BIGINT, path_id BIGINT, credit_limit DOUBLE, steps ARRAY<INT>,
    worst_coll_exp DOUBLE"""


def stream_exposure_profile(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert each micro-batch into the record store and recompute the exposure profile for the affected steps only."""
    outputs = Outputs(spark, output)
    store = record_store(outputs)
    profiles = outputs.keyed("profiles", _PROFILE_SCHEMA, STEP_KEYS, (), "batch_key")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_records = records.drop_invalid_rows(batch_df)
        affected_steps, *_ = run_concurrently(
            spark,
            lambda: stage_lookup_table(valid_records.select(*STEP_KEYS).distinct()),
            lambda: store.upsert(valid_records),
            lambda: outputs.merge(
                "invalid_records", records.get_invalid_rows(batch_df), ["record_id"]
            ),
        )
        cells = records.cells_to_cube(store.read(matching=affected_steps))
        profiles.upsert(
            compute_exposure_profile(cells, CUBE_KEYS), keys_are_unique=True
        )

    process_available_batches(
        Inputs.of(spark, data).stream("exposure_records"), outputs, process_batch
    )
    return profiles.read()


def stream_batch_progress(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Count the distinct records and counterparties per valuation batch and 15-minute window.

    Duplicates of a record fall in the same window, so IDs are deduplicated in a table keyed by batch and window
    instead of in streaming state. Each micro-batch recounts only the affected windows.
    """
    outputs = Outputs(spark, output)
    seen = outputs.keyed(
        "seen_records", _SEEN_SCHEMA, [*_WINDOW_KEYS, "record_id"], (), *_WINDOW_KEYS
    )
    progress = outputs.keyed("progress", _PROGRESS_SCHEMA, _WINDOW_KEYS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        seen.upsert(batch_df)
        windows = seen.read(
            stage_lookup_table(batch_df.select(*_WINDOW_KEYS).distinct())
        ).groupBy(*_WINDOW_KEYS)
        counts = windows.agg(
            *exprs(
                "count(*) AS n_records",
                "count(DISTINCT counterparty) AS n_counterparties",
            )
        )
        progress.upsert(counts, keys_are_unique=True)

    valid_records = records.drop_invalid_rows(
        Inputs.of(spark, data).stream("exposure_records")
    )
    window_start = "window(written_at, '15 minutes').start AS window_start"
    process_available_batches(
        valid_records.selectExpr("record_id", *CUBE_KEYS, window_start),
        outputs,
        process_batch,
    )
    return progress.read()


def stream_limit_alerts(
    spark: SparkSession, data: Data, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Maintain one alert for each path on which a counterparty has breached its credit limit."""
    inputs = Inputs.of(spark, data)
    outputs = Outputs(spark, output)
    limits = stage(get_credit_limits(inputs["csa_terms"], as_of))
    alerts = outputs.keyed("alerts", _ALERT_SCHEMA, _PATH_KEYS, (), "batch_key")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        over_limit = broadcast_or_salted_join(
            batch_df, limits, ["counterparty"], "record_id"
        ).filter("coll_exp > credit_limit")
        breaches = over_limit.select(
            *_PATH_KEYS, "credit_limit", "step", "coll_exp"
        ).checkpoint()
        existing = alerts.read(breaches.select(*_PATH_KEYS).distinct())
        existing = existing.selectExpr(
            *_PATH_KEYS, "credit_limit", "explode(steps)", "worst_coll_exp"
        )
        aggs = (
            "max(credit_limit) AS credit_limit",
            "collect_set(step) AS steps",
            "max(coll_exp) AS worst_coll_exp",
        )
        alerts.upsert(
            breaches.union(existing).groupBy(*_PATH_KEYS).agg(*exprs(*aggs)),
            keys_are_unique=True,
        )

    process_available_batches(
        records.drop_invalid_rows(inputs.stream("exposure_records")),
        outputs,
        process_batch,
    )
    step_exprs = ("array_min(steps) AS first_step", "bigint(size(steps)) AS n_steps")
    return alerts.read().selectExpr(
        *_PATH_KEYS, "credit_limit", *step_exprs, "worst_coll_exp"
    )
