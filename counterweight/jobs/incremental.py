"""Incrementally update a stored cube as trade files arrive, revaluing only the affected counterparties."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import literal
from counterweight.operators.exposure import (
    summarize_profile,
    compute_profile_from_slices,
)
from counterweight.operators.instruments import rejected_lines
from counterweight.plans.run import DEFAULT_SETTINGS, RunSettings, ValuationRun
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Data
from counterweight.sources.outputs import TABLE_CODEC, Outputs
from counterweight.sources.scratch import stage_lookup_table, stage


class RevaluedBook:
    """A persisted trade book with each counterparty's cube, grid and peak exposures for one day's market data."""

    def __init__(self, base_run: ValuationRun, outputs: Outputs) -> None:
        self._market = base_run
        self._outputs = outputs
        self._spark = base_run.spark
        self._results = outputs.grouped("valuations", base_run.keys)

    def take_in(self, lines: DataFrame) -> DataFrame:
        """Upsert the new and amended trades in ``lines`` and return the counterparties that were revalued.

        Counterparties whose stored results used different market data, terms, draws or settings are also revalued.
        Results are committed before trades, so a failure between the two writes only causes recomputation.
        """
        base_run = self._market
        keys = list(self._market.keys)
        batch_run = ValuationRun(
            self._spark,
            base_run.inputs.with_tables(instrument_lines=lines),
            base_run.settings,
        )
        book = self._outputs.keyed("trade_book", batch_run.book.schema, ["trade_id"])
        existing_trades = book.read()
        changed_trades = stage(batch_run.book.subtract(existing_trades))
        fingerprint = literal(base_run.market_fingerprint)
        affected_keys = changed_trades.select(*keys).union(
            existing_trades.join(changed_trades, "trade_id", "left_semi").select(*keys)
        )
        if (stored_groups := self._results.groups()) is not None:
            affected_keys = affected_keys.union(
                stored_groups.filter(f"market != {fingerprint}").select(*keys)
            )
        affected_keys = stage_lookup_table(affected_keys.distinct())
        unchanged_trades = existing_trades.join(affected_keys, keys, "left_semi").join(
            changed_trades, "trade_id", "left_anti"
        )
        run = base_run.of_book(changed_trades.unionByName(unchanged_trades))
        slices = run.valuation.exposure_cube()
        with self._results.replace(
            affected_keys.selectExpr("*", f"{fingerprint} AS market")
        ) as folder:
            run_concurrently(
                self._spark,
                lambda: slices.write.parquet(f"{folder}/cube", compression=TABLE_CODEC),
                lambda: run.grid.table.write.parquet(f"{folder}/grid"),
                lambda: self._outputs.merge(
                    "rejected_lines", rejected_lines(batch_run.lines), ["line_id"]
                ),
            )
            cube = self._spark.read.schema(slices.schema).parquet(f"{folder}/cube")
            profile = compute_profile_from_slices(cube, keys, run.scenarios.paths.count)
            summarize_profile(profile, keys).write.parquet(f"{folder}/peaks")
        book.upsert(changed_trades, keys_are_unique=True)
        return affected_keys

    def read(self, table: str) -> DataFrame:
        """Read the current ``cube`` (as slices), ``grid`` or ``peaks`` table for all counterparties."""
        return self._results.read(
            lambda folders: self._spark.read.parquet(
                *(f"{path}/{table}" for path in folders)
            )
        )


def incremental_revaluation(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Value the start-of-day book, ingest the day's trade lines, and compare peak PFE before and after."""
    base_run = ValuationRun(spark, data, settings)
    book = RevaluedBook(base_run, Outputs(spark, output))
    lines = base_run.inputs["instrument_lines"]
    is_before_as_of = (
        f"received_at < {literal(datetime.combine(base_run.as_of, time.min))}"
    )
    book.take_in(lines.filter(is_before_as_of))
    peaks_before = book.read("peaks").selectExpr(
        "counterparty", "peak_pfe_coll AS pfe_before"
    )
    revalued = book.take_in(lines.filter(f"NOT {is_before_as_of}")).selectExpr(
        "counterparty", "true AS revalued"
    )
    comparison = (
        book.read("peaks")
        .join(peaks_before, "counterparty", "left")
        .join(revalued, "counterparty", "left")
    )
    return comparison.selectExpr(
        "counterparty",
        "revalued IS TRUE AS revalued",
        "n_steps",
        "pfe_before",
        "peak_pfe_coll AS pfe_after",
    )
