"""Incremental impact of each proposed trade, taken alone, on its counterparty's collateralised peak exposure.

Collateral isn't additive, so every proposal needs its own margin ledger on every path. NPVs are additive, so the
existing book is reduced to its series once per counterparty and valued once per bucket of proposals, and each proposal
adds only its own claims. Cells are never shuffled: each task keeps only the top values per step as it processes paths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from counterweight.functions.sql import exprs
from counterweight.model import PFE_QUANTILE
from counterweight.operators.attribution import (
    BUCKET_KEYS,
    TradeBuckets,
    split_scenarios,
)
from counterweight.operators.claims import SLOT, Series
from counterweight.operators.collateral import compute_margin_ledger
from counterweight.operators.ranking import quantile_rank_expr
from counterweight.operators.relational import salted_join
from counterweight.operators.scenarios import Scenarios
from counterweight.operators.tiles import Tile, to_list_array
from counterweight.operators.valuation import (
    Positions,
    Valuation,
    Values,
    build_position_tables,
)
from counterweight.sources.scratch import stage

# Slot id reserved for the existing book in each bucket of proposals.
_EXISTING_BOOK_ID = -1


def compute_pre_deal_peaks(
    scenarios: Scenarios,
    existing_book: Positions,
    proposals: TradeBuckets,
    terms: DataFrame | None,
    quantile: float = PFE_QUANTILE,
) -> DataFrame:
    """Compute the book's peak collateralised PFE without (``pfe_before``) and with (``pfe_after``) each proposal.

    Both peaks cover the counterparty's whole grid. An empty book is worth 0 and is collateralised like any other.
    """
    series = Series.fit(scenarios)
    slot_keys = [*BUCKET_KEYS, SLOT]
    buckets = stage(
        proposals.buckets.selectExpr(*BUCKET_KEYS, "DATE'9999-12-31' AS last_date")
    )
    bucket_scenarios = split_scenarios(scenarios, buckets, BUCKET_KEYS)
    book_slots = buckets.selectExpr(*BUCKET_KEYS, f"{_EXISTING_BOOK_ID} AS {SLOT}")
    tables = build_position_tables(bucket_scenarios, proposals.positions, series)
    for name, table in build_position_tables(scenarios, existing_book, series).items():
        tables[name] = tables[name].unionByName(
            salted_join(book_slots, table, ["counterparty"], "bucket")
        )
    tables["seats"] = (
        proposals.seats.select(*slot_keys).union(book_slots).selectExpr("*", "0 AS day")
    )

    n_paths = scenarios.paths.count
    desc_rank = (
        n_paths
        + 1
        - buckets.sparkSession.sql(
            f"SELECT {quantile_rank_expr(quantile, str(n_paths))}"
        ).first()[0]
    )
    quantiles = _nth_largest_values(
        Valuation.of_tables(bucket_scenarios, series, tables, terms), desc_rank, n_paths
    )
    peaks = quantiles.groupBy(*slot_keys).agg(
        *exprs("greatest(0D, max(value)) AS pfe_after")
    )
    baseline_expr = f"max(IF({SLOT} = {_EXISTING_BOOK_ID}, pfe_after, NULL)) OVER (PARTITION BY {', '.join(BUCKET_KEYS)})"
    comparison = peaks.selectExpr("*", f"{baseline_expr} AS pfe_before").join(
        proposals.seats, slot_keys
    )
    return comparison.select("trade_id", "counterparty", "pfe_before", "pfe_after")


def _nth_largest_values(valuation: Valuation, rank: int, n_paths: int) -> DataFrame:
    """Return the collateralised ``value`` at the given descending rank for every slot and step."""
    model = valuation.model
    series = valuation.series
    has_all_paths = valuation.tiling.paths_per_task >= n_paths

    def select_top_values(tiles: Iterator[Tile]) -> Iterator[list[pa.Array]]:
        top_by_slot: dict[int, np.ndarray] = {}
        for tile in tiles:
            values = Values(tile, model, series)
            rows_by_slot = _group_steps_by_slot(tile)
            book_npv = values.of_slot(_EXISTING_BOOK_ID).npv()
            for slot, rows in rows_by_slot.items():
                npv = (
                    book_npv
                    if slot == _EXISTING_BOOK_ID
                    else book_npv + values.of_slot(slot).npv()
                )
                npv_coll = compute_margin_ledger(
                    npv, tile.sets, tile.details("terms")[1]
                )["npv_coll"][rows]
                top_by_slot[slot] = np.sort(
                    np.hstack([top_by_slot.get(slot, npv_coll[:, :0]), npv_coll])
                )[:, -rank:]
        for slot, rows in rows_by_slot.items():
            top = top_by_slot[slot][:, :1] if has_all_paths else top_by_slot[slot]
            id_cols = (
                np.full(len(rows), slot),
                tile.steps["step"][rows].ravel().astype(np.int64),
            )
            yield [
                *tile.keys.take(rows).columns,
                *id_cols,
                to_list_array(top.ravel(), np.full(len(rows), top.shape[1])),
            ]

    top_values = valuation.tiling.by_lane(
        select_top_values,
        StructType.fromDDL(f"{SLOT} BIGINT, step BIGINT, top ARRAY<DOUBLE>"),
    )
    if has_all_paths:
        return top_values.selectExpr("*", "top[0] AS value")
    nth_largest_expr = (
        f"element_at(sort_array(flatten(collect_list(top)), false), {rank}) AS value"
    )
    return top_values.groupBy(*BUCKET_KEYS, SLOT, "step").agg(*exprs(nth_largest_expr))


def _group_steps_by_slot(tile: Tile) -> dict[int, np.ndarray]:
    """Map each slot used in a lane to the matrix row indices of the buckets that use it."""
    first_rows, assignments = tile.details("seats")
    slots = assignments[SLOT].ravel()
    bucket_starts = tile.sets.per_row(tile.sets.starts)
    return {
        int(slot): np.flatnonzero(np.isin(bucket_starts, first_rows[slots == slot]))
        for slot in np.unique(slots)
    }
