"""Aggregate claims into series coefficients inside the task that values their netting set.

A netting set has far fewer claims than coefficients, so shuffling the claims moves much less data, and (step, claim)
pairs are never materialized as rows. The results match ``compute_series_coefficients``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from counterweight.operators.claims import (
    SLOT,
    ClaimComponent,
    Series,
    net_claims,
    get_grouping_keys,
    estimate_claim_rows,
)
from counterweight.operators.scenarios import CURRENCIES, Scenarios, curve_nodes
from counterweight.operators.tiles import Columns, Lane
from counterweight.session import run_concurrently
from counterweight.sources.scratch import BROADCAST_BYTES

# Approximate number of (step, claim) pairs held in memory per batch, regardless of netting set size.
PAIRS_AT_ONCE = 2**15

_LINEAR_COEFFICIENT_COLUMNS = (
    "level_base",
    "level_slope",
    "loading_base",
    "loading_slope",
)


@dataclass(frozen=True)
class Discounts:
    """Daily discount curve lookup arrays. Their size depends on the longest maturity, not on book size.

    Attributes:
        digits: The ``date_to_int`` encoding of each day.
        times: Curve times, indexed by currency and day.
        log_dfs: Log discount factors on the as-of date, indexed by currency and day.
        lines: The four linear coefficients from ``curve_nodes``, each indexed by ``node_id``.
        n_nodes: The number of curve nodes per day and currency.
    """

    digits: np.ndarray
    times: np.ndarray
    log_dfs: np.ndarray
    lines: np.ndarray
    n_nodes: int

    @classmethod
    def of(cls, scenarios: Scenarios) -> "Discounts | None":
        """Collect the lookup arrays for ``scenarios``, or return None if they would be too large to broadcast."""
        model = scenarios.model
        currencies = [currency.lower() for currency in CURRENCIES]
        if (
            8
            * len(_LINEAR_COEFFICIENT_COLUMNS)
            * len(currencies)
            * model.curve_nodes
            * scenarios.grid.horizon_days
            > BROADCAST_BYTES
        ):
            return None
        curve_exprs = [
            *(f"{currency}_node_times[0]" for currency in currencies),
            *(f"{currency}_log_df" for currency in currencies),
        ]
        days, nodes = run_concurrently(
            scenarios.days.sparkSession,
            lambda: scenarios.days.selectExpr("day", "digits", *curve_exprs)
            .toArrow()
            .sort_by("day"),
            lambda: curve_nodes(scenarios.days, model).toArrow().sort_by("node_id"),
        )
        times, log_dfs = np.split(
            np.array([column.to_numpy() for column in days.columns[2:]]), 2
        )
        linear_coefficients = np.array(
            [nodes[name].to_numpy() for name in _LINEAR_COEFFICIENT_COLUMNS]
        )
        return cls(
            days["digits"].to_numpy(),
            times,
            log_dfs,
            linear_coefficients,
            model.curve_nodes,
        )


def build_lane_claims(scenarios: Scenarios, claims: DataFrame) -> DataFrame:
    """Return ``net_claims`` as a detail table, with every claim attached to its netting set's first step."""
    return net_claims(
        claims, get_grouping_keys(scenarios, claims), estimate_claim_rows(scenarios)
    ).selectExpr("*", "0 AS day")


def sum_series(
    lane: Lane, series: Series, discounts: Discounts
) -> tuple[np.ndarray, Columns]:
    """Compute the series coefficients of a lane's ``claims`` at its requested steps, in detail table format."""
    spans = _ClaimSpans(lane, discounts)
    band_widths = series.band_widths(lane.steps["step"][spans.rows, 0].astype(int))
    batch_results = [(np.zeros(0, int), np.zeros(0), np.zeros((0, series.n_terms)))]
    for cells, value, loading in spans.pairs():
        band_width = band_widths[cells]
        bands = (loading / band_width).astype(int)
        centre_offset = (bands + 0.5) * band_width - loading
        group_ids, group_cells, group_bands = _factorize_groups(cells, bands)
        is_nonempty = np.bincount(group_ids) > 0
        term_sums = []
        for power in range(series.n_terms):
            term_sums.append(
                np.bincount(group_ids, value)[is_nonempty] / math.factorial(power)
            )
            value *= centre_offset
        batch_results.append(
            (
                group_cells[is_nonempty],
                (group_bands[is_nonempty] + 0.5)
                * band_widths[group_cells[is_nonempty]],
                np.column_stack(term_sums),
            )
        )
    cells, centres, coefficients = map(np.concatenate, zip(*batch_results))
    row_order = np.argsort(spans.rows[cells], kind="stable")
    cells = cells[row_order]
    columns = {
        SLOT: spans.slots[cells, None],
        "part": spans.parts[cells, None],
        "centre": centres[row_order, None],
    }
    return spans.rows[cells], {**columns, "coefficients": coefficients[row_order]}


class _ClaimSpans:
    """Maps each claim in a lane to the contiguous range of cells it contributes to.

    A *cell* is one requested step of a netting set, slot and part, identified by ``rows``, ``slots`` and ``parts``.
    Claims are sorted by date so that floating-point sums do not depend on input order.
    """

    def __init__(self, lane: Lane, discounts: Discounts) -> None:
        set_starts, claims = lane.details("claims")
        slots = claims.get(SLOT, np.zeros_like(claims["part"]))
        sort_keys = np.hstack(
            [
                set_starts[:, None],
                slots,
                *(
                    claims[name]
                    for name in ("part", "pay_day", "from_day", "until_day")
                ),
            ]
        )
        order = np.lexsort(sort_keys.T[::-1])
        order = order[
            (sort_keys[order, 3] >= 0) & (sort_keys[order, 3] < len(discounts.digits))
        ]
        set_starts, slots, parts, pay_day, from_day, until_day = sort_keys[
            order
        ].T.astype(int)

        step_days = lane.steps["day"].ravel().astype(int)
        requested_rows = np.flatnonzero(lane.steps["is_wanted"])
        step_keys = ((lane.sets.per_row(lane.sets.starts) << 32) + step_days)[
            requested_rows
        ]
        starts, ends = (
            np.searchsorted(step_keys, (set_starts << 32) + bound)
            for bound in (from_day, until_day)
        )
        is_group_start = np.diff([set_starts, slots, parts], prepend=-1).any(axis=0)
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        min_starts = np.minimum.reduceat(starts, group_starts)
        max_ends = np.maximum.reduceat(ends, group_starts)
        lengths = max_ends - min_starts
        offsets = np.cumsum(lengths) - max_ends
        self.rows = requested_rows[
            np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        ]
        self.slots = np.repeat(slots[group_starts], lengths)
        self.parts = np.repeat(parts[group_starts], lengths)
        self._begins = starts + offsets[group_ids]
        self._ends = ends + offsets[group_ids]
        self._days = step_days[self.rows]
        self._discounts = discounts
        self._payments = ((parts == ClaimComponent.EUROS).astype(int), pay_day)
        self._amounts = claims["amount"][order, 0]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the cell index, value at zero gap and loading of each (cell, claim) pair, in batches of whole cells."""
        discounts = self._discounts
        n_cells = len(self.rows)
        is_as_of = self._days == 0
        cell_date_ints = discounts.digits[self._days]
        pay_date_ints = discounts.digits[self._payments[1]]
        pay_times = discounts.times[self._payments]
        as_of_log_dfs = discounts.log_dfs[self._payments]
        node_offsets = (
            self._days * len(CURRENCIES) + (self.parts == ClaimComponent.EUROS)
        ) * discounts.n_nodes
        start_counts, end_counts = (
            np.bincount(bounds, minlength=n_cells + 1)[:n_cells]
            for bounds in (self._begins, self._ends)
        )
        batch_ids = np.cumsum(np.cumsum(start_counts - end_counts)) // PAIRS_AT_ONCE
        for batch_start, batch_end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), n_cells]
        ):
            starts = np.maximum(self._begins, batch_start)
            lengths = np.minimum(self._ends, batch_end) - starts
            claim_indices = np.flatnonzero(lengths > 0)
            if not len(claim_indices):
                continue
            starts = starts[claim_indices]
            lengths = lengths[claim_indices]
            cells = np.arange(lengths.sum()) + np.repeat(
                starts + lengths - np.cumsum(lengths), lengths
            )
            years_to_payment = (
                np.repeat(pay_date_ints[claim_indices], lengths) - cell_date_ints[cells]
            ) // 10000
            node_ids = node_offsets[cells] + np.clip(
                years_to_payment, 0, discounts.n_nodes - 1
            )
            level, level_slope, loading, loading_slope = (
                coefficients.take(node_ids) for coefficients in discounts.lines
            )
            times = np.repeat(pay_times[claim_indices], lengths)
            level += level_slope * times
            loading += loading_slope * times
            as_of_indices = (np.cumsum(lengths) - lengths)[is_as_of[starts]]
            level[as_of_indices], loading[as_of_indices] = (
                as_of_log_dfs[claim_indices[is_as_of[starts]]],
                0,
            )
            yield cells, np.repeat(self._amounts[claim_indices], lengths) * np.exp(
                level
            ), loading


def _factorize_groups(
    cells: np.ndarray, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each (cell, band) as a small integer group id. Return the ids and the cell and band of each group."""
    min_cell, min_band = cells.min(), bands.min()
    n_cells = int(cells.max() - min_cell) + 1
    n_bands = int(bands.max()) - int(min_band) + 1
    if n_cells * n_bands > PAIRS_AT_ONCE:
        unique_bands, bands = np.unique(bands, return_inverse=True)
        group_keys, group_ids = np.unique(
            (cells - min_cell) * len(unique_bands) + bands, return_inverse=True
        )
        return (
            group_ids,
            group_keys // len(unique_bands) + min_cell,
            unique_bands[group_keys % len(unique_bands)],
        )
    group_ids = (cells - min_cell) * n_bands + (bands - min_band)
    group_keys = np.arange(group_ids.max() + 1)
    return group_ids, group_keys // n_bands + min_cell, group_keys % n_bands + min_band
