"""Value netting sets on every path and step."""

from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs, literal
from counterweight.model import Model
from counterweight.operators.calendars import Calendar, with_index_periods
from counterweight.operators.claims import (
    FULL_PRECISION,
    SLOT,
    ClaimComponent,
    Series,
    forward_claims,
    join_active_claims,
    get_grouping_keys,
    compute_series_coefficients,
    swap_claims,
)
from counterweight.operators.collateral import (
    DEFAULT_TERMS,
    compute_margin_ledger,
    join_collateral_terms,
)
from counterweight.operators.grid import filter_live_steps
from counterweight.operators.lane_series import Discounts, build_lane_claims, sum_series
from counterweight.operators.scenarios import Market, Scenarios, compute_index_rate
from counterweight.operators.schedules import coupon_fixings
from counterweight.operators.text_cubes import print_matrices
from counterweight.operators.tiles import Columns, Measure, Tile, Tiling, explode_paths

CUBE_MEASURES = ("npv", "npv_coll")

_ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class Positions:
    """The positions of each netting set, netted by date.

    Attributes:
        cashflows: Unpaid swap periods.
        forwards: Live FX forwards by maturity.
        rates: Daily rates of the floating index, from ``build_daily_rate_lookup``.
        calendar: The calendar of that index.
    """

    cashflows: DataFrame
    forwards: DataFrame
    rates: DataFrame
    calendar: Calendar


class Values:
    """Position values for one tile, as matrices of shape (steps, paths).

    If ``discounts`` is given, the tile contains claims and the series coefficients are derived from them.
    """

    def __init__(
        self,
        tile: Tile,
        model: Model,
        series: Series,
        discounts: Discounts | None = None,
    ) -> None:
        self.tile = tile
        self.market = Market(tile, model)
        self._model = model
        self._slot: int | None = None
        max_gap = np.take(series.step_reach, tile.steps["step"].astype(int))
        if any(
            (np.abs(gaps) > 1.001 * max_gap + 1e-12).any()
            for gaps in (self.market.usd_gap, self.market.eur_gap)
        ):
            raise ValueError(
                "A short rate is out of the series' reach, so the grid has steps of more than a week"
            )
        if discounts:
            tile.add_details("series", lambda lane: sum_series(lane, series, discounts))

    def of_slot(self, slot: int) -> "Values":
        """Return a view restricted to the trades in one ``SLOT`` of every netting set, sharing the same market."""
        values = copy(self)
        values._slot = slot
        return values

    def claims(self, component: ClaimComponent) -> np.ndarray:
        """Value one claim component in its own currency from its series coefficients."""
        rows, series = self._details("series", part=component)
        gaps = (
            self.market.eur_gap
            if component == ClaimComponent.EUROS
            else self.market.usd_gap
        )

        def evaluate(batch: slice) -> np.ndarray:
            # Transpose to one row per path so NumPy's inner loops span the whole batch, even with few paths.
            gap = gaps[rows[batch]].T.copy()
            total = np.zeros_like(gap)
            for coefficient in series["coefficients"][batch].T[::-1].copy():
                total *= gap
                total += coefficient
            return (total * np.exp(-series["centre"][batch].T * gap)).T

        return self._add_up(rows, evaluate)

    def running_coupons(self) -> np.ndarray:
        """Value floating coupons on each path from their fixing step until payment."""
        fixing_rows, coupons = self._details("coupons")
        daily_rate = self.market.daily_rate
        day = self.tile.steps["day"]
        amounts = coupons["accrual"] * compute_index_rate(
            daily_rate[fixing_rows], coupons["index_days"]
        )
        set_offset = self.tile.sets.per_row(np.arange(len(self.tile.sets.starts)) << 32)
        spans = (
            np.searchsorted(
                set_offset + day.ravel(),
                set_offset[fixing_rows] + coupons["pay_day"].ravel(),
            )
            - fixing_rows
        )
        rows = np.repeat(fixing_rows + spans - np.cumsum(spans), spans) + np.arange(
            spans.sum()
        )
        order = np.argsort(rows, kind="stable")
        rows, coupon_idx = rows[order], np.repeat(np.arange(len(spans)), spans)[order]
        day_offset = day[rows] - coupons["pay_day"][coupon_idx]
        return self._add_up(
            rows,
            lambda batch: amounts[coupon_idx[batch]]
            * np.exp(day_offset[batch] * daily_rate[rows[batch]]),
        )

    def euros_in_dollars(self) -> np.ndarray:
        """Convert the EUR claim values to USD at each path's spot rate."""
        return self.claims(ClaimComponent.EUROS) * self.market.fx_spot

    def static_forwards(self) -> np.ndarray:
        """Value FX forwards at the as-of spot rate, discounting the USD leg at a simple rate."""
        rows, forwards = self._details("forwards")
        columns = [
            forwards[name]
            for name in ("euros", "dollars", "years", "log_df", "loading")
        ]

        def evaluate(batch: slice) -> np.ndarray:
            euros, dollars, years, log_df, loading = (
                column[batch] for column in columns
            )
            zero_rate = np.expm1(
                (loading * self.market.usd_gap[rows[batch]] - log_df)
                / np.where(years > 0, years, 1)
            )
            return euros * self._model.fx_spot - dollars / (1 + zero_rate * years)

        return self._add_up(rows, evaluate)

    def npv(self) -> np.ndarray:
        """Return the signed NPV of all positions in each netting set."""
        forwards = (
            self.static_forwards()
            if self._model.forward_formula == "static"
            else self.euros_in_dollars()
        )
        return self.claims(ClaimComponent.DOLLARS) + self.running_coupons() + forwards

    def cube(self) -> dict[str, np.ndarray]:
        """Return the uncollateralized and collateralized NPV."""
        npv = self.npv()
        return {
            "npv": npv,
            **compute_margin_ledger(npv, self.tile.sets, self.tile.details("terms")[1]),
        }

    def _details(self, table: str, **filters: int) -> tuple[np.ndarray, Columns]:
        rows, columns = self.tile.details(table)
        indices = (
            np.arange(len(rows))
            if self._slot is None
            else np.flatnonzero(columns[SLOT] == self._slot)
        )
        for name, value in filters.items():
            indices = indices[columns[name][indices, 0] == value]
        return rows[indices], {
            name: column[indices] for name, column in columns.items()
        }

    def _add_up(
        self, rows: np.ndarray, evaluate: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        """Evaluate terms in batches and sum them by matrix row. ``rows`` must be sorted in ascending order."""
        total = np.zeros(self.tile.shape)
        for offset in range(0, len(rows), _ROWS_PER_CHUNK):
            batch = slice(offset, offset + _ROWS_PER_CHUNK)
            values = evaluate(batch)
            starts = np.flatnonzero(np.diff(rows[batch], prepend=-1))
            total[rows[batch][starts]] += (
                values
                if len(starts) == len(values)
                else np.add.reduceat(values, starts)
            )
        return total


@dataclass(frozen=True)
class Valuation:
    """Positions partitioned into tiles, ready for computing any measure of their ``Values``."""

    tiling: Tiling
    model: Model
    series: Series
    discounts: Discounts | None = None

    @classmethod
    def of_claims(
        cls,
        scenarios: Scenarios,
        claims: DataFrame,
        precision: float = FULL_PRECISION,
        **details: DataFrame,
    ) -> "Valuation":
        """Build a valuation over the scenarios from claims and any additional detail tables."""
        series = Series.fit(scenarios, precision)
        discounts = Discounts.of(scenarios)
        tiling = scenarios.attach_inputs(
            **_build_claim_table(scenarios, claims, series, discounts), **details
        )
        return cls(tiling, scenarios.model, series, discounts)

    @classmethod
    def of(
        cls,
        scenarios: Scenarios,
        positions: Positions,
        terms: DataFrame | None = None,
        precision: float = FULL_PRECISION,
    ) -> "Valuation":
        """Build a valuation of whole netting sets. Sets missing from ``terms`` use the default collateral terms."""
        series = Series.fit(scenarios, precision)
        discounts = Discounts.of(scenarios)
        tables = build_position_tables(scenarios, positions, series, discounts)
        return cls.of_tables(scenarios, series, tables, terms, discounts)

    @classmethod
    def of_tables(
        cls,
        scenarios: Scenarios,
        series: Series,
        tables: Mapping[str, DataFrame],
        terms: DataFrame | None,
        discounts: Discounts | None = None,
    ) -> "Valuation":
        """Build a valuation from ``build_position_tables`` output, any other detail tables and collateral terms."""
        resolved_terms = join_collateral_terms(
            scenarios.grid.sets.selectExpr("*", "0 AS day"), terms
        )
        return cls(
            scenarios.attach_inputs(terms=resolved_terms, **tables),
            scenarios.model,
            series,
            discounts,
        )

    def by_step(
        self, compute_measures: Callable[[Values], dict[str, np.ndarray]], **layout
    ) -> DataFrame:
        """Return the output of ``compute_measures`` as slices. ``layout`` is passed to ``Tiling.by_step``."""
        return self.tiling.by_step(self._measure(compute_measures), **layout)

    def netting_set_npv(self, include_terms: bool = False) -> DataFrame:
        """Return ``npv`` slices, optionally with collateral terms so margin can be applied after further netting."""
        term_columns = list(DEFAULT_TERMS) if include_terms else []

        def compute_measures(values: Values) -> dict[str, np.ndarray]:
            terms = {
                name: values.tile.sets.per_row(values.tile.details("terms")[1][name])
                for name in term_columns
            }
            return {"npv": values.npv(), **terms}

        return self.by_step(compute_measures, arrays=["npv"], scalars=term_columns)

    def exposure_cube(self) -> DataFrame:
        """Return slices of ``npv`` and ``npv_coll``."""
        return self.by_step(Values.cube, arrays=CUBE_MEASURES)

    def text_cube(self) -> DataFrame:
        """Return the exposure cube serialized as one ``matrix_text`` per netting set and ``path_no``."""
        paths = self.tiling.by_path(
            self._measure(Values.cube), CUBE_MEASURES, print_matrices
        )
        return paths.withColumnRenamed("text", "matrix_text")

    def _measure(
        self, compute_measures: Callable[[Values], dict[str, np.ndarray]]
    ) -> Measure:
        model = self.model
        series = self.series
        discounts = self.discounts
        return lambda tile: compute_measures(Values(tile, model, series, discounts))


def build_position_tables(
    scenarios: Scenarios,
    positions: Positions,
    series: Series,
    discounts: Discounts | None = None,
) -> dict[str, DataFrame]:
    """Build the path-independent detail tables that ``Values.npv`` needs for the given positions.

    If ``discounts`` is given, tasks receive the claims and aggregate the series coefficients locally.
    """
    keys = get_grouping_keys(scenarios, positions.cashflows)
    as_of = scenarios.model.as_of
    claims = swap_claims(
        coupon_fixings(positions.cashflows, positions.rates), keys, as_of
    )
    tables = {"coupons": _get_future_coupons(scenarios, positions)}
    if scenarios.model.forward_formula == "static":
        tables["forwards"] = _get_live_forwards(scenarios, positions.forwards)
    else:
        claims = claims.unionByName(forward_claims(positions.forwards, keys, as_of))
    return _build_claim_table(scenarios, claims, series, discounts) | tables


def compute_swap_scenario_npv(scenarios: Scenarios, positions: Positions) -> DataFrame:
    """Compute the fixed leg, floating leg and NPV of each netting set's swaps on every path and step."""
    keys = scenarios.grid.keys
    cashflows = coupon_fixings(positions.cashflows, positions.rates)
    claims = swap_claims(
        cashflows, keys, scenarios.model.as_of, floating=ClaimComponent.FLOATING_LEG
    )
    valuation = Valuation.of_claims(
        scenarios, claims, coupons=_get_future_coupons(scenarios, positions)
    )

    def compute_legs(values: Values) -> dict[str, np.ndarray]:
        floating = values.claims(ClaimComponent.FLOATING_LEG) + values.running_coupons()
        return {
            "fixed_leg": values.claims(ClaimComponent.DOLLARS),
            "floating_leg": floating,
        }

    cells = explode_paths(
        valuation.by_step(compute_legs, arrays=["fixed_leg", "floating_leg"])
    )
    return cells.selectExpr(
        *keys,
        "path_id",
        "step",
        "fixed_leg",
        "floating_leg",
        "fixed_leg + floating_leg AS npv",
    )


def compute_fx_forward_scenario_npv(
    scenarios: Scenarios, forwards: DataFrame
) -> DataFrame:
    """Value each netting set's FX forwards under both formulas, on every path and step up to maturity."""
    keys = scenarios.grid.keys
    last_maturity = forwards.groupBy(*keys).agg(*exprs("max(maturity) AS last_forward"))
    scenarios = scenarios.on(
        filter_live_steps(
            scenarios.grid.table.join(last_maturity, list(keys)), until="last_forward"
        )
    )
    claims = forward_claims(forwards, keys, scenarios.model.as_of)
    valuation = Valuation.of_claims(
        scenarios, claims, forwards=_get_live_forwards(scenarios, forwards)
    )

    def compute_measures(values: Values) -> dict[str, np.ndarray]:
        rows, live_forwards = values.tile.details("forwards")
        return {
            "n_forwards": np.bincount(
                rows,
                live_forwards["n_forwards"].ravel(),
                minlength=values.tile.shape[0],
            ),
            "npv": values.claims(ClaimComponent.DOLLARS) + values.euros_in_dollars(),
            "static_npv": values.static_forwards(),
        }

    slices = valuation.by_step(
        compute_measures, arrays=["npv", "static_npv"], scalars=["n_forwards"]
    )
    return explode_paths(slices).selectExpr(
        *keys,
        "path_id",
        "step",
        "bigint(n_forwards) AS n_forwards",
        "npv",
        "static_npv",
    )


def _build_claim_table(
    scenarios: Scenarios, claims: DataFrame, series: Series, discounts: Discounts | None
) -> dict[str, DataFrame]:
    if discounts:
        return {"claims": build_lane_claims(scenarios, claims)}
    return {"series": compute_series_coefficients(scenarios, claims, series)}


def _get_future_coupons(scenarios: Scenarios, positions: Positions) -> DataFrame:
    """Return the floating coupons that fix after the as-of date, keyed by fixing ``day``."""
    as_of = literal(scenarios.model.as_of)
    unfixed = positions.cashflows.filter(
        f"fixing_date > {as_of} AND signed_notional != 0"
    )
    return with_index_periods(unfixed, positions.calendar).selectExpr(
        *get_grouping_keys(scenarios, unfixed),
        f"datediff(fixing_date, {as_of}) AS day",
        f"datediff(pay_date, {as_of}) AS pay_day",
        "datediff(index_end, value_date) AS index_days",
        "signed_notional * year_fraction AS accrual",
    )


def _get_live_forwards(scenarios: Scenarios, forwards: DataFrame) -> DataFrame:
    """Join netted forwards to each step at which they are live, with USD discounting terms to maturity."""
    keys = get_grouping_keys(scenarios, forwards)
    amounts = ("n_forwards", "euros", "dollars")
    pay_day = f"datediff(maturity, {literal(scenarios.model.as_of)})"
    intervals = forwards.selectExpr(
        *keys,
        *amounts,
        f"{ClaimComponent.DOLLARS} AS part",
        f"{pay_day} AS pay_day",
        "0 AS from_day",
        f"{pay_day} + 1 AS until_day",
    )
    return join_active_claims(scenarios, intervals).selectExpr(
        *keys, "day", *amounts, "(pay_day - day) / 365D AS years", "log_df", "loading"
    )
