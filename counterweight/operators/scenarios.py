"""Market scenarios: short rates, FX spot, discount curves and index fixings on every path.

A short rate is its mean, fitted to today's curve, plus a stochastic deviation (the *gap*) that starts at 0
and is driven by the random draws. The log of any scenario discount factor is linear in that gap, so all curve
and calendar calculations run once per day, and only the gap and the spot are computed per path.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.curves import forward_rate, log_factor
from counterweight.functions.dates import date_to_int
from counterweight.functions.sql import array_of, literal
from counterweight.model import Model
from counterweight.operators.curves import TodayCurves
from counterweight.operators.draws import Paths
from counterweight.operators.grid import Grid
from counterweight.operators.ranking import add_sorted_index
from counterweight.operators.supplied import load_supplied_paths
from counterweight.operators.tiles import Tile, Tiling, explode_paths
from counterweight.session import run_concurrently
from counterweight.sources.scratch import stage_lookup_table

CURRENCIES = ("USD", "EUR")

# A leg's last payment may roll past the trade's maturity, but not into the next month.
_MAX_ROLL_DAYS = 31


def node_id(model: Model, day: str, currency_index: str, node: str) -> str:
    """Return SQL for the numeric lookup key of ``curve_nodes``. ``currency_index`` is a position in ``CURRENCIES``."""
    return f"(({day} * {len(CURRENCIES)}L + {currency_index}) * {model.curve_nodes} + {node})"


def build_daily_model_table(
    spark: SparkSession, curves: TodayCurves, model: Model, last_day: int
) -> DataFrame:
    """Build the path-independent part of the model, with one row for each ``day`` from today to ``last_day``.

    Columns per currency: the ``mean`` short rate; today's ``log_df`` to that day; and the ``log_nodes`` of that
    day's own curve at a gap of 0, with their ``node_times``. Node 0 is the day itself.
    """
    speed = literal(model.mean_reversion)
    vol = literal(model.rate_vol)
    loadings = array_of(model.node_loadings)
    days = spark.range(last_day + 1).selectExpr(
        "int(id) AS day",
        f"{literal(model.as_of)} + int(id) AS date",
        f"id / {literal(model.grid_basis)} AS t",
    )
    curve_exprs, output_exprs = [], []
    for currency in CURRENCIES:
        prefix = currency.lower()
        level_expr = log_factor(f"{prefix}_curve", "(t + k)")
        curve_exprs.append(
            f"transform({loadings}, (loading, k) -> {level_expr}) AS {prefix}_levels"
        )
        curve_exprs.append(f"{curves.time(currency, 'date')} AS {prefix}_time")
        node_expr = f"{prefix}_levels[k] - {prefix}_levels[0] - loading * (convexity + loading * gap_variance / 2)"
        output_exprs += [
            f"{forward_rate(f'{prefix}_curve', 't')} + convexity AS {prefix}_mean",
            f"{log_factor(f'{prefix}_curve', f'{prefix}_time')} AS {prefix}_log_df",
            f"transform({loadings}, (loading, k) -> {node_expr}) AS {prefix}_log_nodes",
            f"transform(dates, node_date -> {curves.time(currency, 'node_date')}) AS {prefix}_node_times",
        ]
    days = curves.attach(days).selectExpr(
        "*",
        *curve_exprs,
        f"transform({loadings}, (loading, k) -> add_months(date, 12 * k)) AS dates",
        f"pow({vol} * expm1(-{speed} * t) / {speed}, 2) / 2 AS convexity",
        f"-{vol} * {vol} * expm1(-2 * {speed} * t) / (2 * {speed}) AS gap_variance",
    )
    return days.selectExpr("day", f"{date_to_int('date')} AS digits", *output_exprs)


def curve_nodes(daily_model: DataFrame, model: Model) -> DataFrame:
    """Convert ``build_daily_model_table`` output to linear interpolation coefficients keyed by ``node_id``.

    Each row holds the intercept and slope in time of the log discount factor and its loading, from that node to the
    next. The loading is the decrease in the log discount factor per unit of gap.
    """
    loadings = array_of(model.node_loadings)
    stack_args = (
        f"{i}, {name.lower()}_node_times, {name.lower()}_log_nodes"
        for i, name in enumerate(CURRENCIES)
    )
    coefficient_exprs = []
    for name, values in (("level", "levels"), ("loading", loadings)):
        slope = (
            f"({values}[node + 1] - {values}[node]) / (times[node + 1] - times[node])"
        )
        coefficient_exprs += [
            f"{values}[node] - {slope} * times[node] AS {name}_base",
            f"{slope} AS {name}_slope",
        ]
    return (
        daily_model.selectExpr(
            "day",
            f"stack({len(CURRENCIES)}, {', '.join(stack_args)}) AS (currency, times, levels)",
        )
        .selectExpr("*", f"explode(sequence(0, {model.curve_nodes - 1})) AS node")
        .selectExpr(
            f"{node_id(model, 'day', 'currency', 'node')} AS node_id",
            *coefficient_exprs,
        )
    )


def _build_daily_model_lookup(
    model: Model, curves: TodayCurves, grid: Grid
) -> DataFrame:
    return stage_lookup_table(
        build_daily_model_table(
            grid.table.sparkSession, curves, model, grid.horizon_days + _MAX_ROLL_DAYS
        )
    )


@dataclass(frozen=True)
class Scenarios:
    """A model and its simulation paths on a time grid.

    Paths are simulated at every step, but only the steps that match the ``wanted`` predicate are output.
    ``places`` and ``n_slots`` control task partitioning and don't affect results; see ``Tiling``.
    """

    model: Model
    curves: TodayCurves
    grid: Grid
    paths: Paths
    days: DataFrame
    wanted: str = "true"
    places: DataFrame | None = None
    n_slots: int = 1

    @classmethod
    def build(
        cls,
        model: Model,
        curves: TodayCurves,
        grid: Grid,
        draws: DataFrame,
        seed: int | None = None,
    ) -> "Scenarios":
        """Fit the model to today's curves over the grid's horizon and prepare the draws, with an optional ``seed``."""
        paths, daily_model = run_concurrently(
            draws.sparkSession,
            lambda: Paths.prepare(draws, model, grid.last_step, seed),
            lambda: _build_daily_model_lookup(model, curves, grid),
        )
        return cls(model, curves, grid, paths, daily_model)

    @classmethod
    def supplied(
        cls, model: Model, curves: TodayCurves, grid: Grid, table: DataFrame
    ) -> "Scenarios":
        """Build scenarios from a supplied table of short rates and FX spots; see ``load_supplied_paths``."""
        daily_model = _build_daily_model_lookup(model, curves, grid)
        mean_rates = grid.with_days(model.as_of).join(daily_model, "day")
        return cls(
            model,
            curves,
            grid,
            load_supplied_paths(table, grid, mean_rates),
            daily_model,
        )

    def on(
        self,
        table: DataFrame,
        keys: Sequence[str] | None = None,
        n_rows: int | None = None,
    ) -> "Scenarios":
        """Return a copy that uses a table derived from the grid. Each set's steps must still be contiguous from 0."""
        grid = replace(
            self.grid,
            table=table,
            keys=tuple(keys or self.grid.keys),
            n_rows=n_rows or self.grid.n_rows,
        )
        return replace(self, grid=grid, places=None)

    def at(self, step_filter: str) -> "Scenarios":
        """Return a copy that outputs only the steps matching a predicate on the grid's columns."""
        return replace(self, wanted=step_filter)

    def in_ranges_of(self, order_expr: str) -> "Scenarios":
        """Return a copy that is range-partitioned by an expression of the keys, with similar step counts per range."""
        steps = self.grid.table.selectExpr(
            f"{order_expr} AS set_order", *self.grid.keys, "step"
        )
        set_offsets = add_sorted_index(steps, steps.columns, "first_row").filter(
            "step = 0"
        )
        return replace(
            self,
            places=stage_lookup_table(set_offsets.select(*self.grid.keys, "first_row")),
        )

    def grid_days(self) -> DataFrame:
        """Return the grid with each step's ``day`` offset from today."""
        return self.grid.with_days(self.model.as_of)

    def attach_inputs(self, *extra_exprs: str, **details: DataFrame) -> Tiling:
        """Build a ``Tiling`` that combines each step with its model inputs, ``extra_exprs``, ``details`` and draws."""
        speed = literal(self.model.mean_reversion)
        vol = literal(self.model.rate_vol)
        steps = self.grid_days().selectExpr(
            *self.grid.keys,
            *extra_exprs,
            "step",
            "day",
            "dt",
            f"{self.wanted} AS is_wanted",
            f"exp(-{speed} * dt) AS gap_decay",
            f"{vol} * sqrt(abs(expm1(-2 * {speed} * dt)) / (2 * {speed})) AS gap_shock",
        )
        labels = [
            f"{literal(self.model.as_of)} + day AS grid_date",
            f"day / {literal(self.model.grid_basis)} AS t",
        ]
        days_in_year = "datediff(add_months(grid_date, 12), grid_date)"
        daily_inputs = self.days.selectExpr("*", *labels).selectExpr(
            "day",
            "t",
            "usd_mean",
            "eur_mean",
            f"-usd_log_nodes[1] / {days_in_year} AS daily_mean",
            f"{literal(self.model.rate_loading(1))} / {days_in_year} AS daily_loading",
        )
        sorted_inputs = daily_inputs.toArrow().sort_by("day").drop_columns("day")
        grid = self.grid
        by_day = {
            name: sorted_inputs[name].to_numpy() for name in sorted_inputs.column_names
        }
        return Tiling(
            steps,
            grid.n_rows,
            grid.keys,
            self.paths,
            details,
            labels,
            self.places,
            self.n_slots,
            by_day,
        )


class Market:
    """Market variables for one tile, as lazily computed matrices of shape (steps, paths)."""

    def __init__(self, tile: Tile, model: Model) -> None:
        self._tile = tile
        self._steps = tile.steps
        self._model = model

    @cached_property
    def _draws(self) -> np.ndarray:
        return self._tile.draws(
            int(self._steps["step"].max()) * self._model.draws_per_step
        )

    def _shocks(self, stream: int) -> np.ndarray:
        draw_indices = (
            (self._steps["step"].ravel().astype(int) - 1) * self._model.draws_per_step
            + stream
            + 1
        )
        return self._draws[np.maximum(draw_indices, 0)]

    def _gap(self, stream: int) -> np.ndarray:
        return self._tile.sets.accumulate(
            self._steps["gap_shock"] * self._shocks(stream), self._steps["gap_decay"]
        )

    @cached_property
    def usd_gap(self) -> np.ndarray:
        if self._tile.is_supplied:
            return self._tile.supplied("usd_rate") - self._steps["usd_mean"]
        return self._gap(self._model.shock_streams[0])

    @cached_property
    def eur_gap(self) -> np.ndarray:
        if self._tile.is_supplied:
            return self._tile.supplied("eur_rate") - self._steps["eur_mean"]
        usd_stream, eur_stream, _ = self._model.shock_streams
        return self.usd_gap if eur_stream == usd_stream else self._gap(eur_stream)

    @cached_property
    def usd_rate(self) -> np.ndarray:
        return self._steps["usd_mean"] + self.usd_gap

    @cached_property
    def eur_rate(self) -> np.ndarray:
        return self._steps["eur_mean"] + self.eur_gap

    @cached_property
    def daily_rate(self) -> np.ndarray:
        """The USD discount rate per day, which is flat over the first year of a scenario curve."""
        return self._steps["daily_mean"] + self._steps["daily_loading"] * self.usd_gap

    @cached_property
    def fx_spot(self) -> np.ndarray:
        """The spot in USD per EUR. Its drift uses the previous step's rate differential; ``dt`` is 0 at step 0."""
        if self._tile.is_supplied:
            return self._tile.supplied("fx_spot")
        dt, vol = self._steps["dt"], self._model.fx_vol
        carry = np.roll(self.usd_rate - self.eur_rate, 1, axis=0)
        log_returns = (carry - vol**2 / 2) * dt + vol * np.sqrt(dt) * self._shocks(
            self._model.shock_streams[2]
        )
        return self._model.fx_spot * np.exp(self._tile.sets.accumulate(log_returns))


def compute_index_rate(daily_rate: np.ndarray, index_days: np.ndarray) -> np.ndarray:
    """Compute the simple Act/360 rate of a deposit with a term of ``index_days``."""
    return np.expm1(daily_rate * index_days) * (360 / index_days)


def market_paths(
    scenarios: Scenarios, *variables: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Compute ``Market`` variables for every netting set, path and step. ``labels`` may add ``grid_date`` and ``t``."""
    model = scenarios.model

    def compute_variables(tile: Tile) -> dict[str, np.ndarray]:
        market = Market(tile, model)
        return {name: getattr(market, name) for name in variables}

    slices = scenarios.attach_inputs().by_step(compute_variables, variables)
    return explode_paths(slices).selectExpr(
        *scenarios.grid.keys, "path_id", "step", *labels, *variables
    )


def simulate_short_rates(scenarios: Scenarios) -> DataFrame:
    """Simulate the USD and EUR short rates for every netting set, path and step."""
    return market_paths(scenarios, "usd_rate", "eur_rate")


def simulate_fx_spots(scenarios: Scenarios) -> DataFrame:
    """Simulate the EUR/USD spot for every netting set, path and step."""
    return market_paths(scenarios, "fx_spot")


def simulate_curves(scenarios: Scenarios) -> DataFrame:
    """Simulate the USD and EUR discount factors at the annual nodes for every netting set, path and step."""
    model = scenarios.model

    def compute_gaps(tile: Tile) -> dict[str, np.ndarray]:
        market = Market(tile, model)
        return {"usd_gap": market.usd_gap, "eur_gap": market.eur_gap}

    def build_factors_expr(currency: str) -> str:
        node_exprs = (
            f"exp({currency}_log_nodes[{k}] - {literal(model.rate_loading(k))} * {currency}_gap)"
            for k in range(1, model.curve_nodes + 1)
        )
        return f"array({', '.join(node_exprs)}) AS {currency}_factors"

    gaps = explode_paths(
        scenarios.attach_inputs().by_step(compute_gaps, ["usd_gap", "eur_gap"])
    )
    gaps_with_day = gaps.selectExpr(
        "*", f"datediff(grid_date, {literal(model.as_of)}) AS day"
    )
    return gaps_with_day.join(scenarios.days, "day").selectExpr(
        *scenarios.grid.keys,
        "path_id",
        "step",
        build_factors_expr("usd"),
        build_factors_expr("eur"),
    )


def simulate_fixings(scenarios: Scenarios, resets: DataFrame) -> DataFrame:
    """Simulate the index rate implied by each path on each reset date.

    ``resets`` has one row per netting set and ``fixing_date``, with ``value_date`` and ``index_end``.
    """
    model = scenarios.model
    keys = scenarios.grid.keys
    today = literal(scenarios.model.as_of)
    reset_dates = resets.selectExpr(
        *keys, "fixing_date AS grid_date", "value_date", "index_end"
    )
    steps = scenarios.grid.table.join(
        reset_dates.hint("merge"), [*keys, "grid_date"], "left"
    )
    tiling = (
        scenarios.on(steps)
        .at("value_date IS NOT NULL")
        .attach_inputs(
            f"coalesce(datediff(value_date, {today}), 0) AS value_day",
            "coalesce(datediff(index_end, value_date), 1) AS index_days",
        )
    )

    def compute_fixings(tile: Tile) -> dict[str, np.ndarray]:
        return {
            **tile.steps,
            "rate": compute_index_rate(
                Market(tile, model).daily_rate, tile.steps["index_days"]
            ),
        }

    return explode_paths(
        tiling.by_step(compute_fixings, ["rate"], scalars=["value_day", "index_days"])
    ).selectExpr(
        *keys,
        "path_id",
        "grid_date AS fixing_date",
        "step",
        f"{today} + int(value_day) AS value_date",
        f"{today} + int(value_day + index_days) AS end_date",
        "rate",
    )
