"""Calibration of short-rate models to at-the-money swaption prices for each curve and date.

A coarse grid search evaluates a few hundred parameter combinations on a linear approximation of the price, where one
aggregation per combination gives its optimal volatility. The resulting initial guesses are then refined on accurate
prices, anywhere within the parameter bounds, and a final aggregation selects the best fit. ``prices`` is the output of
``price_quotes``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.functions.numerics import find_root, normal_cdf
from counterweight.functions.sql import array_of, exprs
from counterweight.operators.relational import spread
from counterweight.operators.short_rates import (
    LOGNORMAL,
    SwaptionQuotes,
    create_short_rate_model,
)
from counterweight.sources.scratch import stage

CURVE_KEYS = ["curve_name", "as_of"]
MODEL_NAMES = ("hull_white", LOGNORMAL, "g2")
MIN_PARAMETER, MAX_PARAMETER = 1e-8, 2.0

_FIT_KEYS = [*CURVE_KEYS, "model_name"]
# Search grid: mean-reversion speeds, plus the second factor's correlation and volatility ratio to the first.
_INITIAL_SPEEDS = (0.001, 0.04, 0.1, 0.2, 0.4, 0.9, 1.9)
_INITIAL_CORRELATIONS = (-1, -0.85, 0)
_INITIAL_RATIOS = (0.5, 1, 1.4, 2, 3.5)
# Two anticorrelated factors with nearly equal speeds cancel at some horizon, which produces volatility humps.
# The grid search covers these horizons.
_NEAR_SPEED = 0.01
_HORIZONS = tuple(0.25 * 1.15**n for n in range(30))
# Convergence tolerance: refinement stops once a step improves the RMSE by less than this.
_MIN_IMPROVEMENT = 1e-5


def calibrate(prices: DataFrame) -> DataFrame:
    """Fit each model per curve and date, returning ``n_quotes``, ``parameters`` and the relative RMSE ``fit_error``.

    The parameters are mean-reversion speed and volatility, followed for ``g2`` by those of its second factor and the
    correlation. ``model_prices`` are sorted by expiry and swap length. A lognormal short rate is positive, so its
    parameters are null unless the curve's discount factors are strictly decreasing. The number of quotes collected
    per curve and date is bounded by the possible tenors.
    """
    quotes_expr = "sort_array(collect_list(struct(expiry_months, length_months, forward_rate, price))) AS quotes"
    surfaces = prices.groupBy(*CURVE_KEYS).agg(
        *exprs(quotes_expr, "first(curve) AS curve", "median(volatility) AS typical")
    )
    lognormal_guesses = surfaces.filter(
        "forall(curve, piece -> piece.rate > 0)"
    ).selectExpr("*", f"'{LOGNORMAL}' AS model_name", "array(0.1D, typical) AS start")
    initial_guesses = surfaces.join(
        _find_gaussian_initial_guesses(prices), CURVE_KEYS
    ).unionByName(lognormal_guesses)
    schema = "curve_name STRING, as_of DATE, model_name STRING, fit_error DOUBLE, parameters ARRAY<DOUBLE>"
    refined = spread(initial_guesses, *_FIT_KEYS, "start").mapInArrow(
        _fit_batches, f"{schema}, model_prices ARRAY<DOUBLE>"
    )
    best_fits = refined.groupBy(*_FIT_KEYS).agg(
        *exprs("min(struct(fit_error, parameters, model_prices)) AS best")
    )
    explode_models = f"explode({array_of(MODEL_NAMES)}) AS model_name"
    fits = surfaces.selectExpr(
        *CURVE_KEYS, explode_models, "bigint(size(quotes)) AS n_quotes"
    ).join(best_fits, _FIT_KEYS, "left")
    return stage(
        fits.select(
            *_FIT_KEYS,
            "n_quotes",
            "best.parameters",
            "best.fit_error",
            "best.model_prices",
        )
    )


def compute_implied_volatilities(prices: DataFrame, fits: DataFrame) -> DataFrame:
    """Compute each quote's ``model_volatility`` per fitted model, and its ``error`` against the quoted volatility."""
    window_spec = (
        f"PARTITION BY {', '.join(CURVE_KEYS)} ORDER BY expiry_months, length_months"
    )
    quotes = prices.selectExpr("*", f"row_number() OVER ({window_spec}) - 1 AS place")
    model_prices = fits.selectExpr(
        *_FIT_KEYS, "posexplode(model_prices) AS (place, model_price)"
    )
    implied_d1 = find_root(
        lambda d1: f"2 * {normal_cdf(d1)} - 1 - share", 0, 8, guess="1.25D * share"
    )
    return (
        spread(quotes.join(model_prices, [*CURVE_KEYS, "place"]), *_FIT_KEYS)
        .selectExpr("*", "model_price / (annuity * forward_rate) AS share")
        .selectExpr(
            *_FIT_KEYS,
            *("expiry_months", "length_months", "volatility"),
            f"2 * {implied_d1} / sqrt(expiry_months / 12D) AS model_volatility",
        )
        .selectExpr("*", "model_volatility - volatility AS error")
    )


def _find_gaussian_initial_guesses(prices: DataFrame) -> DataFrame:
    """Grid-search for initial guesses, approximating swap values as normally distributed.

    Returns the best ``start`` for the one-factor model, for a humped volatility, and for each correlation.
    """

    def integrate_decay(speed: str, years: str = "expiry_months / 12D") -> str:
        return f"(-expm1(-({speed}) * {years}) / ({speed}))"

    n = len(_INITIAL_SPEEDS)
    speeds = [*_INITIAL_SPEEDS, *(speed + _NEAR_SPEED for speed in _INITIAL_SPEEDS)]
    candidates = [(i, i, 0, 1) for i in range(n)]
    candidates += [
        (*pair, ratio, rho)
        for pair in combinations(range(n), 2)
        for ratio in _INITIAL_RATIOS
        for rho in _INITIAL_CORRELATIONS
    ]
    candidates += [
        (i, n + i, math.exp(_NEAR_SPEED * years), -1)
        for i in range(n)
        for years in _HORIZONS
    ]
    candidate_structs = ", ".join(
        f"({i}, {j}, {speeds[i]}D, {speeds[j]}D, {ratio}D, {rho}D)"
        for i, j, ratio, rho in candidates
    )
    weighted_cashflow = f"(forward_rate / 2 + IF(k = size(factors) - 1, 1, 0)) * factors[k] * {integrate_decay('speed', 'k / 2D')}"
    duration = f"aggregate(sequence(1, size(factors) - 1), 0D, (total, k) -> total + {weighted_cashflow})"
    variance = f"x * x * {integrate_decay('2 * a')} + 2 * rho * x * y * {integrate_decay('a + b')} + y * y * {integrate_decay('2 * b')}"
    initial_guess = "transform(slice(array(a, vol, b, vol * ratio, rho), 1, IF(ratio = 0, 2, 5)), value -> round(value, 7))"
    return (
        spread(prices, *CURVE_KEYS)
        .selectExpr(
            "*",
            f"explode(array(transform({array_of(speeds)}, speed -> {duration}))) AS durations",
        )
        .selectExpr(
            "*", f"inline(array({candidate_structs})) AS (i, j, a, b, ratio, rho)"
        )
        .selectExpr("*", "durations[i] AS x", "durations[j] * ratio AS y")
        .selectExpr(
            "*",
            f"try_divide(sqrt(greatest({variance}, 0D) / (2 * pi())), price) AS per_vol",
        )
        .groupBy(*CURVE_KEYS, "a", "b", "ratio", "rho", *exprs(f"j >= {n} AS is_hump"))
        .agg(
            *exprs(
                "avg(per_vol) AS mean",
                "try_divide(sum(per_vol), sum(per_vol * per_vol)) AS vol",
            )
        )
        .filter("vol > 0")
        .groupBy(
            *CURVE_KEYS,
            "rho",
            "is_hump",
            *exprs("IF(ratio = 0, 'hull_white', 'g2') AS model_name"),
        )
        .agg(
            *exprs(
                f"min(struct(round(1 - vol * mean, 9), round(vol, 9), {initial_guess} AS start)).start AS start"
            )
        )
        .drop("rho", "is_hump")
    )


def _fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        fits = (
            _fit_model(**row)
            for row in batch.select(
                ["model_name", "start", "quotes", "curve"]
            ).to_pylist()
        )
        column_names = [*_FIT_KEYS, "fit_error", "parameters", "model_prices"]
        yield pa.record_batch(
            [*batch.select(_FIT_KEYS).columns, *map(list, zip(*fits))], column_names
        )


def _fit_model(
    model_name: str, start: list[float], quotes: list[dict], curve: list[dict]
) -> tuple:
    *terms, market_prices = (
        np.array(column) for column in zip(*map(dict.values, quotes))
    )
    start_times, log_discounts, rates = np.array(
        [list(segment.values()) for segment in curve]
    ).T

    def interpolate_discounts(years: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(start_times, years, side="right") - 1
        return np.exp(
            log_discounts[segment] - rates[segment] * (years - start_times[segment])
        )

    def compute_residuals(parameters: np.ndarray) -> np.ndarray:
        return (
            create_short_rate_model(model_name, parameters).prices(
                SwaptionQuotes(*terms, interpolate_discounts)
            )
            / market_prices
            - 1
        )

    with np.errstate(all="ignore"):
        parameters, residuals = _solve_least_squares(compute_residuals, np.array(start))
    return math.sqrt(np.mean(residuals**2)), parameters, market_prices * (1 + residuals)


def _solve_least_squares(
    residual_fn: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a bounded least-squares problem by damped Gauss-Newton, returning the parameters and residuals.

    A parameter at an active bound is held fixed for that step.
    """
    lower, upper = np.array(
        [*[(MIN_PARAMETER, MAX_PARAMETER)] * 4, (-1, 1)][: len(start)]
    ).T
    parameters, damping = np.clip(start, lower, upper), 1e-3
    residuals, improvement = residual_fn(parameters), math.inf
    while improvement > _MIN_IMPROVEMENT * math.sqrt(len(residuals)):
        bumps = np.diag(
            np.where(parameters > upper / 2, -1e-4, 1e-4)
            * np.maximum(np.abs(parameters), 0.01)
        )
        jacobian = np.array(
            [
                (residual_fn(parameters + bump) - residuals) / bump.sum()
                for bump in bumps
            ]
        )
        jacobian[
            np.where(jacobian @ residuals > 0, parameters <= lower, parameters >= upper)
        ] = 0
        gram, improvement = jacobian @ jacobian.T, 0
        while not improvement > 0 and damping < 1e6 and np.isfinite(gram).all():
            damped_gram = gram + np.diag(damping * gram.diagonal() + 1e-12)
            trial = np.clip(
                parameters - np.linalg.solve(damped_gram, jacobian @ residuals),
                lower,
                upper,
            )
            improvement = np.linalg.norm(residuals) - np.linalg.norm(
                trial_residuals := residual_fn(trial)
            )
            parameters, residuals, damping = (
                (trial, trial_residuals, max(damping / 5, 1e-9))
                if improvement > 0
                else (parameters, residuals, damping * 4)
            )
    return parameters, residuals
