"""Validate calibration by repricing with quadrature and a fine grid instead of the closed-form approximations."""

import numpy as np
import pytest

from counterweight.functions.curves import curve_segment
from counterweight.operators.swaption_models import calibrate
from counterweight.operators.swaptions import price_quotes
from counterweight.sources.outputs import Outputs
from tests.brute_force import grouped

STEPS_PER_YEAR = 24


def factors(segments, times):
    starts, log_discounts, rates = (
        np.array([row[name] for row in segments]) for name in ("t0", "y0", "forward")
    )
    segment_idx = np.searchsorted(starts, times, side="right") - 1
    return np.exp(
        log_discounts[segment_idx] - rates[segment_idx] * (times - starts[segment_idx])
    )


def flows(quote):
    pay_offsets = np.arange(1, quote["length_months"] // 6 + 1) / 2
    return (
        quote["expiry_months"] / 12,
        pay_offsets,
        quote["forward_rate"] / 2 + (pay_offsets == pay_offsets[-1]),
    )


def gaussian_prices(segments, quotes, a, sigma, b=1.0, eta=1e-9, rho=0.0):
    grid = np.linspace(-6, 6, 90)
    nodes = np.stack([axis.ravel() for axis in np.meshgrid(grid, grid)])
    weights = np.exp(-(nodes**2).sum(axis=0) / 2)
    speeds = np.array([a, b])
    vols = np.array([sigma, eta])
    for expiry, pay_offsets, amounts in map(flows, quotes):
        speed_sums = np.add.outer(speeds, speeds)
        covariance = (
            np.outer(vols, vols)
            * [[1, rho], [rho, 1]]
            * -np.expm1(-speed_sums * expiry)
            / speed_sums
        )
        loadings = (
            -np.expm1(-np.outer(pay_offsets, speeds))
            / speeds
            @ np.linalg.cholesky(covariance + 1e-18 * np.eye(2))
        )
        bond_shocks = np.exp(loadings @ nodes - (loadings**2).sum(axis=1)[:, None] / 2)
        swap_values = amounts * factors(
            segments, expiry + pay_offsets
        ) @ bond_shocks - factors(segments, expiry)
        yield np.average(np.maximum(swap_values, 0), weights=weights)


def lognormal_prices(segments, quotes, a, sigma):
    dt = 1 / STEPS_PER_YEAR
    horizon = (
        max(quote["expiry_months"] + quote["length_months"] for quote in quotes) / 12
    )
    step_std, horizon_std = (
        sigma * np.sqrt(-np.expm1(-2 * a * time) / (2 * a)) for time in (dt, horizon)
    )
    states = (
        np.arange(-(half_width := int(10 * horizon_std / step_std)), half_width + 1)
        * step_std
        / 2
    )
    transitions = np.exp(
        -(((states - states[:, None] * np.exp(-a * dt)) / step_std) ** 2).clip(max=200)
        / 2
    )
    transitions /= transitions.sum(axis=1)[:, None]
    state_prices = [1.0 * (states == 0)]
    half_discounts = []
    for target_discount in factors(
        segments, np.arange(1, round(horizon / dt) + 1) * dt
    ):
        level, rate_weights = 0.0, np.exp(states) * dt / 2
        for _ in range(8):
            half_discount = np.exp(-level * rate_weights)
            next_prices = (
                (state_prices[-1] * half_discount) @ transitions * half_discount
            )
            level += (next_prices.sum() - target_discount) / (
                2 * next_prices @ rate_weights
            )
        state_prices.append(next_prices)
        half_discounts.append(half_discount)
    for expiry, pay_offsets, amounts in map(flows, quotes):
        cashflows = dict(zip(np.rint((expiry + pay_offsets) / dt).astype(int), amounts))
        value = np.zeros(len(states))
        for n in range(max(cashflows), round(expiry / dt), -1):
            value = half_discounts[n - 1] * (
                transitions @ (half_discounts[n - 1] * (value + cashflows.get(n, 0)))
            )
        yield state_prices[round(expiry / dt)] @ np.maximum(1 - value, 0)


def relative_rmse(fit, segments, quotes):
    reprice = (
        lognormal_prices if fit["model_name"] == "black_karasinski" else gaussian_prices
    )
    ratios = np.fromiter(reprice(segments, quotes, *fit["parameters"]), float) / [
        quote["price"] for quote in quotes
    ]
    return np.sqrt(np.mean((ratios - 1) ** 2))


def calibrate_on_flat_curve(spark, rate, volatilities):
    """Calibrate to (expiry, length, volatility) rows and return the priced quotes and the fits by model name."""
    key_exprs = ("'FLAT' AS curve_name", "DATE'2020-04-07' AS as_of")
    curves = spark.range(1).selectExpr(
        *key_exprs, f"array({curve_segment('0D', '0D', f'{rate}D')}) AS curve"
    )
    quotes = spark.createDataFrame(
        volatilities, "expiry STRING, swap_length STRING, volatility DOUBLE"
    )
    prices = price_quotes(
        quotes.selectExpr("*", *key_exprs, "0 AS received_at", "0 AS quote_id"), curves
    ).checkpoint()
    return prices.collect(), {
        fit.model_name: fit.asDict() for fit in calibrate(prices).collect()
    }


def min_error_by_random_search(fit, segments, quotes):
    rng = np.random.default_rng(0)
    is_lognormal = fit["model_name"] == "black_karasinski"
    best_params = np.array(
        [0.2, 0.5 if is_lognormal else 0.02, 0.8, 0.02, -0.5][: len(fit["parameters"])]
    )
    min_error = np.inf
    for step_size in np.geomspace(1, 0.03, 30 if is_lognormal else 500):
        candidate = np.clip(
            best_params * np.exp(step_size * rng.standard_normal(len(best_params))),
            -1,
            2,
        )
        if (
            error := relative_rmse(fit | {"parameters": candidate}, segments, quotes)
        ) < min_error:
            best_params, min_error = candidate, error
    return min_error


@pytest.mark.parametrize(
    "volatilities",
    [
        [("5Y", "10Y", 0.4), ("10Y", "10Y", 0.4), ("10Y", "20Y", 0.4)],
        [
            ("1M", "1Y", 0.12),
            ("1Y", "1Y", 0.22),
            ("2Y", "2Y", 0.31),
            ("5Y", "1Y", 0.27),
            ("3Y", "7Y", 0.16),
        ],
    ],
)
def test_calibration_is_no_worse_than_random_search_on_difficult_surfaces(
    spark, volatilities
):
    segments, (quotes, fits) = [
        {"t0": 0, "y0": 0, "forward": 0.05}
    ], calibrate_on_flat_curve(spark, 0.05, volatilities)
    for fit in fits.values():
        assert fit["fit_error"] == pytest.approx(
            relative_rmse(fit, segments, quotes), abs=0.005
        ), fit
        assert (
            fit["fit_error"] < min_error_by_random_search(fit, segments, quotes) + 0.005
        ), fit


def test_reported_fit_errors_match_repricing_errors(
    spark, result, restated, output_root
):
    curves = grouped(
        restated.rows("SELECT * FROM curve_segments ORDER BY t0"), "curve_name", "as_of"
    )
    quotes = grouped(
        restated.rows("SELECT * FROM swaption_quote_prices WHERE price > 0"),
        "curve_name",
        "as_of",
    )
    fits = grouped(
        result("swaption_model_calibration").sort_by("model_name").to_pylist(),
        "curve_name",
        "as_of",
    )
    assert set(fits) == set(quotes)
    for key, (lognormal, two_factor, one_factor) in fits.items():
        assert {fit["n_quotes"] for fit in fits[key]} == {len(quotes[key])}
        assert (lognormal["parameters"] is None) == any(
            row["forward"] <= 0 for row in curves[key]
        )
        assert two_factor["fit_error"] < one_factor["fit_error"] + 0.005
    latest_date_by_curve = dict(sorted(fits))
    for key in latest_date_by_curve.items():
        for fit in (fit for fit in fits[key] if fit["parameters"]):
            assert fit["fit_error"] == pytest.approx(
                relative_rmse(fit, curves[key], quotes[key]), abs=0.005
            )

    model_vols = Outputs(spark, f"{output_root}/swaption_model_calibration").read(
        "model_volatilities"
    )
    assert model_vols.count() == sum(
        fit["n_quotes"] for group in fits.values() for fit in group if fit["parameters"]
    )
    single_quote_rows = model_vols.filter("curve_name = 'ONE'").collect()
    assert [row.model_volatility for row in single_quote_rows] == pytest.approx(
        [0.3] * 3, rel=0.01
    )
