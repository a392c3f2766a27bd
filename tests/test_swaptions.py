"""Test swaption values against closed-form prices and no-arbitrage bounds for Bermudans."""

import math
from itertools import pairwise

import numpy as np
import pytest

from counterweight.operators.swaptions import price_bermudan_options
from tests.brute_force import bisect, black_price
from tests.expected import assert_same_rows
from tests.test_swaption_models import (
    gaussian_prices,
    lognormal_prices,
    calibrate_on_flat_curve,
)

RATE, SPEED, VOL = 0.04, 0.1, 0.01
PAR_RATE = math.expm1(RATE)
SCHEMA = """trade_id INT, counterparty INT, payer_notional DOUBLE, par_rate DOUBLE,
    periods ARRAY<STRUCT<starts: DOUBLE, ends: DOUBLE, accrual: DOUBLE, start_factor: DOUBLE, end_factor: DOUBLE>>"""


def discount(years):
    return math.exp(-RATE * years)


def price_european_swaption(strike, expiry, n_payments, accrual=1.0):
    """Price a receiver swaption under Hull-White as a sum of bond options (Jamshidian decomposition)."""
    rate_std = VOL * math.sqrt(-math.expm1(-2 * SPEED * expiry) / (2 * SPEED))
    bonds = []
    for n in range(1, n_payments + 1):
        bond_std = -rate_std * math.expm1(-SPEED * n * accrual) / SPEED
        bonds.append(
            (strike * accrual + (n == n_payments), discount(n * accrual), bond_std)
        )
    critical_z = bisect(
        lambda z: sum(
            amount * price * math.exp(s * z - s * s / 2) for amount, price, s in bonds
        )
        - 1,
        -9,
        9,
    )
    options = (
        amount * black_price(price, price * math.exp(s * critical_z - s * s / 2), s)
        for amount, price, s in bonds
    )
    return math.exp(-RATE * expiry) * sum(options)


def make_options_df(spark, options):
    rows = [
        (
            n,
            1,
            notional,
            strike,
            [
                (a, b, b - a, discount(a), discount(b))
                for a, b in pairwise(map(float, schedule))
            ],
        )
        for n, (notional, strike, schedule) in enumerate(options)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def values(spark):
    options = [
        (1.0, 0.045, (3, 4)),
        (-1.0, 0.045, (3, 4)),
        (1.0, PAR_RATE, range(1, 7)),
        (250.0, PAR_RATE, range(1, 7)),
    ]
    priced_df = price_bermudan_options(
        make_options_df(spark, options),
        {"model": (SPEED, VOL)},
        4000,
        strike_percents=[100],
    )
    return priced_df.sort("trade_id").collect()


def test_single_period_swaption_matches_bond_option(values):
    receiver_price = price_european_swaption(0.045, 3, 1)
    for row, expected in zip(
        values,
        (receiver_price - math.exp(-4 * RATE) * (0.045 - PAR_RATE), receiver_price),
    ):
        assert (
            row.value == pytest.approx(expected, abs=3 * row.std_error)
            and row.std_error < 0.03 * expected
        )


def test_bermudan_is_bounded_by_max_and_sum_of_european_prices(values):
    european_prices = [
        price_european_swaption(PAR_RATE, expiry, 6 - expiry) for expiry in range(1, 6)
    ]
    assert 1.15 * max(european_prices) < values[2].value < sum(european_prices) / 2


def test_bermudan_matches_backward_induction_on_fine_grid(values):
    def state_std(years):
        return VOL * math.sqrt(math.expm1(2 * SPEED * years) / (2 * SPEED))

    states = np.linspace(-6, 6, 1201) * state_std(5)
    continuation = 0
    for year in range(5, 0, -1):
        loadings = (
            np.exp(-SPEED * np.arange(year, 7)[:, None]) - math.exp(-SPEED * 6)
        ) / SPEED
        bonds = np.exp(
            loadings * (states - loadings * state_std(year) ** 2 / 2)
            - RATE * np.arange(year, 7)[:, None]
        )
        kernel = np.exp(
            -((states - states[:, None]) ** 2)
            / (state_std(year) ** 2 - state_std(year - 1) ** 2)
            / 2
        )
        continuation = (
            kernel
            @ np.maximum(
                continuation, bonds[0] - bonds[-1] - PAR_RATE * bonds[1:].sum(axis=0)
            )
            / kernel.sum(axis=1)
        )
    assert values[2].value == pytest.approx(
        continuation[600], abs=3 * values[2].std_error
    )
    assert values[3].value == pytest.approx(250 * values[2].value)


def test_single_period_swaption_matches_reference_under_g2_and_black_karasinski(spark):
    models = {"black_karasinski": (0.15, 0.35), "g2": (0.05, 0.012, 0.7, 0.02, -0.8)}
    quote = {
        "expiry_months": 36,
        "length_months": 6,
        "forward_rate": 2 * math.expm1(RATE / 2),
    }
    options = make_options_df(
        spark, [(side, quote["forward_rate"], (3, 3.5)) for side in (1.0, -1.0)]
    )
    for row in price_bermudan_options(
        options, models, 8000, strike_percents=[100]
    ).collect():
        reprice = gaussian_prices if row.model_name == "g2" else lognormal_prices
        (expected,) = reprice(
            [{"t0": 0, "y0": 0, "forward": RATE}], [quote], *models[row.model_name]
        )
        assert (
            row.value == pytest.approx(expected, abs=3 * row.std_error)
            and row.std_error < 0.02 * expected
        )


def test_calibration_recovers_hull_white_parameters(spark):
    rate = 2 * math.expm1(RATE / 2)

    def implied_volatility(expiry, n):
        unit_price = price_european_swaption(rate, expiry, n, 0.5) / sum(
            discount(expiry + k / 2) / 2 for k in range(1, n + 1)
        )
        return bisect(
            lambda std_dev: black_price(rate, rate, std_dev) - unit_price, 1e-6, 5
        ) / math.sqrt(expiry)

    quotes = [
        (f"{expiry}Y", f"{n // 2}Y", implied_volatility(expiry, n))
        for expiry in (1, 3, 7)
        for n in (2, 10, 20)
    ]
    fit = calibrate_on_flat_curve(spark, RATE, quotes)[1]["hull_white"]
    assert (
        fit["parameters"] == pytest.approx((SPEED, VOL), rel=1e-3)
        and fit["fit_error"] < 1e-4
    )


def test_all_active_swaps_are_priced_at_par_based_strikes(result, restated):
    actual = result("bermudan_swaption_values")
    expected = restated.query(
        """SELECT trade_id, model_name, strike_percent, strike, (
            SELECT count(*) FROM swap_cashflows c
            WHERE c.trade_id = p.trade_id AND leg = 'fixed' AND accrual_start > DATE '2020-04-07') AS n_exercise_dates
        FROM swap_par_rates p, unnest(['exposure_model', 'hull_white', 'black_karasinski', 'g2']) m(model_name)"""
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    priced = actual.to_pandas().dropna(subset="strike")
    assert (priced.value >= 0).all() and (
        priced.value[priced.n_exercise_dates == 0] == 0
    ).all()
    totals = priced.groupby("model_name").value.sum()[
        ["hull_white", "black_karasinski", "g2"]
    ]
    assert 0 < totals.max() < 1.25 * totals.min()
