"""Test swing contract prices against a strip of daily options and a Monte Carlo simulation of price jumps."""

import math

import numpy as np
import pytest

from tests.brute_force import black_price, normal_cdf

N_SAMPLES = 20_000


def exercise_times(contract):
    first_day = (contract["first_exercise"] - contract["valuation_date"]).days
    return [day / 365 for day in range(first_day, first_day + 60) if day > 0]


def monte_carlo_value(contract, rng):
    """Value a contract by sampling the jumps and integrating the Gaussian component analytically.

    The put is simulated because its payoff is bounded; the call follows from put-call parity.
    """
    beta, eta, intensity, speed = (
        contract[name] for name in ("beta", "eta", "jump_intensity", "speed")
    )
    grid = np.linspace(-8, 8, 4001)
    cdf = [normal_cdf(x) for x in grid]
    total = 0.0
    for years in exercise_times(contract):
        sample_ids = np.repeat(
            np.arange(N_SAMPLES), rng.poisson(intensity * years, N_SAMPLES)
        )
        jump_sizes = rng.exponential(1 / eta, len(sample_ids)) * np.exp(
            -beta * rng.uniform(0, years, len(sample_ids))
        )
        std_dev = contract["jump_vol"] * math.sqrt(
            (1 - math.exp(-2 * speed * years)) / (2 * speed)
        )
        level = contract["x0"] + contract["x1"] * math.exp(-beta * years)
        compensator = (
            intensity / beta * math.log((eta - math.exp(-beta * years)) / (eta - 1))
        )
        log_forward = (
            level - compensator + np.bincount(sample_ids, jump_sizes, N_SAMPLES)
        )
        d1 = log_forward / std_dev + std_dev / 2
        put = np.interp(std_dev - d1, grid, cdf) - np.exp(log_forward) * np.interp(
            -d1, grid, cdf, left=0
        )
        total += math.exp(-contract["risk_free"] * years) * (
            put.mean() + math.exp(level) - 1
        )
    return contract["spot"] * total


@pytest.fixture(scope="module")
def contracts(restated):
    return {
        contract["trade_id"]: contract
        for contract in restated["swing_book_load"].to_pylist()
    }


def test_lognormal_value_matches_daily_option_strip(result, contracts):
    prices = result("swing_pricing_job").to_pylist()
    assert len(prices) == len(contracts)
    for row in prices:
        contract = contracts[row["trade_id"]]
        spot, vol, rate, times = (
            contract["spot"],
            contract["bs_vol"],
            contract["risk_free"],
            exercise_times(contract),
        )
        assert row["days_left"] == len(times)
        if spot <= 0 or vol <= 0:
            assert row["unit_value"] is None and row["total_value"] is None
            continue
        carry = rate - contract["dividend_yield"]
        expected = sum(
            math.exp(-rate * t)
            * black_price(spot * math.exp(carry * t), spot, vol * math.sqrt(t))
            for t in times
        )
        assert row["unit_value"] == pytest.approx(expected, rel=1e-12)
        assert row["total_value"] == pytest.approx(
            expected * contract["volume"], rel=1e-12
        )


def test_jump_model_matches_monte_carlo(result, contracts):
    rng = np.random.default_rng(3)
    job_values = {
        row["trade_id"]: row["jump_value"]
        for row in result("swing_pricing_job").to_pylist()
    }
    for row in result("swing_jump_values").to_pylist():
        contract = contracts[row["trade_id"]]
        assert row["unit_value"] == pytest.approx(job_values.pop(row["trade_id"]))
        if (
            min(contract[name] for name in ("spot", "speed", "beta", "jump_vol")) <= 0
            or contract["eta"] <= 1
        ):
            assert row["unit_value"] is None
        elif contract["eta"] > 2:
            assert row["unit_value"] == pytest.approx(
                monte_carlo_value(contract, rng), rel=2e-3
            )
    assert not job_values


def test_heavy_tailed_jumps_match_quadrature_far_out_of_the_money(result, contracts):
    """Compare with fine uniform quadrature because Monte Carlo is too noisy when eta is near 1."""
    row = next(
        row
        for row in result("swing_jump_values").to_pylist()
        if contracts[row["trade_id"]]["eta"] == 1.2
    )
    contract = contracts[row["trade_id"]]
    w = 0.5 + 0.02j * np.arange(100_000)
    expected = 0.0
    for years in exercise_times(contract):
        decay = math.exp(-contract["beta"] * years)
        eta = contract["eta"]
        shape = contract["jump_intensity"] / contract["beta"]
        variance = (
            contract["jump_vol"] ** 2
            * (1 - math.exp(-2 * contract["speed"] * years))
            / (2 * contract["speed"])
        )
        mean = (
            contract["x0"] - variance / 2 - shape * math.log((eta - decay) / (eta - 1))
        )
        moments = (
            np.exp(mean * w + variance * w**2 / 2)
            * ((eta - w * decay) / (eta - w)) ** shape
        )
        covered_call = np.trapezoid(moments.real / abs(w) ** 2, dx=0.02) / math.pi
        expected += math.exp(-contract["risk_free"] * years) * (
            math.exp(contract["x0"]) - covered_call
        )
    assert row["unit_value"] == pytest.approx(contract["spot"] * expected, rel=1e-4)
