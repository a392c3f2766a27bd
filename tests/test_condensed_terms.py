"""Test that condensing long-dated exercise dates and periods reduces row counts without changing valuations."""

import random
from datetime import timedelta
from itertools import pairwise, product

import pytest

from counterweight.functions.curves import CURVE_TYPE
from counterweight.functions.numerics import gauss_summation_rule
from tests.awkward_rows import TODAY
from tests.brute_force import grouped

SWING_SCHEMA = """trade_id BIGINT, counterparty BIGINT, first_exercise DATE, volume DOUBLE, spot DOUBLE,
    risk_free DOUBLE, dividend_yield DOUBLE, bs_vol DOUBLE"""
CDS_SCHEMA = f"""counterparty BIGINT, issuer BIGINT, side STRING, notional DOUBLE, spread DOUBLE,
    periods ARRAY<STRUCT<opens: INT, closes: INT, pays: INT>>, curve {CURVE_TYPE}, curve_age INT, recovery DOUBLE,
    volatility DOUBLE, reason STRING"""


def make_factor_slices(spark, counterparties, days, blocks):
    """Build risk factor slices with step = day and path_id = 10 * block index + offset within the block."""
    rows = [
        (
            counterparty,
            day,
            day,
            [10 * block_index + offset for offset in range(len(block))],
            block,
            block,
        )
        for counterparty, day, (block_index, block) in product(
            counterparties, days, enumerate(blocks)
        )
    ]
    array_fields = (
        "path_id ARRAY<BIGINT>, gas_factor ARRAY<DOUBLE>, credit_factor ARRAY<DOUBLE>"
    )
    return spark.createDataFrame(
        rows, f"counterparty BIGINT, step INT, day INT, {array_fields}"
    )


def assert_cells_match(cube_df, counterparties, days, blocks, price_trades):
    expected = {}
    for counterparty, day, (block_index, block) in product(
        counterparties, days, enumerate(blocks)
    ):
        for offset, factor in enumerate(block):
            if values := price_trades(counterparty, TODAY + timedelta(day), factor):
                npv = pytest.approx(sum(filter(None, values)), rel=1e-11, abs=1e-4)
                expected[counterparty, 10 * block_index + offset, day] = (
                    len(values),
                    values.count(None),
                    npv,
                )
    assert {row[:3]: row[3:] for row in cube_df.collect()} == expected


def swing(
    counterparty,
    days_to_exercise,
    risk_free=0.03,
    dividend_yield=0.01,
    bs_vol=0.4,
    spot=2.5,
):
    market_params = {
        "risk_free": risk_free,
        "dividend_yield": dividend_yield,
        "bs_vol": bs_vol,
    }
    return {
        "counterparty": counterparty,
        "first_exercise": TODAY + timedelta(days_to_exercise),
        "volume": 1e6,
        "spot": spot,
        **market_params,
    }


def make_cds_trade(
    counterparty,
    issuer,
    start_day,
    n_quarters,
    hazard=0.02,
    volatility=0.4,
    side="Seller",
):
    end_days = [
        40 + 91 * quarter for quarter in range(max(start_day // 91 + 1, 0), n_quarters)
    ]
    periods = [
        (start, end, end + 2 * (end == end_days[-1]))
        for start, end in pairwise([start_day, *end_days])
    ]
    trade = {
        "counterparty": counterparty,
        "issuer": issuer,
        "side": side,
        "notional": 1e7,
        "spread": 0.01,
        "periods": periods,
    }
    if hazard is None:
        return trade | {"reason": "no issuer curve"}
    return trade | {
        "curve": [(0.0, 0.0, hazard)],
        "curve_age": 3,
        "recovery": 0.4,
        "volatility": volatility,
    }


@pytest.mark.parametrize("n_nodes", [1, 4, 10])
def test_gauss_summation_rule_is_exact_for_polynomials(n_nodes):
    for power in range(2 * n_nodes):
        total = sum(
            weight * node**power for node, weight in gauss_summation_rule(60, n_nodes)
        )
        assert total == pytest.approx(
            sum(point**power for point in range(60)), rel=1e-12
        )
