"""Test bootstrapped curves, bond cash flows, prices and yields against a per-bond reference implementation."""

import math
from functools import partial

import pyarrow as pa
import pytest

from counterweight.sources.outputs import Outputs
from tests.awkward_rows import TODAY
from tests.brute_force import (
    FlatForward,
    HolidayCalendar,
    act_act,
    add_months,
    bisect,
    grouped,
)
from tests.expected import assert_same_rows


def make_table_like(actual, rows):
    return pa.Table.from_pylist(rows, actual.schema)


@pytest.fixture(scope="module")
def holidays(restated):
    return HolidayCalendar(restated.rows("SELECT * FROM holidays"))


@pytest.fixture(scope="module")
def curves(restated):
    """Map (curve name, as-of date) to (origin, final cash flow of each pillar's quote, fitted curve)."""

    def quote_npv(flows, curve):
        return sum(
            flow["amount"] * curve(act_act(flow["origin"], flow["pay_date"]))
            for flow in flows
        )

    fitted = {}
    all_flows = restated.rows(
        "SELECT * FROM rate_quote_cashflows ORDER BY quote_id, pay_date"
    )
    for key, flows in grouped(all_flows, "curve_name", "as_of").items():
        origin = flows[0]["origin"]
        quotes = sorted(
            {
                quote[-1]["pay_date"]: quote
                for quote in grouped(flows, "quote_id").values()
            }.items()
        )
        curve = FlatForward.fit(
            [
                (act_act(origin, day), partial(quote_npv, quote))
                for day, quote in quotes
            ],
            -1,
            1,
        )
        fitted[key] = (origin, [quote[-1] for _, quote in quotes], curve)
    return fitted


@pytest.fixture(scope="module")
def todays_curves(curves):
    return {
        name: (origin, curve)
        for (name, as_of), (origin, _, curve) in curves.items()
        if as_of == TODAY and curve.rates
    }


@pytest.fixture(scope="module")
def book(restated, holidays, todays_curves):
    """Return every valid bond with its cash flows: coupons first, then the redemption."""
    fixings = restated.rows(
        "SELECT * FROM fixing_load WHERE index_name = 'USD3M' ORDER BY fixing_date DESC"
    )
    periods = grouped(
        restated.rows(
            "SELECT * FROM bond_coupon_schedule NATURAL JOIN day_count_fractions ORDER BY period_no"
        ),
        "bond_id",
    )

    def get_index_rate(bond, period):
        fixing_date = holidays.shift(
            "UK", period["end_date" if bond["in_arrears"] else "start_date"], -2
        )
        if fixing_date <= TODAY:
            return next(
                (
                    fixing["rate"]
                    for fixing in fixings
                    if fixing["fixing_date"] <= fixing_date
                ),
                None,
            )
        if bond["forecast_curve"] not in todays_curves:
            return None
        origin, curve = todays_curves[bond["forecast_curve"]]
        start = holidays.shift("UK", fixing_date, 2)
        end = holidays.modified("UK", add_months(start, 3))
        return (
            (curve(act_act(origin, start)) / curve(act_act(origin, end)) - 1)
            * 360
            / (end - start).days
        )

    bonds = restated.rows("SELECT * FROM valid_bonds")
    for bond in bonds:
        calendar_name, flows = bond["calendar_name"], []
        for period in periods[(bond["bond_id"],)]:
            rate = bond["coupon"]
            if bond["kind"] == "floating":
                rate = (
                    None
                    if (index_rate := get_index_rate(bond, period)) is None
                    else index_rate + bond["spread"]
                )
            amount = (
                None if rate is None else bond["face"] * rate * period["own_fraction"]
            )
            pay_date = holidays.modified(calendar_name, period["end_date"])
            flows.append(
                dict(
                    period,
                    flow_kind="coupon",
                    pay_date=pay_date,
                    rate=rate,
                    amount=amount,
                )
            )
        pay_date = (
            holidays.following if bond["kind"] == "zero" else holidays.modified
        )(calendar_name, bond["maturity"])
        amount = bond["face"] * bond["redemption"] / 100
        flows.append(
            dict(
                bond_id=bond["bond_id"],
                period_no=0,
                flow_kind="redemption",
                pay_date=pay_date,
                amount=amount,
            )
        )
        bond.update(flows=flows, settlement=holidays.shift(calendar_name, TODAY, 3))
    return bonds


def accrual_fraction(bond, coupon):
    start = coupon["start_date"]
    end = min(bond["settlement"], coupon["end_date"])
    days = (end - start).days
    start_day = min(start.day, 30)
    whole_month_days = 360 * (end.year - start.year) + 30 * (end.month - start.month)
    return {
        "act_360": days / 360,
        "act_365f": days / 365,
        "act_act_isda": act_act(start, end),
        "act_act_bond": bond["coupon_months"]
        / 12
        * days
        / (coupon["end_date"] - coupon["regular_start"]).days,
        "thirty_360": (
            whole_month_days
            + (min(end.day, 30) if start_day == 30 else end.day)
            - start_day
        )
        / 360,
        "thirty_e_360": (whole_month_days + min(end.day, 30) - start_day) / 360,
    }[bond["day_count"]]


def present_value(bond, cutoff, discount):
    flows = [flow for flow in bond["flows"] if flow["pay_date"] > cutoff]
    if any(flow["amount"] is None for flow in flows):
        return None
    return sum(flow["amount"] * discount(flow["pay_date"]) for flow in flows)


def solve_yield(bond, dirty_price):
    def price_at_yield(rate):
        return present_value(
            bond,
            bond["settlement"],
            lambda day: (1 + rate) ** (-(day - bond["settlement"]).days / 360),
        )

    if dirty_price is None or price_at_yield(0) is None:
        return None
    return bisect(
        lambda rate: price_at_yield(rate) - dirty_price * bond["face"] / 100, -0.99, 10
    )


def iter_outstanding_bonds(bonds):
    for bond in bonds:
        settlement, coupons = bond["settlement"], bond["flows"][:-1]
        if bond["flows"][-1]["pay_date"] <= settlement:
            continue
        next_coupon = next(
            (coupon for coupon in coupons if coupon["pay_date"] > settlement), {}
        )
        previous_coupon = next(
            (
                coupon
                for coupon in reversed(coupons)
                if coupon["pay_date"] <= settlement
            ),
            {},
        )
        accrued = 0.0
        if next_coupon and next_coupon["start_date"] < settlement:
            accrued = (
                None
                if next_coupon["rate"] is None
                else 100 * next_coupon["rate"] * accrual_fraction(bond, next_coupon)
            )
        yield dict(
            bond,
            accrued=accrued,
            next_rate=next_coupon.get("rate"),
            previous_rate=previous_coupon.get("rate"),
        )


def test_bootstrapped_curves(result, curves):
    expected = []
    for origin, quotes, curve in curves.values():
        for pillar_index, quote in enumerate(quotes):
            row = dict(
                quote,
                pillar_date=quote["pay_date"],
                solved=pillar_index < len(curve.rates),
            )
            if row["solved"]:
                row.update(
                    forward_rate=curve.rates[pillar_index],
                    discount_factor=curve(curve.times[pillar_index]),
                )
            expected.append(row)
    actual = result("bootstrap_discount_curves")
    assert {row["solved"] for row in expected} == {True, False}
    assert_same_rows(actual, make_table_like(actual, expected), absolute=1e-11)


def test_cashflows(result, book):
    actual = result("bond_cashflows")
    assert_same_rows(
        actual,
        make_table_like(actual, [flow for bond in book for flow in bond["flows"]]),
    )


def test_prices(result, book, todays_curves):
    expected = list(iter_outstanding_bonds(book))
    for bond in expected:
        if bond["discount_curve"] not in todays_curves:
            continue
        origin, curve = todays_curves[bond["discount_curve"]]
        bond["npv"], post_settlement_pv = (
            present_value(bond, cutoff, lambda day: curve(act_act(origin, day)))
            for cutoff in (origin, bond["settlement"])
        )
        if post_settlement_pv is not None:
            dirty_price = (
                post_settlement_pv
                / curve(act_act(origin, bond["settlement"]))
                * 100
                / bond["face"]
            )
            bond.update(
                dirty_price=dirty_price,
                clean_price=dirty_price - bond["accrued"],
                bond_yield=solve_yield(bond, dirty_price),
            )
    actual = result("bond_pricing_job")
    assert_same_rows(actual, make_table_like(actual, expected), absolute=1e-11)


def test_market_yields_round_trip_to_market_prices(result, book):
    expected = [
        bond
        for bond in iter_outstanding_bonds(book)
        if 0 < (bond["market_price"] or 0) < math.inf
    ]
    for bond in expected:
        bond["dirty_price"] = (
            None if bond["accrued"] is None else bond["market_price"] + bond["accrued"]
        )
        bond["bond_yield"] = solve_yield(bond, bond["dirty_price"])
        bond["price_back"] = (
            None if bond["bond_yield"] is None else bond["market_price"]
        )
    actual = result("bond_market_yields")
    assert actual["bond_yield"].null_count > 0
    assert_same_rows(actual, make_table_like(actual, expected), absolute=1e-11)


def test_pricing_job_reports_invalid_bonds_and_quotes(
    spark, result, restated, output_root
):
    result("bond_pricing_job")
    outputs = Outputs(spark, f"{output_root}/bond_pricing_job")
    expected_invalid = restated.query(
        "SELECT bond_id FROM bonds EXCEPT SELECT bond_id FROM valid_bonds"
    )
    assert_same_rows(outputs.read("invalid_bonds").select("bond_id"), expected_invalid)
    reasons = {row.reason for row in outputs.read("unusable_quotes").collect()}
    assert reasons >= {
        "no finite value",
        "unknown kind",
        "invalid tenor",
        "invalid coupon",
    }
    assert outputs.read("failed_yield_checks").isEmpty()
