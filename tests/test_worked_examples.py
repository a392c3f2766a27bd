"""Small hand-calculated test cases, independent of the SQL reference implementation."""

import math
from datetime import date

import pytest

from counterweight.operators import schedules
from counterweight.operators.calendars import Calendar
from counterweight.operators.curves import TodayCurves
from counterweight.operators.exposure import compute_effective_epe
from counterweight.operators.monitoring import find_limit_breaches
from counterweight.operators.present_values import compute_swap_npv


@pytest.fixture(scope="module")
def cashflows(spark):
    """Return the cash flows of a one-year 3% payer swap with a notional of 3,600,000.

    The trade date is Wednesday 29 January 2020, and 31 July is a London holiday in the test calendar.
    """
    holidays = spark.sql(
        "SELECT * FROM VALUES ('UK', DATE'2020-07-31'), ('US', DATE'2020-12-25') AS h(calendar_name, holiday_date)"
    )
    swap = spark.sql(
        """SELECT 1L AS trade_id, 1L AS counterparty, 'swap' AS product, DATE'2020-01-29' AS start_date,
            '1Y' AS tenor, 3.6e6D AS notional, 0.03D AS fixed_rate, 'Payer' AS side"""
    )
    calendar = Calendar(holidays)
    return schedules.swap_cashflows(
        schedules.trade_maturities(swap, calendar), calendar
    )


def test_swap_schedule(cashflows):
    """Settlement is Friday 31 January. Month-end non-business days roll back, and 30/360 gives 180 and 179 days."""
    rows = cashflows.orderBy("leg", "period_no").collect()
    assert [
        (
            str(r.pay_date),
            r.fixing_date and str(r.fixing_date),
            round(360 * r.year_fraction),
        )
        for r in rows
    ] == [
        ("2020-07-31", None, 180),
        ("2021-01-29", None, 179),
        ("2020-04-30", "2020-01-29", 90),
        ("2020-07-30", "2020-04-28", 91),
        ("2020-10-30", "2020-07-28", 92),
        ("2021-01-29", "2020-10-28", 91),
    ]
    assert [row.amount for row in rows[:2]] == pytest.approx([-54_000, -53_700])


def test_swap_npv(spark, cashflows):
    """Value the swap on a flat 2% curve with the current coupon fixed at 1.8%.

    The later floating coupons are worth the discounted notional at their start minus that at maturity.
    """
    rates = spark.sql(
        "SELECT DATE'2020-01-29' AS fixing_date, 0.018D AS rate, DATE'2020-01-29' AS rate_date"
    )
    curves = TodayCurves(date(2020, 4, 7), {"USD": [(0.0, 0.0, 0.02)]}, {})
    npv = compute_swap_npv(schedules.coupon_fixings(cashflows, rates), curves).first()
    apr_discount, jul_discount, jan_discount = (
        math.exp(-0.02 * days / 365) for days in (23, 115, 297)
    )
    assert npv.fixed_leg == pytest.approx(
        -54_000 * jul_discount - 53_700 * jan_discount
    )
    assert npv.floating_leg == pytest.approx(
        16_200 * apr_discount + 3_600_000 * (apr_discount - jan_discount)
    )


def test_effective_epe(spark):
    """Time weights are 1/4, 1/2 and 5/4 years for EE, and 1/4, 1/2 and 1/4 for its running maximum (one-year cap)."""
    steps = "(0, 0D, 10D), (1, 0.25D, 40D), (2, 0.75D, 20D), (3, 2D, 80D)"
    profile = spark.sql(
        f"SELECT 1 AS book, *, 4D AS ee_coll FROM VALUES {steps} AS p(step, t, ee)"
    )
    assert compute_effective_epe(profile, ["book"]).first() == (1, 60, 4, 50, 4)


def test_limit_breach_intervals(spark):
    """Exposure equal to the limit ends a breach interval; a missing step does not."""
    steps = "(0, 90D), (1, 101D), (2, 130D), (3, 100D), (4, 120D), (6, 110D), (7, 0D)"
    profile = spark.sql(
        f"SELECT 'b' AS batch_key, 1 AS counterparty, step / 10 AS t, * FROM VALUES {steps} AS p(step, pfe_coll)"
    )
    breaches = find_limit_breaches(
        profile, spark.sql("SELECT 1 AS counterparty, 100D AS credit_limit")
    )
    assert sorted(row[2:] for row in breaches.collect()) == [
        (1, 2, 0.1, 0.2, 2, 100, 130),
        (4, 6, 0.4, 0.6, 2, 100, 120),
    ]
