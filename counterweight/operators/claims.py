"""Pre-aggregate a portfolio into path-independent series coefficients per netting set and step.

A *claim* is a known amount with a single payment date that is active over a range of valuation days.
Its value on a path is ``amount * exp(log_df - loading * gap)``, where ``gap`` is the short rate's
deviation from its mean. Claims are bucketed into narrow bands by loading. Each band sums to
``exp(-centre * gap)`` times a power series in ``gap`` that converges to machine precision within a
dozen terms. The coefficients are simple sums over the claims, so the cost of valuing a cell does not
depend on the number of claims. One band is usually enough; slow mean reversion or extreme draws
require more, but only for the affected netting sets and steps.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import IntEnum
from itertools import batched, count

import numpy as np
from pyspark.sql import DataFrame

from counterweight.functions.dates import date_to_int
from counterweight.functions.sql import array_of, exprs, literal
from counterweight.operators.relational import spread
from counterweight.operators.scenarios import Scenarios, curve_nodes, node_id

# Relative error tolerance at the largest rate deviation a series supports. On real grids, normal draws
# stay within about a third of that bound, where the error is below double-precision rounding error.
FULL_PRECISION = 2e-12

_BAND_DAYS = 182
# Upper bounds on the width of a loading band and on abs((centre - loading) * gap) within it.
_WIDEST_LOADINGS, _GREATEST_TILT = 4.0, 0.55
_STEPS_PER_WIDTH = 64
# The claims and running sums for one step use about as much memory as this many narrow rows.
_ROWS_PER_STEP = 4

# Optional grouping column on positions, used to aggregate trades separately within a netting set.
SLOT = "slot"


class ClaimComponent(IntEnum):
    """Components that claims are aggregated by. All except ``EUROS`` are denominated in USD."""

    DOLLARS = 0
    EUROS = 1
    FLOATING_LEG = 2


@dataclass(frozen=True)
class Series:
    """Power series parameters: the number of terms and the maximum supported rate deviation at each step."""

    n_terms: int
    step_reach: tuple[float, ...]

    @classmethod
    def fit(cls, scenarios: Scenarios, precision: float = FULL_PRECISION) -> "Series":
        """Return the shortest series whose first omitted term is below ``precision``, relative to each claim."""
        if not precision > 0:
            raise ValueError(f"the allowed error must be above 0, not {precision}")
        n_terms = next(
            n
            for n in count(1)
            if _GREATEST_TILT**n / math.factorial(n) <= max(precision, 1e-17)
        )
        return cls(n_terms, scenarios.paths.step_reach)

    def band_width(self, step: str) -> str:
        """Return a SQL expression for the width of a loading band at ``step``."""
        return f"{array_of(self._widths())}[int({step} div {_STEPS_PER_WIDTH})]"

    def band_widths(self, steps: np.ndarray) -> np.ndarray:
        """Return the loading band width at each of ``steps``. NumPy equivalent of ``band_width``."""
        return np.take(self._widths(), steps // _STEPS_PER_WIDTH)

    def _widths(self) -> list[float]:
        max_deviations = map(max, batched(self.step_reach, _STEPS_PER_WIDTH))
        return [
            1 / max(deviation / (2 * _GREATEST_TILT), 1 / _WIDEST_LOADINGS)
            for deviation in max_deviations
        ]


def get_grouping_keys(scenarios: Scenarios, positions: DataFrame) -> list[str]:
    """Return the columns to group ``positions`` by."""
    return [name for name in (*scenarios.grid.keys, SLOT) if name in positions.columns]


def swap_claims(
    cashflows: DataFrame,
    keys: Sequence[str],
    as_of: date,
    floating: ClaimComponent = ClaimComponent.DOLLARS,
) -> DataFrame:
    """Convert unpaid swap periods to claims. Historical fixings must already be applied.

    Before its fixing date, a floating coupon is replicated by receiving the notional at the period start
    and paying it at the end. After that it is path-dependent and not a claim; see ``Values.running_coupons``.
    """
    as_of_literal = literal(as_of)
    start_day, pay_day, fixing_day = (
        f"datediff({name}, {as_of_literal})"
        for name in ("accrual_start", "pay_date", "fixing_date")
    )
    known_coupon = claim_struct_expr(
        f"IF(leg = 'fixed', {ClaimComponent.DOLLARS}, {floating})",
        pay_day,
        pay_day,
        "coalesce(amount, 0D)",
    )
    start_notional = claim_struct_expr(
        floating, start_day, fixing_day, "signed_notional"
    )
    end_notional = claim_struct_expr(floating, pay_day, fixing_day, "-signed_notional")
    return cashflows.selectExpr(
        *keys,
        f"inline(IF({fixing_day} > 0, array({start_notional}, {end_notional}), array({known_coupon})))",
    )


def forward_claims(forwards: DataFrame, keys: Sequence[str], as_of: date) -> DataFrame:
    """Convert netted FX forwards to a EUR claim and a USD claim, both active through the maturity date."""
    pay_day = f"datediff(maturity, {literal(as_of)})"
    eur_claim = claim_struct_expr(
        ClaimComponent.EUROS, pay_day, f"{pay_day} + 1", "euros"
    )
    usd_claim = claim_struct_expr(
        ClaimComponent.DOLLARS, pay_day, f"{pay_day} + 1", "-dollars"
    )
    return forwards.selectExpr(*keys, f"inline(array({eur_claim}, {usd_claim}))")


def net_claims(claims: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Net the claims on each payment day into one amount per interval ``from_day <= day < until_day``.

    The offsetting notionals of consecutive floating coupons cancel, except for one quarter each.
    """
    window_spec = (
        f"PARTITION BY {', '.join(keys)}, part, pay_day ORDER BY until_day DESC, amount"
    )
    return (
        spread(claims, *keys, "pay_day", n_rows=n_rows)
        .selectExpr(
            *keys,
            "part",
            "pay_day",
            f"lead(until_day, 1, 0) OVER ({window_spec}) AS from_day",
            "until_day",
            f"sum(amount) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS amount",
        )
        .filter("from_day < until_day AND amount != 0")
    )


def join_active_claims(scenarios: Scenarios, claims: DataFrame) -> DataFrame:
    """Join each grid step to the claims active on its ``day``, adding ``log_df`` and ``loading``.

    The range join is binned by half-year, so each step is compared only with claims that overlap its
    bin, and a large netting set is distributed across many tasks. Step 0 discounts on today's full
    curve; later steps interpolate between the annual nodes of their scenario curve.
    """
    model = scenarios.model
    join_keys = [*scenarios.grid.keys, "band"]
    is_eur = f"part = {ClaimComponent.EUROS}"
    binned_claims = claims.join(
        scenarios.days.withColumnRenamed("day", "pay_day"), "pay_day"
    ).selectExpr(
        *claims.columns,
        "digits AS pay_digits",
        f"IF({is_eur}, eur_node_times[0], usd_node_times[0]) AS pay_time",
        f"IF({is_eur}, eur_log_df, usd_log_df) AS log_df_today",
        f"explode(sequence(from_day div {_BAND_DAYS}, (until_day - 1) div {_BAND_DAYS})) AS band",
    )
    requested_steps = scenarios.grid_days().filter(scenarios.wanted)
    binned_steps = requested_steps.selectExpr(
        *join_keys[:-1],
        "step",
        "day",
        f"day div {_BAND_DAYS} AS band",
        f"{date_to_int('grid_date')} AS digits",
    )
    node_index = f"least((pay_digits - digits) div 10000, {model.curve_nodes - 1})"
    return (
        spread(binned_steps, *join_keys, n_rows=estimate_claim_rows(scenarios))
        .join(
            spread(
                binned_claims, *join_keys, n_rows=estimate_claim_rows(scenarios)
            ).hint("merge"),
            join_keys,
        )
        .filter("from_day <= day AND day < until_day")
        .selectExpr(
            "*", f"{node_id(model, 'day', f'int({is_eur})', node_index)} AS node_id"
        )
        .join(curve_nodes(scenarios.days, model), "node_id", "left")
        .selectExpr(
            *claims.columns,
            "band",
            "step",
            "day",
            "IF(day = 0, log_df_today, level_base + level_slope * pay_time) AS log_df",
            "IF(day = 0, 0D, loading_base + loading_slope * pay_time) AS loading",
        )
    )


def compute_series_coefficients(
    scenarios: Scenarios, claims: DataFrame, series: Series
) -> DataFrame:
    """Compute the ``coefficients``, lowest power first, per netting set, ``day``, ``part`` and ``centre``."""
    keys = get_grouping_keys(scenarios, claims)
    terms = (
        join_active_claims(
            scenarios, net_claims(claims, keys, estimate_claim_rows(scenarios))
        )
        .selectExpr("*", f"{series.band_width('step')} AS width")
        .selectExpr("*", "(bigint(loading / width) + 0.5D) * width AS centre")
        .selectExpr(
            *keys,
            "band",
            "day",
            "part",
            "centre",
            "amount * exp(log_df) AS value",
            "centre - loading AS tilt",
        )
    )
    coefficient_exprs = (
        f"sum(value{' * tilt' * power}) / {literal(math.factorial(power))}"
        for power in range(series.n_terms)
    )
    grouped = terms.groupBy(*keys, "band", "day", "part", "centre")
    return grouped.agg(
        *exprs(f"array({', '.join(coefficient_exprs)}) AS coefficients")
    ).drop("band")


def estimate_claim_rows(scenarios: Scenarios) -> int:
    """Estimate the memory needed to process a grid's claims, as an equivalent number of narrow rows."""
    return _ROWS_PER_STEP * scenarios.grid.n_rows * scenarios.n_slots


def claim_struct_expr(
    component: str | ClaimComponent, pay_day: str, until_day: str, amount: str
) -> str:
    """Return a SQL struct for a claim that is active before ``until_day``. Days are offsets from the valuation date."""
    return f"named_struct('part', {component}, 'pay_day', {pay_day}, 'until_day', {until_day}, 'amount', {amount})"
