"""Swaption quote validation and pricing, and Bermudan swaption pricing for a whole swap book."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.functions.curves import factor
from counterweight.functions.dates import tenor_months
from counterweight.functions.numerics import normal_cdf
from counterweight.functions.parsing import parse_tenor
from counterweight.functions.sql import (
    array_of,
    exprs,
    first_failed_check,
    is_finite_positive,
    literal,
)
from counterweight.model import DEFAULT_SEED
from counterweight.operators.curves import TodayCurves
from counterweight.operators.draws import build_draw_matrix, generate_seeded_normals
from counterweight.operators.present_values import STRIKE_PERCENTS, discount_cashflows
from counterweight.operators.relational import (
    broadcast_or_salted_join,
    get_latest_per_key,
    spread,
)
from counterweight.operators.short_rates import (
    SimulatedLegs,
    SwapPeriods,
    fit_least_squares,
    create_short_rate_model,
)
from counterweight.sources.scratch import stage_lookup_table, stage, stage_with_metrics

QUOTE_KEYS = ("curve_name", "as_of", "expiry_months", "length_months")
# Maximum number of paths, excluding antithetic paths, that share a regression and therefore a task.
PATHS_PER_BATCH = 1024


def validate_swaption_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``expiry_months``, ``length_months`` and a rejection ``reason``, which is null for valid quotes."""
    reason = first_failed_check(
        {
            "invalid expiry": "expiry_months IS NOT NULL",
            "invalid swap length": "length_months % 6 = 0",
            "invalid volatility": is_finite_positive("volatility"),
        }
    )
    tenor_columns = {"expiry_months": "expiry", "length_months": "swap_length"}
    month_exprs = (
        f"{tenor_months(parse_tenor(column, units='MY'))} AS {alias}"
        for alias, column in tenor_columns.items()
    )
    return quotes.selectExpr("*", *month_exprs).selectExpr("*", f"{reason} AS reason")


def price_quotes(quotes: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the latest valid quote per at-the-money swaption, with ``annuity``, ``forward_rate`` and Black ``price``.

    ``factors`` are the discount factors at expiry and at each semiannual payment. All of these values are null if the
    quote has no matching curve.
    """
    valid_quotes = validate_swaption_quotes(quotes).filter("reason IS NULL")
    latest_quotes = get_latest_per_key(
        valid_quotes, QUOTE_KEYS, ["received_at", "quote_id"]
    )
    discount_factor = factor("curve", "(expiry_months / 12D + k / 2D)")
    factors_expr = (
        f"transform(sequence(0, length_months div 6), k -> {discount_factor})"
    )
    return (
        latest_quotes.join(
            stage_lookup_table(curves.drop("pillar_dates")),
            ["curve_name", "as_of"],
            "left",
        )
        .selectExpr(*QUOTE_KEYS, "volatility", "curve", f"{factors_expr} AS factors")
        .selectExpr(
            "*",
            "aggregate(slice(factors, 2, size(factors)), 0D, (total, f) -> total + f) / 2 AS annuity",
        )
        .selectExpr(
            "*",
            "try_divide(factors[0] - element_at(factors, -1), annuity) AS forward_rate",
            "volatility * sqrt(expiry_months / 12D) / 2 AS d1",
        )
        .selectExpr(
            "* EXCEPT (d1)",
            f"IF(forward_rate > 0, annuity * forward_rate * (2 * {normal_cdf('d1')} - 1), NULL) price",
        )
    )


def build_bermudan_options(cashflows: DataFrame, curves: TodayCurves) -> DataFrame:
    """Build one Bermudan swaption per live swap.

    Each is the right to enter the remaining swap, on the same side, at the start of any future fixed period.
    """
    start_time = curves.time("USD", "accrual_start")
    pay_time = curves.time("USD", "pay_date")
    is_future_fixed = f"leg = 'fixed' AND accrual_start > {literal(curves.as_of)}"
    period_struct = f"""named_struct('starts', {start_time}, 'ends', {pay_time}, 'accrual', year_fraction,
        'start_factor', {factor("usd_curve", start_time)}, 'end_factor', pay_factor)"""
    fixed_annuity = (
        "sum(IF(leg = 'fixed', signed_notional * year_fraction * pay_factor, 0D))"
    )
    return (
        curves.attach(discount_cashflows(cashflows, curves))
        .groupBy("trade_id", "counterparty")
        .agg(
            *exprs(
                "max(IF(leg = 'fixed', -signed_notional, signed_notional)) AS payer_notional",
                f"try_divide(-sum(IF(leg = 'floating', value, 0D)), {fixed_annuity}) AS par_rate",
                f"sort_array(collect_list({period_struct}) FILTER (WHERE {is_future_fixed})) AS periods",
            )
        )
    )


def price_bermudan_options(
    options: DataFrame,
    models: Mapping[str, Sequence[float]],
    n_paths: int = PATHS_PER_BATCH,
    seed: int = DEFAULT_SEED,
    strike_percents: Sequence[int] = STRIKE_PERCENTS,
) -> DataFrame:
    """Price Bermudan swaptions by Monte Carlo, returning one row per option, model and strike.

    ``models`` maps names to parameters for ``create_short_rate_model``. Strikes are percentages of the par rate.

    Options are deduplicated by schedule, side and rate, then priced per unit of notional on batches of seeded paths
    and their antithetic paths. ``value`` is the mean over all paths and ``std_error`` is its standard error. The value
    is 0 if no exercise dates remain, and null if the strike is null.
    """
    deal_struct = "struct(signum(payer_notional) AS side, round(par_rate, 14) AS rate, periods) AS deal"
    with_deal_id = options.selectExpr("*", deal_struct).selectExpr(
        "* EXCEPT (periods)", "sha2(to_json(deal), 256) AS deal_id"
    )
    options, metrics = stage_with_metrics(
        with_deal_id, n_draws="2 * coalesce(max(size(deal.periods)), 0)"
    )
    n_batches = math.ceil(n_paths / PATHS_PER_BATCH)
    explode_models = f"explode({array_of(models)}) AS model_name"
    percents = np.array(strike_percents, np.int32)
    keys = ["deal_id", "model_name", "strike_percent"]

    def price_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1)
        def generate_antithetic_draws(batch_no: int) -> np.ndarray:
            draws = build_draw_matrix(
                generate_seeded_normals(
                    pa.array(range(batch_no, n_paths, n_batches)),
                    metrics["n_draws"],
                    seed,
                )
            )
            return np.hstack([draws, -draws])

        def compute_moments(model_name: str, batch_no: int, deal: dict) -> np.ndarray:
            model = create_short_rate_model(model_name, models[model_name])
            legs = model.legs(
                _to_swap_periods(deal["periods"]), generate_antithetic_draws(batch_no)
            )
            pair_means = (
                _compute_exercise_payoffs(
                    legs, deal["side"], deal["rate"] * percents / 100
                )
                .reshape(len(percents), 2, -1)
                .mean(1)
            )
            return np.concatenate([pair_means.sum(axis=1), (pair_means**2).sum(axis=1)])

        for batch in filter(len, batches):
            moments = [
                compute_moments(**row)
                for row in batch.drop_columns("deal_id").to_pylist()
            ]
            yield batch.select(keys[:2]).append_column("moments", pa.array(moments))

    deals = (
        options.filter("size(deal.periods) > 0 AND par_rate IS NOT NULL")
        .select("deal_id", "deal")
        .distinct()
    )
    pricing_inputs = deals.selectExpr("*", explode_models).selectExpr(
        "*", f"explode(sequence(0, {n_batches - 1})) AS batch_no"
    )
    explode_strikes = f"posexplode(array({', '.join(map(str, strike_percents))})) AS (place, strike_percent)"
    moment_exprs = (
        f"sum(moments[place]) / {n_paths} AS x",
        f"sum(moments[place + {len(percents)}]) / {n_paths} AS xx",
    )
    unit_moments = (
        spread(pricing_inputs, "deal_id", "batch_no")
        .sortWithinPartitions("batch_no")
        .mapInArrow(
            price_batches, "deal_id STRING, model_name STRING, moments ARRAY<DOUBLE>"
        )
        .selectExpr("*", explode_strikes)
        .groupBy(*keys)
        .agg(*exprs(*moment_exprs))
    )
    output_exprs = {
        "value": "x",
        "std_error": f"sqrt(greatest(xx - x * x, 0D) / {max(n_paths - 1, 1)})",
    }
    options_by_model = options.selectExpr(
        "* EXCEPT (deal)", "size(deal.periods) AS n_exercise_dates", explode_models
    )
    return broadcast_or_salted_join(
        options_by_model.selectExpr("*", explode_strikes),
        stage(unit_moments),
        keys,
        "trade_id",
        "left",
    ).selectExpr(
        *("trade_id", "counterparty", "model_name", "strike_percent"),
        "par_rate * strike_percent / 100 AS strike",
        "n_exercise_dates",
        *(
            f"nvl2(par_rate, abs(payer_notional) * coalesce({expr}, 0D), NULL) {name}"
            for name, expr in output_exprs.items()
        ),
    )


def _to_swap_periods(periods: list[dict]) -> SwapPeriods:
    starts, ends, accrual, start_factors, end_factors = np.array(
        [list(period.values()) for period in periods]
    ).T
    return SwapPeriods(
        np.append(starts[0], ends), np.append(start_factors[0], end_factors), accrual
    )


def _compute_exercise_payoffs(
    legs: SimulatedLegs, side: float, strikes: np.ndarray
) -> np.ndarray:
    """Compute the payoff for each strike and path by backward induction (Longstaff and Schwartz, 2001).

    At each exercise date, the continuation value is estimated by regressing later payoffs on the state over the
    in-the-money paths. The holder exercises where the exercise value is at least the continuation value.
    """
    payoffs = np.zeros((len(strikes), legs.floating.shape[1]))
    for state, floating, annuity in reversed(list(zip(*legs))):
        exercise_value = np.maximum(side * (floating - np.outer(strikes, annuity)), 0)
        in_the_money = exercise_value > 0
        basis = np.stack(
            [
                in_the_money,
                exercise_value,
                exercise_value * exercise_value,
                *(in_the_money * second_factor for second_factor in state[1:]),
            ],
            axis=1,
        )
        payoffs = np.where(
            in_the_money & (exercise_value >= fit_least_squares(basis, payoffs)),
            exercise_value,
            payoffs,
        )
    return payoffs
