"""Trade-level exposure attribution and firm-wide exposure aggregation."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs, literal
from counterweight.operators.claims import SLOT
from counterweight.operators.draws import PATHS_PER_BLOCK
from counterweight.operators.exposure import (
    compute_exposure_profile,
    argmax_expr,
    compute_profile_from_slices,
    add_slice_pfe,
)
from counterweight.operators.grid import explode_grid_steps
from counterweight.operators.ranking import add_sorted_index
from counterweight.operators.relational import broadcast_or_salted_join, spread
from counterweight.operators.scenarios import Scenarios
from counterweight.operators.tiles import explode_paths
from counterweight.operators.valuation import Positions, Valuation, Values
from counterweight.session import run_concurrently
from counterweight.sources.scratch import stage, stage_with_metrics

TRADE_KEYS = ("counterparty", "trade_id")

# Trades with the same counterparty and similar maturity are valued in buckets of this size, sharing one copy of the market data.
_TRADES_PER_BUCKET = 16
BUCKET_KEYS = ("counterparty", "bucket")
# While being shuffled into tiles, a packed step row uses about as much memory as this many narrow rows.
_ROWS_PER_PACKED_STEP = 5


@dataclass(frozen=True)
class StandaloneTrades:
    """Trades with their ``maturity``, and their ``positions`` keyed by ``TRADE_KEYS``."""

    trades: DataFrame
    positions: Positions


@dataclass(frozen=True)
class TradeBuckets:
    """Trade buckets with their ``last_date``, each trade's ``SLOT`` assignment (``seats``), and positions by slot."""

    buckets: DataFrame
    seats: DataFrame
    positions: Positions

    @classmethod
    def of(cls, standalone: StandaloneTrades) -> "TradeBuckets":
        """Bucket trades by counterparty and maturity. Needs no scenarios, so it can run while they are generated."""
        maturities = standalone.trades.selectExpr(
            "counterparty", "last_day(maturity) AS last_date", "trade_id"
        )
        assignments = add_sorted_index(
            stage(maturities), maturities.columns, "place"
        ).selectExpr(
            "*",
            f"place div {_TRADES_PER_BUCKET} AS bucket",
            f"place % {_TRADES_PER_BUCKET} AS {SLOT}",
        )
        cashflows, forwards = (
            df.join(assignments.select("trade_id", "bucket", SLOT), "trade_id")
            for df in (standalone.positions.cashflows, standalone.positions.forwards)
        )
        buckets = assignments.groupBy(*BUCKET_KEYS).agg(
            *exprs("max(last_date) AS last_date")
        )
        return cls(
            buckets,
            assignments,
            replace(standalone.positions, cashflows=cashflows, forwards=forwards),
        )


def netting_benefit(
    scenarios: Scenarios, netted_positions: Positions, trade_buckets: TradeBuckets
) -> DataFrame:
    """Compute EE per counterparty and step, without netting (``gross_ee``) and with netting (``net_ee``)."""
    step_keys = ["counterparty", "step", "grid_date"]
    n_paths = scenarios.paths.count

    def sum_exposure(values: Values) -> dict[str, np.ndarray]:
        trades = map(values.of_slot, range(_TRADES_PER_BUCKET))
        return {
            "exposure": sum(np.maximum(trade.npv(), 0).sum(axis=1) for trade in trades)
        }

    def compute_gross_exposure() -> DataFrame:
        bucket_scenarios = split_scenarios(
            scenarios, trade_buckets.buckets, BUCKET_KEYS, n_slots=_TRADES_PER_BUCKET
        )
        return Valuation.of(bucket_scenarios, trade_buckets.positions).by_step(
            sum_exposure, scalars=["exposure"]
        )

    def compute_net_ee() -> DataFrame:
        slices = Valuation.of(scenarios, netted_positions).netting_set_npv()
        return compute_profile_from_slices(slices, ["counterparty"], n_paths).select(
            *step_keys, "ee"
        )

    gross, net = run_concurrently(
        scenarios.days.sparkSession, compute_gross_exposure, compute_net_ee
    )
    return (
        gross.unionByName(net, allowMissingColumns=True)
        .groupBy(*step_keys)
        .agg(
            *exprs(
                f"coalesce(sum(exposure), 0D) / {n_paths} AS gross_ee",
                "max(ee) AS net_ee",
            )
        )
    )


def exposure_contributions(
    scenarios: Scenarios, netted_slices: DataFrame, standalone: StandaloneTrades
) -> DataFrame:
    """Compute each live trade's contribution to its counterparty's peak EE, and the EE at that step without the trade."""
    netted_slices = stage(netted_slices)
    n_paths = scenarios.paths.count
    peak_exprs = (
        f"{argmax_expr(name, 'ee')} AS {name}" for name in ("step", "grid_date")
    )
    profile = compute_profile_from_slices(netted_slices, ["counterparty"], n_paths)
    peaks = stage(
        profile.groupBy("counterparty").agg(*exprs(*peak_exprs, "max(ee) AS peak_ee"))
    )
    live_trades = standalone.trades.filter(
        f"maturity >= {literal(scenarios.model.as_of)}"
    )
    live_trades = broadcast_or_salted_join(
        live_trades, peaks, ["counterparty"], "trade_id"
    )

    live_at_peak = live_trades.filter("grid_date <= last_day(maturity)").selectExpr(
        *TRADE_KEYS, "grid_date AS last_date"
    )
    valuation = Valuation.of(
        split_scenarios(scenarios, live_at_peak, TRADE_KEYS).at(
            "grid_date = last_date"
        ),
        standalone.positions,
    )
    netted_at_peak = netted_slices.join(
        peaks, ["counterparty", "step"], "left_semi"
    ).selectExpr("counterparty", "path_id[0] AS block", "npv AS netted")

    def mean_over_paths(value_expr: str) -> str:
        return f"sum(aggregate(zip_with(npv, netted, (own, net) -> {value_expr}), 0D, (a, b) -> a + b)) / {n_paths}"

    trade_slices = stage(
        valuation.netting_set_npv().selectExpr(
            *TRADE_KEYS, "npv", "path_id[0] AS block"
        )
    )
    contributions = (
        broadcast_or_salted_join(
            trade_slices, stage(netted_at_peak), ["counterparty", "block"], "trade_id"
        )
        .groupBy("trade_id")
        .agg(
            *exprs(
                f"{mean_over_paths('IF(net > 0, own, 0D)')} AS share",
                f"{mean_over_paths('greatest(net - own, 0D)')} AS rest",
            )
        )
    )
    return live_trades.join(contributions.hint("merge"), "trade_id", "left").selectExpr(
        "trade_id",
        "counterparty",
        "step AS peak_step",
        "coalesce(share, 0D) AS contribution",
        "coalesce(rest, peak_ee) AS ee_without",
    )


def firm_wide_profile(netted_slices: DataFrame, n_paths: int) -> DataFrame:
    """Compute the firm-wide exposure profile from the slices of all counterparties on a shared grid."""
    group_keys = ["grid_date", "step", "t", "path_id"]
    total_expr = "sum(greatest(0D, npv)) AS npv"
    counterparty_aggs = ("count(*) AS n_counterparties", "sum(pfe) AS sum_of_pfe")
    if n_paths <= PATHS_PER_BLOCK:
        # Each slice contains all paths, so a single pass computes both its PFE and its contribution to the totals.
        totals = (
            explode_paths(add_slice_pfe(netted_slices, n_paths))
            .groupBy(*group_keys)
            .agg(*exprs(total_expr, *counterparty_aggs))
        )
        extra_aggs = [
            f"max({name}) AS {name}" for name in ("n_counterparties", "sum_of_pfe")
        ]
        firm_profile = compute_exposure_profile(
            totals, ["grid_date"], max_paths=n_paths, extra=extra_aggs
        )
    else:
        netted_slices = stage(netted_slices)
        totals = (
            explode_paths(netted_slices).groupBy(*group_keys).agg(*exprs(total_expr))
        )
        pfe_sums = (
            compute_profile_from_slices(netted_slices, ["counterparty"], n_paths)
            .groupBy("step")
            .agg(*exprs(*counterparty_aggs))
        )
        firm_profile = compute_exposure_profile(
            totals, ["grid_date"], max_paths=n_paths
        ).join(pfe_sums, "step")
    return firm_profile.select(
        "step", "grid_date", "t", "n_counterparties", "ee", "pfe", "sum_of_pfe"
    )


def split_scenarios(
    scenarios: Scenarios,
    subportfolios: DataFrame,
    keys: tuple[str, str],
    n_slots: int = 1,
) -> Scenarios:
    """Treat each subportfolio as a separate netting set, on its counterparty's grid up to its ``last_date``.

    Multi-slot subportfolios are valued in so many tasks that Spark buffers their steps for the shuffle. The staged days
    are tiny compared with the exploded steps, so they are repartitioned by step count rather than by file size.
    """
    grid_days = scenarios.grid.days_of_trades(
        subportfolios, scenarios.model.as_of, salt_by=keys[1]
    )
    staged_days, metrics = stage_with_metrics(grid_days, n_rows="sum(size(days))")
    if n_slots > 1:
        staged_days = spread(
            staged_days, *keys, n_rows=_ROWS_PER_PACKED_STEP * (metrics["n_rows"] or 0)
        )
        scenarios = replace(scenarios, n_slots=n_slots)
    return scenarios.on(
        explode_grid_steps(staged_days, scenarios.model), keys, metrics["n_rows"]
    )
