"""Valuation time grids. A netting set has at most one step per calendar day, regardless of book size."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs, literal
from counterweight.model import Model
from counterweight.operators.relational import salted_join, spread
from counterweight.operators.schedules import COUNTERPARTY_KEYS
from counterweight.sources.scratch import stage_with_metrics

WEEKS_PER_YEAR = 52


@dataclass(frozen=True)
class Grid:
    """A grid table with the statistics needed to size downstream jobs.

    Attributes:
        table: One row per netting set and step, with ``step``, ``grid_date``, ``t`` and ``dt``.
        keys: The columns that identify a netting set.
        n_rows: The row count of the table.
        last_step: The maximum step across all netting sets.
        horizon_days: Days from the as-of date to the latest maturity across all netting sets.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    last_step: int
    horizon_days: int

    @classmethod
    def save(cls, table: DataFrame, keys: Sequence[str] = COUNTERPARTY_KEYS) -> "Grid":
        """Materialize a grid table and collect its statistics. Requires a ``last_maturity`` column."""
        staged, metrics = stage_with_metrics(
            table,
            n_rows="count(*)",
            last_step="coalesce(max(step), 0)",
            horizon_days="coalesce(max(datediff(last_maturity, grid_date)), 0)",
        )
        return cls(staged, tuple(keys), **metrics)

    @property
    def sets(self) -> DataFrame:
        """The distinct netting set keys."""
        return self.table.filter("step = 0").select(*self.keys)

    def with_days(self, as_of: date) -> DataFrame:
        """Return the table with ``day``, each step's offset in days from ``as_of``."""
        return self.table.selectExpr(
            "*", f"datediff(grid_date, {literal(as_of)}) AS day"
        )

    def days_of_trades(
        self, trades: DataFrame, as_of: date, salt_by: str = "trade_id"
    ) -> DataFrame:
        """Add ``days`` to each trade: the day offsets of its netting set's grid, up to its ``last_date``."""
        grid_days = (
            self.with_days(as_of)
            .groupBy(*self.keys)
            .agg(*exprs("sort_array(collect_list(day)) AS days"))
        )
        return salted_join(trades, grid_days, self.keys, salt_by).selectExpr(
            *trades.columns,
            f"filter(days, d -> d <= datediff(last_date, {literal(as_of)})) AS days",
        )


def compute_netting_horizon(
    trades: DataFrame, as_of: date, keys: Sequence[str] = COUNTERPARTY_KEYS
) -> DataFrame:
    """Return the last maturity and horizon in years, rounded up, of each netting set maturing after ``as_of``."""
    as_of_literal = literal(as_of)
    last_maturities = (
        trades.filter(f"maturity > {as_of_literal}")
        .groupBy(*keys)
        .agg(*exprs("max(maturity) AS last_maturity"))
    )
    return last_maturities.selectExpr(
        "*",
        f"int(ceil(datediff(last_maturity, {as_of_literal}) / 360)) AS horizon_years",
    )


def add_valuation_dates(
    horizon: DataFrame,
    cashflows: DataFrame,
    as_of: date,
    keys: Sequence[str] = COUNTERPARTY_KEYS,
) -> DataFrame:
    """Add ``days``: offsets from ``as_of`` of each set's weekly dates and its netted cash flows' upcoming fixings."""
    as_of_literal = literal(as_of)
    resets = (
        spread(cashflows.filter(f"fixing_date >= {as_of_literal}"), *keys)
        .groupBy(*keys)
        .agg(
            *exprs(f"collect_set(datediff(fixing_date, {as_of_literal})) AS reset_days")
        )
    )
    weekly_days_expr = f"sequence(0, 7 * ({WEEKS_PER_YEAR} * horizon_years - 1), 7)"
    all_days_expr = f"array_union({weekly_days_expr}, coalesce(reset_days, array()))"
    return horizon.join(resets.hint("merge"), list(keys), "left").selectExpr(
        *horizon.columns,
        f"sort_array(filter({all_days_expr}, d -> d <= datediff(last_maturity, {as_of_literal}))) AS days",
    )


def explode_grid_steps(dates: DataFrame, model: Model) -> DataFrame:
    """Explode sorted ``days`` into numbered steps, with grid time ``t`` and time ``dt`` since the previous step."""
    passthrough_cols = [name for name in dates.columns if name != "days"]
    basis = literal(model.grid_basis)
    return (
        dates.selectExpr(
            "*", "slice(array_prepend(days, 0), 1, size(days)) AS days_before"
        )
        .selectExpr(
            *passthrough_cols,
            "posexplode(arrays_zip(days, days_before)) AS (step, span)",
        )
        .selectExpr(
            *passthrough_cols,
            "step",
            f"date_add({literal(model.as_of)}, span.days) AS grid_date",
            f"span.days / {basis} AS t",
            f"span.days / {basis} - span.days_before / {basis} AS dt",
        )
    )


def valuation_grid(
    trades: DataFrame,
    cashflows: DataFrame,
    model: Model,
    keys: Sequence[str] = COUNTERPARTY_KEYS,
) -> DataFrame:
    """Build a separate valuation grid for each netting set. Step 0 is the as-of date.

    Fixing dates are included because a coupon's rate is read from the simulated path on its fixing date.
    """
    dates = add_valuation_dates(
        compute_netting_horizon(trades, model.as_of, keys), cashflows, model.as_of, keys
    )
    steps = explode_grid_steps(spread(dates, *keys), model)
    return steps.selectExpr(
        *keys, "step", "grid_date", "t", "dt", "last_maturity", "horizon_years"
    )


def build_shared_grid(grid: Grid, model: Model) -> DataFrame:
    """Align all netting sets on the union of their dates, so a path represents the same scenario in each."""
    as_of_literal = literal(model.as_of)
    shared_days = grid.table.selectExpr(
        f"sort_array(collect_set(datediff(grid_date, {as_of_literal})))"
    ).first()[0]
    horizon = grid.table.filter("step = 0").selectExpr(
        *grid.keys, "last_maturity", f"from_json('{shared_days}', 'ARRAY<INT>') AS days"
    )
    return filter_live_steps(explode_grid_steps(horizon, model))


def filter_live_steps(grid: DataFrame, until: str = "last_maturity") -> DataFrame:
    """Keep the steps on or before the maturity date given by ``until``."""
    return grid.filter(f"grid_date <= {until}")


def compute_cashflow_runoff(
    grid: DataFrame,
    trades: DataFrame,
    unpaid_periods: DataFrame,
    netted_cashflows: DataFrame,
) -> DataFrame:
    """Compute the outstanding cash flows and trades per counterparty and grid date.

    ``unpaid_periods`` are the upcoming periods of individual swaps, and ``netted_cashflows`` their ``net_cashflows``.
    Each cash flow or trade becomes an event on its runoff date. Events are aggregated per day, and a reverse
    cumulative sum gives the outstanding totals, which avoids a range join between steps and cash flows.
    """
    event_dfs = [
        netted_cashflows.selectExpr(
            "counterparty",
            "pay_date AS day",
            "n_periods AS n_flows",
            "amount AS fixed_due",
            "IF(leg = 'floating', signed_notional, NULL) AS running_notional",
        ),
        netted_cashflows.filter("leg = 'floating'").selectExpr(
            "counterparty", "fixing_date AS day", "-signed_notional AS running_notional"
        ),
        unpaid_periods.groupBy("counterparty", "trade_id").agg(
            *exprs("max(pay_date) AS day", "1L AS n_swaps")
        ),
        trades.filter("product = 'forward'").selectExpr(
            "counterparty", "date_add(maturity, 1) AS day", "1L AS n_forwards"
        ),
    ]
    timeline = grid.selectExpr("counterparty", "grid_date AS day", "step")
    for event_df in event_dfs:
        timeline = timeline.unionByName(event_df, allowMissingColumns=True)
    metric_cols = ("n_flows", "n_swaps", "fixed_due", "running_notional", "n_forwards")
    later_days_window = "PARTITION BY counterparty ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        timeline.groupBy("counterparty", "day")
        .agg(
            *exprs(
                "max(step) AS step", *(f"sum({name}) AS {name}" for name in metric_cols)
            )
        )
        .selectExpr(
            "counterparty",
            "step",
            "day AS grid_date",
            *(
                f"coalesce(sum({name}) OVER ({later_days_window}), 0) AS {name}"
                for name in metric_cols
            ),
        )
        .filter("step IS NOT NULL")
    )
