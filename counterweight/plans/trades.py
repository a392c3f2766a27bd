"""Dates, cash flows, time grids and present values of the swap and forward book. No paths are simulated."""

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import literal
from counterweight.model import FLOATING_INDEX
from counterweight.operators import explain, grid, present_values, schedules
from counterweight.operators.curves import discount_curves
from counterweight.operators.market_data import (
    load_discount_curves,
    load_fixings,
    build_daily_rate_lookup,
)
from counterweight.operators.relational import spread
from counterweight.plans.run import DEFAULT_SETTINGS, RunSettings, ValuationRun
from counterweight.sources.cube_files import write_time_grid
from counterweight.sources.inputs import Data
from counterweight.sources.outputs import Outputs
from counterweight.sources.scratch import stage_lookup_table, stage


def trade_maturities(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the settlement and maturity dates of every swap and forward."""
    run = ValuationRun(spark, data, settings)
    return run.trades.selectExpr(
        "trade_id",
        "counterparty",
        "product",
        "settlement",
        "maturity",
        f"maturity >= {literal(run.as_of)} AS is_live",
    )


def swap_cashflows(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the full cash flow schedule for both legs of every swap."""
    run = ValuationRun(spark, data)
    cashflows_df = schedules.swap_cashflows(
        spread(run.trades, "trade_id"), run.calendar
    )
    return Outputs(spark, output).publish("swap_cashflows", cashflows_df)


def reset_ladder(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each counterparty's upcoming rate reset dates and the notional that resets on each."""
    run = ValuationRun(spark, data, settings)
    return schedules.get_reset_dates(run.unpaid_cashflows, run.as_of)


def coupon_fixings(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fixing of every current floating coupon, and write out those with no rate on their fixing date."""
    run = ValuationRun(spark, data, settings).prepare("unpaid_cashflows", "rates")
    current_coupons_df = schedules.coupon_fixings(
        run.unpaid_cashflows.filter(f"fixing_date <= {literal(run.as_of)}"), run.rates
    )
    columns = (
        "trade_id",
        "period_no",
        "counterparty",
        "fixing_date",
        "pay_date",
        "rate",
        "rate_date",
        "age_days",
    )
    coupons_df = stage(current_coupons_df.select(*columns, "amount"))
    Outputs(spark, output).publish(
        "missing_fixings", coupons_df.filter("age_days IS DISTINCT FROM 0")
    )
    return coupons_df


def valuation_grid(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build each counterparty's time grid and write its time points as text."""
    grid_df = ValuationRun(spark, data, settings).grid.table
    with Outputs(spark, output).new_snapshot("time_grids") as snapshot_dir:
        write_time_grid(grid_df, schedules.COUNTERPARTY_KEYS, snapshot_dir)
    return grid_df


def cashflow_runoff(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each counterparty's outstanding positions on each grid date."""
    run = ValuationRun(spark, data, settings)
    return grid.compute_cashflow_runoff(
        run.grid_table, run.trades, run.unpaid_cashflows, run.netted_cashflows
    )


def swap_values_today(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the leg values and NPV of every live swap using the as-of curve."""
    npv_df = present_values.compute_swap_npv(
        *ValuationRun(spark, data, settings).swaps_and_curve()
    )
    return npv_df.select("trade_id", "counterparty", "fixed_leg", "floating_leg", "npv")


def swap_par_rates(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each live swap's par rate, and its NPV at 80%, 100% and 120% of that rate."""
    npv_df = present_values.compute_swap_npv(
        *ValuationRun(spark, data, settings).swaps_and_curve()
    )
    return present_values.swap_par_rates(npv_df)


def swap_rate_sensitivities(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change in each counterparty's swap NPV for a +1 bp bump to each USD curve pillar."""
    return present_values.compute_rate_sensitivities(
        *ValuationRun(spark, data, settings).swaps_and_curve()
    )


def fx_forward_values_today(
    spark: SparkSession, data: Data, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the NPV of every live FX forward using the as-of curves and spot rate."""
    run = ValuationRun(spark, data, settings).prepare("trades", "curves")
    return present_values.compute_fx_forward_npv(
        run.trades, run.curves, run.model.fx_spot
    )


def daily_value_explain(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Value the book on every date that has both curves, and attribute each counterparty's daily NPV change by driver.

    A trade is included from the date its line was received. Also writes the daily values of each trade.
    """
    run = ValuationRun(spark, data, settings)
    curves_df = stage_lookup_table(
        explain.pivot_curves_by_day(
            discount_curves(load_discount_curves(run.inputs["curve_lines"]))
        )
    )
    curve_dates = curves_df.selectExpr("collect_list(as_of)").first()[0]
    start_date = min(curve_dates, default=run.as_of)
    end_date = max(curve_dates, default=run.as_of)
    fixings_df = load_fixings(run.inputs["fixing_lines"], settings.fixings_quoted_per)
    trades_df = run.trades.join(
        run.lines.selectExpr("trade_id", "date(received_at) AS booked_on"), "trade_id"
    )
    swaps_df = spread(schedules.filter_unexpired(trades_df, start_date), "trade_id")
    periods_df = schedules.filter_unpaid(
        schedules.swap_cashflows(swaps_df, run.calendar, ["booked_on"]), start_date
    )
    cashflows_df = schedules.coupon_fixings(
        periods_df, build_daily_rate_lookup(fixings_df, FLOATING_INDEX, end_date)
    )
    daily_values_df = explain.daily_trade_values(
        trades_df, cashflows_df, curves_df, curve_dates, run.model.fx_spot
    )
    return explain.attribute_npv_changes(
        Outputs(spark, output).publish("daily_trade_values", daily_values_df),
        start_date,
    )
