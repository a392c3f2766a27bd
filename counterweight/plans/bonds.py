"""Queries for pricing the bond portfolio and bootstrapping its discount curves from market quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import is_finite_positive, literal
from counterweight.model import AS_OF, FLOATING_INDEX
from counterweight.operators import bonds, bootstrap
from counterweight.operators.calendars import EURO_CALENDAR, Calendar
from counterweight.operators.market_data import load_fixings, build_daily_rate_lookup
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.sources.scratch import stage

_PRICE_TOLERANCE = "1e-6D"


def bond_coupon_schedule(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Return the coupon periods of every valid bond. Invalid bonds are quarantined with a rejection reason."""
    validated = _load_checked_bonds(Inputs.of(spark, data))
    Outputs(spark, output).publish(
        "invalid_bonds", validated.filter("reason IS NOT NULL")
    )
    periods = bonds.explode_bond_periods(validated.filter("reason IS NULL")).filter(
        "period_no > 0"
    )
    return periods.select(
        "bond_id", "period_no", "regular_start", "start_date", "end_date"
    )


def day_count_fractions(spark: SparkSession, data: Data) -> DataFrame:
    """Return the year fraction of every coupon period under each of the six day-count conventions."""
    return bonds.year_fractions(
        bonds.explode_bond_periods(
            _load_checked_bonds(Inputs.of(spark, data)).filter("reason IS NULL")
        )
    )


def rate_quote_cashflows(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Return the cash flow schedule of every closing quote. Invalid quotes are quarantined."""
    inputs = Inputs.of(spark, data)
    closing_quotes = stage(_load_closing_quotes(inputs))
    Outputs(spark, output).publish(
        "unusable_quotes",
        bootstrap.find_invalid_rate_quotes(inputs["rate_quotes"], closing_quotes),
    )
    cashflows = bootstrap.with_quote_cashflows(closing_quotes).selectExpr(
        "*", "inline_outer(flows)"
    )
    return cashflows.select(
        "quote_id", "pay_date", "curve_name", "as_of", "origin", "amount"
    )


def bootstrap_discount_curves(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write a discount curve per curve name and as-of date, and report quotes that could not be fitted."""
    outputs = Outputs(spark, output)
    curves = bootstrap.bootstrap_discount_curves(
        bootstrap.with_quote_cashflows(_load_closing_quotes(Inputs.of(spark, data)))
    )
    pillars = outputs.publish(
        "bootstrapped_curves", bootstrap.explode_curve_pillars(curves)
    )
    outputs.publish("unfitted_quotes", pillars.filter("NOT solved"))
    return pillars


def bond_cashflows(
    spark: SparkSession, data: Data, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the coupon and redemption cash flows of every valid bond."""
    market = _BondMarket(Inputs.of(spark, data), as_of)
    columns = ("bond_id", "period_no", "flow_kind", "pay_date", "rate", "amount")
    cashflows = market.cashflows(bonds.explode_bond_periods(market.valid_bonds)).select(
        *columns
    )
    return Outputs(spark, output).publish("bond_cashflows", cashflows)


def bond_pricing_job(
    spark: SparkSession, data: Data, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build the curves for ``as_of`` and write the NPV, prices, coupon rates and yield of every outstanding bond."""
    market = _BondMarket(Inputs.of(spark, data), as_of)
    outputs = Outputs(spark, output)
    priced = bonds.bond_yields(
        bonds.bond_prices(market.outstanding(market.valid_bonds), market.curves)
    )
    measures = (
        "npv",
        "dirty_price",
        "accrued",
        "clean_price",
        "previous_rate",
        "next_rate",
        "bond_yield",
    )
    tolerance = f"{_PRICE_TOLERANCE} * greatest(abs(clean_price), 1D)"
    round_trip_check = (
        f"abs(price_back - clean_price) <= {tolerance} AS yield_checks_out"
    )
    closing_quotes = bootstrap.closing_rate_quotes(
        market.quotes, market.settlement_calendar
    )
    report = outputs.publish_all(
        bond_prices=priced.selectExpr(
            "bond_id", "settlement", *measures, round_trip_check
        ),
        invalid_bonds=market.bonds.filter("reason IS NOT NULL"),
        unusable_quotes=bootstrap.find_invalid_rate_quotes(
            market.quotes, closing_quotes
        ),
    )["bond_prices"]
    outputs.publish("failed_yield_checks", report.filter("NOT yield_checks_out"))
    return report.drop("yield_checks_out")


def bond_market_yields(
    spark: SparkSession, data: Data, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Solve for the yield implied by each market price, reprice from it, and report bonds with no solution."""
    market = _BondMarket(Inputs.of(spark, data), as_of)
    outputs = Outputs(spark, output)
    quoted = market.outstanding(
        market.valid_bonds.filter(is_finite_positive("market_price"))
    )
    solved = bonds.bond_yields(
        quoted.selectExpr("*", "market_price + accrued AS dirty_price")
    )
    columns = (
        "bond_id",
        "settlement",
        "market_price",
        "dirty_price",
        "bond_yield",
        "price_back",
    )
    yields = outputs.publish("bond_yields", solved.select(*columns))
    outputs.publish("bonds_without_yield", yields.filter("bond_yield IS NULL"))
    return yields


class _BondMarket:
    """The calendars, curves and fixings used to value bonds on a given as-of date."""

    def __init__(self, inputs: Inputs, as_of: date) -> None:
        holidays = inputs["holidays"]
        self.as_of = as_of
        self.quotes = inputs["rate_quotes"].filter(f"as_of = {literal(as_of)}")
        self.bonds, self.calendar, self.settlement_calendar, self.rates = (
            run_concurrently(
                inputs.spark,
                lambda: _load_checked_bonds(inputs),
                lambda: Calendar(holidays),
                lambda: Calendar(holidays, lag=bootstrap.SETTLEMENT_LAG),
                lambda: build_daily_rate_lookup(
                    load_fixings(inputs["fixing_lines"]), FLOATING_INDEX, as_of
                ),
            )
        )
        self.valid_bonds = self.bonds.filter("reason IS NULL").drop("reason")
        self.curves = bootstrap.build_curves_as_of(
            self.quotes, self.settlement_calendar, as_of
        )

    def cashflows(self, periods: DataFrame) -> DataFrame:
        return bonds.bond_cashflows(
            periods, self.calendar, self.curves, self.rates, self.as_of
        )

    def outstanding(self, portfolio: DataFrame) -> DataFrame:
        with_settlement = bonds.with_settlement(
            portfolio, self.settlement_calendar, self.as_of
        )
        periods = bonds.filter_recent_periods(
            bonds.explode_bond_periods(with_settlement), self.as_of
        )
        return bonds.outstanding_bonds(self.cashflows(periods), self.as_of)


def _load_checked_bonds(inputs: Inputs) -> DataFrame:
    return bonds.validate_bonds(inputs["bonds"], inputs["holidays"])


def _load_closing_quotes(inputs: Inputs) -> DataFrame:
    calendar = Calendar(inputs["holidays"], [EURO_CALENDAR], bootstrap.SETTLEMENT_LAG)
    return bootstrap.closing_rate_quotes(inputs["rate_quotes"], calendar)
