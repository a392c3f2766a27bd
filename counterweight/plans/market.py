"""Load and derive market data: calendars, fixings and curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.model import AS_OF
from counterweight.operators import calendars, curves, market_data
from counterweight.operators.calibration import fit_short_rate_model
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs


def business_calendar(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the date dimension for every business calendar."""
    calendar_df = calendars.business_calendar(Inputs.of(spark, data)["holidays"])
    return Outputs(spark, output).publish("business_calendar", calendar_df)


def fixing_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert fixings and their corrections into the fixing table.

    A second table stores valid lines deduplicated by ``line_id``, so a redelivered line isn't counted as a new version.
    """
    outputs = Outputs(spark, output)
    incoming_df = market_data.fixing_versions(
        Inputs.of(spark, data).for_parsing("fixing_lines")
    )
    versions_df = outputs.merge("fixing_versions", incoming_df, ["line_id"])
    return outputs.merge(
        "fixings", market_data.latest_fixings(versions_df), market_data.FIXING_KEYS
    )


def recent_fixings(spark: SparkSession, data: Data, as_of: date = AS_OF) -> DataFrame:
    """Return the last 90 business days of fixings for each index, forward-filling missing days."""
    inputs = Inputs.of(spark, data)
    fixings_df = market_data.load_fixings(inputs.for_parsing("fixing_lines"))
    return market_data.get_recent_fixings(fixings_df, inputs["holidays"], as_of)


def discount_curve_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert curve lines and their corrections into the table of discount curve pillars."""
    versions_df = market_data.parse_pillar_versions(
        Inputs.of(spark, data).for_parsing("curve_lines")
    )
    outputs = Outputs(spark, output)
    pillars_df = outputs.merge(
        "discount_curves",
        versions_df,
        market_data.PILLAR_KEYS,
        market_data.ARRIVAL_ORDER,
    )
    return market_data.add_pillar_index(pillars_df)


def curve_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute discount factors, zero rates and forward rates for every curve at the standard tenors."""
    pillars_df = market_data.load_discount_curves(
        Inputs.of(spark, data).for_parsing("curve_lines")
    )
    return curves.compute_curve_rates(curves.discount_curves(pillars_df))


def gas_curve_load(spark: SparkSession, data: Data) -> DataFrame:
    """Load the gas forward curves."""
    return market_data.load_forward_prices(Inputs.of(spark, data)["curve_lines"])


def short_rate_model_fit(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Estimate and write the mean reversion and volatility of every index."""
    fixings_df = market_data.load_fixings(
        Inputs.of(spark, data).for_parsing("fixing_lines")
    )
    return Outputs(spark, output).publish(
        "short_rate_parameters", fit_short_rate_model(fixings_df)
    )
