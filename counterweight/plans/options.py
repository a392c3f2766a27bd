"""Pricing jobs for option books: gas swing contracts and Bermudan swaptions."""

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import literal
from counterweight.operators import instruments, swaption_models, swaptions, swing
from counterweight.operators.curves import discount_curves
from counterweight.operators.market_data import load_discount_curves
from counterweight.plans.books import swing_book_load
from counterweight.plans.market import gas_curve_load
from counterweight.plans.run import DEFAULT_SETTINGS, RunSettings, ValuationRun
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.sources.scratch import stage


def swing_jump_values(spark: SparkSession, data: Data) -> DataFrame:
    """Value every swing contract under a mean-reverting gas price model with jumps."""
    lines_df = instruments.filter_product_lines(
        Inputs.of(spark, data)["instrument_lines"], ["swing"]
    )
    return swing.swing_jump_value(instruments.book(lines_df, "swing")).drop("days_left")


def swing_pricing_job(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the swing contracts and gas curves, and write each contract's price under the strip and jump models."""
    outputs = Outputs(spark, output)
    contracts_df = swing_book_load(spark, data, outputs.path)
    jump_values_df = swing.swing_jump_value(contracts_df).selectExpr(
        "trade_id", "unit_value AS jump_value"
    )
    prices_df = swing.swing_strip_value(contracts_df).join(
        jump_values_df.hint("merge"), "trade_id"
    )
    return outputs.publish_all(
        swing_prices=prices_df, gas_curves=gas_curve_load(spark, data)
    )["swing_prices"]


def swaption_quote_prices(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Return the closing volatility and price of every quoted swaption, and quarantine invalid quotes."""
    inputs = Inputs.of(spark, data)
    validated_df = swaptions.validate_swaption_quotes(inputs["swaption_quotes"])
    Outputs(spark, output).publish(
        "invalid_quotes", validated_df.filter("reason IS NOT NULL").distinct()
    )
    return _load_quote_prices(inputs).drop("curve", "factors")


def swaption_model_calibration(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Calibrate Hull-White, Black-Karasinski and a two-factor model to the swaption quotes for each curve and date.

    Writes the parameters and each quote's implied volatility under each model.
    """
    prices_df = stage(_load_quote_prices(Inputs.of(spark, data))).filter(
        "price IS NOT NULL"
    )
    outputs = Outputs(spark, output)
    calibrated_df = swaption_models.calibrate(prices_df)
    return outputs.publish_all(
        model_parameters=calibrated_df.drop("model_prices"),
        model_volatilities=swaption_models.compute_implied_volatilities(
            prices_df, calibrated_df
        ),
    )["model_parameters"]


def bermudan_swaption_values(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Value a Bermudan swaption on each live swap, exercisable on its coupon dates, at three strikes.

    Uses the run's short-rate model, plus Hull-White, Black-Karasinski and the two-factor G2 where they can be
    calibrated to the as-of USD swaption quotes and curve. Writes the calibrated parameters. Paths are seeded.
    """
    run = ValuationRun(spark, data, settings)

    def calibrate_models() -> dict[str, list[float]]:
        if "swaption_quotes" not in run.inputs:
            return {}
        prices_df = _load_quote_prices(run.inputs).filter(
            f"curve_name = 'USD' AND as_of = {literal(run.as_of)}"
        )
        calibrated_df = swaption_models.calibrate(
            stage(prices_df).filter("price IS NOT NULL")
        ).drop("model_prices")
        published_df = Outputs(spark, output).publish("swaption_models", calibrated_df)
        return dict(published_df.select("model_name", "parameters").dropna().collect())

    calibrated_models, swaps_and_curve = run_concurrently(
        spark, calibrate_models, run.swaps_and_curve
    )
    models = {
        "exposure_model": [run.model.mean_reversion, run.model.rate_vol],
        **calibrated_models,
    }
    n_paths = settings.n_paths or swaptions.PATHS_PER_BATCH
    return swaptions.price_bermudan_options(
        swaptions.build_bermudan_options(*swaps_and_curve),
        models,
        n_paths,
        settings.seed,
    )


def _load_quote_prices(inputs: Inputs) -> DataFrame:
    curves_df = discount_curves(load_discount_curves(inputs["curve_lines"]))
    return swaptions.price_quotes(inputs["swaption_quotes"], curves_df)
