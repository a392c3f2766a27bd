"""Estimate short-rate model parameters from fixing histories."""

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs

TRADING_DAYS = 252


def fit_short_rate_model(fixings: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit an AR(1) regression to each index's rates and derive the implied mean-reversion parameters.

    The parameters are null for an index that is not mean-reverting. The regression uses the daily
    change, which gives an equivalent fit but avoids losing precision when the slope is close to 1.
    """
    daily_change = (
        "lead(rate) OVER (PARTITION BY index_name ORDER BY fixing_date) - rate"
    )
    regression_df = (
        fixings.selectExpr("index_name", "rate", f"{daily_change} AS change")
        .filter("change IS NOT NULL")
        .groupBy("index_name")
        .agg(
            *exprs(
                "count(*) AS n_pairs",
                "min(rate) < max(rate) AS varies",
                "regr_slope(change, rate) AS pull",
                "regr_intercept(change, rate) AS intercept",
                "greatest(regr_syy(change, rate) - regr_slope(change, rate) * regr_sxy(change, rate), 0D) AS residuals",
            )
        )
        .filter(f"n_pairs >= {max(min_pairs, 3):d} AND varies")
        .selectExpr("*", "1 + pull AS slope")
        .selectExpr(
            "*",
            f"CASE WHEN slope > 0 AND slope < 1 THEN -{TRADING_DAYS} * log1p(pull) END AS mean_reversion",
        )
    )
    return regression_df.selectExpr(
        "index_name",
        "n_pairs",
        "slope",
        "mean_reversion",
        "IF(mean_reversion IS NULL, NULL, try_divide(-intercept, pull)) AS long_run_rate",
        "sqrt(residuals / (n_pairs - 2) * try_divide(2 * mean_reversion, -pull * (1 + slope))) AS volatility",
    )
