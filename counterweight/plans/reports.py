"""Exposure and collateral reports on the cubes written by earlier runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import exprs
from counterweight.model import AS_OF, PFE_QUANTILE
from counterweight.operators import collateral, exposure, monitoring, records
from counterweight.operators.records import CUBE_KEYS
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.scratch import stage_lookup_table


def expected_exposure(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the mean positive exposure at each time step of every stored cube."""
    return exposure.expected_exposure(_load_cubes(spark, data), CUBE_KEYS)


def pfe_profile(
    spark: SparkSession, data: Data, quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Compute the exact exposure quantile at each time step of every stored cube."""
    cubes_df, max_paths = records.prepare_cubes_by_step(
        Inputs.of(spark, data)["exposure_records"]
    )
    return exposure.pfe_profile(cubes_df, CUBE_KEYS, quantile, max_paths)


def approx_pfe_profile(
    spark: SparkSession, data: Data, quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Approximate the PFE profile with a quantile sketch, for cubes with very large path counts."""
    return exposure.approx_pfe_profile(_load_cubes(spark, data), CUBE_KEYS, quantile)


def peak_pfe(
    spark: SparkSession, data: Data, quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Return the peak of each stored cube's PFE profiles."""
    return exposure.peak_pfe(pfe_profile(spark, data, quantile), CUBE_KEYS)


def path_peak_quantile(
    spark: SparkSession, data: Data, quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Compute the quantile of per-path peak exposure for each stored cube."""
    return exposure.path_peak_quantile(_load_cubes(spark, data), CUBE_KEYS, quantile)


def sample_paths(
    spark: SparkSession, data: Data, count: int = exposure.DEFAULT_CHART_PATHS
) -> DataFrame:
    """Return the first ``count`` complete paths of every stored cube, with values in thousands, for charting."""
    return exposure.sample_paths(_load_cubes(spark, data), CUBE_KEYS, count)


def effective_epe(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the time-weighted averages of each EE profile, as used in capital calculations."""
    return exposure.compute_effective_epe(expected_exposure(spark, data), CUBE_KEYS)


def exposure_sampling_error(
    spark: SparkSession, data: Data, quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Compute sampling error bands for EE and PFE, which show whether a run had enough paths."""
    cubes_df, max_paths = records.prepare_cubes_by_step(
        Inputs.of(spark, data)["exposure_records"]
    )
    return exposure.compute_sampling_error(cubes_df, CUBE_KEYS, quantile, max_paths)


def top_counterparties(spark: SparkSession, data: Data, count: int = 20) -> DataFrame:
    """Return the largest collateralised peak exposures in each batch, with their concentration."""
    return monitoring.top_counterparties(peak_pfe(spark, data), count)


def batch_over_batch_change(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each counterparty's peak PFE with that of its previous run."""
    cubes_df, max_paths = records.prepare_cubes_by_step(
        Inputs.of(spark, data)["exposure_records"]
    )
    first_write_expr = "min(written_at) AS written_at"
    profile_df = exposure.compute_exposure_profile(
        cubes_df, CUBE_KEYS, max_paths=max_paths, extra=[first_write_expr]
    )
    peaks_df = profile_df.groupBy(*CUBE_KEYS).agg(
        *exprs("min(written_at) AS started_at", "max(pfe) AS peak_pfe")
    )
    return monitoring.compute_batch_over_batch_change(peaks_df)


def limit_breaches(spark: SparkSession, data: Data, as_of: date = AS_OF) -> DataFrame:
    """Find the future time intervals in which collateralised PFE exceeds the credit limit."""
    limits_df = collateral.get_credit_limits(Inputs.of(spark, data)["csa_terms"], as_of)
    return monitoring.find_limit_breaches(pfe_profile(spark, data), limits_df)


def collateral_ledger(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Apply the collateral terms in effect on ``as_of`` along every stored path."""
    return collateral.build_collateral_ledger(
        _load_cubes(spark, data), CUBE_KEYS, _load_terms(spark, data, as_of)
    )


def margin_call_profile(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Compute the frequency and size of margin calls on each future date, and the collateral the bank may post."""
    max_paths = records.get_max_writes_per_step(
        Inputs.of(spark, data)["exposure_records"]
    )
    return collateral.compute_margin_call_profile(
        collateral_ledger(spark, data, as_of), CUBE_KEYS, max_paths
    )


def threshold_what_if(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Compute the sensitivity of peak exposure and transfer count to the collateral threshold."""
    max_paths = records.get_max_writes_per_step(
        Inputs.of(spark, data)["exposure_records"]
    )
    return collateral.compute_threshold_sensitivity(
        _load_cubes(spark, data),
        CUBE_KEYS,
        _load_terms(spark, data, as_of),
        max_paths=max_paths,
    )


def _load_cubes(spark: SparkSession, data: Data) -> DataFrame:
    return records.cells_to_cube(
        records.get_latest_cells(Inputs.of(spark, data)["exposure_records"])
    )


def _load_terms(spark: SparkSession, data: Data, as_of: date) -> DataFrame:
    return stage_lookup_table(
        collateral.get_current_terms(Inputs.of(spark, data)["csa_terms"], as_of)
    )
