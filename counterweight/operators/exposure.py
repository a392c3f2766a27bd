"""Compute exposure measures from NPV cubes.

A cube has one row per ``path_id`` and ``step``, with grid time ``t`` and the signed values ``npv``
and ``npv_coll``; ``keys`` are the columns that identify a cube. Exposure is the NPV floored at zero,
EE is its mean over paths and PFE is its 95% quantile. The ``_coll`` suffix means net of collateral.
``max_paths`` is an optional upper bound on the paths per cube, which avoids an extra counting pass.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from counterweight.functions.sql import exprs, is_finite, literal
from counterweight.model import PFE_QUANTILE
from counterweight.operators import ranking
from counterweight.operators.draws import PATHS_PER_BLOCK
from counterweight.operators.ranking import compute_order_statistics, quantile_rank_expr
from counterweight.operators.tiles import CELLS_PER_TILE, to_list_array, explode_paths
from counterweight.sources.scratch import stage

MEASURE_SUFFIXES = ("", "_coll")
DEFAULT_CHART_PATHS = 30

_Z_SCORE_97_5 = 1.96


def exposure_expr(value_expr: str, column_name: str | None = None) -> str:
    """Build SQL that floors a value at zero. Null and non-finite values fail the query instead of counting as 0."""
    error_message = f"concat('A cube has ', coalesce(string({value_expr}), 'null'), ' as {column_name or value_expr}')"
    return f"IF({is_finite(value_expr)}, greatest(0D, {value_expr}), raise_error({error_message}))"


def add_positive_exposure(cube: DataFrame) -> DataFrame:
    """Add ``exposure`` and ``exposure_coll``, flooring after netting. Null, NaN and infinite values fail the query."""
    return cube.selectExpr(
        "*",
        *(
            f"{exposure_expr(f'npv{suffix}')} AS exposure{suffix}"
            for suffix in _get_measure_suffixes(cube, "npv")
        ),
    )


def expected_exposure(
    cube: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean exposure over the paths present at each step, plus any ``extra`` aggregates."""
    ee_exprs = (
        f"avg(exposure{suffix}) AS ee{suffix}"
        for suffix in _get_measure_suffixes(cube, "npv")
    )
    grouped = add_positive_exposure(cube).groupBy(*keys, "step")
    return grouped.agg(*exprs("max(t) AS t", "count(*) AS n_paths", *ee_exprs, *extra))


def compute_exposure_profile(
    cube: DataFrame,
    keys: Sequence[str],
    quantile: float = PFE_QUANTILE,
    max_paths: int | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute EE, exact PFE and any ``extra`` aggregates per step. PFE is an order statistic, never interpolated."""
    suffixes = _get_measure_suffixes(cube, "npv")
    exposures = add_positive_exposure(cube).drop("path_id", "npv", "npv_coll")
    order_stats = {
        f"pfe{suffix}": (f"exposure{suffix}", quantile_rank_expr(quantile))
        for suffix in suffixes
    }
    ee_exprs = [f"avg(exposure{suffix}) AS ee{suffix}" for suffix in suffixes]
    profile = compute_order_statistics(
        exposures,
        [*keys, "step"],
        order_stats,
        ["max(t) AS t", *ee_exprs, *extra],
        max_paths,
    )
    return profile.selectExpr(
        *keys, "step", "t", "n AS n_paths", f"* EXCEPT ({', '.join(keys)}, step, t, n)"
    )


def pfe_profile(
    cube: DataFrame,
    keys: Sequence[str],
    quantile: float = PFE_QUANTILE,
    max_paths: int | None = None,
) -> DataFrame:
    """Return the result of ``compute_exposure_profile`` without the EE columns."""
    return compute_exposure_profile(cube, keys, quantile, max_paths).drop(
        "ee", "ee_coll"
    )


def compute_profile_from_slices(
    slices: DataFrame,
    keys: Sequence[str],
    n_paths: int,
    quantile: float = PFE_QUANTILE,
    width: int = PATHS_PER_BLOCK,
) -> DataFrame:
    """Compute the exposure profile of a complete cube stored as slices, keeping ``grid_date`` if present.

    Each slice is pre-aggregated to its sum and top-k values before blocks are merged. With at most ``width`` paths,
    each step is a single slice and the merge is skipped.
    """
    profile_keys = [*keys, "grid_date"] if "grid_date" in slices.columns else list(keys)
    if n_paths > ranking.MAX_GROUP_ROWS:
        return compute_exposure_profile(
            explode_paths(slices), profile_keys, quantile, n_paths
        )
    suffixes = _get_measure_suffixes(slices, "npv")
    group_cols = [*profile_keys, "step", "t"]
    top_k = (
        n_paths
        + 1
        - slices.sparkSession.sql(
            f"SELECT {quantile_rank_expr(quantile, str(n_paths))}"
        ).first()[0]
    )
    aggregated = _aggregate_slices(slices, group_cols, suffixes, top_k).selectExpr(
        *group_cols,
        *(
            f"greatest({exposure_expr(f'suspect{suffix}', f'npv{suffix}')}, total{suffix}) AS total{suffix}"
            for suffix in suffixes
        ),
        *(f"top{suffix}" for suffix in suffixes),
    )
    if n_paths > width:
        total_exprs = (f"sum(total{suffix}) AS total{suffix}" for suffix in suffixes)
        top_exprs = (
            f"sort_array(flatten(collect_list(top{suffix})), false) AS top{suffix}"
            for suffix in suffixes
        )
        aggregated = aggregated.groupBy(*group_cols).agg(
            *exprs(*total_exprs, *top_exprs)
        )
    return aggregated.selectExpr(
        *group_cols,
        f"{n_paths}L AS n_paths",
        *(f"total{suffix} / {n_paths} AS ee{suffix}" for suffix in suffixes),
        *(
            f"greatest(0D, element_at(top{suffix}, {top_k})) AS pfe{suffix}"
            for suffix in suffixes
        ),
    )


def add_slice_pfe(
    slices: DataFrame, n_paths: int, quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Add ``pfe`` to slices that each hold all paths. Invalid values sort first or last, so both ends are checked."""
    ranks = ("1", f"int({quantile_rank_expr(quantile, str(n_paths))})", "-1")
    min_expr, pfe_expr, max_expr = (
        exposure_expr(f"element_at(ranked, {rank})", "npv") for rank in ranks
    )
    ranked = slices.selectExpr("*", "sort_array(npv) AS ranked")
    return ranked.selectExpr(
        *slices.columns, f"least(greatest({min_expr}, {pfe_expr}), {max_expr}) AS pfe"
    )


def approx_pfe_profile(
    cube: DataFrame,
    keys: Sequence[str],
    quantile: float = PFE_QUANTILE,
    rank_error: float = 0.002,
) -> DataFrame:
    """Approximate PFE in one pass with a mergeable sketch. The rank error is at most ``rank_error * n + 1``."""
    pfe_exprs = (
        f"percentile_approx(exposure{suffix}, {literal(quantile)}, {int(1 / rank_error)}) AS pfe{suffix}"
        for suffix in _get_measure_suffixes(cube, "npv")
    )
    return (
        add_positive_exposure(cube)
        .groupBy(*keys, "step")
        .agg(*exprs("count(*) AS n_paths", *pfe_exprs))
    )


def compute_sampling_error(
    cube: DataFrame,
    keys: Sequence[str],
    quantile: float = PFE_QUANTILE,
    max_paths: int | None = None,
) -> DataFrame:
    """Compute the standard error of EE and a rank-based 95% confidence interval for PFE."""
    pfe_rank = quantile_rank_expr(quantile)
    margin = (
        f"ceil({literal(_Z_SCORE_97_5)} * sqrt({quantile * (1 - quantile):.12f}D * n))"
    )
    ranks = {
        "pfe_low": f"greatest({pfe_rank} - {margin}, 1)",
        "pfe": pfe_rank,
        "pfe_high": f"least({pfe_rank} + {margin}, n)",
    }
    step_stats = compute_order_statistics(
        add_positive_exposure(cube).select(*keys, "step", "exposure"),
        [*keys, "step"],
        {name: ("exposure", rank) for name, rank in ranks.items()},
        ["avg(exposure) AS ee", "stddev_samp(exposure) / sqrt(count(*)) AS ee_error"],
        max_paths,
    )
    return step_stats.withColumnRenamed("n", "n_paths")


def peak_pfe(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum of each PFE curve and the first step at which it occurs."""
    agg_exprs = []
    for suffix in _get_measure_suffixes(profile, "pfe"):
        agg_exprs += [
            f"max(pfe{suffix}) AS peak_pfe{suffix}",
            f"{argmax_expr('step', f'pfe{suffix}')} AS peak_step{suffix}",
        ]
    return profile.groupBy(*keys).agg(*exprs(*agg_exprs))


def argmax_expr(position_col: str, value_col: str) -> str:
    """Build a SQL aggregate for the smallest ``position_col`` among the rows with the maximum ``value_col``."""
    return f"min(struct(-{value_col}, {position_col})).{position_col}"


def summarize_profile(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize ``compute_profile_from_slices`` output per cube: step count, peak EE and PFE, and peak PFE date."""
    peak_exprs = (
        f"max({measure}{suffix}) AS peak_{measure}{suffix}"
        for measure in ("ee", "pfe")
        for suffix in _get_measure_suffixes(profile, measure)
    )
    peak_date_expr = f"{argmax_expr('grid_date', 'pfe')} AS peak_date"
    return profile.groupBy(*keys).agg(
        *exprs("count(*) AS n_steps", *peak_exprs, peak_date_expr)
    )


def path_peak_quantile(
    cube: DataFrame, keys: Sequence[str], quantile: float = PFE_QUANTILE
) -> DataFrame:
    """Compute the quantile of the per-path maximum exposure, which is at least the peak of the PFE curve."""
    suffixes = _get_measure_suffixes(cube, "npv")
    path_peaks = cube.groupBy(*keys, "path_id").agg(
        *exprs(
            *(
                f"max({exposure_expr(f'npv{suffix}')}) AS peak{suffix}"
                for suffix in suffixes
            )
        )
    )
    order_stats = {
        f"peak_quantile{suffix}": (f"peak{suffix}", quantile_rank_expr(quantile))
        for suffix in suffixes
    }
    return compute_order_statistics(
        stage(path_peaks), keys, order_stats
    ).withColumnRenamed("n", "n_paths")


def sample_paths(
    cube: DataFrame, keys: Sequence[str], n_paths: int = DEFAULT_CHART_PATHS
) -> DataFrame:
    """Return the first ``n_paths`` complete paths of each cube for charting, as signed NPVs in thousands.

    The sort is skipped if the cube already has a zero-based ``path_no`` column.
    """
    if "path_no" not in cube.columns:
        cube = cube.selectExpr(
            "*",
            f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY path_id) - 1 path_no",
        )
    return cube.filter(f"path_no < {n_paths:d}").selectExpr(
        *keys,
        "path_id",
        "step",
        "t",
        *(
            f"npv{suffix} / 1000 AS npv{suffix}_thousands"
            for suffix in MEASURE_SUFFIXES
        ),
    )


def compute_effective_epe(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute EPE (the time-weighted mean of EE) and effective EPE (the first-year mean of EE's running maximum)."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY step"
    weighted = profile.selectExpr(
        "*",
        f"greatest(t - lag(t) OVER ({window_spec}), 0D) AS weight",
        f"greatest(least(t, 1D) - lag(least(t, 1D)) OVER ({window_spec}), 0D) AS first_year_weight",
        *(
            f"max(ee{suffix}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS effective_ee{suffix}"
            for suffix in MEASURE_SUFFIXES
        ),
    )
    epe_exprs = (
        f"try_divide(sum({weight_col} * {prefix}ee{suffix}), sum({weight_col})) AS {prefix}epe{suffix}"
        for prefix, weight_col in (("", "weight"), ("effective_", "first_year_weight"))
        for suffix in MEASURE_SUFFIXES
    )
    return weighted.groupBy(*keys).agg(*exprs(*epe_exprs))


def _aggregate_slices(
    slices: DataFrame, passthrough_cols: list[str], suffixes: list[str], top_k: int
) -> DataFrame:
    """Compute the ``total`` exposure, ``top`` values and a ``suspect`` validation value per slice and measure.

    ``suspect`` is finite only if every value in the slice is. Batches are processed in NumPy because Spark
    interprets a lambda for every array element and boxes each element to sort it.
    """
    schema = slices.select(passthrough_cols).schema.toNullable()
    for suffix in suffixes:
        schema.add(f"total{suffix}", "double").add(
            f"top{suffix}", ArrayType(DoubleType())
        ).add(f"suspect{suffix}", "double")
    output_cols = schema.names

    def compute_slice_stats(
        npv_lists: pa.ListArray,
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        values = npv_lists.flatten()
        lengths = npv_lists.value_lengths().to_numpy()
        value_mask = np.arange(lengths.max()) < lengths[:, None]
        padded = np.full(value_mask.shape, -np.inf)
        padded[value_mask] = values.to_numpy(zero_copy_only=False)
        validation_values = values.take(
            np.cumsum(lengths)
            - lengths
            + (value_mask & ~np.isfinite(padded)).argmax(axis=1)
        )
        top_values = np.sort(padded)[:, ::-1][:, :top_k][value_mask[:, :top_k]]
        return (
            np.maximum(padded, 0).sum(axis=1),
            to_list_array(top_values, np.minimum(lengths, top_k)),
            validation_values,
        )

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_size = max(
                CELLS_PER_TILE
                // batch[f"npv{suffixes[0]}"].value_lengths().to_numpy().max(),
                1,
            )
            for chunk in (
                batch.slice(offset, chunk_size)
                for offset in range(0, len(batch), chunk_size)
            ):
                stats = (
                    column
                    for suffix in suffixes
                    for column in compute_slice_stats(chunk[f"npv{suffix}"])
                )
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *stats], output_cols
                )

    return slices.select(
        *passthrough_cols, *(f"npv{suffix}" for suffix in suffixes)
    ).mapInArrow(aggregate_batches, schema)


def _get_measure_suffixes(df: DataFrame, measure: str) -> list[str]:
    return [suffix for suffix in MEASURE_SUFFIXES if f"{measure}{suffix}" in df.columns]
