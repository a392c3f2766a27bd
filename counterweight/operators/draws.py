"""Random draws for a simulation run: one row per path, with its standard normal draws in step order."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from counterweight.functions.sql import exprs
from counterweight.model import DEFAULT_SEED, Model
from counterweight.operators.ranking import add_sorted_index
from counterweight.session import parallelism

# Paths are processed and stored in blocks of consecutive path numbers.
PATHS_PER_BLOCK = 128

_DRAWS_PER_TASK = 2_000_000


def generate_seeded_normals(
    path_ids: pa.Array | pa.ChunkedArray, n_draws: int, seed: int
) -> pa.Array:
    """Generate each path's first ``n_draws`` normals. RandomState, unlike Generator, is stable across NumPy versions."""
    streams = (
        np.random.Philox(key=(seed % 2**64) * 2**64 + path_id)
        for path_id in path_ids.to_pylist()
    )
    path_draws = [
        np.random.RandomState(stream).standard_normal(n_draws) for stream in streams
    ]
    return pa.array(path_draws, pa.list_(pa.float64()))


def generate_scenario_shocks(
    spark: SparkSession, n_paths: int, n_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate seeded standard normals for paths 0 to ``n_paths - 1``.

    Each path has its own counter-based stream, keyed by seed and path id. Unlike with ``randn``, the
    values do not depend on partitioning, task retries or the number of draws requested.
    """
    if n_paths < 1:
        raise ValueError(f"a run needs at least one path, not {n_paths}")

    def generate_normals(path_ids: pa.Array) -> pa.Array:
        return generate_seeded_normals(path_ids, n_draws, seed)

    n_partitions = max(parallelism(spark), n_paths * n_draws // _DRAWS_PER_TASK)
    path_ids_df = spark.range(n_paths, numPartitions=n_partitions).selectExpr(
        "id AS path_id"
    )
    return path_ids_df.withColumn(
        "draws", arrow_udf(generate_normals, "ARRAY<DOUBLE>")("path_id")
    )


@dataclass(frozen=True)
class Paths:
    """Random draws prepared for a simulation run.

    Attributes:
        table: One row per path, with ``path_id``, the zero-based index ``path_no`` and ``draws``.
        count: The number of paths.
        n_draws: The maximum number of draws retained per path.
        step_reach: The maximum deviation of a short rate from its mean at each step.
        seed: The seed, if the draws are seeded. Tasks use it to regenerate the draws locally instead of receiving them.
        key: The netting key, for supplied scenarios. Rows then hold chunks of each netting set's rate and spot paths.
    """

    table: DataFrame
    count: int
    n_draws: int
    step_reach: tuple[float, ...]
    seed: int | None = None
    key: str | None = None

    @classmethod
    def prepare(
        cls, draws: DataFrame, model: Model, n_steps: int, seed: int | None = None
    ) -> "Paths":
        """Index the paths, truncate their draws to ``n_steps`` steps and compute the maximum rate deviation per step."""
        n_draws = n_steps * model.draws_per_step
        truncated_df = draws.selectExpr(
            "path_id", f"slice(draws, 1, {n_draws}) AS draws"
        )

        def compute_batch_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                path_ids, max_deviations = batch[
                    "path_id"
                ].to_numpy(), _max_rate_deviations(
                    build_draw_matrix(batch["draws"]), model, n_steps
                )
                id_stats = (
                    np.full(len(max_deviations), stat, np.int64)
                    for stat in (len(path_ids), path_ids.min(), path_ids.max())
                )
                yield pa.record_batch(
                    [np.arange(len(max_deviations)), max_deviations, *id_stats],
                    ["step", "reach", "n", "low", "high"],
                )

        grouped = truncated_df.mapInArrow(
            compute_batch_stats, "step long, reach double, n long, low long, high long"
        ).groupBy("step")
        step_stats = sorted(
            grouped.agg(
                *exprs("max(reach) AS reach", "sum(n)", "min(low)", "max(high)")
            ).collect()
        )
        if not step_stats:
            raise ValueError("a run needs at least one path, but the draws are empty")
        n_paths, min_id, max_id = step_stats[0][2:]
        if max_id - min_id + 1 == n_paths:
            indexed_df = truncated_df.selectExpr(
                "*", f"path_id - ({min_id}L) AS path_no"
            )
        else:
            indexed_df = add_sorted_index(truncated_df, ["path_id"], "path_no")
        return cls(
            indexed_df, n_paths, n_draws, tuple(row.reach for row in step_stats), seed
        )

    @property
    def reach(self) -> float:
        return max(self.step_reach)

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.count / PATHS_PER_BLOCK)


def build_draw_matrix(path_draws: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert lists of draws to a matrix with one column per path. Missing, null and non-finite draws become 0."""
    columns = [draws.values.to_numpy(zero_copy_only=False) for draws in path_draws]
    matrix = np.zeros((max(map(len, columns), default=0), len(columns)))
    for index, column in enumerate(columns):
        matrix[: len(column), index] = column
    return np.nan_to_num(matrix, copy=False, posinf=0, neginf=0)


def _max_rate_deviations(draws: np.ndarray, model: Model, n_steps: int) -> np.ndarray:
    """Return the maximum deviation of a short rate from its mean at each step, for steps of one to seven days.

    The next deviation is monotonically increasing in the current one, so greedily choosing the step length
    that maximises it at every draw, once in each direction, gives the extremes over all such grids.
    """
    step_lengths = np.arange(1, 8) / model.grid_basis
    decays = np.exp(-model.mean_reversion * step_lengths)[:, None]
    shock_stddevs = np.array([model.rate_deviation(length) for length in step_lengths])[
        :, None
    ]
    antithetic_draws = np.pad(
        np.hstack([draws, -draws]),
        [(0, n_steps * model.draws_per_step - len(draws)), (0, 0)],
    )
    max_deviations = np.zeros(n_steps + 1)
    for stream in set(model.shock_streams[:2]):
        deviation = np.zeros(antithetic_draws.shape[1])
        for step, draw in enumerate(
            antithetic_draws[stream :: model.draws_per_step], start=1
        ):
            deviation = (decays * deviation + shock_stddevs * draw).max(axis=0)
            max_deviations[step] = max(max_deviations[step], deviation.max())
    return max_deviations
