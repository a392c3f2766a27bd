"""User-supplied scenario tables, used in place of random draws."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs, first_failed_check, is_finite
from counterweight.operators.draws import Paths
from counterweight.operators.grid import Grid
from counterweight.operators.ranking import add_sorted_index
from counterweight.operators.tiles import to_list_array
from counterweight.sources.scratch import stage_lookup_table, stage

SCENARIO_VALUE_COLUMNS = ("usd_rate", "eur_rate", "fx_spot")
SCENARIO_SCHEMA = "counterparty BIGINT, path_id BIGINT, step INT, usd_rate DOUBLE, eur_rate DOUBLE, fx_spot DOUBLE"


def load_supplied_paths(scenarios: DataFrame, grid: Grid, means: DataFrame) -> Paths:
    """Validate a scenario table and pack each path's steps into array chunks.

    ``scenarios`` holds ``SCENARIO_VALUE_COLUMNS`` by netting set, ``path_id`` and ``step``. Every path must have every
    step of every netting set's grid exactly once, with finite values; otherwise a ``ValueError`` names the first
    invalid netting set. ``means`` holds ``usd_mean`` and ``eur_mean`` for each grid step.
    """
    (key,) = grid.keys
    path_stats = stage(_summarize_path_steps(scenarios, key))
    path_index = add_sorted_index(
        path_stats.select("path_id").distinct(), ["path_id"], "path_no"
    )
    n_paths = path_index.count()
    _validate_paths(path_stats, grid, n_paths)
    bound_exprs = {
        f"{agg}_{currency}": f"{agg}({currency}_rate)"
        for currency in ("usd", "eur")
        for agg in ("min", "max")
    }
    rate_ranges = scenarios.groupBy(key, "step").agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in bound_exprs.items()))
    )
    max_deviation_expr = f"max(greatest({', '.join(f'abs({name} - {name[-3:]}_mean)' for name in bound_exprs)}))"
    max_deviations = sorted(
        rate_ranges.join(means, [key, "step"])
        .groupBy("step")
        .agg(*exprs(max_deviation_expr))
        .collect()
    )
    indexed_chunks = _pieces(scenarios, key).join(
        stage_lookup_table(path_index), "path_id"
    )
    return Paths(
        indexed_chunks,
        max(n_paths, 1),
        0,
        tuple(deviation for _, deviation in max_deviations) or (0.0,),
        key=key,
    )


def _summarize_path_steps(scenarios: DataFrame, key: str) -> DataFrame:
    """Compute ``n_cells``, ``is_finite`` and ``is_gapless`` for each netting set and path.

    Steps are shuffled as bitmaps, and the scenario values are not shuffled at all.
    """
    is_finite_expr = (
        f"every({' AND '.join(map(is_finite, SCENARIO_VALUE_COLUMNS))}) AS is_finite"
    )
    distinct_steps_expr = "bit_count(bit_or(shiftleft(1L, step & 63))) AS n_steps"
    bucket_stats = scenarios.groupBy(
        key, "path_id", *exprs("shiftright(step, 6) AS word")
    ).agg(
        *exprs(
            "count(*) AS n",
            distinct_steps_expr,
            "min(step) AS low",
            "max(step) AS high",
            is_finite_expr,
        )
    )
    is_gapless_expr = "(sum(n_steps) = sum(n) AND min(low) = 0 AND max(high) = sum(n) - 1) IS TRUE AS is_gapless"
    return bucket_stats.groupBy(key, "path_id").agg(
        *exprs("sum(n) AS n_cells", "every(is_finite) AS is_finite", is_gapless_expr)
    )


def _pieces(scenarios: DataFrame, key: str) -> DataFrame:
    """Pack each Arrow batch into one row of arrays per netting set and path.

    A path that spans batches produces several chunks, which are merged when tiles are built.
    """
    array_columns = ["step", *SCENARIO_VALUE_COLUMNS]

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by([(key, "ascending"), ("path_id", "ascending")])
            set_ids, path_ids = (
                sorted_batch[name].to_numpy(zero_copy_only=False)
                for name in (key, "path_id")
            )
            offsets = np.flatnonzero(
                np.append(
                    True,
                    (set_ids[1:] != set_ids[:-1]) | (path_ids[1:] != path_ids[:-1]),
                )
            )
            arrays = (
                to_list_array(
                    sorted_batch[name], np.diff(offsets, append=len(sorted_batch))
                )
                for name in array_columns
            )
            yield pa.record_batch(
                [sorted_batch[key].take(offsets), path_ids[offsets], *arrays],
                sorted_batch.schema.names,
            )

    schema = scenarios.selectExpr(
        key, "path_id", *(f"array({name}) AS {name}" for name in array_columns)
    ).schema.toNullable()
    return scenarios.select(key, "path_id", *array_columns).mapInArrow(
        pack_batches, schema
    )


def _validate_paths(path_stats: DataFrame, grid: Grid, n_paths: int) -> None:
    (key,) = grid.keys
    set_stats = path_stats.groupBy(key).agg(
        *exprs(
            "count(*) AS n_paths",
            "every(is_finite AND path_id IS NOT NULL) AS is_finite",
            "every(is_gapless) AND min(n_cells) = max(n_cells) AS is_regular",
            "max(n_cells) AS n_cells",
        )
    )
    reason = first_failed_check(
        {
            "there is no such grid": "n_steps > 0",
            "it has no rows": "n_paths > 0",
            "a value is null or not finite": "is_finite",
            "a path lacks or repeats a grid step": f"is_regular AND n_cells = n_steps AND n_paths = {n_paths}",
        }
    )
    with_grid_sizes = set_stats.join(
        grid.table.groupBy(key).agg(*exprs("count(*) AS n_steps")), key, "full"
    )
    first_invalid = (
        with_grid_sizes.selectExpr(key, f"{reason} AS fault")
        .filter("fault IS NOT NULL")
        .orderBy(key)
        .first()
    )
    if first_invalid:
        raise ValueError(
            f"The scenario table doesn't fit {key} {first_invalid[0]}: {first_invalid.fault}"
        )
