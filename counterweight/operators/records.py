"""Stored cube cell records and their write log.

Cells are deduplicated with last-write-wins semantics. Invalid records are filtered out first, so they
never overwrite a valid one.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from counterweight.functions.sql import exprs, first_failed_check, is_finite, literal
from counterweight.operators import ranking
from counterweight.operators.relational import get_latest_per_key, spread
from counterweight.sources.scratch import stage_lookup_table

CUBE_KEYS = ("batch_key", "counterparty")
STEP_KEYS = (*CUBE_KEYS, "step")
CELL_KEYS = (*CUBE_KEYS, "path_id", "step")
WRITE_ORDER = ("written_at", "record_id")
RECORD_COLUMNS = (
    *CELL_KEYS,
    "record_id",
    "time_grid",
    "non_coll_exp",
    "coll_exp",
    "written_at",
)
MAX_BATCH_KEY_LENGTH = 80
# Sort expression that orders a batch's counterparties the same way as the string keys from ``add_row_key``.
ROW_KEY_ORDER = "concat(string(counterparty), '_')"

EXPOSURE_TOTAL_EXPRS = (
    "sum(greatest(0D, non_coll_exp)) AS total_exposure",
    "sum(greatest(0D, coll_exp)) AS total_exposure_coll",
)


def end_of_day_key(day: date) -> str:
    """Return the batch key of the end-of-day run for a date."""
    return f"eod-{day}"


def validate_batch_key(batch_key: str) -> str:
    """Return the batch key, raising ``ValueError`` if it is blank or too long."""
    if not batch_key.strip(" ") or len(batch_key) > MAX_BATCH_KEY_LENGTH:
        raise ValueError(
            f"a batch key needs 1 to {MAX_BATCH_KEY_LENGTH} characters and can't be blank: {batch_key!r}"
        )
    return batch_key


def build_field_checks(df: DataFrame) -> dict[str, str]:
    """Build a SQL predicate per column that rejects null, NaN, infinite or blank values, keyed by failure reason."""
    checks = {}
    for field in df.schema:
        if isinstance(field.dataType, DoubleType):
            check = is_finite(field.name)
        elif isinstance(field.dataType, StringType):
            check = f"trim({field.name}) != ''"
        else:
            check = f"{field.name} IS NOT NULL"
        checks[f"invalid {field.name}"] = check
    return checks


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN, infinite or blank value."""
    return df.filter(" AND ".join(build_field_checks(df).values()))


def get_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``drop_invalid_rows`` drops, with the rejection ``reason``."""
    return df.selectExpr(
        "*", f"{first_failed_check(build_field_checks(df))} AS reason"
    ).filter("reason IS NOT NULL")


def get_latest_cells(write_log: DataFrame) -> DataFrame:
    """Return the latest valid record for each cell."""
    return get_latest_per_key(
        drop_invalid_rows(write_log).select(*RECORD_COLUMNS), CELL_KEYS, WRITE_ORDER
    )


def cells_to_cube(cells: DataFrame) -> DataFrame:
    """Rename stored cell columns to the names that the exposure measures expect."""
    return cells.withColumnsRenamed(
        {"time_grid": "t", "non_coll_exp": "npv", "coll_exp": "npv_coll"}
    )


def get_max_writes_per_step(write_log: DataFrame) -> int:
    """Return the maximum log row count of any cube step, an upper bound on its paths. Reads only three columns."""
    return ranking.get_max_group_size(
        drop_invalid_rows(write_log.select(*STEP_KEYS)), STEP_KEYS
    )


def prepare_cubes_by_step(write_log: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated cubes, ready for per-step aggregation, and an upper bound on the paths per step.

    If every step's writes fit in one task, a single shuffle by step serves both to deduplicate
    and to rank the cells. Otherwise the writes are partitioned by cell.
    """
    max_writes = get_max_writes_per_step(write_log)
    if max_writes <= ranking.MAX_GROUP_ROWS:
        write_log = write_log.repartition(*STEP_KEYS)
    return cells_to_cube(get_latest_cells(write_log)), max_writes


def add_batch_metadata(
    cube: DataFrame, batch_key: str, run_time: datetime
) -> DataFrame:
    """Convert computed cells to records of one batch. They bypass the write log, so ``record_id`` is 0."""
    return cube.selectExpr(
        f"{literal(validate_batch_key(batch_key))} AS batch_key",
        "counterparty",
        "path_id",
        "step",
        "0L AS record_id",
        "t AS time_grid",
        "npv AS non_coll_exp",
        "npv_coll AS coll_exp",
        f"{literal(run_time)} AS written_at",
    )


def add_row_key(records: DataFrame) -> DataFrame:
    """Project records for key-value readers, adding a unique ``record_key`` and omitting the grid time."""
    key_expr = f"concat_ws('_', {', '.join(f'string({name})' for name in CELL_KEYS)})"
    return records.selectExpr(
        f"{key_expr} AS record_key",
        "counterparty",
        "written_at",
        "non_coll_exp",
        "coll_exp",
    )


def summarize_record_quality(write_log: DataFrame) -> DataFrame:
    """Count log rows per batch by status: ``kept``, ``replaced``, ``invalid`` or ``repeat``."""
    is_valid = f"({' AND '.join(build_field_checks(write_log).values())}) IS TRUE"
    group_keys = ("batch_label", "is_valid", *CELL_KEYS[1:])
    labelled = write_log.selectExpr(
        "*",
        "IF(trim(batch_key) != '', batch_key, '') AS batch_label",
        f"{is_valid} AS is_valid",
    )
    # Most cells are written once, so map-side aggregation would hold a whole split in memory for no benefit.
    # Invalid rows may share a null key and never overwrite anything, so they are also keyed by record id.
    writes = labelled.selectExpr(
        *group_keys, "record_id", "IF(is_valid, NULL, record_id) AS invalid_id"
    )
    by_cell = spread(
        writes, *group_keys, "invalid_id", n_rows=write_log.count()
    ).groupBy(*group_keys, "invalid_id")
    cell_counts = by_cell.agg(
        *exprs("count(*) AS n_rows", "count(DISTINCT record_id) AS n_writes")
    )
    batch_counts = cell_counts.groupBy("batch_label").agg(*exprs("""map(
                'kept', count_if(is_valid),
                'replaced', sum(IF(is_valid, n_writes - 1, 0)),
                'invalid', sum(IF(is_valid, 0, n_writes)),
                'repeat', sum(n_rows - n_writes)) AS statuses"""))
    return batch_counts.selectExpr(
        "batch_label", "explode(statuses) AS (status, n_rows)"
    ).filter("n_rows > 0")


def compute_path_coverage(cells: DataFrame) -> DataFrame:
    """Return one row per path with its cell count (``n_cells``) and its cube's distinct step count (``n_steps``).

    Only key columns are read, so valid log rows can be passed without deduplication.
    """
    step_counts = cells.groupBy(*CUBE_KEYS).agg(
        *exprs("count(DISTINCT step) AS n_steps")
    )
    cell_counts = cells.groupBy(*CUBE_KEYS, "path_id").agg(
        *exprs("count(DISTINCT step) AS n_cells")
    )
    return cell_counts.join(stage_lookup_table(step_counts), list(CUBE_KEYS))


def compute_cube_completeness(coverage: DataFrame) -> DataFrame:
    """Aggregate ``compute_path_coverage`` output per cube. A cube is complete if every path has every step."""
    return coverage.groupBy(*CUBE_KEYS).agg(
        *exprs(
            "sum(n_cells) AS n_cells",
            "count(*) AS n_paths",
            "max(n_steps) AS n_steps",
            "sum(n_steps - n_cells) AS missing_cells",
            "count_if(n_cells < n_steps) AS short_paths",
            "every(n_cells = n_steps) AS is_complete",
        )
    )


def compute_cube_totals(cells: DataFrame) -> DataFrame:
    """Compute the size and total exposure of each stored cube."""
    step_totals = cells.groupBy(*STEP_KEYS).agg(
        *exprs("count(*) AS n_cells", *EXPOSURE_TOTAL_EXPRS)
    )
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("n_cells", "total_exposure", "total_exposure_coll")
    )
    cube_totals = step_totals.groupBy(*CUBE_KEYS).agg(
        *exprs("count(*) AS n_steps", *sum_exprs)
    )
    path_counts = cells.groupBy(*CUBE_KEYS).agg(
        *exprs("count(DISTINCT path_id) AS n_paths")
    )
    return cube_totals.join(path_counts, list(CUBE_KEYS)).selectExpr(
        *CUBE_KEYS,
        "n_cells",
        "n_paths",
        "n_steps",
        "total_exposure",
        "total_exposure_coll",
    )


def union_batches(record_sets: Sequence[DataFrame]) -> DataFrame:
    """Union record sets by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        record_sets,
    )
