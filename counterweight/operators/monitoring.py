"""Reports that compare exposures across counterparties, across batches and with credit limits."""

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.operators.exposure import argmax_expr, pfe_profile
from counterweight.operators.records import CUBE_KEYS, STEP_KEYS, cells_to_cube
from counterweight.operators.relational import broadcast_or_salted_join
from counterweight.sources.scratch import stage_lookup_table, stage

_BREACH_KEYS = (*CUBE_KEYS, "first_step")


def top_counterparties(peaks: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each batch's ``top_n`` counterparties by peak collateralised PFE, with their share of the batch total."""
    batch_totals = peaks.groupBy("batch_key").agg(
        *exprs("sum(peak_pfe_coll) AS batch_total")
    )
    rank_expr = "row_number() OVER (PARTITION BY batch_key ORDER BY peak_pfe_coll DESC, counterparty)"
    return (
        peaks.selectExpr(
            "batch_key",
            f"{rank_expr} AS place",
            "counterparty",
            "peak_pfe",
            "peak_pfe_coll",
        )
        .filter(f"place <= {top_n:d}")
        .join(batch_totals, "batch_key")
        .selectExpr(
            "* EXCEPT (batch_total)",
            "try_divide(peak_pfe_coll, batch_total) AS batch_share",
        )
        .selectExpr(
            "*",
            "sum(batch_share) OVER (PARTITION BY batch_key ORDER BY place) AS running_share",
        )
    )


def compute_batch_over_batch_change(peaks: DataFrame) -> DataFrame:
    """Compare each peak PFE with the counterparty's previous one, ordering batches by the cube's ``started_at``."""
    window = "OVER (PARTITION BY counterparty ORDER BY started_at, batch_key)"
    return peaks.selectExpr(
        "batch_key",
        "counterparty",
        "started_at",
        "peak_pfe",
        f"lag(batch_key) {window} AS previous_batch",
        f"lag(peak_pfe) {window} AS previous_peak",
    ).selectExpr("*", "try_divide(peak_pfe, previous_peak) AS peak_ratio")


def find_limit_breaches(profile: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each run of consecutive steps whose collateralised PFE exceeds the counterparty's credit limit."""
    partition_cols = "batch_key, counterparty"
    episode_expr = f"count_if(pfe_coll <= credit_limit) OVER (PARTITION BY {partition_cols} ORDER BY step)"
    return (
        profile.join(limits, "counterparty")
        .selectExpr("*", f"{episode_expr} AS episode")
        .filter("pfe_coll > credit_limit")
        .groupBy("batch_key", "counterparty", "episode")
        .agg(
            *exprs(
                "min(step) AS first_step",
                "max(step) AS last_step",
                "min_by(t, step) AS first_t",
                "max_by(t, step) AS last_t",
                "count(*) AS n_steps",
                "max(credit_limit) AS credit_limit",
                "max(pfe_coll) AS worst_pfe_coll",
            )
        )
        .drop("episode")
    )


def get_breach_paths(breaches: DataFrame, cells: DataFrame) -> DataFrame:
    """Return all cells of the path that determines each breach's PFE at its ``worst_step``.

    ``breaches`` holds rows from ``find_limit_breaches``. Ties are broken by the earliest step, then by the smallest
    path id. A breach whose cube is missing from the stored ``cells`` produces no rows.
    """
    step_keys = list(STEP_KEYS)
    steps = breaches.selectExpr(
        *_BREACH_KEYS,
        "credit_limit",
        "explode(sequence(first_step, last_step)) AS step",
    )
    breach_cells = broadcast_or_salted_join(
        cells,
        stage(steps.select(*step_keys).distinct()),
        step_keys,
        "path_id",
        "left_semi",
    )
    profile = pfe_profile(cells_to_cube(breach_cells).drop("npv"), CUBE_KEYS).join(
        steps, step_keys
    )
    worst_steps = profile.groupBy(*_BREACH_KEYS, "credit_limit").agg(
        *exprs(
            f"{argmax_expr('step', 'pfe_coll')} AS step", "max(pfe_coll) AS coll_exp"
        )
    )
    pfe_paths = (
        broadcast_or_salted_join(
            cells, stage(worst_steps), [*step_keys, "coll_exp"], "path_id"
        )
        .groupBy(*_BREACH_KEYS, "credit_limit", *exprs("step AS worst_step"))
        .agg(*exprs("min(path_id) AS path_id"))
    )
    value_exprs = (
        "time_grid",
        "non_coll_exp",
        "coll_exp",
        "coll_exp > credit_limit AS over_limit",
    )
    path_cells = cells.join(stage_lookup_table(pfe_paths), [*CUBE_KEYS, "path_id"])
    return path_cells.selectExpr(
        *_BREACH_KEYS, "step", "worst_step", "path_id", *value_exprs
    )
