"""Collateral agreement terms and margin calculations along simulated value paths.

Party 1 of an agreement is the bank and party 2 is the counterparty. Positive collateral is held by
the bank; negative collateral has been posted by the bank.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from counterweight.functions.sql import exprs, is_finite, literal
from counterweight.model import PFE_QUANTILE
from counterweight.operators.ranking import compute_order_statistics, quantile_rank_expr
from counterweight.operators.records import union_batches
from counterweight.operators.relational import get_latest_per_key, spread
from counterweight.operators.tiles import (
    CELLS_PER_TILE,
    Columns,
    RowSequences,
    to_list_array,
    pack_numbers,
    unpack_numbers,
)

# Default agreement terms, in USD: independent amounts, thresholds, minimum transfer amounts, the
# rounding increment for transfers, and the collateral held on the valuation date.
DEFAULT_TERMS = {
    "ia1": 0.0,
    "ia2": 0.0,
    "threshold1": 100_000.0,
    "threshold2": 100_000.0,
    "mta1": 25_000.0,
    "mta2": 25_000.0,
    "rounding": 5_000.0,
    "opening_balance": 100_000.0,
}
TERMS_ORDER = ("valid_from", "terms_id")
LEDGER_COLUMNS = ("transfer", "held", "npv_coll")

# Amounts under half a cent are floating-point noise and are not counted as transfers.
_MIN_TRANSFER_AMOUNT = "0.005D"


def get_effective_terms(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the agreement versions effective on or before ``as_of``, replacing invalid terms with defaults."""
    cleaned_exprs = []
    for name, default in {**DEFAULT_TERMS, "credit_limit": None}.items():
        is_valid = (
            is_finite(name)
            if name == "opening_balance"
            else f"{is_finite(name)} AND {name} >= 0"
        )
        cleaned_exprs.append(
            f"IF({is_valid}, {name}, {'NULL' if default is None else literal(default)}) AS {name}"
        )
    effective_df = versions.where(f"valid_from <= {literal(as_of)}")
    return effective_df.selectExpr(
        "counterparty", "terms_id", "valid_from", *cleaned_exprs
    )


def get_current_terms(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest version of each counterparty's agreement that is effective on ``as_of``."""
    return get_latest_per_key(
        get_effective_terms(versions, as_of), ["counterparty"], TERMS_ORDER
    )


def get_credit_limits(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the ``credit_limit`` of each counterparty that has one on ``as_of``."""
    return (
        get_current_terms(versions, as_of)
        .where("credit_limit IS NOT NULL")
        .select("counterparty", "credit_limit")
    )


def join_collateral_terms(df: DataFrame, terms: DataFrame | None) -> DataFrame:
    """Add the collateral terms of each row's counterparty, falling back to the defaults."""
    if terms is None:
        return df.selectExpr(
            "*",
            *(f"{literal(value)} AS {name}" for name, value in DEFAULT_TERMS.items()),
        )
    return df.join(terms, "counterparty", "left").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, {literal(value)}) AS {name}"
            for name, value in DEFAULT_TERMS.items()
        ),
    )


def compute_margin_ledger(
    npv: np.ndarray, paths: RowSequences, terms: Columns
) -> dict[str, np.ndarray]:
    """Compute ``LEDGER_COLUMNS``, vectorised across paths. ``terms`` has one row per sequence in ``paths``.

    Margin calls below the minimum transfer amount are waived, and the rest are rounded up. Payments by
    the bank settle immediately, while payments to the bank settle one step later.
    """

    def broadcast_term(name: str) -> np.ndarray:
        return paths.per_row(terms[name])

    adjusted_npv = npv + broadcast_term("ia2") - broadcast_term("ia1")
    required_collateral = np.maximum(
        adjusted_npv - broadcast_term("threshold2"), 0
    ) - np.maximum(-adjusted_npv - broadcast_term("threshold1"), 0)
    adjusted_npv[paths.starts] = npv[paths.starts]

    sorted_terms = {
        name: terms[name][paths.longest_first] + np.zeros(adjusted_npv.shape[1])
        for name in DEFAULT_TERMS
    }
    min_return = -sorted_terms["mta1"]
    min_call = sorted_terms["mta2"]
    is_rounded = sorted_terms["rounding"] > 0
    rounding_unit = np.where(is_rounded, sorted_terms["rounding"], 1)
    balance = (
        sorted_terms["ia2"] - sorted_terms["ia1"] + sorted_terms["opening_balance"]
    )
    row_indices, step_offsets = paths.side_by_side()
    calls = required_collateral[row_indices]
    prior_balances = np.zeros_like(adjusted_npv)
    for start, end in pairwise(step_offsets):
        active = slice(end - start)
        call = calls[start:end]
        prior_balances[start:end] = balance = balance[active]
        call -= balance
        call[(call > min_return[active]) & (call < min_call[active])] = 0
        np.copyto(
            call,
            np.ceil(call / rounding_unit[active]) * rounding_unit[active],
            where=is_rounded[active],
        )
        balance += call

    transfers = np.zeros_like(adjusted_npv)
    holdings = np.empty_like(adjusted_npv)
    transfers[row_indices] += calls
    holdings[row_indices] = prior_balances + np.minimum(calls, 0)
    transfers[paths.starts], holdings[paths.starts] = 0, terms["opening_balance"]
    return {
        "transfer": transfers,
        "held": holdings,
        "npv_coll": adjusted_npv - holdings,
    }


def group_cells_by_path(
    cube: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cube and path, with its ``cells`` sorted by step. The grid size bounds the array length."""
    cell_cols = ("step", "npv", *passthrough_cols)
    grouped = spread(
        cube.select(*keys, "path_id", *cell_cols), *keys, "path_id"
    ).groupBy(*keys, "path_id")
    return grouped.agg(
        *exprs(f"sort_array(collect_list(struct({', '.join(cell_cols)}))) AS cells")
    )


def build_ledger_from_paths(paths: DataFrame) -> DataFrame:
    """Expand the output of ``group_cells_by_path``, joined with collateral terms, into one ledger row per cell."""
    keys = [name for name in paths.columns if name not in ("cells", *DEFAULT_TERMS)]
    fields = [
        *(paths.schema[name] for name in keys),
        *paths.schema["cells"].dataType.elementType,
    ]
    schema = StructType(
        [*fields, *(StructField(name, DoubleType()) for name in LEDGER_COLUMNS)]
    ).toNullable()
    column_names = schema.names

    def compute_ledger_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step, npv, *passthrough_arrays = batch["cells"].flatten().flatten()
            lengths = batch["cells"].value_lengths().to_numpy()
            sequences = RowSequences(np.cumsum(lengths) - lengths, len(npv))
            ledger = compute_margin_ledger(
                npv.to_numpy()[:, None],
                sequences,
                unpack_numbers(batch["terms"], list(DEFAULT_TERMS)),
            )
            repeated_keys = batch.select(keys).take(
                sequences.per_row(np.arange(batch.num_rows))
            )
            columns = [
                *repeated_keys.columns,
                step,
                npv,
                *passthrough_arrays,
                *(ledger[name].ravel() for name in LEDGER_COLUMNS),
            ]
            yield pa.record_batch(columns, column_names)

    packed_df = paths.selectExpr(
        *keys, "cells", f"{pack_numbers(paths, list(DEFAULT_TERMS))} AS terms"
    )
    return packed_df.mapInArrow(compute_ledger_batches, schema)


def build_ledger_from_slices(
    products: Mapping[str, DataFrame], n_cells: int, n_blocks: int
) -> DataFrame:
    """Net ``npv`` slices across products and apply collateral to the total, without exploding the arrays.

    The first product must include every step, along with ``t`` and the collateral terms. Missing slices in the other
    products count as 0, and ``n_unvalued`` is summed. The result has a column per product, plus ``npv`` and ``npv_coll``.
    """
    product_names = list(products)
    passthrough_cols = ["counterparty", "step", "t", "path_id"]
    bucket_expr = f"pmod(xxhash64(counterparty), {max(math.ceil(n_cells / n_blocks / CELLS_PER_TILE), 1)}) AS lane"
    base_df, *other_dfs = (
        slices.selectExpr(
            "*", bucket_expr, "path_id[0] AS block", f"{index} AS product"
        )
        for index, slices in enumerate(products.values())
    )
    measure_fields = [
        StructField(name, ArrayType(DoubleType()))
        for name in (*product_names, "npv", "npv_coll")
    ]
    schema = (
        StructType([*base_df.select(passthrough_cols).schema, *measure_fields])
        .add("n_unvalued", "long")
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_tile_ledger(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("counterparty", "step", "product")]
        )
        product_index = table["product"].to_numpy()
        steps = table.filter(product_index == 0)
        step_index = np.cumsum(product_index == 0) - 1
        input_npv = (
            table["npv"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        product_npvs = np.zeros((len(product_names), len(steps), input_npv.shape[1]))
        product_npvs[product_index, step_index] += input_npv
        npv = sum(product_npvs)
        netting_sets = RowSequences(
            np.flatnonzero(steps["step"].to_numpy() == 0), len(steps)
        )
        ledger = compute_margin_ledger(
            npv,
            netting_sets,
            {
                name: steps[name].to_numpy()[netting_sets.starts, None]
                for name in DEFAULT_TERMS
            },
        )
        list_lengths = np.full(len(steps), input_npv.shape[1])
        list_arrays = (
            to_list_array(matrix.ravel(), list_lengths)
            for matrix in (*product_npvs, npv, ledger["npv_coll"])
        )
        n_unvalued = np.bincount(
            step_index, table["n_unvalued"].fill_null(0).to_numpy()
        ).astype(np.int64)
        return pa.table(
            [*steps.select(passthrough_cols).columns, *list_arrays, n_unvalued],
            schema=arrow_schema,
        )

    combined_df = union_batches(
        [base_df.drop("grid_date"), *(slices.drop("path_id") for slices in other_dfs)]
    )
    return (
        spread(combined_df, "lane", "block", n_rows=n_cells)
        .groupBy("lane", "block")
        .applyInArrow(compute_tile_ledger, schema)
    )


def build_collateral_ledger(
    cube: DataFrame, keys: Sequence[str], terms: DataFrame | None
) -> DataFrame:
    """Compute the transfer, collateral held and collateralised value for every cube cell."""
    return build_ledger_from_paths(
        join_collateral_terms(group_cells_by_path(cube, keys), terms)
    )


def compute_margin_call_profile(
    ledger: DataFrame, keys: Sequence[str], max_paths: int | None = None
) -> DataFrame:
    """Compute transfer counts, mean flows and the 95% quantile of collateral posted by the bank, per step."""
    transfer_aggs = [
        f"count_if(transfer > {_MIN_TRANSFER_AMOUNT}) AS n_calls",
        f"count_if(transfer < -{_MIN_TRANSFER_AMOUNT}) AS n_returns",
        "avg(greatest(transfer, 0D)) AS mean_inflow",
        "avg(greatest(0D, -transfer)) AS mean_outflow",
    ]
    transfers_df = ledger.selectExpr(
        *keys, "step", "transfer", "greatest(0D, -held) AS posted"
    )
    quantiles = {"posted_95": ("posted", quantile_rank_expr(PFE_QUANTILE))}
    return compute_order_statistics(
        transfers_df, [*keys, "step"], quantiles, transfer_aggs, max_paths
    ).withColumnRenamed("n", "n_paths")


def compute_threshold_sensitivity(
    cube: DataFrame,
    keys: Sequence[str],
    terms: DataFrame | None,
    thresholds: Sequence[int] = (0, 100_000, 1_000_000),
    max_paths: int | None = None,
) -> DataFrame:
    """Compute peak collateralised exposure and the transfer count for each threshold, applied to both parties."""
    paths_by_threshold = (
        join_collateral_terms(group_cells_by_path(cube, keys), terms)
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{value:d}L' for value in thresholds)})) AS threshold",
        )
        .selectExpr(
            "* EXCEPT (threshold1, threshold2)",
            *(f"double(threshold) AS threshold{party}" for party in (1, 2)),
        )
    )
    group_keys = [*keys, "threshold"]
    step_stats = compute_order_statistics(
        build_ledger_from_paths(paths_by_threshold).selectExpr(
            *group_keys, "step", "transfer", "greatest(0D, npv_coll) AS exposure"
        ),
        [*group_keys, "step"],
        {"pfe": ("exposure", quantile_rank_expr(PFE_QUANTILE))},
        [
            "avg(exposure) AS ee",
            f"count_if(abs(transfer) > {_MIN_TRANSFER_AMOUNT}) AS n_transfers",
        ],
        max_paths,
    )
    return step_stats.groupBy(*group_keys).agg(
        *exprs(
            "max(ee) AS peak_ee_coll",
            "max(pfe) AS peak_pfe_coll",
            "sum(n_transfers) AS n_transfers",
        )
    )
