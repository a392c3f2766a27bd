"""Parsing and formatting of cubes stored as text.

A cube file holds one bracketed matrix per path, with one line per step and the values without and
with collateral side by side::

    [[-1520.250000 -101520.250000]
     [310.000000 -99690.000000]]

Paths have no ids. A grid file holds the year fraction of each step, one per line.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from counterweight.functions.parsing import parse_number
from counterweight.functions.sql import exprs, first_failed_check
from counterweight.operators.ranking import add_sorted_index
from counterweight.operators.relational import spread
from counterweight.sources.scratch import stage_lookup_table, stage

RUN_KEYS = ("counterparty", "run_name")

_WHITESPACE_CHARS = " \t\r"
# Lines are sorted in chunks. Line numbers within a chunk differ only in this many low bits.
_CHUNK_BITS = 17
_CHUNK_KEYS = [*RUN_KEYS, "kind", "stretch"]


@dataclass(frozen=True)
class TextCubes:
    """Parsed cubes and their validation results.

    Attributes:
        cells: One row per cell of every valid cube.
        checks: One row per cube, with ``n_steps``, ``n_cells`` and a rejection ``reason`` if it is invalid.
    """

    cells: DataFrame
    checks: DataFrame

    @property
    def damaged(self) -> DataFrame:
        return self.checks.filter("reason IS NOT NULL").select(
            *RUN_KEYS, "n_steps", "n_cells", "reason"
        )

    def max_paths(self) -> int:
        """Return the maximum path count among valid cubes."""
        return (
            self.checks.filter("reason IS NULL")
            .selectExpr("coalesce(max(n_cells div n_steps), 0)")
            .first()[0]
        )


def parse_text_cubes(lines: DataFrame) -> TextCubes:
    """Validate each cube against its grid, and derive each line's path and step from its position.

    A single shuffle by chunk both deduplicates and numbers the lines; a small lookup table adds each chunk's offset.
    """
    line_window = f"OVER (PARTITION BY {', '.join(_CHUNK_KEYS)} ORDER BY line_no)"
    is_first = f"row_number() {line_window} = rank() {line_window}"
    chunked = _numbers(lines).selectExpr(
        "*", f"shiftright(line_no, {_CHUNK_BITS}) AS stretch"
    )
    parsed = stage(
        spread(chunked, *_CHUNK_KEYS)
        .selectExpr(
            "*", f"dense_rank() {line_window} - 1 AS place", f"{is_first} AS is_first"
        )
        .filter("is_first")
        .drop("is_first", "line_no")
    )
    is_valid = "isnotnull(first_number) AND IF(kind = 'grid', n_tokens = 1, n_tokens = 2 AND isnotnull(second_number))"
    chunk_counts = stage(
        parsed.groupBy(*_CHUNK_KEYS).agg(
            *exprs("count(*) AS n", f"count_if({is_valid}) AS n_sound")
        )
    )
    checks = _validate_cubes(chunk_counts)
    offset_expr = f"sum(n) OVER (PARTITION BY {', '.join(RUN_KEYS)}, kind ORDER BY stretch) - n AS offset"
    valid_chunks = chunk_counts.join(checks.filter("reason IS NULL"), list(RUN_KEYS))
    valid_lines = parsed.join(
        stage_lookup_table(
            valid_chunks.selectExpr(*_CHUNK_KEYS, "n_steps", offset_expr)
        ),
        _CHUNK_KEYS,
    )
    grid_times = valid_lines.filter("kind = 'grid'").selectExpr(
        *RUN_KEYS, "int(offset + place) AS step", "first_number AS t"
    )
    cube_values = valid_lines.filter("kind = 'cube'").selectExpr(
        *RUN_KEYS,
        "(offset + place) div n_steps AS path_id",
        "int((offset + place) % n_steps) AS step",
        "first_number AS npv",
        "second_number AS npv_coll",
    )
    cells = cube_values.join(stage_lookup_table(grid_times), [*RUN_KEYS, "step"])
    return TextCubes(
        cells.select(*RUN_KEYS, "path_id", "step", "t", "npv", "npv_coll"), checks
    )


def format_path_matrices(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per path, with ``n_steps``, ``matrix_text`` and ``path_no``, its index within the cube."""
    paths = (
        spread(cube, *keys, "path_id")
        .groupBy(*keys, "path_id")
        .agg(
            *exprs(
                "count(*) AS n_steps",
                "sort_array(collect_list(struct(step, npv, npv_coll))) AS cells",
            )
        )
    )
    indexed = add_sorted_index(paths, [*keys, "path_id"], "position")
    cube_offsets = indexed.groupBy(*keys).agg(*exprs("min(position) AS cube_start"))
    matrix_text = arrow_udf(print_matrices, "STRING")("cells.npv", "cells.npv_coll")
    formatted = indexed.join(stage_lookup_table(cube_offsets), list(keys)).withColumn(
        "matrix_text", matrix_text
    )
    return formatted.selectExpr(
        *keys, "path_id", "position - cube_start AS path_no", "n_steps", "matrix_text"
    )


def print_matrices(npv: pa.Array, npv_coll: pa.Array) -> pa.Array:
    """Format a batch of paths as bracketed matrices. Arrow formats numbers several times faster than Spark does."""
    lines = pc.binary_join_element_wise(
        _format_six_decimals(npv.flatten()),
        _format_six_decimals(npv_coll.flatten()),
        " ",
    )
    lines_by_path = pa.ListArray.from_arrays(
        pc.subtract(npv.offsets, npv.offsets[0]), lines
    )
    return pc.binary_join_element_wise(
        "[[", pc.binary_join(lines_by_path, "]\n ["), "]]", ""
    )


def _numbers(lines: DataFrame) -> DataFrame:
    """Parse each line into its ``kind``, its token count, and its first two tokens as numbers."""
    return (
        lines.selectExpr(
            "*",
            f"btrim(replace(replace(line_text, '['), ']'), '{_WHITESPACE_CHARS}') AS content",
        )
        .selectExpr("*", f"split(content, '[{_WHITESPACE_CHARS}]+') AS tokens")
        .selectExpr(
            *RUN_KEYS,
            "IF(content = '', 'blank', file_kind) AS kind",
            "line_no",
            "size(tokens) AS n_tokens",
            f"{parse_number('get(tokens, 0)')} AS first_number",
            f"{parse_number('get(tokens, 1)')} AS second_number",
        )
    )


def _validate_cubes(chunk_counts: DataFrame) -> DataFrame:
    """Return the grid and cube file line counts for each cube, with a rejection ``reason`` if it is invalid."""
    reason = first_failed_check(
        {
            "no grid": "n_steps > 0",
            "no cube": "n_cells > 0",
            "unreadable grid line": "n_sound_steps = n_steps",
            "unreadable cube line": "n_sound_cells = n_cells",
            "cube does not fit its grid": "try_mod(n_cells, n_steps) = 0",
        }
    )
    line_counts = chunk_counts.groupBy(*RUN_KEYS).agg(
        *exprs(
            "sum(IF(kind = 'grid', n, 0)) AS n_steps",
            "sum(IF(kind = 'cube', n, 0)) AS n_cells",
            "sum(IF(kind = 'grid', n_sound, 0)) AS n_sound_steps",
            "sum(IF(kind = 'cube', n_sound, 0)) AS n_sound_cells",
        )
    )
    return line_counts.selectExpr("*", f"{reason} AS reason")


def _format_six_decimals(numbers: pa.Array) -> pa.Array:
    """Format numbers to six decimals by casting integer millionths to strings and inserting the decimal point.

    Values with magnitude below 1, or whose millionths would overflow int64, fall back to slower Python formatting.
    """
    values = numbers.to_numpy()
    use_fast_path = (np.abs(values) >= 1) & (np.abs(values) < 9e12)
    fractional_part, integer_part = np.modf(np.where(use_fast_path, values, 1))
    millionths = integer_part.astype(np.int64) * 10**6 + np.rint(
        fractional_part * 10**6
    ).astype(np.int64)
    formatted = pc.binary_replace_slice(
        pa.array(millionths).cast(pa.string()), -6, -6, "."
    )
    if use_fast_path.all():
        return formatted
    fallback_values, inverse_indices = np.unique(
        values[~use_fast_path] + 0.0, return_inverse=True
    )
    fallback_strings = pa.array([f"{value:.6f}" for value in fallback_values]).take(
        inverse_indices
    )
    return pc.replace_with_mask(formatted, pa.array(~use_fast_path), fallback_strings)
