"""Read raw text files into the line tables that the loaders expect."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import exprs, literal
from counterweight.session import run_concurrently
from counterweight.sources.scratch import stage
from counterweight.sources.task_files import discover_files, read_lines

# A cube's counterparty is parsed from a folder in its path, named either ``counterparty=111`` or just ``111``.
_COUNTERPARTY_FOLDER_PATTERN = r".*/(?:counterparty=)?(-?[0-9]+)/"
_FILE_BITS = 42


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` with its ``file_name``, 1-based ``line_no`` and ``line_id``.

    Large files are read as parallel splits, with line numbers offset by the line count of the
    preceding splits. The ID increases within a file and is stable across reads.
    """
    lines = stage(_read_lines_with_position(spark, path))
    window = "PARTITION BY file_name ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(*exprs("min(position) AS first_position", "count(*) AS n_lines"))
        .selectExpr(
            "file_name",
            "split",
            f"coalesce(sum(n_lines) OVER ({window}), 0) - first_position + 1 AS shift",
        )
    )
    return lines.join(split_offsets, ["file_name", "split"]).selectExpr(
        "shiftrightunsigned(xxhash64(file_name), 2) + (position + shift) AS line_id",
        "file_name",
        "position + shift AS line_no",
        "received_at",
        "line_text",
    )


def instrument_lines(
    spark: SparkSession, path: str, layout: str = "current"
) -> DataFrame:
    """Read the lines of trade files in the given layout, ``current`` or ``legacy``."""
    if layout not in ("current", "legacy"):
        raise ValueError(f"unknown trade file layout: {layout}")
    return read_numbered_lines(spark, path).selectExpr(
        "line_id",
        "file_name",
        f"'{layout}' AS layout",
        "int(line_no) AS line_no",
        "received_at",
        "line_text",
    )


def curve_lines(
    spark: SparkSession, paths: Mapping[str, str], as_of: date, kind: str = "discount"
) -> DataFrame:
    """Read the lines of curve files for one as-of date. ``paths`` maps each curve name to its path."""
    curves = (
        read_numbered_lines(spark, path).selectExpr(
            "line_id",
            f"{literal(name)} AS curve_name",
            f"{literal(kind)} AS kind",
            f"{literal(as_of)} AS as_of",
            "received_at",
            "line_text",
        )
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, curves)


def fixing_lines(spark: SparkSession, path: str, index_name: str) -> DataFrame:
    """Read the lines of fixing files for one index."""
    return read_numbered_lines(spark, path).selectExpr(
        "line_id", f"{literal(index_name)} AS index_name", "received_at", "line_text"
    )


def cube_lines(
    spark: SparkSession, cube_path: str, grid_path: str, run_name: str
) -> DataFrame:
    """Read the lines of one run's text cubes and time grids. Each cube's files are ordered by name.

    Files outside a counterparty folder default to counterparty 0. If a counterparty has grid files in a second
    folder, they must come from another run. Their lines are made unparseable so the cube is rejected as corrupt.
    """
    text_exprs = {
        "cube": "line_text",
        "grid": "IF(is_first_folder, line_text, 'second grid') AS line_text",
    }
    file_listings = run_concurrently(
        spark,
        *(partial(discover_files, spark, path) for path in (cube_path, grid_path)),
    )
    cubes, grids = (
        _read_lines_by_counterparty(files).selectExpr(
            "counterparty",
            f"{literal(run_name)} AS run_name",
            f"'{kind}' AS file_kind",
            "line_no",
            text_exprs[kind],
        )
        for kind, files in zip(text_exprs, file_listings)
    )
    return cubes.unionByName(grids)


def _read_lines_by_counterparty(files: DataFrame) -> DataFrame:
    """Read lines with a ``line_no`` that increases across each counterparty's files. Allowing gaps avoids a sort."""
    counterparty = f"coalesce(try_cast(regexp_extract(file, r'{_COUNTERPARTY_FOLDER_PATTERN}', 1) AS BIGINT), 0)"
    window = "PARTITION BY counterparty ORDER BY file"
    parsed_paths = files.selectExpr(
        "*",
        f"{counterparty} AS counterparty",
        "regexp_extract(file, '(.*)/') AS folder",
    )
    numbered_files = parsed_paths.selectExpr(
        "* EXCEPT (folder)",
        f"row_number() OVER ({window}) AS file_no",
        f"folder = first(folder) OVER ({window}) AS is_first_folder",
    )
    return read_lines(numbered_files).selectExpr(
        "*", f"shiftleft(bigint(file_no), {_FILE_BITS}) + place AS line_no"
    )


def _read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_at",
        "value AS line_text",
    )
