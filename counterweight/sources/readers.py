"""Convenience readers that parse raw text files into typed DataFrames."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from counterweight.model import AS_OF, FLOATING_INDEX
from counterweight.operators import instruments, market_data
from counterweight.operators.text_cubes import parse_text_cubes
from counterweight.sources import text_lines


def read_fixings(
    spark: SparkSession,
    path: str,
    index_name: str = FLOATING_INDEX,
    quote_scale: float = market_data.PERCENT,
) -> DataFrame:
    """Read a ``date,rate`` series and convert the rates to decimals."""
    return market_data.load_fixings(
        text_lines.fixing_lines(spark, path, index_name), quote_scale
    )


def read_discount_curves(
    spark: SparkSession, paths: Mapping[str, str], as_of: date = AS_OF
) -> DataFrame:
    """Read ``date,factor`` discount curves. ``paths`` maps each curve name to its path."""
    return market_data.add_pillar_index(
        market_data.load_discount_curves(text_lines.curve_lines(spark, paths, as_of))
    )


def read_forward_curve(
    spark: SparkSession, path: str, curve_name: str = "GAS", as_of: date = AS_OF
) -> DataFrame:
    """Read a ``date,price`` commodity forward curve."""
    return market_data.load_forward_prices(
        text_lines.curve_lines(spark, {curve_name: path}, as_of, kind="gas")
    )


def read_swaps(spark: SparkSession, path: str, layout: str = "current") -> DataFrame:
    """Read the valid swaps from trade files."""
    return _read_product(spark, path, "swap", layout)


def read_fx_forwards(
    spark: SparkSession, path: str, layout: str = "current"
) -> DataFrame:
    """Read the valid FX forwards from trade files."""
    return _read_product(spark, path, "forward", layout)


def read_swing_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid swing contracts from trade files."""
    return _read_product(spark, path, "swing", "current")


def read_text_cube(
    spark: SparkSession, cube_path: str, grid_path: str, run_name: str = "run"
) -> DataFrame:
    """Read the cells of the valid text cubes under ``cube_path``."""
    return parse_text_cubes(
        text_lines.cube_lines(spark, cube_path, grid_path, run_name)
    ).cells


def _read_product(
    spark: SparkSession, path: str, product: str, layout: str
) -> DataFrame:
    product_lines = instruments.filter_product_lines(
        text_lines.instrument_lines(spark, path, layout), [product], layout
    )
    owner_column = "counterparty" if layout == "current" else "file_name"
    return product_lines.filter("reason IS NULL").select(
        "trade_id", owner_column, *instruments.PRODUCT_FIELDS[product]
    )
