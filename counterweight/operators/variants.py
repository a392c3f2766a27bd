"""Value one portfolio under several model variants in a single pass.

Steps, claims, coupons, terms and draws are independent of a model's volatilities and mean reversion, so they are
shuffled once and each task evaluates its tiles under every model in turn.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from counterweight.operators.tiles import Columns, Lane, Measure, Tile, Tiling
from counterweight.operators.valuation import Valuation, Values

VARIANT_COLUMN = "variant"


def build_variant_cubes(valuations: Sequence[Valuation]) -> list[DataFrame]:
    """Build all exposure cubes in as few DataFrames as possible, with each valuation's index in ``VARIANT_COLUMN``.

    The valuations may differ only in their models' volatilities and mean reversion. Without ``discounts``, tasks
    receive model-specific series instead of claims, so each valuation requires a separate pass.
    """
    if not all(valuation.discounts for valuation in valuations):
        return [
            valuation.exposure_cube().selectExpr("*", f"{index} AS {VARIANT_COLUMN}")
            for index, valuation in enumerate(valuations)
        ]
    first = valuations[0]
    shared = _SharedValuation(
        _SharedTiling(valuations),
        first.model,
        first.series,
        first.discounts,
        valuations,
    )
    return [
        shared.exposure_cube().selectExpr(
            f"* EXCEPT ({VARIANT_COLUMN})", f"int({VARIANT_COLUMN}) AS {VARIANT_COLUMN}"
        )
    ]


class _VariantTile(Tile):
    """A tile view with variant-specific step columns and series. All other data is shared with the wrapped tile."""

    def __init__(
        self, tile: Tile, index: int, mean_reversion: float, vol: float, by_day: Columns
    ) -> None:
        self.keys = tile.keys
        self.sets = tile.sets
        self.paths = tile.paths
        self.shape = tile.shape
        self.draws = tile.draws
        self.is_supplied = tile.is_supplied
        self.supplied = tile.supplied
        self._tile, self.number = tile, index
        day = tile.steps["day"].astype(int)
        dt = tile.steps["dt"]
        self.steps = tile.steps | {name: values[day] for name, values in by_day.items()}
        self.steps["gap_decay"] = np.exp(-mean_reversion * dt)
        self.steps["gap_shock"] = vol * np.sqrt(
            abs(np.expm1(-2 * mean_reversion * dt)) / (2 * mean_reversion)
        )

    def details(self, table: str) -> tuple[np.ndarray, Columns]:
        return self._tile.details(self._own_name(table))

    def add_details(
        self, table: str, derive: Callable[[Lane], tuple[np.ndarray, Columns]]
    ) -> None:
        self._tile.add_details(self._own_name(table), derive)

    def _own_name(self, table: str) -> str:
        return f"series_{self.number}" if table == "series" else table


class _SharedTiling(Tiling):
    """A tiling that reuses the first valuation's partitioned inputs and yields each tile once per valuation."""

    def __init__(self, valuations: Sequence[Valuation]) -> None:
        vars(self).update(vars(valuations[0].tiling))
        self._variants = [
            (v.model.mean_reversion, v.model.rate_vol, v.tiling._by_day)
            for v in valuations
        ]

    def by_lane(
        self,
        process_tiles: Callable[[Iterator[Tile]], Iterable[list[pa.Array]]],
        fields: StructType,
    ) -> DataFrame:
        variants = list(enumerate(self._variants))

        def process_variants(tiles: Iterator[Tile]) -> Iterable[list[pa.Array]]:
            return process_tiles(
                _VariantTile(tile, index, *params)
                for tile in tiles
                for index, params in variants
            )

        return super().by_lane(process_variants, fields)


@dataclass(frozen=True)
class _SharedValuation(Valuation):
    """A valuation over a ``_SharedTiling`` that dispatches each tile to the member valuation for its variant."""

    members: Sequence[Valuation] = ()

    def by_step(
        self,
        compute_measures: Callable[[Values], Columns],
        arrays: Sequence[str] = (),
        scalars: Sequence[str] = (),
    ) -> DataFrame:
        measures: list[Measure] = [
            member._measure(compute_measures) for member in self.members
        ]

        def evaluate_variant(tile: _VariantTile) -> Columns:
            return {
                **measures[tile.number](tile),
                VARIANT_COLUMN: np.full(tile.shape[0], float(tile.number)),
            }

        return self.tiling.by_step(evaluate_variant, arrays, [*scalars, VARIANT_COLUMN])
