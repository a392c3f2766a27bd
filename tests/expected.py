"""Expected results from the reference SQL queries, and table comparison helpers."""

from collections.abc import Mapping

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from counterweight.plans import sql
from counterweight.sources.schemas import SCHEMAS


class ReferenceDatabase:
    """A DuckDB database over one data directory that materializes each reference result on first use.

    ``replacements`` substitutes constants in the SQL text, such as a model parameter.
    """

    def __init__(
        self, data_dir: str, replacements: Mapping[str, str] | None = None
    ) -> None:
        self._database = duckdb.connect()
        self._built = set()
        self._rewrites = replacements or {}
        self._database.execute(
            "SET temp_directory = ''; SET enable_progress_bar = false"
        )
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")

    def query(self, statement: str) -> pa.Table:
        """Run a SQL statement against the input tables and reference results."""
        self._build_sources(statement)
        return self._database.sql(statement).to_arrow_table()

    def rows(self, statement: str) -> list[dict]:
        return self.query(statement).to_pylist()

    def redefine(self, name: str, statement: str) -> None:
        """Create or replace a result table. Downstream tables that are already materialized are not refreshed."""
        self._build_sources(statement)
        self._database.execute(f"CREATE OR REPLACE TABLE {name} AS {statement}")
        self._built.add(name)

    def _build_sources(self, statement: str) -> None:
        for name in sql.sources(statement):
            if name not in self._built:
                source_sql = sql.read_statement(name)
                for old, new in self._rewrites.items():
                    source_sql = source_sql.replace(old, new)
                self.redefine(name, source_sql)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    absolute: float = 1e-12,
    relative: float = 1e-9,
) -> None:
    """Assert that two tables match, ignoring row order. Tolerances apply only to float and list columns."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    approx_type_checks = (pa.types.is_floating, pa.types.is_list)
    exact_cols = [
        field.name
        for field in actual.schema
        if not any(check(field.type) for check in approx_type_checks)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in exact_cols:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), _describe_first_difference(actual, expected, name)
            continue
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.cast(actual_col.type).to_numpy(),
            relative,
            absolute,
            err_msg=name,
        )


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"{left} != {right}"
        for left, right in row_pairs
        if left[column] != right[column]
    )
