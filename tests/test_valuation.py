"""Tests for model options, seeded draws, tiling across path blocks, and the valuation query plan."""

import re
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from counterweight import Model
from counterweight.operators import scenarios, tiles, valuation
from counterweight.operators.claims import (
    Series,
    compute_series_coefficients,
    swap_claims,
)
from counterweight.operators.curves import lookup_discount_factors, discount_curves
from counterweight.operators.draws import (
    PATHS_PER_BLOCK,
    Paths,
    generate_scenario_shocks,
)
from counterweight.operators.market_data import load_discount_curves
from counterweight.operators.schedules import coupon_fixings
from counterweight.operators.tiles import explode_paths
from counterweight.plans.run import RunSettings, ValuationRun
from counterweight.sources.inputs import Inputs
from counterweight.sources.schemas import SCHEMAS
from tests.expected import ReferenceDatabase, assert_same_rows


def write_tables_with_overrides(target_dir, data_dir, **overrides):
    for name in SCHEMAS:
        table = overrides.get(name) or pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def read_sample_trades(data_dir):
    return pq.read_table(
        f"{data_dir}/instrument_lines.parquet",
        filters=[("line_id", "in", [0, 2, 7, 8])],
    )


def test_draws_depend_only_on_seed_path_and_position(spark):
    configs = ((3, 4, 1), (50, 9, 1), (3, 4, 2))
    small, large, reseeded = (
        dict(generate_scenario_shocks(spark, n_paths, n_draws, seed).collect())
        for n_paths, n_draws, seed in configs
    )
    assert all(small[path] == large[path][:4] != reseeded[path] for path in small)


def test_long_dated_swaps_match_reference_under_slow_mean_reversion(
    spark, data_dir, tmp_path
):
    lines = read_sample_trades(data_dir)
    long_swaps = [
        dict(
            lines.to_pylist()[0],
            line_id=100 + years,
            line_text=f"IRS,99,2020-01-15,{years}Y,1000000,0.02,Payer",
        )
        for years in (30, 50, 99)
    ]
    lines = pa.concat_tables([lines, pa.Table.from_pylist(long_swaps, lines.schema)])
    draws = generate_scenario_shocks(spark, 2, 5600).toArrow()
    input_dir = write_tables_with_overrides(
        tmp_path, data_dir, path_draws=draws, instrument_lines=lines
    )
    run = ValuationRun(spark, input_dir, RunSettings(Model(mean_reversion=0.01)))
    reference = ReferenceDatabase(
        input_dir,
        {"0.376739": "0.01", "2082-01-01": "2122-01-01", "2100-01-01": "2135-01-01"},
    )
    step_filter = "step % 25 = 0 OR grid_date IN (SELECT fixing_date FROM reset_ladder)"
    reference.redefine(
        "market_paths", f"SELECT * FROM market_paths WHERE {step_filter}"
    )
    expected = reference.query(
        "SELECT counterparty, path_id, step, npv FROM netting_set_values WHERE step % 25 = 0"
    )
    cells = explode_paths(run.netted_values()).filter("step % 25 = 0")
    assert_same_rows(cells.select(expected.column_names), expected, absolute=0.01)

    series = Series.fit(run.scenarios)
    claims = swap_claims(
        coupon_fixings(run.netted_cashflows, run.rates), run.keys, run.as_of
    )
    band_counts = (
        compute_series_coefficients(
            run.scenarios, claims.filter("counterparty = 11"), series
        )
        .groupBy("day")
        .count()
    )
    assert series.n_terms == 12 and band_counts.selectExpr("max(count)").first()[0] == 1


@pytest.mark.parametrize(
    ("draws_per_task", "copies"),
    [(tiles.DRAWS_PER_TASK, 1), (10 * 16 * PATHS_PER_BLOCK, 3)],
)
def test_step_rows_are_replicated_per_task_not_per_block(
    spark, monkeypatch, draws_per_task, copies
):
    monkeypatch.setattr(tiles, "CELLS_PER_TILE", 20 * PATHS_PER_BLOCK)
    monkeypatch.setattr(tiles, "DRAWS_PER_TASK", draws_per_task)
    steps = spark.range(600).selectExpr(
        "id div 10 AS party", "id % 10 AS step", "id % 10 AS day", "true AS is_wanted"
    )
    draws = generate_scenario_shocks(spark, 5000, 10)
    tiling = tiles.Tiling(steps, 600, ["party"], Paths.prepare(draws, Model(), 10), {})
    assert tiling.inputs.filter("source = 0").count() == 600 * copies
    assert tiling.inputs.filter("path_id = 0").count() <= 16

    def sum_draws(tile):
        return {
            "total": tile.draws(10)[tile.steps["step"].ravel().astype(int) + 1].sum(
                axis=1
            )
        }

    totals = (
        tiling.by_step(sum_draws, scalars=["total"])
        .groupBy("party", "step")
        .sum("total")
    )
    expected = np.sum([row.draws for row in draws.collect()], axis=0)
    np.testing.assert_allclose(
        [row[2] for row in sorted(totals.collect())], np.tile(expected, 60)
    )


def test_reach_equals_max_rate_deviation_over_all_grids(spark):
    model = Model(mean_reversion=30)
    draws = [1.5, -0.2, 0.3, -2.5, -0.4]
    max_deviation = 0.0
    for step_lengths in product(range(1, 8), repeat=len(draws)):
        deviation = 0.0
        for days, draw in zip(step_lengths, draws):
            deviation = (
                deviation * np.exp(-30 * days / 360)
                + model.rate_deviation(days / 360) * draw
            )
            max_deviation = max(max_deviation, abs(deviation))
    draws_df = spark.createDataFrame([(0, draws)], SCHEMAS["path_draws"])
    assert Paths.prepare(draws_df, model, len(draws)).reach == pytest.approx(
        max_deviation
    )


@pytest.mark.parametrize(
    "change",
    [
        {"mean_reversion": 0},
        {"rate_vol": -1},
        {"fx_spot": np.nan},
        {"forward_formula": ""},
    ],
)
def test_model_rejects_invalid_parameters(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        Model(**change)


def test_curves_reproduce_pillar_discount_factors(spark, data_dir):
    pillars = load_discount_curves(Inputs(spark, data_dir)["curve_lines"]).filter(
        "pillar_date > as_of"
    )
    actual = lookup_discount_factors(
        pillars.drop("discount_factor"), discount_curves(pillars), "pillar_date"
    )
    assert_same_rows(actual, pillars, relative=1e-14)


def test_fixings_older_than_max_age_are_ignored(spark):
    fixing_dates = [date(2020, 3, 2), date(2020, 3, 9)]
    schema = (
        "fixing_date DATE, signed_notional DOUBLE, year_fraction DOUBLE, amount DOUBLE"
    )
    coupons = spark.createDataFrame(
        [(day, 100.0, 0.25, None) for day in fixing_dates], schema
    )
    rates = coupons.selectExpr(
        "fixing_date", "0.04D AS rate", f"DATE'{fixing_dates[0]}' AS rate_date"
    )
    actual = coupon_fixings(coupons, rates, max_age=3).orderBy("fixing_date")
    assert [row.amount for row in actual.collect()] == [1, None]


def test_exposure_cube_plan_has_no_cell_shuffle_or_cross_join(spark, data_dir, capsys):
    ValuationRun(spark, data_dir).valuation.exposure_cube().explain()
    downstream_plan, upstream_plan = capsys.readouterr().out.split("MapInArrow")
    assert "Exchange" not in downstream_plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", upstream_plan
    )
