"""Scaling tests: task sizes stay bounded, and cells are not shuffled or materialized unnecessarily."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from counterweight.model import Model
from counterweight.operators import (
    attribution,
    collateral,
    exposure,
    records,
    relational,
    tiles,
)
from counterweight.operators.claims import Series, compute_series_coefficients
from counterweight.operators.draws import Paths
from counterweight.operators.grid import Grid
from counterweight.operators.supplied import SCENARIO_VALUE_COLUMNS, load_supplied_paths
from counterweight.operators.tiles import explode_paths
from counterweight.operators.valuation import Valuation
from counterweight.plans.run import RunSettings, ValuationRun
from counterweight.session import parallelism
from counterweight.sources.inputs import Inputs
from counterweight.sources.outputs import Outputs
from tests.expected import assert_same_rows


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("n_steps", [10**7, 10**8])
def test_task_size_stays_bounded_for_large_portfolios(n_steps):
    *_, n_tasks = tiles._plan_partitions(
        n_steps, Paths(None, 40, 1000, (0.0,)), cores=12
    )
    assert n_steps / n_tasks <= 100_000


def test_slice_netting_matches_per_cell_netting(spark):
    def make_product_slices(phase, condition):
        key_exprs = (
            "id % 3 AS counterparty",
            "int(id div 6) AS step",
            "IF(id % 6 < 3, array(1L, 4L), array(9L)) path_id",
        )
        npv_expr = f"transform(path_id, path -> 1e6D * sin({phase} + path * step + counterparty)) AS npv"
        return (
            spark.range(60)
            .selectExpr(*key_exprs)
            .selectExpr("*", npv_expr)
            .where(condition)
        )

    swaps = collateral.join_collateral_terms(
        make_product_slices(0, "true").selectExpr("*", "step / 50D AS t"), None
    )
    swings = make_product_slices(1, "step < 4 AND counterparty > 0").selectExpr(
        "*", "2L AS n_unvalued"
    )
    keys = ["counterparty", "path_id", "step"]
    cells = explode_paths(swaps.select(*keys, "npv").union(swings.select(*keys, "npv")))
    netted = cells.groupBy(keys).sum("npv").toDF(*keys, "npv")
    expected = collateral.build_collateral_ledger(
        netted, ["counterparty"], None
    ).select(*keys, "npv", "npv_coll")
    ledger = explode_paths(
        collateral.build_ledger_from_slices({"swaps": swaps, "swings": swings}, 90, 2)
    )
    assert_same_rows(ledger.select(expected.columns), expected)
    assert (
        ledger.where("n_unvalued = 2 AND swings != 0").count()
        == ledger.where("n_unvalued > 0").count()
        == 24
    )


def make_swap_portfolio(spark, data_dir, counterparties):
    """Return inputs with the sample market data and one synthetic swap per counterparty."""
    lines = spark.range(len(counterparties)).selectExpr(
        "id AS line_id",
        "'trades.csv' AS file_name",
        "'current' AS layout",
        "int(id + 1) AS line_no",
        "TIMESTAMP_NTZ'2020-04-01 12:00:00' AS received_at",
        f"concat('IRS,', array{tuple(counterparties)}[int(id)], ',2020-01-02,1Y,1000000,0.01,Payer') AS line_text",
    )
    return Inputs(spark, data_dir).with_tables(instrument_lines=lines)


def assert_files_range_partitioned(table_dir, column):
    file_values = (
        pq.ParquetFile(file).read([column])[column].to_pylist()
        for file in table_dir.glob("*/rows/*/*.parquet")
    )
    bounds = [
        bound
        for span in sorted(
            (min(values), max(values)) for values in file_values if values
        )
        for bound in span
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def test_range_upsert_rejects_rows_from_other_partitions(spark, tmp_path):
    df = spark.range(3).selectExpr("string(id div 2) AS batch", "id")
    table = Outputs(spark, str(tmp_path)).keyed(
        "table", df.schema, df.columns, partition_by="batch"
    )
    with pytest.raises(Exception, match="another partition"):
        table.upsert_in_ranges(df, "0")
    assert table.upsert_in_ranges(df.limit(0), "0").isEmpty() and table.read().isEmpty()


def test_supplied_paths_load_without_materialization_or_shuffle(spark, capsys):
    steps = spark.range(130).selectExpr(
        "1L AS counterparty", "int(id) AS step", "0D AS usd_mean", "0D AS eur_mean"
    )
    grid = Grid(steps, ("counterparty",), 130, 129, 903)
    df = steps.selectExpr(
        "counterparty",
        "explode(array(3L, 8L)) path_id",
        "step",
        *(f"1D {c}" for c in SCENARIO_VALUE_COLUMNS),
    )
    loaded_df = load_supplied_paths(df, grid, steps).table
    assert not loaded_df.inputFiles() and "hashpartitioning" not in get_query_plan(
        loaded_df, capsys
    )
    for invalid_step in ("63", "130", "-1", "NULL"):
        invalid_df = df.selectExpr(
            "* EXCEPT (step)",
            f"IF(path_id = 8 AND step = 127, {invalid_step}, step) AS step",
        )
        with pytest.raises(ValueError, match="lacks or repeats"):
            load_supplied_paths(invalid_df, grid, steps)


def test_trade_level_valuation_uses_more_tasks(spark):
    steps = spark.range(600).selectExpr(
        "id AS party", "0 AS step", "0 AS day", "true AS is_wanted"
    )
    paths = Paths(
        spark.range(40).selectExpr("id AS path_id", "id AS path_no"), 40, 1, (0.0,)
    )
    tiling = tiles.Tiling(steps, 10**6, ["party"], paths, {}, n_slots=4)
    assert tiling.inputs.select("task").distinct().count() == 40


def test_firm_wide_profile_does_not_materialize_cube(spark):
    key_exprs = (
        "id AS counterparty",
        "0 AS step",
        "DATE'2020-04-07' AS grid_date",
        "0D AS t",
        "array(0L, 1L, 2L) path_id",
    )
    slices = spark.range(2).selectExpr(
        *key_exprs, "IF(id = 0, array(5D, -9D, 1D), array(-1D, 4D, 2D)) AS npv"
    )
    profile = attribution.firm_wide_profile(slices, 3)
    assert not profile.inputFiles()
    assert profile.select("n_counterparties", "ee", "pfe", "sum_of_pfe").collect() == [
        (2, 4, 5, 9)
    ]


def test_write_log_is_repartitioned_before_aggregation(spark, monkeypatch, capsys):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    key_exprs = (
        "IF(id % 100 < 80, 'day', NULL) AS batch_key",
        "1L AS counterparty",
        "0L AS path_id",
        "id % 50 AS step",
    )
    report = records.summarize_record_quality(
        spark.range(190).selectExpr("id % 100 AS record_id", *key_exprs)
    )
    first_shuffle = get_query_plan(report, capsys).split("Exchange")[-1]
    assert ", 19)" in first_shuffle and "Aggregate" not in first_shuffle
    valid_batch_counts = [
        ("day", "kept", 50),
        ("day", "repeat", 80),
        ("day", "replaced", 30),
    ]
    assert sorted(report.collect()) == [
        ("", "invalid", 20),
        ("", "repeat", 10),
        *valid_batch_counts,
    ]


def test_series_partition_count_scales_with_grid_size(spark, data_dir):
    base = ValuationRun(spark, make_swap_portfolio(spark, data_dir, [1, 2])).scenarios
    schema = "counterparty BIGINT, part INT, pay_day INT, until_day INT, amount DOUBLE"
    claims = spark.createDataFrame([(1, 0, 90, 90, 1e6)], schema)
    scaled = base.on(base.grid.table, n_rows=2_500_000)
    base_df, scaled_df = (
        compute_series_coefficients(scenarios, claims, Series.fit(base))
        for scenarios in (base, scaled)
    )
    assert scaled_df.rdd.getNumPartitions() == 10
    assert sorted(scaled_df.collect()) == sorted(base_df.collect())


def test_slice_aggregation_is_vectorized_and_rejects_invalid_values(spark, capsys):
    def compute_profile(value):
        npv_expr = f"IF(id = 0, array(4D, {value}, -1D), array(6D)) AS npv"
        slices = spark.range(2, numPartitions=1).selectExpr(
            "1 AS party", "0 AS step", "0D AS t", npv_expr
        )
        return exposure.compute_profile_from_slices(
            slices, ["party"], 4, 0.5, width=3
        ).select("ee", "pfe")

    assert "lambda" not in get_query_plan(compute_profile("2D"), capsys)
    assert compute_profile("2D").collect() == [(3, 4)]
    for value, reported_value in (
        ("NULL", "null"),
        ("double('nan')", "NaN"),
        ("double('-inf')", "-Infinity"),
    ):
        with pytest.raises(Exception, match=f"A cube has {reported_value} as npv"):
            compute_profile(value).collect()


def test_valuation_task_inputs_have_no_null_arrays(spark, data_dir):
    inputs = ValuationRun(
        spark, make_swap_portfolio(spark, data_dir, [1, 2])
    ).valuation.tiling.inputs.toArrow()
    assert (
        inputs.num_rows > 0
        and inputs["draws"].null_count == inputs["numbers"].null_count == 0
    )


@pytest.mark.parametrize(
    ("model", "n_pairs"),
    [(Model(), 2**15), (Model(mean_reversion=0.01, rate_vol=0.05), 40)],
)
def test_in_task_series_match_joined_series_and_shuffle_fewer_rows(
    spark, data_dir, monkeypatch, model, n_pairs
):
    monkeypatch.setattr("counterweight.operators.lane_series.PAIRS_AT_ONCE", n_pairs)
    run = ValuationRun(spark, data_dir, RunSettings(model))
    in_task = Valuation.of(run.scenarios, run.positions)
    monkeypatch.setattr("counterweight.operators.lane_series.BROADCAST_BYTES", 0)
    joined = Valuation.of(run.scenarios, run.positions)
    assert in_task.tiling.inputs.count() < joined.tiling.inputs.count()
    sort_keys = [(name, "ascending") for name in ("counterparty", "path_id", "step")]
    actual, expected = (
        explode_paths(v.netting_set_npv()).toArrow().sort_by(sort_keys)
        for v in (in_task, joined)
    )
    assert actual.drop_columns("npv").equals(expected.drop_columns("npv"))
    np.testing.assert_allclose(actual["npv"], expected["npv"], rtol=1e-10, atol=1e-4)


def test_grid_expansion_uses_all_cores(spark, data_dir):
    run = ValuationRun(spark, make_swap_portfolio(spark, data_dir, range(1, 41)))
    assert len(run.grid.table.inputFiles()) == parallelism(spark)


def test_per_day_values_are_not_shuffled_with_step_rows(spark, data_dir):
    scenarios = ValuationRun(
        spark, make_swap_portfolio(spark, data_dir, [1, 2])
    ).scenarios
    shuffled = (
        scenarios.attach_inputs()
        .inputs.selectExpr("explode(numbers) AS usd_mean")
        .where("usd_mean != 0")
    )
    assert (
        not shuffled.isEmpty() and shuffled.join(scenarios.days, "usd_mean").isEmpty()
    )


@pytest.mark.parametrize("n_groups", [1, 256, 257, 3000])
def test_draw_replication_keeps_partition_size_bounded(spark, n_groups):
    paths = Paths(
        spark.range(40, numPartitions=1).selectExpr("id AS path_no"), 40, 1000, (0.0,)
    )
    replicated_df = tiles._replicate_draws(paths.table, paths, n_groups)
    pdf = (
        replicated_df.selectExpr("*", "spark_partition_id() AS copier")
        .toArrow()
        .to_pandas()
    )
    assert sorted(zip(pdf.path_no, pdf.lane_group)) == [
        (path, n) for path in range(40) for n in range(n_groups)
    ]
    assert pdf.copier.value_counts().max() <= 4000


def test_bucket_grid_partition_count_scales_with_size(spark, data_dir, monkeypatch):
    scenarios = ValuationRun(
        spark, make_swap_portfolio(spark, data_dir, [1, 2])
    ).scenarios
    party_expr = "array(1L, 2L, NULL, 7L)[int(id % 4)] AS counterparty"
    buckets = spark.range(90).selectExpr(
        party_expr, "id % 80 AS bucket", "IF(id > 0, DATE'2020-12-31', NULL) last_date"
    )
    base_grid = attribution.split_scenarios(
        scenarios, buckets, attribution.BUCKET_KEYS
    ).grid
    monkeypatch.setattr(relational, "ROWS_PER_TASK", base_grid.n_rows // 4)
    slotted_grid = attribution.split_scenarios(
        scenarios, buckets, attribution.BUCKET_KEYS, n_slots=16
    ).grid
    assert slotted_grid.table.rdd.getNumPartitions() >= 20
    assert sorted(slotted_grid.table.collect()) == sorted(base_grid.table.collect())
    assert attribution.split_scenarios(
        scenarios, buckets.limit(0), attribution.BUCKET_KEYS, 16
    ).grid.table.isEmpty()
