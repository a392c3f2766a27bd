"""Test the collateral ledger against a hand-calculated path."""

from counterweight.operators.collateral import build_collateral_ledger

# npv, transfer, held, npv_coll under the default terms.
EXPECTED_LEDGER = [
    (180_000, 0, 100_000, 80_000),  # Opening balance
    (
        227_000,
        30_000,
        100_000,
        127_000,
    ),  # The margin call is rounded up and has not settled yet
    (
        240_000,
        0,
        130_000,
        110_000,
    ),  # The call settles; the next one is below the minimum transfer amount
    (
        203_000,
        -25_000,
        105_000,
        98_000,
    ),  # A collateral return is rounded toward zero and settles immediately
    (
        230_000,
        25_000,
        105_000,
        125_000,
    ),  # A call for exactly the minimum transfer amount triggers a transfer
    (-160_000, -190_000, -60_000, -100_000),  # The bank posts collateral
    (0, 60_000, -60_000, 60_000),  # Posted collateral is itself an exposure
]


def test_handles_variable_length_paths_with_step_gaps(spark):
    expected = [
        (1, length, 10 * n, *map(float, EXPECTED_LEDGER[n]))
        for length in (3, 1, 7, 6)
        for n in reversed(range(length))
    ]
    schema = "counterparty BIGINT, path_id BIGINT, step INT, npv DOUBLE"
    cube_df = spark.createDataFrame([row[:4] for row in expected], schema)
    assert sorted(
        build_collateral_ledger(cube_df, ["counterparty"], terms=None).collect()
    ) == sorted(expected)
