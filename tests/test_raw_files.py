"""Test the readers and the CLI on raw CSV and text files. All file contents are synthetic."""

from datetime import date

import numpy as np
import pytest

from counterweight import cli
from counterweight.catalog import discover_commands
from counterweight.sources import readers
from counterweight.sources.outputs import Outputs
from counterweight.sources.text_lines import read_numbered_lines

RAW_FILES = {
    "trades.csv": [
        "\ufefftype,counterparty,start",
        *["IRS,21,2019-10-09,2Y,1500000,0.012,Payer,USD,USD"] * 2,
        ",,,",
        "FXFWD,22,9/10/19,1Y,250000,1.15,USD,EUR",
        "SWING,22,2020-04-07,1/1/21,1000,2,0.01,0,0.3,0,0,7,4.5,2,1.3,0.2,30,40,70",
    ],
    "old.csv": [
        "IRS,2019-10-09,2Y,100,0.01,Receiver",
        "FXFWD,2019-10-09,1Y,200,1.1,USD,EUR",
    ],
    "usd.csv": ["2020-04-07,1", "2021-04-07,0.5", "2021-04-07,0.99", "2030-04-07,0.9"],
    "eur.csv": ["date,factor", "2020-04-07,1", "2030-04-07,1.02"],
    "gas.csv": ["\ufeff2020-05-01,1.9", ","],
    "fixings.csv": ["DATE,RATE", "2020-01-08,1.8", "2020-01-09,."],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("raw")
    for name, lines in RAW_FILES.items():
        (path / name).write_bytes("\r\n".join(lines).encode())
    return path


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 2001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({line.line_id for line in lines}) == 4000
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_trade_readers(spark, folder):
    trades_path = str(folder / "trades.csv")
    legacy_path = str(folder / "old.csv")
    assert [row[1:] for row in readers.read_swaps(spark, trades_path).collect()] == [
        (21, date(2019, 10, 9), "2Y", 1_500_000, 0.012, "Payer")
    ] * 2
    assert readers.read_fx_forwards(spark, trades_path).first().start_date == date(
        2019, 10, 9
    )
    assert (
        readers.read_fx_forwards(spark, legacy_path, layout="legacy").first().strike
        == 1.1
    )
    assert readers.read_swing_contracts(spark, trades_path).first().grid_y == 70


def test_market_data_readers(spark, folder):
    fixings_df = readers.read_fixings(spark, str(folder / "fixings.csv"))
    assert fixings_df.collect() == [("USD3M", date(2020, 1, 8), 1.8 / 100)]
    assert (
        readers.read_forward_curve(spark, str(folder / "gas.csv")).first().price == 1.9
    )
    pillars_df = readers.read_discount_curves(
        spark, {"USD": str(folder / "usd.csv"), "EUR": str(folder / "eur.csv")}
    )
    assert [row.discount_factor for row in sorted(pillars_df.collect())] == [
        1,
        1.02,
        1,
        0.99,
        0.9,
    ]


def test_excludes_cube_with_grids_from_two_runs(spark, tmp_path):
    files = {"cube/1/a": "[[1 2]\n [3 4]]", "cube/2/a": "[[1 2]\n [3 4]]"}
    for name, content in (
        files | dict.fromkeys(("grid/new/1/a", "grid/new/2/a", "grid/old/2/a"), "0")
    ).items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content)
    cube_df = readers.read_text_cube(
        spark, str(tmp_path / "cube"), str(tmp_path / "grid")
    )
    assert {row.counterparty for row in cube_df.collect()} == {1}


def test_output_name_defaults_to_query_name(spark, data_dir, tmp_path):
    run_cli(
        spark,
        "top_counterparties",
        "--data",
        data_dir,
        "--count",
        1,
        "--output",
        tmp_path,
    )
    assert {
        row.place
        for row in Outputs(spark, str(tmp_path)).read("top_counterparties").collect()
    } == {1}


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_commands())
