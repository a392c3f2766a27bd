"""Test scalar SQL expressions against hand-calculated values."""

import math
from datetime import date, datetime

import pytest

from counterweight.functions import curves, dates, numerics, parsing
from counterweight.functions.sql import safe_folder_name, literal


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's a \\ ${x}\n",
        "plain",
        0.1 + 0.2,
        -1e-300,
        date(2020, 2, 29),
        datetime(2020, 4, 7, 1, 2, 3, 4),
    ]
    assert evaluate(spark, *map(literal, values)) == values


def test_folder_names_are_safe_and_distinct(spark):
    folder_names = evaluate(
        spark,
        *(
            safe_folder_name(literal(text))
            for text in ("a/b", "a b", "é" * 200, "../..")
        ),
    )
    assert len(set(folder_names)) == 4
    assert all(
        name.isascii() and "/" not in name and len(name) < 80 for name in folder_names
    )


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (
            parsing.parse_number,
            {
                "-1.5e2": -150.0,
                ".5": 0.5,
                "5.": 5.0,
                "5D": None,
                "inf": None,
                "1e999": None,
            },
        ),
        (
            parsing.parse_date,
            {
                "1/2/21": date(2021, 2, 1),
                "31-12-2199": date(2199, 12, 31),
                "2021-02-29": None,
            },
        ),
        (parsing.parse_tenor, {"05y": "5Y", "10W": "10W", "0M": None, "5": None}),
        (
            parsing.parse_counterparty,
            {"0012": 12, "9" * 18: 10**18 - 1, "0": None, "1.0": None},
        ),
    ],
)
def test_parsers(spark, parser, cases):
    assert evaluate(spark, *(parser(literal(text)) for text in cases)) == list(
        cases.values()
    )


def test_add_tenor_clamps_to_month_end(spark):
    end_dates = evaluate(
        spark,
        *(
            dates.add_tenor("DATE'2020-01-31'", f"'{tenor}'")
            for tenor in ("2W", "1M", "3M", "1Y")
        ),
    )
    assert end_dates == [
        date(2020, 2, 14),
        date(2020, 2, 29),
        date(2020, 4, 30),
        date(2021, 1, 31),
    ]


def test_day_counts(spark):
    fractions = dates.day_count_fractions(
        "DATE'2019-10-15'", "DATE'2020-03-31'", "183", "6"
    )
    expected = [
        168 / 360,
        168 / 365,
        78 / 365 + 90 / 366,
        0.5 * 168 / 183,
        166 / 360,
        165 / 360,
    ]
    assert evaluate(spark, *fractions.values()) == pytest.approx(expected, rel=1e-15)


def test_normal_cdf(spark):
    points_df = spark.range(-900, 901).selectExpr("id / 100D AS x")
    for x, value in points_df.selectExpr("x", numerics.normal_cdf("x")).collect():
        assert value == pytest.approx(
            math.erfc(-x / math.sqrt(2)) / 2, rel=0, abs=4e-16
        )


@pytest.mark.parametrize(
    ("formula", "root"),
    [
        ("{x} * {x} - 2", math.sqrt(2)),
        ("exp(60 * {x}) - 1e200D", math.log(1e200) / 60),
        ("cbrt({x} - 3)", 3),
        ("{x}", 0),
        ("{x} - 10", 10),
        ("{x} + 1", None),
        ("{x} + NULL", None),
    ],
)
def test_find_root(spark, formula, root):
    actual = evaluate(
        spark, numerics.find_root(lambda x: formula.format(x=x), 0, 10, guess="0.02D")
    )
    assert actual == [pytest.approx(root, abs=1e-13)]


def test_curves_interpolate_and_extrapolate(spark):
    curve = f"array({curves.curve_segment('0D', '0D', '-ln(0.9D)')}, {curves.curve_segment('2D', 'ln(0.81D)', '-ln(0.5D)')})"
    factors = evaluate(
        spark, *(curves.factor(curve, literal(time)) for time in (-1, 1, 2, 3))
    )
    assert factors == pytest.approx([1 / 0.9, 0.9, 0.81, 0.405])
    assert evaluate(spark, curves.forward_rate(curve, "2D")) == [
        pytest.approx(math.log(2))
    ]
