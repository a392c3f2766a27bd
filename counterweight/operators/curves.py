"""Build discount curves from pillar tables, with log-linear interpolation and flat-forward extrapolation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.curves import (
    CURVE_TYPE,
    factor,
    forward_rate,
    log_factor,
    curve_segment,
)
from counterweight.functions.dates import act_365f, act_act_isda
from counterweight.functions.sql import exprs, literal
from counterweight.sources.scratch import stage_lookup_table

STANDARD_HORIZON_MONTHS = (1, 3, 6, 12, 24, 36, 60, 84, 120, 240, 360, 600)

# The only curve that uses the Act/Act day count; all others use Act/365F.
_ACT_ACT_CURVE = "EUR"


class MissingCurveError(ValueError):
    """Raised when a curve required for valuation is missing from the market data."""


def curve_time(curve_name: str, as_of: str, day: str) -> str:
    """Return a SQL expression for the year fraction from ``as_of`` to ``day``, using the curve's day count."""
    return f"IF({curve_name} = '{_ACT_ACT_CURVE}', {act_act_isda(as_of, day)}, {act_365f(as_of, day)})"


def discount_curves(pillars: DataFrame) -> DataFrame:
    """Build one ``curve`` per name and ``as_of`` date from its future pillars. The factor on ``as_of`` is always 1."""
    points = pillars.filter("pillar_date > as_of").selectExpr(
        "curve_name",
        "as_of",
        "pillar_date",
        f"{curve_time('curve_name', 'as_of', 'pillar_date')} AS time",
        "ln(discount_factor) AS level",
    )
    start_time, start_log_df = (
        f"coalesce(get(points, i - 1).{name}, 0D)" for name in ("time", "level")
    )
    segment = curve_segment(
        start_time,
        start_log_df,
        f"({start_log_df} - point.level) / (point.time - {start_time})",
    )
    return (
        points.groupBy("curve_name", "as_of")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(time, level, pillar_date))) AS points"
            )
        )
        .selectExpr(
            "curve_name",
            "as_of",
            "points.pillar_date AS pillar_dates",
            f"transform(points, (point, i) -> {segment}) AS curve",
        )
    )


def lookup_discount_factors(df: DataFrame, curves: DataFrame, day: str) -> DataFrame:
    """Add the ``discount_factor`` at ``day`` from each row's curve, or null if the curve is missing."""
    year_fraction = curve_time("curve_name", "as_of", day)
    joined_df = df.selectExpr("*", f"{year_fraction} AS curve_time").join(
        stage_lookup_table(curves), ["curve_name", "as_of"], "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"{factor('curve', 'curve_time')} AS discount_factor"
    )


def compute_curve_rates(
    curves: DataFrame, horizon_months: Sequence[int] = STANDARD_HORIZON_MONTHS
) -> DataFrame:
    """Compute the discount factor, annually compounded zero rate and forward rate at each horizon."""
    return (
        curves.selectExpr(
            "*",
            f"explode(array({', '.join(map(str, horizon_months))})) AS horizon_months",
        )
        .selectExpr("*", "horizon_months / 12D AS t")
        .selectExpr("*", f"{log_factor('curve', 't')} AS level")
        .selectExpr(
            "curve_name",
            "as_of",
            "horizon_months",
            "exp(level) AS discount_factor",
            "expm1(-level / t) AS zero_rate",
            f"{forward_rate('curve', 't')} AS forward_rate",
        )
    )


@dataclass(frozen=True)
class TodayCurves:
    """The small set of curves used to value a portfolio, embedded in the query plan as literals."""

    as_of: date
    segments: Mapping[str, Sequence[tuple[float, float, float]]]
    pillar_dates: Mapping[str, Sequence[date]]

    @classmethod
    def load(
        cls,
        pillars: DataFrame,
        as_of: date,
        curve_names: Sequence[str] = ("USD", "EUR"),
    ) -> "TodayCurves":
        """Collect the curves to the driver, raising if any is missing. Each has at most one pillar per day."""
        requested_pillars = pillars.filter(
            f"as_of = {literal(as_of)} AND curve_name IN ({', '.join(map(literal, curve_names))})"
        )
        segments, pillar_dates = {}, {}
        for row in discount_curves(requested_pillars).collect():
            segments[row.curve_name] = [tuple(segment) for segment in row.curve]
            pillar_dates[row.curve_name] = row.pillar_dates
        missing = [name for name in curve_names if name not in segments]
        if missing:
            raise MissingCurveError(
                f"No {' or '.join(missing)} discount curve for {as_of}"
            )
        return cls(as_of, segments, pillar_dates)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each curve as a column, such as ``usd_curve``."""
        columns = []
        for name, segments in self.segments.items():
            segments_json = json.dumps(
                [
                    dict(zip(("start", "log_factor", "rate"), segment))
                    for segment in segments
                ]
            )
            columns.append(
                f"from_json('{segments_json}', '{CURVE_TYPE}') AS {name.lower()}_curve"
            )
        return df.selectExpr("*", *columns)

    def time(self, curve_name: str, day: str) -> str:
        """Return a SQL expression for the year fraction from ``as_of`` to ``day``, using the curve's day count."""
        day_count = act_act_isda if curve_name == _ACT_ACT_CURVE else act_365f
        return day_count(literal(self.as_of), day)
