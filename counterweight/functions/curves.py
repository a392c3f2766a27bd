"""Piecewise-flat rate curves represented as arrays.

A curve is an array of segments ordered by time. Each segment holds its start time, the log factor
at that time, and a constant rate. The first and last segments are extrapolated backward and
forward. Discount curves and survival curves share this representation.
"""

from collections.abc import Callable

from counterweight.functions.numerics import find_root
from counterweight.functions.sql import bind

CURVE_TYPE = "ARRAY<STRUCT<start: DOUBLE, log_factor: DOUBLE, rate: DOUBLE>>"

# Maps a time expression to the expression for a curve's factor at that time.
DiscountFactorFn = Callable[[str], str]


def curve_segment(start: str, log_factor: str, rate: str) -> str:
    """Build the struct for one curve segment."""
    return f"named_struct('start', {start}, 'log_factor', {log_factor}, 'rate', {rate})"


def _eval_on_segment(curve: str, time: str, result_expr: str) -> str:
    select_segment = f"(piece, other) -> IF(other.start <= {time}, other, piece)"
    return (
        f"aggregate({curve}, get({curve}, 0), {select_segment}, piece -> {result_expr})"
    )


def log_factor(curve: str, time: str) -> str:
    """Return the log of the curve's factor at ``time``, or null for a null or empty curve."""
    return _eval_on_segment(
        curve, time, f"piece.log_factor - piece.rate * ({time} - piece.start)"
    )


def factor(curve: str, time: str) -> str:
    """Return the discount factor or survival probability at ``time``."""
    return f"exp({log_factor(curve, time)})"


def forward_rate(curve: str, time: str) -> str:
    """Return the instantaneous forward rate at ``time``. At a pillar, use the segment that starts there."""
    return _eval_on_segment(curve, time, "piece.rate")


def bootstrap(
    quotes: str,
    present_value: Callable[[str, str, DiscountFactorFn], str],
    low: float,
    high: float,
) -> str:
    """Bootstrap a curve from an array of quotes, one segment per quote, stopping at the first failure.

    A quote is a struct with a ``pillar`` time, an initial rate ``guess``, and cash ``flows`` that each have a
    ``time`` and don't straddle an earlier pillar. ``present_value(quote, flows, factor)`` prices a subset of
    those flows. Each segment's rate is solved between ``low`` and ``high`` so that the quote's total value is zero.
    Flows up to the previous pillar are priced once; only the remaining flows are repriced by the root finder.
    """
    quote = f"{quotes}[position]"
    start = f"coalesce(get({quotes}, position - 1).pillar, 0D)"

    def fitted_log_factor(time: str) -> str:
        return f"coalesce({log_factor('fitted', time)}, 0D)"

    known_pv = present_value(
        quote,
        f"filter({quote}.flows, f -> f.time <= {start})",
        lambda time: f"exp({fitted_log_factor(time)})",
    )
    boundary_state = f"""named_struct(
        'time', {start}, 'level', {fitted_log_factor(start)},
        'settled', {known_pv}, 'open', filter({quote}.flows, f -> f.time > {start}))"""

    def pricing_error(rate: str) -> str:
        remaining_pv = present_value(
            quote,
            "edge.open",
            lambda time: f"exp(edge.level - {rate} * ({time} - edge.time))",
        )
        return f"edge.settled + {remaining_pv}"

    root = find_root(pricing_error, low, high, guess=f"{quote}.guess")
    extended_curve = (
        f"concat(fitted, array({curve_segment('edge.time', 'edge.level', 'solution')}))"
    )
    next_curve = bind(
        "edge",
        boundary_state,
        bind("solution", root, f"IF(solution IS NULL, fitted, {extended_curve})"),
    )
    return f"""aggregate(
        sequence(0, size({quotes}) - 1), CAST(array() AS {CURVE_TYPE}),
        (fitted, position) -> IF(size(fitted) = position AND {quote}.pillar > {start}, {next_curve}, fitted))"""
