"""Numerical routines that Spark lacks: the normal CDF, root finding and Gaussian quadrature for sums."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np

from counterweight.functions.sql import bind, literal

# Hart's rational approximation to the normal tail (Computer Approximations, 1968), highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)

_SECANT_STEPS = 20
_BISECTION_STEPS = 55
_ROOT_TOLERANCE = 1e-14


def polynomial(coefficients: Sequence[float | str], x: str) -> str:
    """Build a polynomial in Horner form. Coefficients are numbers or expressions, highest power first."""
    terms = (term if isinstance(term, str) else literal(term) for term in coefficients)
    return reduce(lambda acc, term: f"({acc} * {x} + {term})", terms)


def gauss_summation_rule(n_points: int, n_nodes: int) -> list[tuple[float, float]]:
    """Return ascending Gaussian quadrature nodes and their weights for a sum over the integers 0 to ``n_points - 1``.

    The rule is exact for polynomials of degree below ``2 * n_nodes``. It diagonalizes the Jacobi matrix of the discrete
    Chebyshev polynomials (Golub and Welsch, "Calculation of Gauss Quadrature Rules", 1969).
    """
    squares = np.arange(1, n_nodes) ** 2
    off_diagonal = np.sqrt(squares * (n_points**2 - squares) / (16 * squares - 4))
    nodes, eigenvectors = np.linalg.eigh(np.diag(off_diagonal, -1))
    return list(
        zip(
            (nodes + (n_points - 1) / 2).tolist(),
            (n_points * eigenvectors[0] ** 2).tolist(),
        )
    )


def normal_cdf(x: str) -> str:
    """Return the standard normal CDF, with an absolute error of about 1e-16. ``x`` should be a column name."""
    abs_x = f"least(abs({x}), 40D)"
    tail = f"exp(-{abs_x} * {abs_x} / 2) * {polynomial(_TAIL_NUMERATOR, abs_x)} / {polynomial(_TAIL_DENOMINATOR, abs_x)}"
    return f"(IF({x} > 0, 1D, 0D) + IF({x} > 0, -1D, 1D) * {tail})"


def find_root(
    function: Callable[[str], str], low: float, high: float, guess: str
) -> str:
    """Find a root of ``function`` between ``low`` and ``high``, or return null if there is no sign change.

    The secant method starts from ``guess`` and usually converges within eight evaluations. A step that leaves
    the bracket falls back to bisection, and only bisection is used after ``_SECANT_STEPS`` iterations,
    which guarantees convergence.
    """
    if not -math.inf < low < high < math.inf:
        raise ValueError(f"[{low}, {high}] is not a bracket")
    tolerance = literal(_ROOT_TOLERANCE)
    initial_state = f"""named_struct(
        'low', {literal(low)}, 'high', {literal(high)},
        'x', IF(ends[0] = 0, {literal(low)}, {literal(high)}), 'y', ends[1],
        'next', double({guess}), 'done', ends[0] = 0 OR ends[1] = 0)"""
    trial = f"""IF(attempt <= {_SECANT_STEPS} AND search.next > search.low AND search.next < search.high,
        search.next, (search.low + search.high) / 2)"""
    is_below_root = "signum(miss) = signum(ends[0])"
    secant_step = "try_divide(miss * (trial - search.x), miss - search.y)"
    next_state = f"""named_struct(
        'low', IF({is_below_root}, trial, search.low), 'high', IF({is_below_root}, search.high, trial),
        'x', trial, 'y', miss,
        'next', IF(attempt = 1, trial + IF({is_below_root}, 1e-3D, -1e-3D), trial - {secant_step}),
        'done', miss = 0 OR search.high - search.low < {tolerance}
            OR abs(trial - search.x) < 1e-4D AND (abs({secant_step}) < {tolerance}) IS TRUE)"""
    root = f"""aggregate(
        sequence(1, {_SECANT_STEPS + _BISECTION_STEPS}), {initial_state},
        (search, attempt) -> IF(search.done, search, {bind("trial", trial, bind("miss", function("trial"), next_state))}),
        search -> search.x)"""
    endpoint_values = f"transform(array({literal(low)}, {literal(high)}), trial -> {function('trial')})"
    return bind(
        "ends",
        endpoint_values,
        f"CASE WHEN signum(ends[0]) * signum(ends[1]) <= 0 THEN {root} END",
    )
