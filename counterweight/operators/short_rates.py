"""The two kinds of short-rate model that swaptions are valued under, as array formulas for use inside tasks.

Both reproduce a given discount curve. ``parameters`` are speed and volatility, and for two factors then those of the
second one and the correlation.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

LOGNORMAL = "black_karasinski"

_normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2, otypes=[float])


class SwaptionQuotes(NamedTuple):
    """At-the-money swaptions with half-yearly payments, and their curve's factor at any time."""

    expiry_months: np.ndarray
    length_months: np.ndarray
    forward_rate: np.ndarray
    factor: Callable[[np.ndarray], np.ndarray]

    def paid(self, months_after: np.ndarray) -> np.ndarray:
        """What the bond behind each swap pays some months after its expiry."""
        is_coupon = (
            (months_after > 0)
            & (months_after % 6 == 0)
            & (months_after <= self.length_months)
        )
        return is_coupon * self.forward_rate / 2 + (months_after == self.length_months)


class SwapPeriods(NamedTuple):
    """The coming fixed periods of a swap: ``times`` and today's ``factors`` at their bounds, and each ``accrual``."""

    times: np.ndarray
    factors: np.ndarray
    accrual: np.ndarray


class SimulatedLegs(NamedTuple):
    """At the start of each period and on each path: the model's factors, and the rest of a swap in today's money."""

    states: np.ndarray
    floating: np.ndarray
    annuity: np.ndarray


class GaussianModel:
    """The short rate is a known function of time plus one or two mean-reverting factors."""

    def __init__(self, parameters: Sequence[float]) -> None:
        self.speeds = np.array(parameters[:4:2])
        vols = np.array(parameters[1:4:2])
        self._shocks = np.outer(vols, vols) * np.where(
            np.eye(len(vols)), 1, parameters[-1]
        )

    def covariance(self, years: np.ndarray) -> np.ndarray:
        """Of the factors' moves over each span of time."""
        together = np.add.outer(self.speeds, self.speeds)
        return self._shocks * -np.expm1(-np.multiply.outer(years, together)) / together

    def walk(self, times: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """The factors at some times, from a matrix of draws with a column per path."""
        spans = np.diff(times, prepend=0)
        n_factors = len(self.speeds)
        lift = np.eye(n_factors)
        roots = np.linalg.cholesky(
            self.covariance(spans) * (1 + 1e-12 * lift) + 1e-300 * lift
        )
        states = roots @ draws[: len(times) * n_factors].reshape(
            len(times), n_factors, -1
        )
        for n in range(1, len(times)):
            states[n] += np.exp(-self.speeds * spans[n])[:, None] * states[n - 1]
        return states

    def prices(self, quotes: SwaptionQuotes) -> np.ndarray:
        """As a sum of bond options that share one exercise boundary. For two factors, that is taken as straight."""
        expiry = quotes.expiry_months / 12
        months = np.arange(6, quotes.length_months.max() + 1, 6)[:, None]
        worth = quotes.paid(months) * quotes.factor(expiry + months / 12)
        strike = quotes.factor(expiry)
        loadings = self._loadings(months[:, 0] / 12)
        with_swap = np.einsum(
            "ki,qij,jq->kq", loadings, self.covariance(expiry), loadings.T @ worth
        )
        slopes = with_swap / np.sqrt(np.maximum((worth * with_swap).sum(axis=0), 1e-30))
        edge = 0
        for _ in range(4):
            bonds = worth * np.exp(slopes * (edge - slopes / 2))
            total = bonds.sum(axis=0)
            rise = np.maximum((slopes * bonds).sum(axis=0), 1e-300)
            edge = np.clip(edge - np.log(total / strike) * total / rise, -9, 9)
        return (worth * _normal_cdf(slopes - edge)).sum(axis=0) - strike * _normal_cdf(
            -edge
        )

    def legs(self, periods: SwapPeriods, draws: np.ndarray) -> SimulatedLegs:
        """Relative to the bond that matures with the swap, every bond is lognormal in the factors."""
        times, factors, accrual = periods
        states, legs = self.walk(times[:-1], draws), []
        for n, covariance in enumerate(self.covariance(times[:-1])):
            loadings = self._loadings(times[n:] - times[n])
            loadings = loadings[-1] - loadings
            levels = (
                np.log(factors[n:]) - (loadings @ covariance * loadings).sum(axis=1) / 2
            )
            bonds = np.exp(levels[:, None] + np.dot(loadings, states[n]))
            legs.append((bonds[0] - bonds[-1], accrual[n:] @ bonds[1:]))
        return SimulatedLegs(states, *np.stack(legs, axis=1))

    def _loadings(self, years: np.ndarray) -> np.ndarray:
        return -np.expm1(-np.outer(years, self.speeds)) / self.speeds


class LognormalModel(GaussianModel):
    """The logarithm of the short rate is a known function of time plus one factor. Bonds have no closed form."""

    def prices(self, quotes: SwaptionQuotes) -> np.ndarray:
        """By quadrature over the factor, a quarter or a month at a time."""
        months = math.gcd(3, *quotes.expiry_months.tolist())
        n_steps = (quotes.expiry_months + quotes.length_months).max() // months
        dt = months / 12
        step, widest = np.sqrt(self.covariance(np.array([dt, n_steps * dt])).ravel())
        spacing = min(0.7 * step, 0.3)
        fading = self.speeds[0] * dt
        states = spacing * np.arange(
            -(reach := math.ceil(5 * widest / spacing)), reach + 1
        )
        moves = np.exp(
            -np.minimum(
                ((states - states[:, None] * math.exp(-fading)) / step) ** 2, 200
            )
            / 2
        )
        moves /= moves.sum(axis=1, keepdims=True)
        # The mean of the factor within a step is this much nearer to 0 than that of its two ends.
        rates = np.exp(states * math.tanh(fading / 2) / (fading / 2))
        worth, halves = [1.0 * (states == 0)], []
        for middle, end in quotes.factor(
            np.arange(1, 2 * n_steps + 1) * dt / 2
        ).reshape(-1, 2):
            moved = (
                worth[-1] * (early := _discounts(worth[-1], rates, middle))
            ) @ moves
            halves.append(
                (early[:, None], (late := _discounts(moved, rates, end))[:, None])
            )
            worth.append(moved * late)
        bonds, gains = np.zeros((2, len(states), len(quotes.forward_rate)))
        for n, (early, late) in reversed(list(enumerate(halves))):
            bonds = early * (
                moves
                @ (
                    late
                    * (bonds + quotes.paid((n + 1) * months - quotes.expiry_months))
                )
            )
            gains = np.where(quotes.expiry_months == n * months, bonds - 1, gains)
        return _integrate_positive_part(
            gains, np.array(worth)[quotes.expiry_months // months].T
        )

    def legs(self, periods: SwapPeriods, draws: np.ndarray) -> SimulatedLegs:
        """Each path discounts along its own rates, and the rest of the swap is a regression on the factor."""
        states = self.walk(periods.times, draws)
        rates = np.exp(states[:, 0])
        deflators = [np.ones(draws.shape[1])]
        for before, now, factor in zip([1, *rates], rates, periods.factors):
            deflators.append(
                deflators[-1]
                * _discounts(deflators[-1], before + now, factor * draws.shape[1])
            )
        deflators, legs = np.array(deflators[1:]), []
        for n, state in enumerate(states[:-1, 0]):
            basis = np.vander(state / state.std(), 4).T * deflators[n]
            realised = np.stack(
                [deflators[n] - deflators[-1], periods.accrual[n:] @ deflators[n + 1 :]]
            )
            legs.append(fit_least_squares(basis, realised))
        return SimulatedLegs(states[:-1], *np.stack(legs, axis=1))


def create_short_rate_model(name: str, parameters: Sequence[float]) -> GaussianModel:
    """The model of a name. All but ``LOGNORMAL`` are Gaussian."""
    return (
        LognormalModel(parameters) if name == LOGNORMAL else GaussianModel(parameters)
    )


def fit_least_squares(basis: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """The least-squares fit of each row of ``observed`` by the rows of a basis, which may depend on each other."""
    products = basis @ basis.mT
    ridged = products + np.eye(basis.shape[-2]) * (1e-9 * products + 1e-200)
    return (np.linalg.solve(ridged, basis @ observed[..., None]).mT @ basis)[..., 0, :]


def _discounts(worth: np.ndarray, rates: np.ndarray, target: float) -> np.ndarray:
    """Discount factors at that multiple of ``rates`` which brings the total of ``worth`` down to ``target``.

    The total is convex in the multiple, so Newton's method comes from above and never overshoots.
    """
    discounts = np.ones(len(rates))
    weighted = worth * rates
    while (excess := worth @ discounts - target) > 1e-11 * target > 0:
        discounts *= np.exp(-excess / (weighted @ discounts) * rates)
    return discounts


def _integrate_positive_part(gains: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each column's weighted sum of gains above 0, corrected for the kink between two states."""
    falls = (gains[:-1] > 0) & (gains[1:] <= 0)
    drop = np.where(falls, gains[:-1] - gains[1:], 1)
    share = gains[:-1] / drop
    kink = (
        falls
        * drop
        * (weights[:-1] + share * np.diff(weights, axis=0))
        * (share * share - share + 1 / 6)
        / 2
    )
    return (weights * np.maximum(gains, 0)).sum(axis=0) + kink.sum(axis=0)
