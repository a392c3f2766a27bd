"""Model parameters for a valuation run."""

import math
from dataclasses import dataclass
from datetime import date

AS_OF = date(2020, 4, 7)
CREDIT_AS_OF = date(2020, 4, 15)
DEFAULT_PATHS = 5000
DEFAULT_SEED = 1
PFE_QUANTILE = 0.95
FLOATING_INDEX = "USD3M"
FORWARD_FORMULAS = ("mtm", "static")


@dataclass(frozen=True)
class Model:
    """Hull-White short rates for USD and EUR, and a Garman-Kohlhagen EUR/USD spot.

    Attributes:
        as_of: The valuation date, which is step 0 of every grid.
        mean_reversion: Mean reversion speed of both short rates, per year.
        rate_vol: Absolute volatility of both short rates.
        fx_spot: Spot rate on the valuation date, in USD per EUR.
        fx_vol: Lognormal volatility of the spot.
        curve_nodes: Number of annual nodes on each scenario curve.
        grid_basis: Number of days in one year of grid time.
        forward_formula: ``mtm`` marks FX forwards to each path's spot; ``static`` uses the initial spot.
        shock_streams: Index of the random stream that drives each of the USD rate, the EUR rate and the spot.
            Factors that share a stream are perfectly correlated; others are independent. With ``k``
            streams, each step uses ``k`` consecutive draws of a path.
    """

    as_of: date = AS_OF
    mean_reversion: float = 0.376739
    rate_vol: float = 0.0209835
    fx_spot: float = 1.1856
    fx_vol: float = 0.2
    curve_nodes: int = 10
    grid_basis: int = 360
    forward_formula: str = "mtm"
    shock_streams: tuple[int, int, int] = (0, 0, 0)

    def __post_init__(self) -> None:
        for name in ("mean_reversion", "fx_spot", "curve_nodes", "grid_basis"):
            if not 0 < getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be finite and above 0, not {getattr(self, name)}"
                )
        for name in ("rate_vol", "fx_vol"):
            if not 0 <= getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be finite and at least 0, not {getattr(self, name)}"
                )
        if self.forward_formula not in FORWARD_FORMULAS:
            raise ValueError(f"forward_formula must be one of {FORWARD_FORMULAS}")
        if len(self.shock_streams) != 3 or not set(self.shock_streams) <= {0, 1, 2}:
            raise ValueError(
                "shock_streams must name stream 0, 1 or 2 for each of three factors"
            )

    @property
    def draws_per_step(self) -> int:
        return max(self.shock_streams) + 1

    @property
    def node_loadings(self) -> list[float]:
        """The ``rate_loading`` of each scenario curve node, starting at node 0."""
        return [self.rate_loading(years) for years in range(self.curve_nodes + 1)]

    def rate_loading(self, years: float) -> float:
        """Return the Hull-White B factor: the drop in log price per unit of short rate for a bond maturing in ``years``."""
        return -math.expm1(-self.mean_reversion * years) / self.mean_reversion

    def rate_deviation(self, years: float) -> float:
        """Return the standard deviation of the short rate at a horizon of ``years``."""
        return self.rate_vol * math.sqrt(self.rate_loading(2 * years) / 2)
