"""The chain from raw lines to a valuation, as one object that builds each link on first use."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from counterweight.model import DEFAULT_PATHS, DEFAULT_SEED, FLOATING_INDEX, Model
from counterweight.operators import instruments, schedules
from counterweight.operators.calendars import (
    FIXING_CALENDAR,
    SETTLEMENT_CALENDAR,
    Calendar,
)
from counterweight.operators.collateral import get_current_terms
from counterweight.operators.curves import TodayCurves
from counterweight.operators.draws import generate_scenario_shocks
from counterweight.operators.grid import Grid, valuation_grid
from counterweight.operators.market_data import (
    PERCENT,
    load_discount_curves,
    load_fixings,
    build_daily_rate_lookup,
)
from counterweight.operators.relational import compute_content_digests, spread
from counterweight.operators.scenarios import CURRENCIES, Scenarios
from counterweight.operators.valuation import Positions, Valuation
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.scratch import stage_lookup_table, stage

REQUIRED_TABLES = ("instrument_lines", "holidays", "curve_lines", "fixing_lines")

_LAYOUT_BY_NETTING_KEY = {"counterparty": "current", "file_name": "legacy"}
_MARKET_STAGES = ("calendar", "curves", "rates", "terms")


@dataclass(frozen=True)
class RunSettings:
    """The choices of a valuation run.

    Attributes:
        model: The market model and the valuation date.
        n_paths: The number of paths. By default, all supplied draws or else ``DEFAULT_PATHS``.
        seed: Seed of the draws that are made when the inputs have no ``path_draws``.
        fixings_quoted_per: 100 for fixing files in percent, 1 for files in decimals.
    """

    model: Model = Model()
    n_paths: int | None = None
    seed: int = DEFAULT_SEED
    fixings_quoted_per: float = PERCENT

    def __post_init__(self) -> None:
        if self.n_paths is not None and self.n_paths < 1:
            raise ValueError(f"n_paths must be at least 1, not {self.n_paths}")
        if not self.fixings_quoted_per > 0:
            raise ValueError(
                f"fixings_quoted_per must be above 0, not {self.fixings_quoted_per}"
            )


DEFAULT_SETTINGS = RunSettings()


def _fingerprint(*parts: Any) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def _link(build: Callable[["ValuationRun"], Any]) -> property:
    """A property that is built once, even if several threads ask for it at the same time."""

    def get(run: "ValuationRun") -> Any:
        with run._locks.setdefault(build.__name__, Lock()):
            if build.__name__ not in run._links:
                run._links[build.__name__] = build(run)
            return run._links[build.__name__]

    return property(get, doc=build.__doc__)


class ValuationRun:
    """The tables of one run. Those that several later steps read are saved to scratch space once.

    Args:
        netting_key: ``counterparty``, or ``file_name`` to value each old-layout file as one set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Data,
        settings: RunSettings = DEFAULT_SETTINGS,
        netting_key: str = "counterparty",
    ) -> None:
        self.spark = spark
        self.inputs = Inputs.of(spark, data)
        self.settings = settings
        self.model = settings.model
        self.as_of = settings.model.as_of
        self.keys = (netting_key,)
        self._links: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    @_link
    def lines(self) -> DataFrame:
        """The swap and forward lines of the run's layout, typed, with any reason for rejection."""
        lines = self.inputs["instrument_lines"]
        routed = instruments.filter_product_lines(
            lines, instruments.NETTED_PRODUCTS, _LAYOUT_BY_NETTING_KEY[self.keys[0]]
        )
        return stage(
            routed.selectExpr(
                "* EXCEPT (line_text)",
                "IF(reason IS NULL, NULL, line_text) AS line_text",
            )
        )

    @_link
    def book(self) -> DataFrame:
        return instruments.select_netted_trades(self.lines, *self.keys)

    @_link
    def calendar(self) -> Calendar:
        return Calendar(self.inputs["holidays"], [SETTLEMENT_CALENDAR, FIXING_CALENDAR])

    @_link
    def trades(self) -> DataFrame:
        """All swaps and forwards, with their settlement and maturity."""
        self.prepare("book", "calendar")
        return schedules.trade_maturities(self.book, self.calendar)

    @_link
    def unpaid_cashflows(self) -> DataFrame:
        """The periods of single swaps that are paid after today."""
        swaps = spread(schedules.filter_unexpired(self.trades, self.as_of), "trade_id")
        return schedules.filter_unpaid(
            schedules.swap_cashflows(swaps, self.calendar, self.keys), self.as_of
        )

    @_link
    def netted_cashflows(self) -> DataFrame:
        return stage(schedules.net_cashflows(self.unpaid_cashflows, self.keys))

    @_link
    def netted_forwards(self) -> DataFrame:
        return schedules.net_forwards(self.trades, self.as_of, self.keys)

    @_link
    def grid_table(self) -> DataFrame:
        return valuation_grid(self.trades, self.netted_cashflows, self.model, self.keys)

    @_link
    def grid(self) -> Grid:
        return Grid.save(self.grid_table, self.keys)

    @_link
    def rates(self) -> DataFrame:
        fixings = load_fixings(
            self.inputs["fixing_lines"], self.settings.fixings_quoted_per
        )
        return build_daily_rate_lookup(fixings, FLOATING_INDEX, self.as_of)

    @_link
    def curves(self) -> TodayCurves:
        return self.load_curves(*CURRENCIES)

    @_link
    def terms(self) -> DataFrame | None:
        """Today's collateral agreements, or None if all sets get the default terms."""
        if self.keys != schedules.COUNTERPARTY_KEYS or "csa_terms" not in self.inputs:
            return None
        return stage_lookup_table(
            get_current_terms(self.inputs["csa_terms"], self.as_of)
        )

    @_link
    def scenarios(self) -> Scenarios:
        self.prepare("curves", "grid")
        return self.scenarios_on(self.grid, self.model)

    @_link
    def positions(self) -> Positions:
        return Positions(
            self.netted_cashflows, self.netted_forwards, self.rates, self.calendar
        )

    @_link
    def valuation(self) -> Valuation:
        """All netting sets under their collateral terms."""
        self.inputs.require(*REQUIRED_TABLES)
        self.prepare("scenarios", "rates", "terms")
        return Valuation.of(self.scenarios, self.positions, self.terms)

    @_link
    def market_fingerprint(self) -> str:
        """Changes whenever the settings, curves, fixings, holidays, terms or draws do."""
        self.prepare("curves", "rates", "terms")
        tables = [
            self.rates,
            self.inputs["holidays"].select("calendar_name", "holiday_date").distinct(),
        ]
        tables += [] if self.terms is None else [self.terms]
        if "path_draws" in self.inputs:
            draws = "xxhash64(transform(draws, draw -> coalesce(draw, 0D))) AS draws"
            tables.append(self.inputs["path_draws"].selectExpr("path_id", draws))
        return _fingerprint(
            self.settings,
            sorted(self.curves.segments.items()),
            compute_content_digests(tables),
        )

    @_link
    def fingerprint(self) -> str:
        """Changes with anything that the run's values depend on, but not with redelivered or reordered lines."""
        self.inputs.require(*REQUIRED_TABLES)
        market, book = run_concurrently(
            self.spark,
            lambda: self.market_fingerprint,
            lambda: compute_content_digests([self.book]),
        )
        return _fingerprint(market, book)

    def prepare(self, *links: str) -> "ValuationRun":
        """Build the named links side by side, rather than one after another on first use."""
        run_concurrently(self.spark, *(partial(getattr, self, link) for link in links))
        return self

    def valuation_in_ranges_of(self, order: str) -> Valuation:
        """The ``valuation``, with its results in ranges of an expression of the netting key."""
        self.inputs.require(*REQUIRED_TABLES)
        self.prepare("scenarios", "rates", "terms")
        return Valuation.of(
            self.scenarios.in_ranges_of(order), self.positions, self.terms
        )

    def netted_values(self) -> DataFrame:
        """Slices of every netting set's value, without collateral."""
        self.prepare("scenarios", "rates")
        return Valuation.of(self.scenarios, self.positions).netting_set_npv()

    def swaps_and_curve(self) -> tuple[DataFrame, TodayCurves]:
        """What valuing single swaps today takes: their unpaid periods with fixings, and the USD curve."""
        curves, _ = run_concurrently(
            self.spark,
            lambda: self.load_curves("USD"),
            lambda: self.prepare("unpaid_cashflows", "rates"),
        )
        return schedules.coupon_fixings(self.unpaid_cashflows, self.rates), curves

    def of_book(self, book: DataFrame) -> "ValuationRun":
        """A run on other trades that shares this one's market data."""
        self.prepare(*_MARKET_STAGES)
        run = ValuationRun(self.spark, self.inputs, self.settings, *self.keys)
        run._links = {
            "book": book,
            **{name: self._links[name] for name in _MARKET_STAGES},
        }
        return run

    def on_scenario_table(self, table: DataFrame) -> "ValuationRun":
        """This run with its short rates and spot taken from a table, in place of any draws."""
        self.prepare("grid", *_MARKET_STAGES)
        run = self.of_book(self.book)
        run._links |= {
            name: getattr(self, name)
            for name in ("lines", "trades", "netted_cashflows", "grid")
        }
        run._links["scenarios"] = Scenarios.supplied(
            self.model, self.curves, self.grid, table
        )
        return run

    def load_curves(self, *names: str) -> TodayCurves:
        """Today's discount curves of the given names; an error if one is missing."""
        return TodayCurves.load(
            load_discount_curves(self.inputs["curve_lines"]), self.as_of, names
        )

    def draws(self, n_draws: int) -> DataFrame:
        """The supplied draws, or else seeded ones."""
        if "path_draws" in self.inputs:
            return self.inputs["path_draws"]
        return generate_scenario_shocks(
            self.spark,
            self.settings.n_paths or DEFAULT_PATHS,
            n_draws,
            self.settings.seed,
        )

    def scenarios_on(self, grid: Grid, model: Model) -> Scenarios:
        """The run's draws under any model and on any grid."""
        wanted = self.settings.n_paths
        seed = None if "path_draws" in self.inputs else self.settings.seed
        scenarios = Scenarios.build(
            model,
            self.curves,
            grid,
            self.draws(grid.last_step * model.draws_per_step),
            seed,
        )
        if wanted not in (None, scenarios.paths.count):
            raise ValueError(
                f"{wanted} paths were asked for, but the supplied draws have {scenarios.paths.count}"
            )
        return scenarios
