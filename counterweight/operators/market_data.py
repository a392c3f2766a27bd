"""Load ``date,value`` series from raw lines: rate fixings, discount curves and gas prices.

Invalid lines are dropped and never override valid ones. Valid lines are deduplicated by date, keeping
the most recently received, so corrections apply regardless of input order or duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame

from counterweight.functions.parsing import get_field, parse_date, parse_number
from counterweight.functions.sql import array_of, exprs, literal
from counterweight.operators.calendars import (
    FIXING_CALENDAR,
    SETTLEMENT_CALENDAR,
    business_days,
    shift_date,
)
from counterweight.operators.relational import computed_once, get_latest_per_key
from counterweight.sources.scratch import stage_lookup_table

ARRIVAL_ORDER = ("received_at", "line_id")
FIXING_KEYS = ("index_name", "fixing_date")
PILLAR_KEYS = ("curve_name", "as_of", "pillar_date")
PERCENT = 100.0


def parse_numeric_rows(lines: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Replace ``line_text`` with its leading date and number, dropping lines where either fails to parse."""
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    parsed = (
        lines.selectExpr("*", "split(line_text, ',', 3) AS parts")
        .selectExpr(
            "*",
            f"{get_field('parts', 0)} AS date_text",
            f"{get_field('parts', 1)} AS value_text",
        )
        .selectExpr(
            *passthrough_cols,
            f"{parse_date('date_text')} AS {date_col}",
            f"{parse_number('value_text')} AS {value_col}",
        )
    )
    return computed_once(
        parsed,
        date_col,
        value_col,
        where=f"{date_col} IS NOT NULL AND {value_col} IS NOT NULL",
    )


def fixing_versions(lines: DataFrame, quote_scale: float = PERCENT) -> DataFrame:
    """Parse all valid fixing lines, dividing each quote by ``quote_scale`` to get a decimal rate."""
    parsed = parse_numeric_rows(lines, "fixing_date", "quoted")
    return parsed.selectExpr(
        *FIXING_KEYS, f"quoted / {literal(quote_scale)} AS rate", *ARRIVAL_ORDER
    )


def latest_fixings(versions: DataFrame) -> DataFrame:
    """Return the latest rate and version count per index and date. ``versions`` must already be deduplicated."""
    latest = versions.groupBy(*FIXING_KEYS).agg(
        *exprs(
            "max(struct(received_at, line_id, rate)) AS latest",
            "count(*) AS n_versions",
        )
    )
    return latest.selectExpr(*FIXING_KEYS, "latest.rate AS rate", "n_versions")


def load_fixings(lines: DataFrame, quote_scale: float = PERCENT) -> DataFrame:
    """Load the latest decimal rate per index and fixing date."""
    return get_latest_per_key(
        fixing_versions(lines, quote_scale), FIXING_KEYS, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def parse_pillar_versions(lines: DataFrame) -> DataFrame:
    """Parse all valid discount curve lines. Factors above 1 are allowed because they imply negative rates."""
    parsed = parse_numeric_rows(
        lines.filter("kind = 'discount'"), "pillar_date", "discount_factor"
    )
    pillars = parsed.filter("pillar_date >= as_of AND discount_factor > 0")
    return pillars.select(*PILLAR_KEYS, "discount_factor", *ARRIVAL_ORDER)


def load_discount_curves(lines: DataFrame) -> DataFrame:
    """Load the latest discount factor per curve, as-of date and pillar."""
    return get_latest_per_key(
        parse_pillar_versions(lines), PILLAR_KEYS, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def add_pillar_index(pillars: DataFrame) -> DataFrame:
    """Number the pillars of each curve from 0 in date order."""
    pillar_no_expr = (
        "row_number() OVER (PARTITION BY curve_name, as_of ORDER BY pillar_date) - 1"
    )
    return pillars.selectExpr(
        *PILLAR_KEYS, f"{pillar_no_expr} AS pillar_no", "discount_factor"
    )


def load_forward_prices(lines: DataFrame) -> DataFrame:
    """Load the latest gas price per curve, as-of date and delivery date. Zero and negative prices are valid."""
    keys = ("curve_name", "as_of", "delivery_date")
    parsed = parse_numeric_rows(lines.filter("kind = 'gas'"), "delivery_date", "price")
    return get_latest_per_key(
        parsed.select(*keys, "price", *ARRIVAL_ORDER), keys, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def build_daily_rate_lookup(
    fixings: DataFrame, index_name: str, as_of: date
) -> DataFrame:
    """Forward-fill an index's ``rate`` and ``rate_date`` for every day from its first fixing to ``as_of``.

    This lookup table turns an as-of join into an equi-join. An index has at most one fixing a day.
    """
    as_of_literal = literal(as_of)
    interval_expr = f"""named_struct(
        'rate_date', fixing.fixing_date, 'rate', fixing.rate,
        'last_day', coalesce(date_sub(get(history, i + 1).fixing_date, 1), {as_of_literal}))"""
    return stage_lookup_table(
        fixings.filter(
            f"index_name = {literal(index_name)} AND fixing_date <= {as_of_literal}"
        )
        .selectExpr("sort_array(collect_list(struct(fixing_date, rate))) AS history")
        .selectExpr(f"inline(transform(history, (fixing, i) -> {interval_expr}))")
        .selectExpr(
            "explode(sequence(rate_date, last_day)) AS fixing_date", "rate", "rate_date"
        )
    )


def get_recent_fixings(
    fixings: DataFrame, holidays: DataFrame, as_of: date, lookback_days: int = 90
) -> DataFrame:
    """Return each index's fixings starting ``lookback_days`` settlement days before ``as_of``, forward-filling gaps.

    A gap is a business day of the fixing calendar, up to ``as_of``, on which the index has no rate.
    """
    start_date = shift_date(holidays, SETTLEMENT_CALENDAR, as_of, -lookback_days)
    expected_dates = array_of(
        business_days(holidays, FIXING_CALENDAR, start_date, as_of)
    )
    over_clause = "OVER (PARTITION BY index_name ORDER BY fixing_date)"
    # Each fixing is valid until the next one. An index's first fixing also emits earlier gaps, with null rates.
    intervals = fixings.selectExpr(
        "index_name",
        "fixing_date AS rate_date",
        "rate",
        f"lead(fixing_date, 1, DATE'9999-12-31') {over_clause} AS next_date",
        f"lag(fixing_date) {over_clause} IS NULL AS is_first",
    ).filter(f"next_date > {literal(start_date)}")
    gap_dates_expr = f"filter(CAST({expected_dates} AS ARRAY<DATE>), d -> d < next_date AND (d > rate_date OR is_first))"
    daily_fixings = intervals.selectExpr(
        "*", f"explode(array_union(array(rate_date), {gap_dates_expr})) AS fixing_date"
    )
    return daily_fixings.filter(f"fixing_date >= {literal(start_date)}").selectExpr(
        *FIXING_KEYS,
        "fixing_date != rate_date AS is_missing",
        "IF(fixing_date >= rate_date, rate, NULL) AS rate",
        "IF(fixing_date >= rate_date, rate_date, NULL) AS rate_date",
    )
