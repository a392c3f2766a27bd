"""Parse raw trade-file lines into typed books of swaps, FX forwards and swing contracts.

Field 0 of a line is its product tag. In the ``current`` layout field 1 is the counterparty and the
product-specific fields follow; the ``legacy`` layout has no counterparty, and each file is one
netting set. The source has no trade id, so the line id is used as a surrogate key.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from counterweight.functions.parsing import (
    TRIM_CHARS,
    get_field,
    optional_text,
    parse_count,
    parse_counterparty,
    parse_date,
    parse_number,
    parse_side,
    parse_tenor,
)
from counterweight.functions.sql import exprs, first_failed_check
from counterweight.operators.ranking import add_sorted_index
from counterweight.operators.relational import computed_once

_SWING_NUMERIC_FIELDS = (
    "volume",
    "spot",
    "risk_free",
    "dividend_yield",
    "bs_vol",
    "x0",
    "x1",
    "beta",
    "eta",
    "jump_intensity",
    "speed",
    "jump_vol",
)
_COMMON_FIELD_PARSERS = {
    "start_date": parse_date,
    "tenor": parse_tenor,
    "notional": parse_number,
}

PRODUCT_TAGS = {"swap": "IRS", "forward": "FXFWD", "swing": "SWING"}

# Product-specific fields in file order, mapped to their parsers.
PRODUCT_FIELDS: dict[str, dict[str, Callable[[str], str]]] = {
    "swap": {**_COMMON_FIELD_PARSERS, "fixed_rate": parse_number, "side": parse_side},
    "forward": {
        **_COMMON_FIELD_PARSERS,
        "strike": parse_number,
        "ccy1": optional_text,
        "ccy2": optional_text,
    },
    "swing": {
        "valuation_date": parse_date,
        "first_exercise": parse_date,
        **dict.fromkeys(_SWING_NUMERIC_FIELDS, parse_number),
        **dict.fromkeys(("grid_t", "grid_x", "grid_y"), parse_count),
    },
}
NETTED_PRODUCTS = ("swap", "forward")
_NETTED_FIELDS = tuple(PRODUCT_FIELDS["swap"] | PRODUCT_FIELDS["forward"])

BOOK_COLUMNS = {
    **{
        product: ("trade_id", "counterparty", *fields)
        for product, fields in PRODUCT_FIELDS.items()
    },
    "legacy": ("trade_id", "file_name", "product", *_NETTED_FIELDS),
}


def normalize_terms(
    lines: DataFrame, products: Collection[str] = tuple(PRODUCT_TAGS)
) -> DataFrame:
    """Add each line's ``product``, ``counterparty`` and typed fields; invalid fields are null."""
    product_cases = " ".join(
        f"WHEN '{PRODUCT_TAGS[product]}' THEN '{product}'" for product in products
    )
    raw_exprs, parsers = {}, {}
    for product in products:
        for position, (column, parser) in enumerate(PRODUCT_FIELDS[product].items()):
            products_with_field = ", ".join(
                f"'{name}'" for name in products if column in PRODUCT_FIELDS[name]
            )
            raw_expr = get_field("parts", f"{position} + IF(layout = 'legacy', 1, 2)")
            raw_exprs[column], parsers[column] = (
                f"CASE WHEN product IN ({products_with_field}) THEN {raw_expr} END",
                parser,
            )
    return (
        lines.selectExpr("*", "split(line_text, ',') AS parts")
        .selectExpr(
            "*",
            f"{get_field('parts', 0)} AS tag",
            f"IF(layout = 'current', {get_field('parts', 1)}, '') AS party",
        )
        .selectExpr("*", f"CASE tag {product_cases} END AS product")
        .selectExpr(
            "*", *(f"{raw_expr} AS {column}" for column, raw_expr in raw_exprs.items())
        )
        .selectExpr(
            *lines.columns,
            "line_id AS trade_id",
            "product",
            f"{parse_counterparty('party')} AS counterparty",
            *(f"{parser(column)} AS {column}" for column, parser in parsers.items()),
        )
    )


def classify_lines(
    lines: DataFrame, products: Collection[str] = tuple(PRODUCT_TAGS)
) -> DataFrame:
    """Parse and validate each line, adding its ``route`` and, for ``rejected`` lines, a ``reason``.

    Valid trades are routed by product, or to ``legacy`` if they use the legacy layout. Lines whose
    tag matches none of ``products`` are routed to ``blank`` or ``other``.
    """
    reason_cases = []
    for product in products:
        allowed_layouts = (
            "'current', 'legacy'" if product in NETTED_PRODUCTS else "'current'"
        )
        required_fields = (
            name
            for name, parser in PRODUCT_FIELDS[product].items()
            if parser is not optional_text
        )
        checks = {
            "invalid layout": f"layout IN ({allowed_layouts})",
            "invalid counterparty": "layout = 'legacy' OR counterparty IS NOT NULL",
            **{f"invalid {name}": f"{name} IS NOT NULL" for name in required_fields},
        }
        reason_cases.append(f"WHEN '{product}' THEN {first_failed_check(checks)}")
    route_expr = f"""CASE
        WHEN product IS NULL THEN IF(line_text RLIKE '[^,{TRIM_CHARS}]', 'other', 'blank')
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN layout = 'legacy' THEN 'legacy'
        ELSE product END"""
    validated = normalize_terms(lines, products).selectExpr(
        "*", f"CASE product {' '.join(reason_cases)} END AS reason"
    )
    routed_lines = validated.selectExpr("*", f"{route_expr} AS route")
    return computed_once(
        routed_lines,
        *(
            name
            for name in routed_lines.columns
            if name not in (*lines.columns, "trade_id")
        ),
    )


def route_instruments(lines: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines, then classify each line."""
    return classify_lines(lines.distinct())


def filter_product_lines(
    lines: DataFrame, products: Collection[str], layout: str = "current"
) -> DataFrame:
    """Return the deduplicated, classified lines for the given products and layout, including rejected lines."""
    tag_filter = " OR ".join(
        f"contains(line_text, '{PRODUCT_TAGS[product]}')" for product in products
    )
    candidates = lines.filter(f"layout = '{layout}' AND ({tag_filter})").distinct()
    return classify_lines(candidates, products).filter("product IS NOT NULL")


def book(routed_lines: DataFrame, route: str) -> DataFrame:
    """Return the typed trades for one route: ``swap``, ``forward``, ``swing`` or ``legacy``."""
    return routed_lines.filter(f"route = '{route}'").selectExpr(*BOOK_COLUMNS[route])


def select_netted_trades(
    routed_lines: DataFrame, netting_key: str = "counterparty"
) -> DataFrame:
    """Return valid swaps and forwards in one table, with ``netting_key`` identifying the netting set."""
    valid_trades = routed_lines.filter(
        f"reason IS NULL AND product IN {NETTED_PRODUCTS} AND {netting_key} IS NOT NULL"
    )
    return valid_trades.selectExpr("trade_id", netting_key, "product", *_NETTED_FIELDS)


def rejected_lines(routed_lines: DataFrame) -> DataFrame:
    """Return rejected trades with their raw text and first validation failure."""
    rejected = routed_lines.filter("route = 'rejected'")
    return rejected.selectExpr(
        "line_id", "file_name", "line_no", "product", "reason", "line_text"
    )


def list_counterparties(routed_lines: DataFrame) -> DataFrame:
    """List all counterparties, numbered in ascending order, with line counts and trade counts per product."""
    count_exprs = (
        f"count_if(route = '{product}') AS n_{product}s" for product in PRODUCT_TAGS
    )
    counterparty_lines = routed_lines.filter("counterparty IS NOT NULL")
    counts = counterparty_lines.groupBy("counterparty").agg(
        *exprs("count(*) AS n_lines", *count_exprs)
    )
    indexed = add_sorted_index(counts, ["counterparty"], "position")
    return indexed.selectExpr(
        "counterparty", "position + 1 AS list_no", *counts.columns[1:]
    )
