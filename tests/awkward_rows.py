"""Edge cases for every input table. All data, including the malformed text, is synthetic."""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from counterweight.sources.schemas import SCHEMAS

TODAY = date(2020, 4, 7)
NOON = datetime(2020, 4, 7, 12)
SPECIAL_CHARS_BATCH_KEY = ' a,"b"/\\c\r\nd=é% '

TWINS, HEDGED, FORWARDS_ONLY = (11, 12), 13, 14

_SWING_FIELD_VALUES = "1000,2.5,0.03,0.01,0.4"
_CURRENT_LINES = [
    *(
        f"IRS,{counterparty},2019-08-17,3Y,1250000,0.0173,Receiver"
        for counterparty in TWINS
    ),
    *(f"FXFWD,{counterparty},19/10/19,1y,365000,1.12,," for counterparty in TWINS),
    *(
        f"IRS,{HEDGED},2020-01-29,18M,750000.25,0.02,{side}"
        for side in ("Payer", "Receiver")
    ),
    f"FXFWD,{FORWARDS_ONLY},2020-03-31,1W,5e4,1.1,USD",
    f"FXFWD,{FORWARDS_ONLY},2020-06-30,2M,-2.5E+5,1.2,USD,EUR,extra",
    "\ufeff IRS\t, 007 ,29/2/20,02y,+.5e6,-0.001,Payer\r",
    "IRS,7,7-4-2020,1W,5.,0.01,Payer",
    "IRS,7,2020-04-07,13Y,-300000,0.015,Payer",
    "IRS,7,2020-03-04,1M,900000,0.015,Payer",
    "IRS,7,2019-12-01,1Y,0,0.015,Receiver",
    "IRS,8,1999-01-01,1Y,100,0.05,Payer",
    "FXFWD,9,2020-03-31,1W,100,1.1",
    *(
        f"IRS,7,{day},1Y,1,0.01,Payer"
        for day in ("2020-4-7", "29/2/21", "1900-12-31", "1-1-2200", "1/1/2020", "")
    ),
    *(
        f"IRS,7,2020-01-02,{tenor},1,0.01,Payer"
        for tenor in ("00Y", "100M", "5D", "٥Y", "1 Y")
    ),
    *(
        f"IRS,7,2020-01-02,1Y,{number},0.01,Payer"
        for number in ("5D", "nan", "1e999", "0x10", ".", "1e", "1\n", '"1"')
    ),
    *(
        f"IRS,{party},2020-01-02,1Y,1,0.01,Payer"
        for party in ("0", "000", "-7", "+7", "7.0", "1" * 19)
    ),
    "IRS,7,2020-01-02,1Y,1,0.01,payer",
    "irs,15,2020-01-02,1Y,1,0.01,Payer",
    "IRS",
    "",
    " ,\t,\ufeff\r",
    f"SWING,7,2020-04-07,2020-04-08,{_SWING_FIELD_VALUES},0.05,0.1,7,4.5,1.8,1.3,0.05,30,40,70",
    f"SWING,7,2020-04-07,1/3/20,{_SWING_FIELD_VALUES},-0.6,0,0.5,1.2,1,3,0.1,30,40,70",
    f"SWING,7,2020-04-07,2024-01-01,{_SWING_FIELD_VALUES},0,0,40,30,0,0.1,0.9,30,40,70",
    f"SWING,7,2020-04-07,2019-01-01,{_SWING_FIELD_VALUES},0,0,7,4.5,1.8,1.3,0.2,30,40,70",
    f"SWING,7,2020-04-07,2020-06-01,{_SWING_FIELD_VALUES},0,0,0,0.5,2.5,0,0,30,40,70",
    "SWING,7,2020-04-07,2020-06-01,1000,0,0.03,0.01,0,0,0,7,1,1.8,1.3,0.2,30,40,70",
    f"SWING,7,2020-04-07,2020-06-01,{_SWING_FIELD_VALUES},0,0,7,4.5,1.8,1.3,0.2,30,40,1234567890",
    *["FXFWD,9,2020-03-30,1W,200,1.1"] * 2,
    "SWING,7,2020-04-07,2020-06-01,1000,2.5,0.05,0.01,0,0,0,7,4.5,1.8,1.3,0.2,30,40,70",
]
_OTHER_LINES = [
    ("old/a b,c.csv", "legacy", "IRS,2019-05-25,2Y,840000,0.0211,Payer"),
    ("old/a b,c.csv", "legacy", "FXFWD,2019-11-16,1Y,275000,1.14"),
    ("old/done.csv", "legacy", "FXFWD,2010-03-12,1Y,615000,1.31,USD,EUR"),
    (
        "old/done.csv",
        "legacy",
        f"SWING,2020-04-07,2020-06-01,{_SWING_FIELD_VALUES},0,0,7,4.5,1.8,1.3,0.2,30,40,70",
    ),
    ("future.csv", "v3", "IRS,7,2020-01-02,1Y,1,0.01,Payer"),
]


def _instrument_lines() -> list[tuple]:
    lines = [("odd.csv", "current", text) for text in _CURRENT_LINES] + _OTHER_LINES
    rows = [
        (n, name, layout, n + 1, NOON - timedelta(n % 2), text)
        for n, (name, layout, text) in enumerate(lines)
    ]
    return rows + rows[:3]


def _curve_lines() -> list[tuple]:
    lines = [
        ("ONE", "discount", 0, "2021-04-07,0.98"),
        ("ONE", "discount", 1, "2021-04-07,-1"),
        ("ONE", "discount", -1, "7/4/21,0.5"),
        ("ONE", "discount", 0, "2020-04-07,0.9"),
        ("ONE", "discount", 0, "2020-04-06,1"),
        ("NONE", "discount", 0, "2020-04-07,1"),
        ("usd", "discount", 0, "\ufeff2020-05-07,1.01,remark"),
        ("USD", "other", 9, "2021-04-07,0.1"),
        ("SPOT", "gas", 0, "2020-05-01,-1.5"),
        ("SPOT", "gas", 0, "2020-05-01,0"),
    ]
    return [
        (-n - 1, name, kind, TODAY, NOON + timedelta(hours=offset_hours), text)
        for n, (name, kind, offset_hours, text) in enumerate(lines)
    ]


def _fixing_lines() -> list[tuple]:
    lines = [
        ("OLD", "2001-01-02,5"),
        ("LATE", "2020-04-04,-0.5"),
        ("LATE", "2020-04-09,0"),
        ("NEVER", "2020-04-01,."),
    ]
    lines += [("USD3M", "2020-04-20,9")]
    for n in range(40):
        lines += [
            ("FLAT", f"{TODAY - timedelta(n)},1.1"),
            ("ZIGZAG", f"{TODAY - timedelta(n)},{n % 2 + n / 100}"),
        ]
    return [(-n - 1, name, NOON, text) for n, (name, text) in enumerate(lines)]


def _holidays() -> list[tuple]:
    long_closure = [
        ("SHUT", date(1984, 12, 20) + timedelta(n), None) for n in range(60)
    ]
    recent_holidays = [
        ("UK", date(2020, 4, 6), "a"),
        ("UK", TODAY, "a"),
        ("UK", TODAY, "b"),
    ]
    return [*recent_holidays, ("US", date(2081, 1, 1), None), *long_closure]


def _path_draws() -> list[tuple]:
    draws = np.random.default_rng(5).standard_normal((22, 900)).tolist()
    draws[0][3:7] = [None, nan, inf, -inf]
    draws[1], draws[2] = draws[1][:20], []
    return [(7 * n - 30, path) for n, path in enumerate(draws)]


def _csa_terms() -> list[tuple]:
    return [
        (-1, 7, TODAY, 1e4, 3e4, 0.0, 0.0, 0.0, 0.0, 0.0, -5e4, 0.0),
        (-2, 7, TODAY, *[1.0] * 9),
        (-3, HEDGED, TODAY, nan, inf, 0.0, 0.0, None, -1.0, -inf, 25000.0, nan),
        (-4, FORWARDS_ONLY, None, *[1.0] * 9),
        (-5, FORWARDS_ONLY, TODAY + timedelta(1), *[1.0] * 9),
    ]


def _exposure_records() -> list[tuple]:
    values = [0.1 + 0.2, -1e-7, 123456789012345.6, -27000.0, 0.9999996, 1e22]
    cells = [
        (
            SPECIAL_CHARS_BATCH_KEY,
            7,
            n // 3 - 1,
            5 * (n % 3) - 5,
            n % 3 - 0.5,
            v,
            -v,
            NOON,
        )
        for n, v in enumerate(values)
    ]
    cells += [
        (
            "\t",
            -3,
            0,
            0,
            0.0,
            -5.0,
            -5.0,
            NOON + timedelta(minutes=15, microseconds=-1),
        ),
        ("\t", -3, 0, 0, 0.0, inf, 1.0, NOON + timedelta(1)),
        ("tie", 7, 0, 0, 0.0, 1.0, 1.0, NOON),
        ("tie", 7, 0, 0, 0.0, 2.0, 2.0, NOON),
        ("tie", 7, 0, 0, 0.0, 3.0, 3.0, NOON - timedelta(1)),
        ("eod-2020-04-07", 7, -30, 1, 9.0, 1e9, 1e9, datetime(2100, 1, 1)),
        ("eod-2020-04-07", 7, 999, 0, 0.0, 50.0, 60.0, NOON),
        *[(None,) * 8] * 2,
    ]
    rows = [(n, *cell) for n, cell in enumerate(cells)]
    return rows + rows[-3:]


def _cube_lines() -> list[tuple]:
    runs = {
        "sound": {
            "grid": ["0", " ", "[2.5e-1]\r"],
            "cube": ["[[1\t-2]", " [3 4]]", "[]", "[[5[0 +6.]", ".7 8E0"],
            "log": ["x"],
        },
        "three numbers": {"grid": ["0"], "cube": ["[[1 2 3]]"]},
        "wide grid": {"grid": ["0 1"], "cube": ["[[1 2]]"]},
        "overflow": {"grid": ["0"], "cube": ["[[1e999 2]]"]},
        "blank": {"grid": [""], "cube": ["[[]]"]},
    }
    rows = [
        (7, run, kind, 10**12 * (n - 1), text)
        for run, files in runs.items()
        for kind, lines in files.items()
        for n, text in enumerate(lines)
    ]
    return rows + rows[:5]


def _bonds() -> list[tuple]:
    base_bond = {
        "issuer": 7,
        "kind": "fixed",
        "face": 1000.0,
        "issue_date": date(2019, 1, 31),
        "maturity": date(2024, 2, 29),
        "coupon": 0.04,
        "spread": 0.002,
        "coupon_months": 6,
        "redemption": 100.0,
        "day_count": "thirty_360",
        "calendar_name": "UK",
        "in_arrears": None,
        "discount_curve": "GOV.MAIN",
        "forecast_curve": "NEGATIVE",
        "market_price": 101.0,
    }
    overrides = [
        {},
        {"kind": "floating", "coupon_months": 5, "day_count": "act_act_bond"},
        {"kind": "floating", "in_arrears": True, "forecast_curve": "HOPELESS"},
        {"kind": "floating", "issue_date": date(2015, 3, 31), "spread": -0.05},
        {"kind": "zero", "coupon_months": 0, "day_count": None, "market_price": 1e-9},
        {
            "maturity": date(2020, 4, 30),
            "market_price": 150.0,
            "discount_curve": "NEGATIVE",
        },
        {"maturity": date(2020, 4, 9)},
        {
            "issue_date": date(2021, 1, 1),
            "discount_curve": "HOPELESS",
            "market_price": inf,
        },
        {"issue_date": date(2024, 2, 29)},
        {"face": inf},
        {"coupon": nan},
        {"coupon_months": 13},
    ]
    return [
        (n, *(base_bond | override).values()) for n, override in enumerate(overrides)
    ]


def _rate_quotes() -> list[tuple]:
    quotes = [
        ("NEGATIVE", "deposit", "03m", None, None, -0.005),
        ("NEGATIVE", "deposit", "03m", None, None, nan),
        ("NEGATIVE", "swap", "2Y", None, None, -0.004),
        ("NEGATIVE", "swap", "02y", None, None, -0.003),
        ("NEGATIVE", "swap", "36M", None, None, 0.01),
        ("NEGATIVE", "bond", None, date(2023, 8, 31), 0.0, 100.5),
        ("NEGATIVE", "bond", None, date(2024, 8, 31), None, 100.5),
        ("NEGATIVE", "swap", "9Y", None, None, 2.5),
        ("NEGATIVE", "swap", "10Y", None, None, 0.01),
        ("HOPELESS", "deposit", "1W", None, None, 3.0),
        ("HOPELESS", None, None, None, None, 0.01),
    ]
    return [
        (10**9 + n, name, TODAY, kind, tenor, None, maturity, coupon, None, value, NOON)
        for n, (name, kind, tenor, maturity, coupon, value) in enumerate(quotes)
    ]


def _cds_quotes() -> list[tuple]:
    quotes = [
        (7, "1M", 0.01, 0.0),
        (7, "2M", 0.01, 0.4),
        (7, "1Y", 0.01, 0.4),
        (8, "1y", 50.0, 0.4),
        (9, "6M", 0.9, 0.4),
        (9, "12M", 0.001, 0.4),
        (9, "1Y", 0.5, 1.0),
        (9, "1W", 0.01, 0.4),
        (9, " 5Y", 0.01, 0.4),
    ]
    quote_dates = (TODAY, date(2020, 4, 15))
    dated_quotes = [
        (issuer, quote_date, *terms, NOON)
        for issuer, *terms in quotes
        for quote_date in quote_dates
    ]
    return [(10**9 + n, *quote) for n, quote in enumerate(dated_quotes)]


def _cds_trades() -> list[tuple]:
    trades = [
        (None, 7, "Buyer", date(2020, 3, 20), date(2020, 6, 20)),
        (7, 7, "Seller", date(2020, 9, 19), date(2020, 9, 20)),
        (7, 8, "Seller", date(2019, 12, 21), date(2021, 3, 21)),
        (7, 9, "Seller", date(2020, 9, 19), date(2022, 1, 1)),
        (16, 9, "Buyer", date(2020, 1, 1), date(2021, 1, 1)),
        (7, 9, "seller", date(2020, 1, 1), date(2022, 1, 1)),
    ]
    rows = [
        (n, party, issuer, side, 1e6, 0.02, *dates)
        for n, (party, issuer, side, *dates) in enumerate(trades)
    ]
    return rows + rows[:1]


def _factor_draws() -> list[tuple]:
    return [
        (-30, [1.0, None, nan, -inf, 2.0], []),
        (-9, [6.0] * 200, [6.0] * 200),
        (-2, [-6.0] * 200, [-6.0] * 200),
    ]


def _factor_correlations() -> list[tuple]:
    estimates = [
        (0.3, -0.4, 0.2),
        (0.9, 0.9, -0.9),
        (1.0, 0.0, 0.0),
        (nan, 0.0, 0.0),
        (0.1, None, 0.1),
    ]
    return [(10**12 + n, TODAY, *estimate) for n, estimate in enumerate(estimates)]


def _spread_vols() -> list[tuple]:
    return [
        (-1 - n, issuer, TODAY, vol)
        for n, (issuer, vol) in enumerate([(7, nan), (7, -0.1), (7, 0.0), (7, 0.9)])
    ]


def _swaption_quotes() -> list[tuple]:
    quotes = [
        ("ONE", "12M", "18m", 0.2),
        ("ONE", "1y", "18M", 0.3),
        ("ONE", "1Y", "18M", nan),
        ("ONE", "1Y", "9M", 0.2),
        ("ONE", "1W", "1Y", 0.2),
        ("ONE", None, "1Y", 0.2),
        ("NONE", "1Y", "1Y", 0.2),
        ("usd", "1M", "6M", 0.2),
    ]
    return [
        (n - 100, name, TODAY, *terms, NOON) for n, (name, *terms) in enumerate(quotes)
    ]


def write_tables(sample_dir: str, output_dir: Path) -> None:
    """Write the sample tables with the edge-case rows appended. ``path_draws`` is replaced instead."""
    edge_case_rows = {
        "instrument_lines": _instrument_lines(),
        "curve_lines": _curve_lines(),
        "fixing_lines": _fixing_lines(),
        "holidays": _holidays(),
        "path_draws": _path_draws(),
        "csa_terms": _csa_terms(),
        "exposure_records": _exposure_records(),
        "cube_lines": _cube_lines(),
        "bonds": _bonds(),
        "rate_quotes": _rate_quotes(),
        "cds_quotes": _cds_quotes(),
        "cds_trades": _cds_trades(),
        "factor_draws": _factor_draws(),
        "factor_correlations": _factor_correlations(),
        "spread_vols": _spread_vols(),
        "swaption_quotes": _swaption_quotes(),
    }
    for name in SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = [
            dict(zip(sample.column_names, row, strict=True))
            for row in edge_case_rows[name]
        ]
        extra = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            extra if name == "path_draws" else pa.concat_tables([sample, extra]),
            output_dir / f"{name}.parquet",
        )
