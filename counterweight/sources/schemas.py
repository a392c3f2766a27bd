"""Explicit schemas for the input tables. Schema inference is never used on input data."""

SCHEMAS = {
    "instrument_lines": """
        line_id BIGINT, file_name STRING, layout STRING, line_no INT, received_at TIMESTAMP_NTZ,
        line_text STRING""",
    "curve_lines": """
        line_id BIGINT, curve_name STRING, kind STRING, as_of DATE, received_at TIMESTAMP_NTZ,
        line_text STRING""",
    "fixing_lines": "line_id BIGINT, index_name STRING, received_at TIMESTAMP_NTZ, line_text STRING",
    "holidays": "calendar_name STRING, holiday_date DATE, holiday_name STRING",
    "path_draws": "path_id BIGINT, draws ARRAY<DOUBLE>",
    "csa_terms": """
        terms_id BIGINT, counterparty BIGINT, valid_from DATE, ia1 DOUBLE, ia2 DOUBLE,
        threshold1 DOUBLE, threshold2 DOUBLE, mta1 DOUBLE, mta2 DOUBLE, rounding DOUBLE,
        opening_balance DOUBLE, credit_limit DOUBLE""",
    "exposure_records": """
        record_id BIGINT, batch_key STRING, counterparty BIGINT, path_id BIGINT, step INT,
        time_grid DOUBLE, non_coll_exp DOUBLE, coll_exp DOUBLE, written_at TIMESTAMP_NTZ""",
    "cube_lines": "counterparty BIGINT, run_name STRING, file_kind STRING, line_no BIGINT, line_text STRING",
    "bonds": """
        bond_id BIGINT, issuer BIGINT, kind STRING, face DOUBLE, issue_date DATE, maturity DATE,
        coupon DOUBLE, spread DOUBLE, coupon_months INT, redemption DOUBLE, day_count STRING,
        calendar_name STRING, in_arrears BOOLEAN, discount_curve STRING, forecast_curve STRING,
        market_price DOUBLE""",
    "rate_quotes": """
        quote_id BIGINT, curve_name STRING, as_of DATE, kind STRING, tenor STRING, issue_date DATE,
        maturity DATE, coupon DOUBLE, day_count STRING, quote_value DOUBLE, received_at TIMESTAMP_NTZ""",
    "cds_quotes": """
        quote_id BIGINT, issuer BIGINT, as_of DATE, tenor STRING, spread DOUBLE, recovery DOUBLE,
        received_at TIMESTAMP_NTZ""",
    "cds_trades": """
        trade_id BIGINT, counterparty BIGINT, issuer BIGINT, side STRING, notional DOUBLE,
        spread DOUBLE, start_date DATE, maturity DATE""",
    "factor_draws": "path_id BIGINT, gas_draws ARRAY<DOUBLE>, credit_draws ARRAY<DOUBLE>",
    "factor_correlations": "estimate_id BIGINT, as_of DATE, rates_gas DOUBLE, rates_credit DOUBLE, gas_credit DOUBLE",
    "spread_vols": "vol_id BIGINT, issuer BIGINT, as_of DATE, volatility DOUBLE",
    "swaption_quotes": """
        quote_id BIGINT, curve_name STRING, as_of DATE, expiry STRING, swap_length STRING, volatility DOUBLE,
        received_at TIMESTAMP_NTZ""",
}
