"""Test the daily P&L explain against a full revaluation of the book on each day."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from counterweight.operators.explain import expand_to_active_days
from counterweight.plans import sql
from counterweight.sources.outputs import Outputs
from tests.expected import ReferenceDatabase

AS_OF_DATE_TABLES = (
    "factors_today",
    "coupon_fixings",
    "unpaid_periods",
    "swap_values_today",
    "fx_forward_values_today",
)


def test_attributes_value_changes_by_cause(spark, data_dir, result, output_root):
    reference_db = ReferenceDatabase(data_dir)
    days = reference_db.query(
        """SELECT as_of FROM curve_segments WHERE curve_name IN ('USD', 'EUR')
        GROUP BY as_of HAVING count(DISTINCT curve_name) = 2 ORDER BY as_of"""
    )["as_of"].to_pylist()
    expected = defaultdict(lambda: np.zeros(4))
    previous_npvs = {}
    n_values = 0
    for day in days:
        for name in AS_OF_DATE_TABLES:
            reference_db.redefine(
                name, sql.read_statement(name).replace("2020-04-07", str(day))
            )
        trades = reference_db.rows(
            f"""SELECT trade_id, m.counterparty, coalesce(s.npv, f.npv) AS npv
            FROM trade_maturities m JOIN trade_fields ON trade_id = line_id
            LEFT JOIN swap_values_today s USING (trade_id) LEFT JOIN fx_forward_values_today f USING (trade_id)
            WHERE received_at::DATE <= DATE '{day}'"""
        )
        for trade in trades:
            cause_index = (
                1
                if trade["trade_id"] not in previous_npvs
                else 2 if trade["npv"] is None else 3
            )
            npv = trade["npv"] or 0
            expected[day, trade["counterparty"]][
                [0, cause_index]
            ] += npv, npv - previous_npvs.get(trade["trade_id"], 0)
            previous_npvs[trade["trade_id"]] = npv
        n_values += len(trades)
    rows = result("daily_value_explain").to_pylist()
    assert (
        len(rows) == len(expected) and np.abs(list(expected.values())).sum(axis=0).all()
    )
    for day, counterparty, *metrics in map(dict.values, rows):
        expected_metrics = expected[day, counterparty].tolist()
        assert metrics == pytest.approx(
            (
                expected_metrics
                if day > days[0]
                else [expected_metrics[0], None, None, None]
            ),
            abs=1e-6,
        )
    assert (
        Outputs(spark, f"{output_root}/daily_value_explain")
        .read("daily_trade_values")
        .count()
        == n_values
    )


@pytest.mark.parametrize("days", [[], [date(2020, 4, day) for day in (7, 2, 3, 6)]])
def test_expands_rows_only_to_days_within_their_interval(spark, days):
    start = "DATE'2020-03-30'"
    intervals_df = spark.range(121).selectExpr(
        f"{start} + int(id div 11) AS booked_on", f"{start} + int(id % 11) AS ends"
    )
    expected = [
        (*row, day)
        for row in intervals_df.collect()
        for day in sorted(days)
        if row.booked_on <= day <= row.ends
    ]
    assert (
        sorted(expand_to_active_days(intervals_df, days, "ends").collect()) == expected
    )
