"""Test jobs that are interrupted, rerun or given empty input."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from counterweight import Model
from counterweight.jobs.incremental import RevaluedBook
from counterweight.plans.run import RunSettings, ValuationRun
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Inputs
from counterweight.sources.outputs import Outputs
from tests.expected import ReferenceDatabase, assert_same_rows
from tests.test_valuation import read_sample_trades, write_tables_with_overrides


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_run_fingerprint_changes_with_each_input_but_ignores_duplicates(
    spark, data_dir
):
    inputs = Inputs(spark, data_dir)
    filters = {
        "instrument_lines": "line_id != 0",
        "curve_lines": "curve_name != 'USD' OR line_text NOT LIKE '%2025%'",
        "fixing_lines": "line_text NOT LIKE '2020-02%'",
        "holidays": "month(holiday_date) != 7",
        "csa_terms": "counterparty != 1001",
        "path_draws": "path_id != 5",
    }
    variants = [
        inputs.with_tables(**{name: inputs[name].filter(predicate)})
        for name, predicate in filters.items()
    ]
    duplicated_inputs = inputs.with_tables(
        **{name: inputs[name].union(inputs[name]) for name in list(filters)[:4]}
    )
    runs = [
        ValuationRun(spark, data) for data in (inputs, duplicated_inputs, *variants)
    ]
    runs.append(ValuationRun(spark, inputs, RunSettings(Model(rate_vol=0.06))))
    baseline, *fingerprints = run_concurrently(
        spark, *(partial(getattr, run, "fingerprint") for run in runs)
    )
    assert fingerprints[0] == baseline and len(set(fingerprints)) == len(fingerprints)


@pytest.fixture(scope="module")
def small_book(data_dir, tmp_path_factory):
    return write_tables_with_overrides(
        tmp_path_factory.mktemp("small"),
        data_dir,
        instrument_lines=read_sample_trades(data_dir),
    )


def test_recomputes_stored_valuations_when_model_changes(spark, small_book, tmp_path):
    for model in (Model(), Model(rate_vol=0.06)):
        run = ValuationRun(spark, small_book, RunSettings(model))
        book = RevaluedBook(run, Outputs(spark, str(tmp_path)))
        book.take_in(run.inputs["instrument_lines"])
    stressed_db = ReferenceDatabase(small_book, {"0.0209835": "0.06"})
    expected = stressed_db.query(
        "SELECT counterparty, peak_pfe FROM book_to_peak_exposure_job"
    )
    assert_same_rows(
        book.read("peaks").select(expected.column_names), expected, absolute=1e-6
    )
