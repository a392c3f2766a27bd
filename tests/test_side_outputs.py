"""Tests for job side outputs: quarantine tables, work lists and exports."""

from pathlib import Path

import pytest


@pytest.mark.parametrize("job", ["valuation_grid"])
def test_time_grids_are_written_as_text(result, restated, output_root, job):
    result(job)
    files = min(Path(output_root, job).glob("time_grids/version=*")).rglob("part-*.txt")
    grids = {
        int(file.parent.name.split("=")[1]): list(map(float, file.read_text().split()))
        for file in files
    }
    expected = restated.rows(
        "SELECT counterparty, list(t ORDER BY step) AS times FROM valuation_grid GROUP BY ALL"
    )
    assert grids == {row["counterparty"]: row["times"] for row in expected}
