"""Test analyses that rerun the valuation against the reference SQL valuation with the same change applied."""

import numpy as np
import pyarrow as pa
import pytest

from counterweight.operators import attribution
from counterweight.plans.run import ValuationRun

P95_INDEX_SQL = "[(95 * (count(*) - 1) + 99) // 100 + 1]"


def test_firm_wide_metrics_reuse_a_single_valuation(spark, data_dir, capsys):
    run = ValuationRun(spark, data_dir)
    attribution.firm_wide_profile(
        run.netted_values(), run.scenarios.paths.count
    ).explain()
    assert "FlatMapCoGroupsInArrow" not in capsys.readouterr().out
