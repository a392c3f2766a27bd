"""Test exposure measures on a user-supplied DataFrame."""

import pytest
from pyspark.errors import SparkRuntimeException

from counterweight.operators import exposure


def sliced_profile(cube, keys):
    slices_df = cube.selectExpr(
        *keys, "step", "t", "current_date() AS grid_date", "array(1D, npv) AS npv"
    )
    return exposure.compute_profile_from_slices(slices_df, keys, 2)


@pytest.mark.parametrize("value", ["null", "NaN", "-Infinity"])
@pytest.mark.parametrize(
    "measure",
    [
        exposure.expected_exposure,
        exposure.pfe_profile,
        exposure.approx_pfe_profile,
        exposure.path_peak_quantile,
        sliced_profile,
    ],
)
def test_null_or_non_finite_npv_raises_instead_of_counting_as_zero(
    spark, measure, value
):
    npv_expr = f"IF(id = 2, try_cast('{value}' AS DOUBLE), id) AS npv"
    cube_df = spark.range(4, numPartitions=1).selectExpr(
        "'rates' AS desk", "id AS path_id", "0 AS step", "0D AS t", npv_expr
    )
    with pytest.raises(SparkRuntimeException, match=f"A cube has {value} as npv"):
        measure(cube_df, ["desk"]).collect()
