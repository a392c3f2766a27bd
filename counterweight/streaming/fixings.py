"""Stream rate fixings and their corrections."""

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import exprs
from counterweight.operators.market_data import (
    ARRIVAL_ORDER,
    FIXING_KEYS,
    fixing_versions,
)
from counterweight.operators.relational import get_latest_per_key
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.streaming.runner import process_available_batches

_SCHEMA = """
    index_name STRING,
    newest ARRAY<STRUCT<fixing_date: DATE, rate: DOUBLE, received_at: TIMESTAMP_NTZ, line_id: BIGINT>>"""


def stream_latest_fixings(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Maintain the two most recent fixings for each index.

    A fixing date that drops out of the latest two can never re-enter, so no other state is needed.
    """
    outputs = Outputs(spark, output)
    table = outputs.keyed("latest_fixings", _SCHEMA, ["index_name"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing = table.read(
            matching=batch_df.select("index_name").distinct()
        ).selectExpr("index_name", "inline(newest)")
        latest_fixings = (
            get_latest_per_key(
                batch_df.unionByName(existing), FIXING_KEYS, ARRIVAL_ORDER
            )
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY index_name ORDER BY fixing_date DESC) AS place",
            )
            .filter("place <= 2")
            .groupBy("index_name")
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(fixing_date, rate, received_at, line_id)), false) AS newest"
                )
            )
        )
        table.upsert(latest_fixings, keys_are_unique=True)

    process_available_batches(
        fixing_versions(Inputs.of(spark, data).stream("fixing_lines")),
        outputs,
        process_batch,
    )
    return table.read().selectExpr(
        "index_name",
        "newest[0].fixing_date AS fixing_date",
        "newest[0].rate AS rate",
        "get(newest, 1).fixing_date AS previous_date",
        "get(newest, 1).rate AS previous_rate",
    )
