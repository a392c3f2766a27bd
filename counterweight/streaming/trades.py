"""Ingest trade files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from counterweight.functions.sql import exprs
from counterweight.operators import instruments
from counterweight.session import run_concurrently
from counterweight.sources.inputs import Data, Inputs
from counterweight.sources.outputs import Outputs
from counterweight.streaming.runner import process_available_batches

_POSITION_KEYS = ["counterparty", "product"]
_POSITION_SCHEMA = """
    counterparty BIGINT, product STRING, n_trades BIGINT, gross_size DOUBLE, last_received TIMESTAMP_NTZ,
    delivery BIGINT"""


def stream_trade_intake(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert new trades into their product tables and update each counterparty's position totals."""
    outputs = Outputs(spark, output)
    positions = outputs.keyed(
        "positions", _POSITION_SCHEMA, _POSITION_KEYS, ["delivery"]
    )

    def upsert_rows(name: str, rows: DataFrame, key: str) -> None:
        outputs.keyed(name, rows.schema, [key]).upsert(rows, keys_are_unique=True)

    def update_positions(batch_df: DataFrame, batch_id: int) -> None:
        trades = batch_df.filter(f"route IN {tuple(instruments.PRODUCT_TAGS)}").groupBy(
            *_POSITION_KEYS
        )
        increments = trades.agg(
            *exprs(
                "count(*) AS new_trades",
                "sum(abs(coalesce(notional, volume))) AS new_size",
                "max(received_at) AS latest",
            )
        )
        # Each total stores the last applied batch ID in ``delivery``, so a replayed micro-batch is skipped.
        joined = increments.join(
            positions.read(matching=increments.select(*_POSITION_KEYS)),
            _POSITION_KEYS,
            "left",
        )
        totals = joined.filter(f"delivery IS DISTINCT FROM {batch_id}").selectExpr(
            *_POSITION_KEYS,
            "coalesce(n_trades, 0) + new_trades AS n_trades",
            "coalesce(gross_size, 0) + new_size AS gross_size",
            "greatest(last_received, latest) AS last_received",
            f"{batch_id}L AS delivery",
        )
        positions.upsert(totals, keys_are_unique=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(update_positions, batch_df, batch_id),
            partial(
                upsert_rows,
                "rejected_lines",
                instruments.rejected_lines(batch_df),
                "line_id",
            ),
            *(
                partial(
                    upsert_rows,
                    f"{name}_book",
                    instruments.book(batch_df, name),
                    "trade_id",
                )
                for name in instruments.PRODUCT_TAGS
            ),
        )

    new_lines = (
        Inputs.of(spark, data).stream("instrument_lines").dropDuplicates(["line_id"])
    )
    process_available_batches(
        instruments.classify_lines(new_lines), outputs, process_batch
    )
    return positions.read().drop("delivery")
