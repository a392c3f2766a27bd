"""Run a streaming query that writes to tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from counterweight.sources.outputs import Outputs


def process_available_batches(
    stream: DataFrame, outputs: Outputs, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each available micro-batch and its batch ID.

    Each micro-batch is cached, so the handler can read it several times. A failed micro-batch is replayed
    with the same ID, so the handler must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.option(
        "checkpointLocation", f"{outputs.path}/checkpoint"
    )
    writer.foreachBatch(process_cached_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
