"""Helpers for idempotent micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playmart.sources import paths


def for_each_batch(
    stream_df: DataFrame,
    root: str,
    job_name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that checkpoints under the same root as its tables.

    ``process_batch`` receives each micro-batch and an idempotency token that is stable across
    replays. The token includes the query id because batch ids restart at 0 with a new checkpoint.
    """

    def process_with_token(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_with_token)
    return writer.option(
        "checkpointLocation", paths.join(root, "checkpoints", job_name)
    )
