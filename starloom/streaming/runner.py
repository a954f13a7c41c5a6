"""Helpers for reading file streams and writing each micro-batch to a store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import StarloomError
from starloom.schema import Table
from starloom.scratch import scratch_scope
from starloom.sources.files import escape_glob
from starloom.sources.store import ConcurrentWriteError, Draft, TableStore

log = logging.getLogger(__name__)

BatchStep = Callable[[DataFrame, Draft], None]

_MAX_PUBLISH_ATTEMPTS = 5


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet folder or single file at `path` as a stream with the schema of `table`."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams accept a single file only as a glob, so wrap the name in braces.
    parent, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: BatchStep,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that applies each micro-batch to a draft of `store` and publishes it.

    `every` is the trigger interval, such as '1 minute'. Without it, the stream processes the
    available data and stops. Restarting with the same `stream_name` resumes from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_streams/{stream_name}")
        .foreachBatch(exactly_once(store, stream_name, process_batch))
        .trigger(**trigger)
        .start()
    )


def exactly_once(
    store: TableStore, stream_name: str, process_batch: BatchStep
) -> Callable[[DataFrame, int], None]:
    """Wrap `process_batch` as an idempotent `foreachBatch` handler.

    Spark replays a batch if the query stopped before committing it. The batch id is therefore
    published in the same version as the batch's writes, so a replay has no effect.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        draft = store.draft()
        progress = draft.notes.setdefault("streams", {})
        stored_query_id, last_batch_id = progress.get(stream_name, (query_id, -1))
        if stored_query_id != query_id:
            raise StarloomError(
                f"Stream {stream_name!r} wrote here under another checkpoint."
            )
        if batch_id > last_batch_id:
            process_batch(batch_df, draft)
            progress[stream_name] = (query_id, batch_id)
            draft.publish()
        else:
            # A stateful stream saves its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def apply_batch_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        for attempt in range(1, _MAX_PUBLISH_ATTEMPTS + 1):
            try:
                with scratch_scope():
                    return apply_batch(batch_df, batch_id)
            except ConcurrentWriteError:
                if attempt == _MAX_PUBLISH_ATTEMPTS:
                    raise
                log.info(
                    "Another job published first; repeating batch %d of %s.",
                    batch_id,
                    stream_name,
                )

    return apply_batch_with_retry
