"""Helpers for starting and stopping a store's streaming queries."""

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import files
from ledgerlake.sources.store import Store

_POLL_SECONDS = 0.2


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, str], None],
    interval_seconds: int | None,
) -> StreamingQuery:
    """Start a query that runs `handle_batch` every `interval_seconds`, or until caught up if None.

    The query is checkpointed in the store under `name`, so a restart resumes it. The handler also
    receives a label for idempotent writes, which stays the same when a batch is replayed. Batch ids
    reset if the checkpoint is lost, so the label also includes the checkpoint's query id.
    """
    checkpoint_path = f"{store.root}/_progress/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(store.spark, f"{checkpoint_path}/metadata")
        )["id"]
        handle_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )
    if interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{interval_seconds} seconds").start()


def await_first_batch(query: StreamingQuery) -> None:
    """Block until the query has completed a batch. The stream must have input."""
    while _get_last_batch_id(query) is None and not query.awaitTermination(
        _POLL_SECONDS
    ):
        pass


def stop_cleanly(query: StreamingQuery) -> None:
    """Let the running batch finish, then stop. An abrupt stop is safe, but wastes that batch."""
    initial_batch_id = _get_last_batch_id(query)
    while query.isActive and query.status["isTriggerActive"]:
        if _get_last_batch_id(query) != initial_batch_id:
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None
