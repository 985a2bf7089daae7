"""An exactly-once streaming sink that writes to a ``Store``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlens import files
from cartlens.sources.store import Store


def write_stream(
    stream_df: DataFrame,
    mode: str,
    store: Store,
    write_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with trigger interval ``every``. If omitted, process the available data and stop.

    Each batch's output is committed atomically with its batch ID. Spark may replay the last batch after a
    restart, so the ID is used to skip writes that were already committed.
    """
    checkpoint_dir = f"{store.folder}/_stream"
    if "batch_no" in store.notes and not files.exists(store.spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so the stream cannot tell which input it has stored."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_no", -1):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            write_batch(batch_df)
            store.note(batch_no=batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
