"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corpuslens.sources.store import Store


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_transactional_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or changed rows, in a single transaction.

    The batch ID is committed with the tables. If the query stops between the store commit and
    the checkpoint commit, Spark replays the batch, which is recognized by its ID and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.batch_id:
            raise RuntimeError(
                f"The tables in {store.path} are ahead of the stream's progress"
            )
        if batch_id == store.batch_id:
            # A replayed batch must still be consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(batch_id):
            process_batch(batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return start(writer, f"{store.path}/progress", interval)
