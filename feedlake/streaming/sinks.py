"""Streaming sinks. Each returns a writer and leaves the trigger to the caller.

Spark may replay the last micro-batch after a restart, so a sink must either be idempotent or
track which batches it has committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedlake.sources.scratch import cached
from feedlake.sources.store import Store, Transaction


def idempotent_sink(
    stream: DataFrame, root: str, name: str, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call `write_batch`, which must be idempotent, on each micro-batch."""
    return _writer(stream, root, name, lambda batch, _: write_batch(batch))


def transactional_sink(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Store, Transaction], None],
) -> DataStreamWriter:
    """Commit the changes from `process_batch` atomically with the batch ID, at most once per batch.

    Batch IDs come from the stream's checkpoint, which is therefore kept under the store's root.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.mark(name)
        with cached(batch):
            # Count first: stateful operators only commit state if the whole batch is consumed.
            if batch.count() and (last_batch_id is None or batch_id > last_batch_id):
                with store.transaction() as changes:
                    process_batch(batch, store, changes)
                    changes.advance(name, batch_id)

    return _writer(stream, store.root, name, write_batch)


def _writer(
    stream: DataFrame,
    root: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{root}/progress/{name}")
