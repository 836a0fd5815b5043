"""Write a stream to a store, committing every micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.plans.maintenance import MAX_FOLDERS, compact
from stallbook.sources.scratch import materialize, scratch_scope
from stallbook.sources.store import Store

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    commit: Callable[[DataFrame, dict], object],
    *,
    reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``reduce`` to each micro-batch and pass the result and its marks to ``commit``.

    The marks record the batch id in the same manifest as the batch's changes. If the query stops
    between that commit and Spark's own, Spark replays the batch and the commit is skipped. The
    checkpoint is kept inside the store, so the two stay consistent.

    The query processes the available data and stops, unless ``every`` sets a trigger interval,
    such as "1 minute".
    """
    spark, mark_key = store.spark, f"stream:{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even a replayed batch must be fully consumed, or Spark would not update its state.
            # Read it back outside the stream's session, where adaptive execution is disabled.
            reduced_batch = materialize(reduce(batch), session=spark)
            if store.snapshot().marks.get(mark_key, -1) < batch_id:
                commit(reduced_batch, {mark_key: batch_id})
            compact(store, MAX_FOLDERS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _default_to_rocksdb(spark):
        return writer.option(
            "checkpointLocation", checkpoint_folder(store, name)
        ).start()


def checkpoint_folder(store: Store, name: str) -> str:
    """Return the named stream's checkpoint location within the store."""
    return f"{store.root}/_streams/{name}"


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is set, since mail id state never expires."""
    settings = {} if spark.conf.get(_STATE_PROVIDER, None) else _STATE_ON_DISK
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
