"""Write a stream to a versioned store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetbook.runtime import session_setting, staged, get_parallelism
from streetbook.sinks.store import Transaction, Store

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with ``process_batch`` and commits it as a new store version.

    The query stops after processing all available input, unless ``trigger_interval`` (such as ``"5 minutes"``) is set.
    Its checkpoint is kept in the store under ``name``, so it resumes on restart. Each version records its batch ID,
    which identifies batches that Spark replays after a crash. Late rows must not be dropped, so no watermark bounds
    the state; it is kept off-heap in RocksDB unless the session configures its own state store provider.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch has to be computed once, or its state wouldn't be saved.
        with staged(store.spark, batch_df) as staged_df:
            txn = store.draft()
            if batch_id > txn.marks.get(last_batch_key, -1):
                process_batch(txn, staged_df)
                txn.marks[last_batch_key] = batch_id
                txn.publish()

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    with (
        session_setting(
            spark,
            _STATE_PROVIDER_KEY,
            spark.conf.get(_STATE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER,
        ),
        session_setting(
            spark, "spark.sql.shuffle.partitions", str(get_parallelism(spark))
        ),
    ):
        return writer.start()
