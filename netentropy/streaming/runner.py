"""Running a streaming query to the end of its available input, restartably."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

# State store providers by short name. RocksDB keeps state off the JVM heap, which bounds
# memory when floods of spoofed values open many (window, feature, value) keys.
STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "memory": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
}
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    fmt: str = "parquet",
    foreach_batch: Callable | None = None,
    output_mode: str = "append",
    name: str | None = None,
    state_store: str | None = None,
) -> None:
    """Processes everything available now, then stops; progress and state stay in
    ``checkpoint``, so a later call on the same checkpoint resumes without duplicates.

    Output goes to the file sink ``sink`` (exactly once) or to ``foreach_batch``, which must
    be idempotent per batch id. ``state_store`` (``rocksdb`` or ``memory``) picks the state
    store for a new checkpoint; by default the session's setting is used. A checkpoint keeps
    the provider it was started with.
    """
    conf = stream.sparkSession.conf
    previous = conf.get(STATE_STORE_CONF, None)
    if state_store is not None:
        conf.set(STATE_STORE_CONF, STATE_STORES[state_store])
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    try:
        if foreach_batch is not None:
            query = writer.foreachBatch(foreach_batch).start()
        else:
            query = writer.format(fmt).start(sink)
        query.awaitTermination()
    finally:
        if state_store is not None:
            conf.unset(STATE_STORE_CONF) if previous is None else conf.set(STATE_STORE_CONF, previous)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
