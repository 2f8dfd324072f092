"""Spark session configuration. The CLI builds its session here; the library accepts any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "corpuslens",
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Java serialization caches 100 checkpoint rows in memory, and each row can be an entire block.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Streaming word count state grows with the vocabulary, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``.

    Other options, such as master, memory and ``spark.checkpoint.dir``, come from ``spark-submit``.
    """
    return SparkSession.builder.config(
        map={**DEFAULTS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a SQL config for actions in the block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
