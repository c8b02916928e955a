"""Recommended Spark settings. They affect performance at scale, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on date filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state is never evicted, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = RUNTIME_SETTINGS | {
    # Jobs don't depend on the session time zone; this is for ad-hoc SQL and displayed timestamps.
    "spark.sql.session.timeZone": "UTC",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for each expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "linkmail") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which the caller can override."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def apply_runtime_settings(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> None:
    """Apply any settings not already set on the session. ``Store`` calls this automatically."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
