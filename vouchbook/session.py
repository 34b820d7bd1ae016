"""Spark session configuration that the jobs are designed for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state is not bounded by a watermark, so store it on disk rather than on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A step's shuffle files are safe to delete once its result is written to shared storage.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def session_builder(app_name: str = "vouchbook") -> SparkSession.Builder:
    """Return the jobs' session builder. Master, memory and partitions are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(
        map={
            # Joins rely on AQE to broadcast based on runtime size and to split skewed partitions.
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # This rule eliminates a join with an empty table even after the other side has been
            # shuffled, which leaves that shuffle's skewed partitions unsplit.
            "spark.sql.adaptive.optimizer.excludedRules": (
                "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
            ),
            # Loops and batches repeat the same plans, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.ui.enabled": "false",
        }
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
