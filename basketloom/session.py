"""SparkSession setup with the recommended settings. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that only take effect at session startup.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression slows iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches reuse the same plans, which together exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster configuration or ``spark-submit`` can override.
DEFAULT_SETTINGS = {
    # Late reviews are never dropped, so streaming state is unbounded and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(
    app_name: str = "basketloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. ``settings`` overrides all other configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    current_settings = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark
