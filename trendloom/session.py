"""Spark session setup. The library works in any session; these settings only tune performance."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These two settings let a micro-batch reuse the code compiled for the previous batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site per column expression slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode with small data, per-task and per-file overhead dominates.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    # Without Hadoop's native library, the default manager spawns several processes per rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_LOCAL_JVM_OPTIONS = ["-XX:+UseParallelGC", "-Xmn1g", "-XX:MetaspaceSize=512m"]
_LINUX_JVM_OPTIONS = [
    "-XX:+UseTransparentHugePages",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. The master comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    app_name: str,
    cores: int,
    settings: Mapping[str, str] | None = None,
    memory: str = "4g",
    jvm_options: Sequence[str] = (),
) -> SparkSession:
    """Return a local-mode session with `cores` threads."""
    platform_options = _LINUX_JVM_OPTIONS if sys.platform == "linux" else []
    options = [*_LOCAL_JVM_OPTIONS, *platform_options, *jvm_options]
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(options),
    }
    return build_session(
        app_name, {**_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
