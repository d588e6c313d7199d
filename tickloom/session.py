"""Spark session setup for the CLI and lookup of the shared working directory."""

from __future__ import annotations

import functools
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Recording the Python call site of every column expression takes longer than building it.
_FAST_PLANNING_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
}


def _build_local_config(cores: int, memory: str) -> dict[str, str]:
    """Build a local-mode config that uses all cores even on inputs of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(2 * 1024 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }


def start_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a session, using the ``spark-submit`` config if present, else local mode."""
    config = dict(_FAST_PLANNING_CONFIG)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if not is_spark_submit:
        config |= _build_local_config(cores or os.cpu_count() or 1, memory)
    return SparkSession.builder.appName("tickloom").config(map=config).getOrCreate()


@functools.cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, configured by ``spark.checkpoint.dir``.

    A checkpoint directory is required on a cluster. Local mode falls back to a temporary
    directory that is deleted on process exit. The session is never modified.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_process_temp_folder().name
