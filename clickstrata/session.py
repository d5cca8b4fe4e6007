"""SparkSession setup for the CLI and tests. Every job can also run in an externally created session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams rerun the same plans for every batch, and their generated classes exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep the watermark deduplication state (event ids) off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode the data is small, so fixed planning and task overhead dominates.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Without Hadoop's native library, creating a local file spawns a subprocess, so avoid unnecessary files.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode if `local_cores` is given."""
    builder = SparkSession.builder.appName("clickstrata").config(map=SETTINGS)
    if local_cores:
        local_settings = {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": local_cores}
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
