"""SparkSession setup with default configuration for tapewire jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.app.name": "tapewire",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, these timestamps carry statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Overrides for local runs. Without its native library, Hadoop forks a process for each checksum
# file it writes and each symlink it checks, which takes longer than processing a small batch.
RAW_LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on these defaults."""
    spark = SparkSession.builder.config(
        map={**_STARTUP_CONFIG, **(overrides or {})}
    ).getOrCreate()
    for key, value in _DEFAULT_RUNTIME_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
