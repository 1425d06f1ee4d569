"""SparkSession builders tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These only take effect when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Record exact sizes for skewed shuffle blocks so that AQE can detect them at high partition counts.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load reuses the same few hundred codegen classes for every file drop.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation enabled, every streaming query start gets a new class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The cluster configuration and `spark-submit --conf` override these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split partitions that are still moderately skewed after hot keys are salted.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One write often targets two or three tables. Keeping a writer open for each avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Late data is never dropped, so streaming state does not expire and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, runtime is dominated by per-job and per-file overhead rather than row processing.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Without Hadoop's native library, every checksum file and every checkpoint rename spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "cartwheel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession on the master set by `spark-submit`. `settings` overrides all other config."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    return build_session(
        settings={
            "spark.master": f"local[{cores}]",
            **LOCAL_SETTINGS,
            **(settings or {}),
        }
    )
