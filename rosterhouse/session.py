"""SparkSession creation and configuration."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# The jobs depend on these settings, so they are also applied to caller-provided sessions.
REQUIRED_SETTINGS = {
    # JSON allows duplicate object keys, but Spark treats them as malformed by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding variants into typed columns would lose the distinction between 1 and 1.0.
    "spark.sql.variant.inferShreddingSchema": "false",
    # By default, AQE skips skew join optimization if it would add a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a task sorts and spills all decoded rows before writing day or hour partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
}

# Performance and housekeeping defaults. The cluster's configuration takes precedence.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Nested snapshots expand about 50x when decoded; smaller splits keep tasks short.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # For the same reason, file size underestimates the memory needed for a broadcast.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Keyed streaming state is too large for the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Runs have many short stages, which streams repeat, so minimize planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    conf.setIfMissing("spark.app.name", "rosterhouse")
    if master:
        conf.setMaster(master)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    return prepare(SparkSession.builder.config(conf=conf).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark
