"""Spark session setup and per-task size limits."""

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if doing so adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows hold only a few ids, so the 256 MB default would allow tens of millions per task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-order state never expires, so it must be kept off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Options that must be set at session startup.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # One micro-batch generates more classes than the default 100-entry codegen cache can retain.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, inputs are small and per-task overhead dominates the runtime.
LOCAL_OPTIONS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


@dataclass(frozen=True)
class Setting:
    """A size limit configurable per session. It affects how work is split, but never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Rows per slice when splitting a skewed group for a window function.
SLICE_ROWS = Setting("spark.stockwright.sliceRows", 250_000)
# Rows per task for in-memory aggregations and lookups.
TASK_ROWS = Setting("spark.stockwright.taskRows", 500_000)
# Maximum number of competing stock postings that one task processes sequentially.
QUEUE_ROWS = Setting("spark.stockwright.queueRows", 1_000_000)
# Maximum number of products in a basket for which pairs are generated directly.
BASKET_WIDTH = Setting("spark.stockwright.basketWidth", 128)


def apply_defaults(
    spark: SparkSession, defaults: dict[str, str] = SQL_DEFAULTS
) -> None:
    """Set the SQL options the jobs rely on, unless they are already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(master: str) -> bool:
    return master.split("[")[0] == "local"


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("stockwright").config(map=SESSION_OPTIONS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_OPTIONS if is_local(master) else {}
        )
    spark = builder.config(map=options or {}).getOrCreate()
    apply_defaults(spark)
    return spark
