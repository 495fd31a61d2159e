"""Spark session helpers and the default configuration that the jobs are tuned for."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads run many short stages with identical generated code, so cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.buffer.pageSize": "4m",
    # The JVM does not JIT-compile methods above this size, which a projection of all 49 feed columns would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Feeds have many small files, and by default Spark launches one listing task per file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of each expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("courtledger").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a partition count that uses the available cores, scaled up to average at most ``rows_per_task`` rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return parallelism * max(1, math.ceil(row_count / (parallelism * rows_per_task)))


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with the given config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited, **overrides}.items():
        session.conf.set(name, value)
    return session
