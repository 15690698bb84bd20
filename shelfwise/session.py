"""Spark session configuration tuned for the library's jobs.

The settings only affect performance; every job returns the same rows in any other session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "shelfwise",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A build plans hundreds of stages, many of them similar, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Values set by the cluster or spark-submit take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.useIdInClassName": "false",
    # Rows are several times larger in memory than in Parquet, and size estimates must account for that.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Listing a year of daily partitions on the driver is faster than launching a job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one; `settings` override the library defaults."""
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
