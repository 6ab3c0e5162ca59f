"""A Spark session configured for the warehouse jobs (command line and tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fraudmart") -> SparkSession:
    """Session with adaptive execution, UTC time and no web UI.

    On a cluster, size ``shuffle_partitions`` to the data (about 128-256 MB
    per partition after the largest shuffle) and let adaptive execution
    coalesce small ones and split skewed join partitions.
    """
    spark = (SparkSession.builder.master(master).appName(app_name)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark
