"""SparkSession builders for the CLI and for local mode."""

from pyspark.sql import SparkSession

# Searches run many small, similar queries. These settings reduce per-query overhead without affecting results.
TUNING_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_submit_session() -> SparkSession:
    """Get or create a session using the master and resources configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName("telltale").config(map=TUNING_CONF).getOrCreate()
    )


def get_local_session(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession:
    """Get or create a local-mode session. The library itself works with any session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("telltale")
        .config(map=TUNING_CONF)
        .config("spark.driver.memory", memory)
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
