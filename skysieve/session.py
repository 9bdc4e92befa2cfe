"""SparkSession builders with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, making whole-stage codegen slower than the fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # AQE regenerates the plan description at every stage, which is slow for wide schemas.
    "spark.sql.ui.explainMode": "simple",
}
# Batch jobs favor throughput over short GC pauses and load many generated classes.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("skysieve").config(
        map={**_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Build a local session for tests and small logs, with the UI and progress bar disabled."""
    return build_session(
        f"local[{cores}]",
        {
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            # With a single user, per-session class loaders only slow down plan compilation.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
