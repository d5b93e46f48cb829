"""SparkSession factory with the recommended configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # MLlib shuffles split statistics as objects, where Kryo is faster than Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Clean up DataFrame checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # HotSpot won't JIT-compile larger methods; Spark's fallback path is several times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``.

    Query results do not depend on this configuration, so any other session can be used instead.
    """
    builder = SparkSession.builder.appName("creditloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONFIG, **(settings or {})}).getOrCreate()
