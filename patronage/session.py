"""SparkSession setup for the CLI and tests. Library code uses the session passed in by the caller."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of customers, so store it on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the ``spark-submit`` value, or else all local cores."""
    builder = SparkSession.builder.appName("patronage").config(
        map=SPARK_CONFIG | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
