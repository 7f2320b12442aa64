"""Helpers for truncating lineage between the steps of an operator."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table in the shared directory and have Spark clean up its shuffle files.

    Spark otherwise keeps those files until garbage collection, so an operator would need disk space for all
    of its steps combined instead of only the largest.
    """
    with switched(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, name)


@contextmanager
def switched(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session-wide Spark setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(setting)
    if previous_value == value:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)
