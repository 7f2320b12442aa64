"""Storage utilities for job outputs and intermediate tables."""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_LOGGED_ROWS = 20

_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured except in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/patronage/{purpose}-{uuid.uuid4().hex}"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any file system that Spark can read."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def stored_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, path = _resolve(spark, directory)
    return file_system.getContentSummary(path).getLength()


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back from storage."""
    df.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_marker(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet with a ``_SUCCESS`` marker on completion, even if the cluster config disables markers."""
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet table partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table in the shared directory so it can be reused without recomputation.

    Unlike a cache, the table survives executor loss, supports column pruning on each read, and gives
    the planner accurate size statistics. It is deleted when the enclosing ``ScratchScope`` exits, or
    when the application ends if there is no active scope.
    """
    scratch_dir = make_unique_path(df.sparkSession, f"scratch-{purpose}")
    materialized_df = write_table(df, scratch_dir, "errorifexists", partition_by)
    file_system, path = _resolve(df.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    if scope := _active_scope.get():
        scope._folders[materialized_df] = scratch_dir
    return materialized_df


class ScratchScope:
    """Context manager that, on exit, deletes the scratch tables created by ``materialize`` within it.

    Results that depend on those tables must be saved inside the block, unless ``keep`` retains the tables.
    """

    def __enter__(self) -> Self:
        self._folders: dict[DataFrame, str] = {}
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.set(self._outer)
        self.release(*self._folders)

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a scratch table beyond this scope, transferring ownership to the parent scope if there is one."""
        scratch_dir = self._folders.pop(df)
        if self._outer:
            self._outer._folders[df] = scratch_dir
        return df

    def release(self, *dfs: DataFrame) -> None:
        """Immediately delete the given scratch tables owned by this scope."""
        for df in dfs:
            file_system, path = _resolve(df.sparkSession, self._folders.pop(df))
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


class OwnedDirectories:
    """Tracks the directories a writer created in this run, which it can safely delete once superseded."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def add(self, directories: Iterable[str]) -> None:
        """Register newly written directories."""
        self._made.update(map(self._qualified, directories))

    def remove(self, directories: Iterable[str]) -> None:
        """Delete the given directories, skipping any that are not registered."""
        for directory in self._made.intersection(map(self._qualified, directories)):
            file_system, path = _resolve(self._spark, directory)
            file_system.delete(path, True)
            self._made.remove(directory)

    def _qualified(self, directory: str) -> str:
        file_system, path = _resolve(self._spark, directory)
        return file_system.makeQualified(path).toString()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it needs no Python workers and has a known size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class JobOutput:
    """A job's output directory. Defaults to a unique path under the shared directory.

    Jobs can share an output directory, since a given output name always refers to the same table.
    """

    def __init__(
        self, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.job = job_name
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else make_unique_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads it back from storage."""
        return write_table(df, self.path(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save a report table under ``reports/`` and log a preview of its first rows."""
        saved_df = self.save(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            preview = saved_df.limit(MAX_LOGGED_ROWS).toPandas()
            log.info(
                "%s\n%s",
                name,
                preview.to_string(
                    index=False, max_colwidth=40, float_format="{:.4f}".format
                ),
            )
        return saved_df


def _resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
