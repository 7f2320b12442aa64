"""A keyed Parquet table with idempotent batch updates that survive failures and restarts."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.storage import (
    OwnedDirectories,
    find_paths,
    stored_bytes,
    write_with_marker,
)

MAX_CHANGE_VERSIONS = 100


class _Version(NamedTuple):
    number: int
    is_full: bool
    batch: str
    folder: str


class StoredTable:
    """A table with one row per key, stored as numbered versions: ``<path>/<number>-<full|changes>-<batch>/``.

    Parquet cannot be updated in place, and overwriting a table while reading it loses data if the job
    fails. Each batch therefore writes a snapshot (``full``) or a delta (``changes``) to a new directory,
    which is committed once Spark writes its ``_SUCCESS`` marker. The same marker records the batch as
    applied, so replaying it is a no-op. Versions before the latest snapshot are not read again; their data
    files may be expired as long as the markers remain. Concurrent writers are not supported.

    Providing ``schema`` skips schema inference and lets lookups join on non-nullable keys with plain
    equality, so later steps on those keys can reuse the shuffle. A table with ``partition_by`` requires a
    schema, since an empty version has no files, and only supports full replacement.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        self._required = [field.name for field in schema or () if not field.nullable]
        self._partition_by = partition_by
        self._own = OwnedDirectories(spark)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [version.batch for version in self._versions]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._versions)

    def read(
        self, through: str | None = None, *, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state right after the batch named ``through``.

        If ``keys_of`` is given, return only rows whose keys appear in it. When it is a small materialized
        table, the planner broadcasts it, so non-matching rows are never shuffled.
        """
        if not self.exists():
            raise FileNotFoundError(f"no batch has been applied to {self.path}")
        versions = (
            self._versions
            if through is None
            else self._versions[: self.batches().index(through) + 1]
        )
        snapshot, *deltas = _versions_since_snapshot(versions)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_of is None
                else _null_safe_join(
                    rows, keys_of, self.keys, "left_semi", self._required
                )
            )

        snapshot_df = self._read_full(snapshot)
        if not deltas:
            return filter_by_keys(snapshot_df)
        if keys_of is not None:
            return self._newest(
                filter_by_keys(self._scan([snapshot, *deltas], snapshot_df.schema)),
                deltas,
            )
        updates_df = self._scan(deltas, snapshot_df.schema)
        return self._overlay(
            snapshot_df,
            self._newest(updates_df, deltas) if len(deltas) > 1 else updates_df,
        )

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Replace the table's contents with ``rows``, which may be derived from ``read()``."""
        self._commit(rows, "full", batch)

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        if self._partition_by:
            raise ValueError(
                f"{self.path} is partitioned, and can only be replaced whole"
            )
        if not self.exists():
            self.replace(rows, batch)
        elif self._is_due_for_rewrite():
            self.replace(self._rewritten(rows), batch)
        else:
            self._commit(rows, "changes", batch)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table yet. Scans ``rows`` twice."""
        return (
            _null_safe_join(rows, self.read(keys_of=rows), self.keys, "left_anti")
            if self.exists()
            else rows
        )

    def expire(self) -> None:
        """Stop tracking versions before the latest snapshot, and delete those written by this instance."""
        active_versions = _versions_since_snapshot(self._versions)
        self._own.remove(
            version.folder for version in self._versions[: -len(active_versions)]
        )
        self._versions = active_versions

    def _is_due_for_rewrite(self) -> bool:
        """Return whether the deltas' count or size calls for compaction. Deferring it keeps small batches cheap."""
        _, *deltas = _versions_since_snapshot(self._versions)
        return len(deltas) >= MAX_CHANGE_VERSIONS or self._is_mostly_changes()

    def _is_mostly_changes(self) -> bool:
        snapshot_size, *delta_sizes = (
            stored_bytes(self.spark, version.folder)
            for version in _versions_since_snapshot(self._versions)
        )
        return sum(delta_sizes) > snapshot_size

    def _rewritten(self, rows: DataFrame) -> DataFrame:
        """Return the full table with ``rows`` upserted, merging them with all versions in a single shuffle.

        Small deltas are applied with an anti join instead, where a broadcast can avoid shuffling the snapshot.
        """
        if not self._is_mostly_changes():
            return self._overlay(self.read(), rows)
        snapshot, *deltas = _versions_since_snapshot(self._versions)
        existing_df = self._scan([snapshot, *deltas], self._read_full(snapshot).schema)
        updates_df = rows.withColumn("_version", F.lit(deltas[-1].number + 1)).select(
            *existing_df.columns
        )
        return self._newest(existing_df.unionByName(updates_df), deltas)

    def _read_full(self, version: _Version) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(version.folder)

    def _scan(self, versions: list[_Version], schema: StructType) -> DataFrame:
        """Read several versions in one scan, tagging each row with its ``_version`` number."""
        df = self.spark.read.schema(schema).parquet(
            *(version.folder for version in versions)
        )
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        return df.withColumn(
            "_version", F.substring_index(relative_path, "-", 1).cast("int")
        )

    def _newest(self, rows: DataFrame, deltas: list[_Version]) -> DataFrame:
        """Keep the rows of each key's latest ``_version``. Multiple ``deltas`` are deduplicated to one row per key."""
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        rank = F.rank().over(latest_first)
        if len(deltas) > 1:
            is_delta = F.col("_version").between(deltas[0].number, deltas[-1].number)
            rank = F.when(is_delta, F.row_number().over(latest_first)).otherwise(rank)
        return (
            rows.withColumn("_age", rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "_version")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = _null_safe_join(
            base_df, updates_df, self.keys, "left_anti", self._required
        )
        return unchanged_df.unionByName(updates_df.select(*base_df.columns))

    def _commit(self, rows: DataFrame, kind: str, batch: str | None) -> None:
        if batch in self.batches():
            return
        number = self._versions[-1].number + 1 if self.exists() else 0
        batch_name = batch or "unnamed"
        folder = f"{self.path}/{number:09d}-{kind}-{batch_name}"
        write_with_marker(rows, folder, self._partition_by)
        self._own.add([folder])
        self._versions.append(_Version(number, kind == "full", batch_name, folder))

    @cached_property
    def _versions(self) -> list[_Version]:
        """Committed versions, oldest first. Storage is listed once; ``_commit`` keeps the cache up to date."""
        versions = []
        for marker in find_paths(self.spark, f"{self.path}/[0-9]*-*-*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            number, kind, batch = folder.rpartition("/")[2].split("-", 2)
            versions.append(_Version(int(number), kind == "full", batch, folder))
        return versions


def _versions_since_snapshot(versions: list[_Version]) -> list[_Version]:
    snapshot_index = max(
        index for index, version in enumerate(versions) if version.is_full
    )
    return versions[snapshot_index:]


def _null_safe_join(
    rows: DataFrame,
    other_df: DataFrame,
    columns: Sequence[str],
    how: str,
    required: Sequence[str] = (),
) -> DataFrame:
    """Perform a null-safe semi or anti join on ``columns``. Columns in ``required`` are assumed to be non-null."""

    def join_condition(name: str) -> Column:
        left = F.col(f"rows.{name}")
        right = F.col(f"others.{name}")
        return left == right if name in required else left.eqNullSafe(right)

    return rows.alias("rows").join(
        other_df.select(*columns).alias("others"),
        list(map(join_condition, columns)),
        how,
    )
