"""A store of received events, used for deduplication and historical lookups."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.storage import (
    OwnedDirectories,
    find_paths,
    overwrite_partitions,
    stored_bytes,
    write_with_marker,
)

# Maximum number of partition directories per month before the most recent ones are compacted.
MAX_UNMERGED_FOLDERS = 8


class _Partition(NamedTuple):
    first_batch: int
    last_batch: int
    folder: str


class Ledger:
    """Deduplicated events in Parquet, partitioned by the month of the event time (``instant``) and by batch.

    Duplicates share the same event time, so a batch is only compared with stored events on the dates it
    contains. Cost scales with the batch rather than the history, and duplicates are detected however late.

    Partitions of similar size are compacted and sorted by day, so each month has only a few regardless of the
    batch count. Superseded partitions are never read again, and are deleted if this instance wrote them.
    """

    def __init__(self, events: DataFrame, path: str, *, key: str, instant: str) -> None:
        self.spark = events.sparkSession
        self.path = path
        self.key = key
        self.instant = instant
        self.schema = self._with_day(events).schema
        self._own = OwnedDirectories(self.spark)

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the events not seen in any earlier batch. The latest batch can safely be replayed."""
        events = self._with_day(batch).select(self.schema.names)
        new_events = events.distinct()
        if batch_id > 0:
            dates = collect_event_dates(events)
            for month in _distinct_months(dates):
                self._compact(month, batch_id)
            new_events = new_events.join(
                self.earlier(batch_id, dates), self.key, "left_anti"
            )
        output_df = new_events.withColumns(
            {"month": F.trunc("day", "month"), "batch_id": F.lit(batch_id)}
        )
        overwrite_partitions(output_df, self.path, ["month", "batch_id"])
        folders = find_paths(self.spark, f"{self.path}/month=*/batch_id={batch_id}")
        self._own.add(folders)
        return self._read(folders)

    def earlier(self, batch_id: int, dates: Collection[date]) -> DataFrame:
        """Return the events on ``dates`` that were stored by batches before the current ``batch_id``."""
        folders = [
            part.folder
            for month in _distinct_months(dates)
            for part in self._parts(month, batch_id)
        ]
        return self._read(folders).filter(F.col("day").isin(list(dates)))

    def _parts(self, month: date, before_batch_id: int) -> list[_Partition]:
        """Return the fewest committed partitions that cover a month's events from earlier batches, oldest first."""
        markers = find_paths(
            self.spark, f"{self.path}/month={month}/batches=*/_SUCCESS"
        )
        compacted_folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        candidates = []
        for folder in compacted_folders + find_paths(
            self.spark, f"{self.path}/month={month}/batch_id=*"
        ):
            batch_range = folder.rpartition("=")[2].split("-")
            candidates.append(
                _Partition(int(batch_range[0]), int(batch_range[-1]), folder)
            )
        partitions = []
        for part in sorted(
            candidates, key=lambda part: (part.first_batch, -part.last_batch)
        ):
            if part.last_batch < before_batch_id and (
                not partitions or part.first_batch > partitions[-1].last_batch
            ):
                partitions.append(part)
        return partitions

    def _compact(self, month: date, before_batch_id: int) -> None:
        """Compact from the oldest partition no larger than all newer ones combined, to limit write amplification."""
        partitions = self._parts(month, before_batch_id)
        if len(partitions) <= MAX_UNMERGED_FOLDERS:
            return
        sizes = [stored_bytes(self.spark, part.folder) for part in partitions]
        start = next(
            (i for i in range(len(partitions)) if sizes[i] <= sum(sizes[i + 1 :])),
            len(partitions) - 2,
        )
        folders = [part.folder for part in partitions[start:]]
        target_path = f"{self.path}/month={month}/batches={partitions[start].first_batch}-{partitions[-1].last_batch}"
        write_with_marker(self._read(folders).sortWithinPartitions("day"), target_path)
        self._own.add([target_path])
        self._own.remove(folders)

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _with_day(self, events: DataFrame) -> DataFrame:
        return events.withColumn("day", F.to_date(self.instant))


def collect_event_dates(events: DataFrame) -> set[date]:
    """Collect the distinct event dates to the driver. The result is small: at most one row per calendar day."""
    return {row.day for row in events.select("day").distinct().collect()}


def _distinct_months(dates: Collection[date]) -> list[date]:
    return sorted({day.replace(day=1) for day in dates})
