"""Input file tracking for incremental jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, Row

from patronage.sources.schemas import TABLE_SCHEMAS
from patronage.sources.shop import Shop
from patronage.sources.storage import create_small_df
from patronage.sources.stored_table import StoredTable

_FILE_KEY_COLUMNS = ["path", "length", "modified"]


class InputFileTracker:
    """Tracks which files of an input table have not been marked as read by a previous run.

    New input is detected from file metadata instead of row timestamps, so late-arriving rows are never
    missed. An overwritten file counts as new, so the job must deduplicate rows it has already ingested.
    """

    def __init__(self, shop: Shop, table: str, path: str) -> None:
        self._shop = shop
        self._table = table
        self._read_files = StoredTable(shop.spark, path, _FILE_KEY_COLUMNS)

    def has_news(self) -> bool:
        """Return whether there are unread files."""
        return bool(self._unread)

    def rows(self) -> DataFrame:
        """Return the rows from the unread files. No other files are opened."""
        # Setting basePath preserves partition columns when reading individual files.
        reader = self._shop.spark.read.schema(TABLE_SCHEMAS[self._table]).option(
            "basePath", self._shop.folder
        )
        return reader.parquet(*(file.path for file in self._unread))

    def mark_read(self) -> None:
        """Mark the unread files as read. Call this only after their rows are durably stored."""
        files_df = create_small_df(
            self._shop.spark, self._unread, "path string, length long, modified long"
        )
        self._read_files.upsert(files_df.coalesce(1))

    @cached_property
    def _unread(self) -> list[Row]:
        listing_df = self._shop.spark.read.format("binaryFile").load(
            self._shop.path(self._table)
        )
        files_df = listing_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )
        return self._read_files.missing(files_df).collect()
