"""Readers for a shop's input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import oversized_amount_or_null, round_to_cents
from patronage.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Shop:
    """A data directory in which each table is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream with the declared schema."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a literal path to be a directory, so use a glob to also support single files.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    @property
    def customers(self) -> DataFrame:
        """The customer master table, with one row per customer."""
        return self.read("shop_customers")

    @property
    def transactions(self) -> DataFrame:
        """Raw transactions. Rows with the same ID are exact duplicates."""
        return self.read("shop_transactions")


class TpchShop(Shop):
    """A shop backed by TPC-H ``customer`` and ``orders`` tables, mapped to the standard shop column names."""

    @property
    def customers(self) -> DataFrame:
        return self.read("customer").select(F.col("c_custkey").alias("customer_id"))

    @property
    def transactions(self) -> DataFrame:
        return self.read("orders").select(
            F.col("o_custkey").alias("customer_id"),
            F.to_date("o_orderdate").alias("transaction_date"),
            F.lit(None).cast("string").alias("product_category"),
            round_to_cents("o_totalprice").alias("amount"),
            oversized_amount_or_null("o_totalprice").alias("oversized_amount"),
        )
