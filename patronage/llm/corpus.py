"""Reader for corpus input tables."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet``. The operators require these columns:

    - ``documents``: doc_id, text, lang, source
    - ``labels``: doc_id, quality, toxic
    - ``conversations``: conv_id, turn, role, text
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
