"""Row-level joins that keep partitions balanced when join keys are skewed."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
HASHED_BYTES_PER_TASK = 32 * 2**20
MAX_LOOKUP_ROWS = 20_000
_BYTES_PER_HASHED_ROW = 80

# Keys outside the 1,000 most frequent each hold under 0.1% of the rows, and are joined without salting.
MAX_HOT_KEYS = 1_000
HOT_KEY_MIN_ROWS = 20_000
_SAMPLE_FRACTION = 0.01


def find_hot_keys(facts: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Estimate the most frequent keys from a sample. They affect only partitioning, never results."""
    sample_df = facts.select(key).dropna().sample(fraction=_SAMPLE_FRACTION, seed=0)
    hot_keys_df = (
        sample_df.groupBy(key)
        .count()
        .filter(F.col("count") >= min_rows * _SAMPLE_FRACTION)
    )
    return [
        row[key] for row in hot_keys_df.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
    ]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    min_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Inner- or left-join ``facts`` to ``dimension``, salting hot values of the first join key.

    Fact rows with a hot key are salted by source partition ID, and the matching dimension rows are replicated
    for every salt. This salt can split even identical rows and is stable across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    hot_keys = find_hot_keys(facts, join_keys[0], min_rows)
    if not hot_keys:
        return facts.join(dimension, join_keys, how)
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(join_keys[0]).isin(hot_keys)
    salted_df = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is small enough to broadcast; otherwise return ``None``."""
    table = df.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    return (
        table
        if table.num_rows <= MAX_LOOKUP_ROWS and table.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a typically small lookup table, falling back to a salted join if it is too large."""
    if (arrow_table := collect_if_small(lookup)) is not None:
        return facts.join(
            F.broadcast(facts.sparkSession.createDataFrame(arrow_table, lookup.schema)),
            key,
            how,
        )
    return salted_join(facts, lookup, [key], how)


def fits_broadcast(df: DataFrame, key: str) -> bool:
    """Check whether a table with a string ``key`` and a few numeric columns is small enough to broadcast."""
    return _estimate_hash_table_bytes(df, key) <= MAX_BROADCAST_BYTES


def prepare_build_side(df: DataFrame, key: str) -> DataFrame:
    """Make a narrow table with unique keys the build side of a hash join, so the other side is streamed.

    The table is broadcast if it fits; otherwise it is repartitioned by estimated size for a shuffle hash join.
    """
    size = _estimate_hash_table_bytes(df, key)
    return (
        F.broadcast(df)
        if size <= MAX_BROADCAST_BYTES
        else _repartition_for_hash_join(df, key, size)
    )


def prefilter_by_keys(df: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``filter_keys`` on the string ``key``, without holding any of ``df`` in memory.

    This is only an optimization for a later step. If the keys are too large to broadcast, the join needs a
    shuffle, and rows with hot keys bypass the filter to avoid skew, whether or not they match.
    """
    keys_df = filter_keys.select(key)
    size = _estimate_hash_table_bytes(filter_keys, key)
    if size <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(keys_df), key, "left_semi")
    is_hot = F.col(key).isin(find_hot_keys(df, key))
    filtered_df = df.filter(~is_hot).join(
        _repartition_for_hash_join(keys_df.distinct(), key, size), key, "left_semi"
    )
    return filtered_df.unionByName(df.filter(is_hot))


def _estimate_hash_table_bytes(df: DataFrame, key: str) -> int:
    return df.agg(
        F.zeroifnull(F.sum(F.octet_length(key) + _BYTES_PER_HASHED_ROW))
    ).first()[0]


def _repartition_for_hash_join(df: DataFrame, key: str, size: int) -> DataFrame:
    partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        size // HASHED_BYTES_PER_TASK + 1,
    )
    return df.repartition(partitions, key).hint("shuffle_hash")
