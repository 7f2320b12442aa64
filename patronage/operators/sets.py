"""Collect the distinct values of a string or integer column per group, for high-cardinality grouping keys.

``collect_set`` falls back to sort-based aggregation once a task sees more than 128 groups. To avoid this, a
first pass checks the column's cardinality. If it is low, each value is assigned a bit and the sets are built
as bitmasks in a hash aggregation. Rows with a null key or value are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import all_not_null, constant
from patronage.sources.storage import create_small_df

_BITS_PER_WORD = 63
# Beyond four words, a bitmask is larger than the typical set it encodes.
MAX_MASKED_VALUES = 4 * _BITS_PER_WORD


def collect_value_sets(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's keys and its distinct values as a sorted array in ``output_col``."""
    sets_df, decoded_values = _collect_value_sets(df, keys, value_col)
    return sets_df.select(*keys, decoded_values.alias(output_col))


def count_value_sets(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each distinct value set as a sorted array in ``output_col``, with the ``count`` of its groups."""
    sets_df, decoded_values = _collect_value_sets(df, keys, value_col)
    return (
        sets_df.groupBy("_set")
        .count()
        .select(decoded_values.alias(output_col), "count")
    )


def _collect_value_sets(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> tuple[DataFrame, Column]:
    """Return each group's ``_set`` in the cheaper encoding (bitmask or array), and an expression to decode it."""
    value_counts_df = (
        df.groupBy(value_col).count().dropna().sort(F.desc("count"), value_col)
    )
    values = [row[value_col] for row in value_counts_df.take(MAX_MASKED_VALUES + 1)]
    valid_df = df.filter(all_not_null(*keys, value_col))
    if not 0 < len(values) <= MAX_MASKED_VALUES:
        return valid_df.groupBy(*keys).agg(
            F.sort_array(F.collect_set(value_col)).alias("_set")
        ), F.col("_set")

    data_type = dict(df.dtypes)[value_col]
    chunks = [
        values[start : start + _BITS_PER_WORD]
        for start in range(0, len(values), _BITS_PER_WORD)
    ]
    bit_mapping = [
        (value, word, 1 << bit)
        for word, chunk in enumerate(chunks)
        for bit, value in enumerate(chunk)
    ]
    lookup_df = create_small_df(
        df.sparkSession, bit_mapping, f"{value_col} {data_type}, _word int, _bit bigint"
    )
    masks = (
        F.bit_or(F.when(F.col("_word") == word, F.col("_bit")).otherwise(0))
        for word in range(len(chunks))
    )
    sets_df = (
        valid_df.join(F.broadcast(lookup_df), value_col)
        .groupBy(*keys)
        .agg(F.array(*masks).alias("_set"))
    )

    def decode_word(word: int) -> Column:
        mask = F.col("_set")[word]
        # Frequent values use the low bits, so stopping at the highest set bit skips most of the word.
        candidates = F.slice(
            constant(chunks[word], f"array<{data_type}>"), 1, F.length(F.bin(mask))
        )
        return F.filter(candidates, lambda _, bit: F.bit_get(mask, bit) == 1)

    return sets_df, F.sort_array(F.concat(*map(decode_word, range(len(chunks)))))
