"""Helpers for keying documents and attaching operator results.

Ids may be null or duplicated, so documents use a composite key of id and text fingerprint.
Operators nest the input columns in a struct to avoid name collisions with intermediate columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["id", "fingerprint"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID_SENTINEL = 2**63 - 1


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``DOC_KEY``, which orders documents with null ids last."""
    return docs.select(F.struct("*").alias("row")).withColumns(
        {
            "id": F.coalesce(
                F.col("row.doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)
            ),
            "fingerprint": F.xxhash64(row_text()),
        }
    )


def row_text() -> Column:
    """Return the text of a ``with_doc_key`` row, or an empty string if it is null."""
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def with_results(keyed_docs: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns of ``with_doc_key`` rows and append ``results``, replacing same-named columns."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return keyed_docs.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]
