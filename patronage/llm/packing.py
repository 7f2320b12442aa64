"""Pack tokenized documents into training sequences using harmonic bin packing.

A piece is in size class ``k`` if ``k`` pieces of its length fit into a sequence but ``k + 1`` do not. A sequence
of class ``k`` is full after exactly ``k`` pieces. This requires no search and no state from other sequences,
so each task packs its own partition without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm.documents import with_doc_key, row_text
from patronage.llm.tokens import Encoder

ID_BYTES = 4
_SEQUENCES_PER_BATCH = 512
_NUM_BIN_SETS = 8
_INTEGER_COLUMNS = ("sequence_id", "offset", "doc_id", "doc_tokens", "start", "length")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    eos_id: int = 0,
    slack: int = 32,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``sequence_id`` and ``offset`` in that sequence, ``doc_id`` and ``doc_tokens``,
    its ``start`` and ``length`` in the document, and its token ``ids`` as little-endian unsigned 32-bit integers.
    A piece is split further if it would leave more than ``slack`` tokens of its slot in a sequence unused. With
    a slack of half the capacity, only documents longer than a sequence are split, at the cost of more padding.

    A null or empty text yields only ``eos_id``, and a long text spans as many sequences as needed. Every row
    is packed, including duplicates and rows with a null id. Other columns are ignored, and empty input
    returns no rows. The assignment of pieces to sequences depends on the input partitioning, but not on row
    order within a partition, so task retries are deterministic.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive, and slack must not be negative")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                token_bytes = encoded.tobytes() + eos_bytes
                doc_tokens = len(encoded) + 1
                start = 0
                for length in piece_lengths(doc_tokens, capacity, slack):
                    yield Piece(
                        doc_id,
                        doc_tokens,
                        start,
                        length,
                        token_bytes[start * ID_BYTES : (start + length) * ID_BYTES],
                    )
                    start += length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            pack_harmonic_bins(tokenize_and_split(batches), capacity),
            TaskContext.get().partitionId() << 32,
        )
        while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            rows = [
                (sequence_id, end_offset - piece.length, *piece)
                for sequence_id, pieces in sequence_batch
                for piece, end_offset in zip(
                    pieces, accumulate(piece.length for piece in pieces), strict=True
                )
            ]
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_SCHEMA)

    sorted_docs = with_doc_key(docs).select(
        "row.doc_id", row_text().alias("text"), "fingerprint"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("fingerprint", "doc_id").drop(
        "fingerprint"
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity`` and ``piece_lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    token_bytes = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.call_function(
        "rpad",
        token_bytes,
        F.lit(capacity * ID_BYTES),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("parts.length").alias("piece_lengths")
    )


def piece_lengths(num_tokens: int, capacity: int, slack: int) -> Iterator[int]:
    """Yield piece lengths that exactly fill a slot of their size class; the last may be up to ``slack`` shorter."""
    while num_tokens:
        size_class = capacity // num_tokens
        fits_within_slack = size_class and capacity // size_class - num_tokens <= slack
        length = num_tokens if fits_within_slack else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill one open bin per size class, then merge the remaining open bins using first-fit.

    Duplicate documents arrive consecutively, and a model should not see a text next to its own copy, so
    duplicates are distributed round-robin across several separate sets of bins.
    """
    open_bins = defaultdict(list)
    prev_first_piece = None
    duplicate_index = 0
    for piece in pieces:
        if piece.start == 0:
            prev_first_piece, duplicate_index = piece, (
                duplicate_index + 1 if piece == prev_first_piece else 0
            )
        size_class = capacity // piece.length
        key = (duplicate_index % _NUM_BIN_SETS, size_class)
        open_bins[key].append(piece)
        if len(open_bins[key]) == size_class:
            yield open_bins.pop(key)

    remaining_pieces = [piece for key in sorted(open_bins) for piece in open_bins[key]]
    while remaining_pieces:
        current_bin = []
        deferred_pieces = []
        remaining_capacity = capacity
        for piece in remaining_pieces:
            if piece.length <= remaining_capacity:
                current_bin.append(piece)
                remaining_capacity -= piece.length
            else:
                deferred_pieces.append(piece)
        yield current_bin
        remaining_pieces = deferred_pieces
