"""Exact substring deduplication using a sharded suffix array.

Each byte window is assigned an anchor: the hash of its minimizer, the short substring with the smallest hash.
Identical windows have the same anchor, so each anchor's suffixes can be sorted independently.
Adjacent windows usually share an anchor and are shuffled together as one run; the bytes of a run with a unique
anchor are never shuffled. Hashes are used only for partitioning; equality is checked on the raw bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.buffers import (
    lengths_to_offsets,
    uint64_sort_keys,
    flatten_texts,
    ranges,
    splitmix64,
    iter_slices,
    is_run_start,
    find_true_runs,
)
from patronage.llm.documents import DOC_KEY, with_doc_key, let, row_text
from patronage.llm.scratch import materialize_step
from patronage.llm.suffix_sort import suffix_array
from patronage.sources.storage import ScratchScope

_MINIMIZER_BYTES = 32
_BLOCK_BYTES = 2**16
_SUFFIXES_PER_SORT = 2**16
_RUN_SCHEMA = "id long, fingerprint long, start long, windows long"
_ANCHORED_RUN_SCHEMA = f"{_RUN_SCHEMA}, anchor long, uses long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed_spans array<struct<start: long, length: long>>, kept_bytes binary"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 100, max_anchor_runs: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Occurrences may
    overlap, never span documents, and are matched against the original input. Returns one row per input row with
    its ``doc_id``, ``n_bytes`` (UTF-8 length), maximal ``removed_spans`` (start, length) and ``kept_bytes``,
    which may contain partial UTF-8 characters at the boundaries of a removed span.

    To handle skew, the windows of an anchor with more than ``max_anchor_runs`` runs are partitioned individually
    by their own hash. This limits how much a task sorts at once and does not affect the result.

    A null text is treated as empty, and texts are never truncated. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; different texts with the same
    id are ordered by fingerprint. Other columns are ignored, and empty input returns no rows.
    """
    if window < 8:
        raise ValueError("a window must have at least 8 bytes")
    rows = with_doc_key(docs).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        *DOC_KEY,
        row_text().cast("binary").alias("bytes"),
    )
    with ScratchScope() as scratch:
        runs = rows.drop("doc_id").mapInArrow(
            lambda batches: _split_into_anchored_runs(batches, window),
            _ANCHORED_RUN_SCHEMA,
        )
        runs = materialize_step(runs, "runs")
        shared_runs = scratch.keep(
            materialize_step(_collect_shared_runs(runs, max_anchor_runs), "shared-runs")
        )
        scratch.release(runs)

        segments = materialize_step(
            _deduplicate_segments(
                _extract_segments(rows.join(shared_runs, DOC_KEY), window), "is_crowded"
            ),
            "segments",
        )
        shards = (
            _split_skewed_anchors(segments, window)
            .repartition("anchor")
            .sortWithinPartitions("anchor", *DOC_KEY, "start")
        )
        first_occurrences = shards.mapInArrow(
            lambda batches: _find_first_occurrences(batches, window), _RUN_SCHEMA
        )
        first_occurrences = first_occurrences.groupBy(DOC_KEY).agg(
            F.collect_list(F.struct("start", "windows")).alias("novel")
        )
        first_occurrences = scratch.keep(
            materialize_step(first_occurrences, "novel-runs")
        )

    run_exprs = [
        f"{kind}.{field} AS {kind}_{field}"
        for kind in ("shared", "novel")
        for field in ("start", "windows")
    ]
    doc_runs = shared_runs.join(first_occurrences, DOC_KEY, "left").selectExpr(
        *DOC_KEY, *run_exprs
    )
    return (
        rows.join(doc_runs, DOC_KEY, "left")
        .drop(*DOC_KEY)
        .mapInArrow(
            lambda batches: _remove_duplicate_spans(batches, window), _RESULT_SCHEMA
        )
    )


def _collect_shared_runs(runs: DataFrame, max_anchor_runs: int) -> DataFrame:
    """Collect each document's runs whose anchor occurs more than once."""
    anchors = runs.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    anchors = anchors.select(
        "anchor", (F.col("uses") > max_anchor_runs).alias("is_crowded")
    )
    run = F.struct("start", "windows", "anchor", "is_crowded")
    return (
        runs.join(anchors.hint("shuffle_hash"), "anchor")
        .groupBy(DOC_KEY)
        .agg(F.collect_set(run).alias("shared"))
    )


def _extract_segments(rows: DataFrame, window: int) -> DataFrame:
    """Return one row per shared run, with the ``bytes`` covered by its windows."""

    def with_bytes(run: Column, text: Column) -> Column:
        start = (run.start + 1).cast("int")
        length = (run.windows + window - 1).cast("int")
        return run.withField("bytes", F.substring(text, start, length))

    segments = let(
        F.col("bytes"),
        lambda text: F.transform("shared", lambda run: with_bytes(run, text)),
    )
    return rows.select(*DOC_KEY, F.inline(segments))


def _deduplicate_segments(segments: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate segments before the shuffle; only the earliest copy can contain a first occurrence."""
    deduplicated = segments.groupBy("anchor", "bytes", *extra_keys).agg(
        F.min(F.struct(*DOC_KEY, "start")).alias("place")
    )
    return deduplicated.select("anchor", "bytes", *extra_keys, "place.*")


def _split_skewed_anchors(segments: DataFrame, window: int) -> DataFrame:
    """Split the segments of skewed anchors into individual windows, each anchored by its own hash."""
    shifts = F.explode(F.sequence(F.lit(0), F.length("bytes") - window)).alias("shift")
    window_bytes = F.substring("bytes", F.col("shift") + 1, window)
    skewed = segments.filter("is_crowded").select("*", shifts)
    windows = skewed.withColumns(
        {
            "anchor": F.xxhash64(window_bytes),
            "bytes": window_bytes,
            "start": F.expr("start + shift"),
        }
    )
    return (
        segments.filter("NOT is_crowded")
        .drop("is_crowded")
        .unionByName(_deduplicate_segments(windows))
    )


def _split_into_anchored_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows into runs by anchor. ``uses`` exceeds 1 if periodic text repeats the anchor in a run."""
    for batch in batches:
        data, offsets = flatten_texts(batch["bytes"])
        for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
            hashes, minimizers = _compute_minimizers(
                data[block_start : block_start + _BLOCK_BYTES + window - 1], window
            )
            is_start = is_run_start(minimizers)
            block_end = block_start + len(minimizers)
            is_start[
                offsets[
                    np.searchsorted(offsets, block_start) : np.searchsorted(
                        offsets, block_end
                    )
                ]
                - block_start
            ] = True
            starts = block_start + np.flatnonzero(is_start)
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            window_counts = (
                np.minimum(
                    np.append(starts[1:], block_end),
                    offsets[row_indices + 1] - window + 1,
                )
                - starts
            )
            starts, row_indices, window_counts = (
                starts[window_counts > 0],
                row_indices[window_counts > 0],
                window_counts[window_counts > 0],
            )

            anchors = hashes[minimizers[starts - block_start]].view(np.int64)
            group_starts = np.flatnonzero(
                is_run_start(anchors)
                | is_run_start(row_indices)
                | is_run_start(starts // window)
            )
            columns = {
                name: batch[name].take(row_indices[group_starts]) for name in DOC_KEY
            } | {
                "start": (starts - offsets[row_indices])[group_starts],
                "windows": np.add.reduceat(window_counts, group_starts),
                "anchor": anchors[group_starts],
                "uses": np.diff(group_starts, append=len(starts)),
            }
            yield pa.record_batch(columns)


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position, and the position of each window's leftmost minimum hash."""
    hashes = splitmix64(uint64_sort_keys(data))
    length = 8
    while 2 * length <= min(_MINIMIZER_BYTES, window // 2):
        hashes = splitmix64(3 * hashes[:-length] + hashes[length:])
        length = 2 * length
    hashes = hashes[: len(data) - length + 1]
    rolling_min = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return hashes, rolling_min.astype(np.uint32)


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of first-occurrence windows with a suffix array. Input must be sorted by anchor, document and start."""
    for segments in _rebatch_by_anchor(batches, window):
        data, offsets = flatten_texts(segments["bytes"])
        window_counts = np.diff(offsets) - window + 1
        anchors = np.repeat(segments["anchor"].to_numpy(), window_counts)
        suffixes, is_group_start = suffix_array(
            data, ranges(offsets[:-1], window_counts), anchors, window
        )
        is_first_occurrence = np.zeros(len(data), bool)
        is_first_occurrence[suffixes[is_group_start]] = True
        starts, lengths = find_true_runs(is_first_occurrence)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        starts = (
            starts - offsets[row_indices] + segments["start"].to_numpy()[row_indices]
        )
        doc_keys = {name: segments[name].take(row_indices) for name in DOC_KEY}
        yield pa.record_batch(doc_keys | {"start": starts, "windows": lengths})


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into batches small enough to sort quickly, keeping each anchor in a single batch."""
    carryover = []
    for batch in batches:
        segments = pa.concat_batches([*carryover, batch])
        _, offsets = flatten_texts(segments["bytes"])
        anchor_starts = np.flatnonzero(is_run_start(segments["anchor"].to_numpy()))
        split_points = anchor_starts[
            is_run_start(
                (offsets[anchor_starts] - anchor_starts * (window - 1))
                // _SUFFIXES_PER_SORT
            )
        ].tolist()
        yield from (segments[start:end] for start, end in pairwise(split_points))
        carryover = [segments[start:] for start in split_points[-1:]]
    yield from carryover


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["bytes"])
    ):
        data, offsets = flatten_texts(docs["bytes"])
        row_indices, starts, lengths = _find_duplicate_spans(docs, offsets, window)
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], lengths], ["start", "length"]
        )
        output_offsets = (offsets - lengths_to_offsets(lengths)[span_offsets]).astype(
            np.int32
        )
        output_buffers = [
            None,
            pa.py_buffer(output_offsets),
            pa.py_buffer(np.delete(data, ranges(starts, lengths))),
        ]
        columns = {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
            "kept_bytes": pa.Array.from_buffers(pa.binary(), len(docs), output_buffers),
        }
        yield pa.record_batch(columns)


def _find_duplicate_spans(
    docs: pa.RecordBatch, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start and length of each span covered by shared windows that are not first occurrences."""
    duplicate_mask = np.zeros(offsets[-1], bool)
    for kind, is_duplicate in (("shared", True), ("novel", False)):
        starts = docs[f"{kind}_start"]
        window_counts = docs[f"{kind}_windows"]
        doc_offsets = np.repeat(offsets[:-1], starts.value_lengths().fill_null(0))
        duplicate_mask[
            ranges(
                doc_offsets + starts.flatten().to_numpy(),
                window_counts.flatten().to_numpy(),
            )
        ] = is_duplicate

    starts, window_counts = find_true_runs(duplicate_mask)
    ends = starts + window_counts + window - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    group_starts = np.flatnonzero(
        is_run_start(row_indices) | (starts > np.roll(ends, 1))
    )
    return (
        row_indices[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts) - starts[group_starts],
    )
