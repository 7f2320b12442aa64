"""Near-duplicate document detection with Order MinHash, verified by banded alignment.

Each text is represented as a sequence of word shingles. Following Marçais et al., "Locality-sensitive hashing for
the edit distance" (2019), each shingle is labelled with its occurrence index, and a sketch lists the few shingles
with the smallest hashes in text order. Two sketches match only if the texts contain those shingles equally often
and in the same order, so the collision probability reflects edit similarity and not just shared vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.alignment import within_edit_distance
from patronage.llm.buffers import (
    lengths_to_offsets,
    index_in_run,
    ranges,
    splitmix64,
    iter_slices,
)
from patronage.llm.documents import DOC_KEY, with_doc_key, row_text, with_results
from patronage.llm.linking import TOLERANCE, Similarity, link_similar
from patronage.llm.scratch import materialize_step
from patronage.llm.union_find import with_root
from patronage.sources.storage import ScratchScope

_HASH_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are lowercased and split on whitespace. Two texts are similar if the edit distance between their
    shingle sequences is at most ``1 - threshold`` times the length of the longer one. A pair exactly at the
    threshold ``t`` matches on a sketch with probability about ``(t / (2 - t)) ** sketch_shingles``, so the
    defaults give 99.97% recall at the threshold, and higher recall for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 24
    sketch_shingles: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketches, self.sketch_shingles) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts must be positive"
            )


def near_duplicate_classes(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Group documents into duplicate classes, the connected components of the similarity graph.

    Returns one row per input row with its ``doc_id``, ``class_id`` (the smallest id in the class),
    ``class_size`` (in rows) and ``is_representative`` (true for exactly one row per class, with the smallest id).

    Texts are aligned without truncation, and a text shorter than a shingle becomes a single shingle.
    Identical texts always share a class, with null treated as empty; a text with no words matches only exact
    duplicates. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, config).select(
        "doc_id", "class_id", "class_size", "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per class from ``near_duplicate_classes``, preserving all columns.

    Ties between rows with the same id and text go to the row whose other columns sort first as a string.
    """
    representatives = (
        _assign_duplicate_classes(docs, config)
        .filter("is_representative")
        .select(DOC_KEY)
    )
    dedup_window = Window.partitionBy(DOC_KEY).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduplicated = (
        with_doc_key(docs)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return with_results(deduplicated.join(representatives, DOC_KEY, "left_semi"))


def _assign_duplicate_classes(docs: DataFrame, config: OrderMinHash) -> DataFrame:
    keyed_docs = with_doc_key(docs).select(
        "row.doc_id", *DOC_KEY, row_text().alias("text")
    )
    with ScratchScope() as scratch:
        sketched = keyed_docs.select(
            "doc_id", *DOC_KEY, _sketch_column("text", config).alias("sketches")
        )
        sketched = materialize_step(
            sketched.withColumn("serial", F.monotonically_increasing_id()), "sketches"
        )
        by_fingerprint = sketched.groupBy(F.col("fingerprint").alias("node"))

        def fetch_texts(nodes: DataFrame) -> DataFrame:
            doc_keys = (
                by_fingerprint.agg(F.min("id").alias("id"))
                .join(nodes, "node")
                .withColumn("fingerprint", F.col("node"))
            )
            return keyed_docs.join(doc_keys, DOC_KEY).select("node", "text").distinct()

        buckets = by_fingerprint.agg(F.first("sketches").alias("all")).select(
            "node", F.explode("all").alias("bucket")
        )
        roots = link_similar(buckets, fetch_texts, _edit_similarity(config))

        members = with_root(sketched.drop("sketches"), roots, "fingerprint")
        classes = members.groupBy("root").agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("class_size"),
            F.min(F.struct(*DOC_KEY, "serial"))["serial"].alias("first_serial"),
        )
        is_representative = (F.col("serial") == F.col("first_serial")).alias(
            "is_representative"
        )
        classified = members.join(classes, "root").select(
            "doc_id", *DOC_KEY, "class_id", "class_size", is_representative
        )
        return scratch.keep(materialize_step(classified, "classes"))


def _sketch_column(text_col: str, config: OrderMinHash) -> Column:
    @F.arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [order_sketches(texts[chunk], config) for chunk in iter_slices(texts)]
        )

    return compute_sketches(text_col)


def _edit_similarity(config: OrderMinHash) -> Similarity:
    threshold = config.threshold - TOLERANCE

    def iter_shingle_sequences(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_slices(texts):
            shingles, offsets = word_shingles(texts[chunk], config.shingle_words)
            yield from (shingles[start:end] for start, end in pairwise(offsets))

    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        max_edit_ratio = 1 - threshold
        pairs = zip(
            iter_shingle_sequences(left_texts),
            iter_shingle_sequences(right_texts),
            strict=True,
        )
        return pa.array(
            [
                within_edit_distance(a, b, int(max_edit_ratio * max(len(a), len(b))))
                for a, b in pairs
            ],
            pa.bool_(),
        )

    @F.arrow_udf("array<long>")
    def compute_labelled_shingles(texts: pa.Array) -> pa.Array:
        shingle_chunks = (
            word_shingles(texts[chunk], config.shingle_words)
            for chunk in iter_slices(texts)
        )
        return pa.concat_arrays(
            [
                _to_list_array(_hash_with_occurrence_index(shingles, offsets), offsets)
                for shingles, offsets in shingle_chunks
            ]
        )

    return Similarity(
        is_similar,
        compute_labelled_shingles,
        threshold,
        lambda a, b: threshold * F.greatest(a, b),
    )


def order_sketches(texts: pa.Array, config: OrderMinHash) -> pa.Array:
    """Return one hash per sketch for each text, or an empty list for a text with no words."""
    shingles, offsets = word_shingles(texts, config.shingle_words)
    labelled_shingles = _hash_with_occurrence_index(shingles, offsets)
    positions = np.arange(len(shingles), dtype=np.uint64)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    multipliers = (
        np.random.SeedSequence(config.seed).generate_state(config.sketches, np.uint64)
        | 1
    )
    sketches = np.tile(multipliers, (len(starts), 1))
    for sketch, multiplier in zip(sketches.T, multipliers, strict=True):
        # Pack the position into the low bits so that the minimum also gives the argmin.
        packed_hashes = (labelled_shingles * multiplier & _HASH_MASK) | positions
        min_positions = []
        for _ in range(config.sketch_shingles):
            min_positions.append(
                np.minimum.reduceat(packed_hashes, starts) & ~_HASH_MASK
            )
            packed_hashes[min_positions[-1]] |= _HASH_MASK
        for shingle_positions in np.sort(min_positions, axis=0):
            sketch[:] = splitmix64(sketch + shingles[shingle_positions])
    return _to_list_array(
        sketches.ravel(), lengths_to_offsets(has_words * config.sketches)
    )


def word_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes for all texts, and each text's offsets into it."""
    # Trim first: Arrow reads past the end of a text with trailing whitespace and may treat it as part of a word.
    tokens = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = pc.dictionary_encode(
        tokens.flatten().filter(is_word).cast(pa.large_binary())
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that a short text still produces a shingle without words from the next one.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_size * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = splitmix64(shingles[:-1]) + padded[shift:]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return shingles[
        ranges(lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def _hash_with_occurrence_index(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences in the same text."""
    salted_hashes = shingles + np.repeat(
        splitmix64(offsets[:-1].astype(np.uint64)), np.diff(offsets)
    )
    sort_order = np.argsort(salted_hashes, kind="stable")
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[sort_order] = index_in_run(salted_hashes[sort_order])
    return splitmix64(shingles + occurrences)


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
