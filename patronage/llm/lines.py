"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions."""

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.documents import DOC_KEY, with_doc_key, let, row_text, with_results
from patronage.llm.linking import TOLERANCE, Similarity, link_similar
from patronage.llm.scratch import materialize_step, switched
from patronage.sources.storage import ScratchScope

_WHITESPACE = " \t\v\f\r"
# Lines are shingled as UTF-32, whose fixed width allows constant-time character access.
_CHAR_BYTES = 4
# Larger chunks would make the generated methods too large for the JVM to compile.
_SHINGLES_PER_CHUNK = 32


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH parameters for detecting near-duplicate lines.

    Two whitespace-trimmed lines are similar if their sets of character shingles have a Jaccard similarity
    of at least ``threshold``. A pair with similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s ** band_rows) ** bands``: by default 0.995 at the threshold, and 0.99998 at 0.9.
    Shingles should be longer than most words, or unrelated lines in the same language will share many of them.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts must be positive"
            )


def drop_repeated_lines(
    docs: DataFrame, config: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate lines, keeping the first by id and then position in each connected component of similar lines.

    Replaces ``text`` with the deduplicated text and adds ``n_lines`` and ``n_removed_lines``, overwriting input
    columns of those names. All other columns and all rows are preserved. Lines are split on line feeds.

    Blank lines are preserved as formatting and not counted, so a null or empty text is unchanged. Lines are
    compared in full regardless of length, and a line shorter than a shingle matches only exact duplicates.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by fingerprint. Empty input produces empty output.
    """
    rows = with_doc_key(docs)
    lines = rows.select(
        *DOC_KEY, F.posexplode(_split_lines(row_text())).alias("position", "raw")
    )
    lines = lines.filter(~_is_blank(F.col("raw"))).withColumn(
        "line", _trim_line(F.col("raw"))
    )
    lines = lines.withColumn("node", F.xxhash64("line"))
    with ScratchScope() as scratch:
        distinct_lines = _first_occurrences(
            lines, "node", F.first("line").alias("line")
        )
        signatures = materialize_step(
            _band_signatures(distinct_lines, config), "line-bands"
        )
        occurrences = signatures.drop("bands")

        def fetch_texts(nodes: DataFrame) -> DataFrame:
            requested_positions = _collect_positions_by_document(
                occurrences.join(nodes, "node", "left_semi")
            )
            selected = let(
                _split_lines(row_text()),
                lambda arr: F.transform("positions", lambda i: _trim_line(arr[i])),
            )
            texts = rows.join(requested_positions, DOC_KEY).select(
                F.explode(selected).alias("text")
            )
            return texts.select(F.xxhash64("text").alias("node"), "text").distinct()

        buckets = signatures.select("node", F.explode("bands").alias("bucket"))
        roots = link_similar(buckets, fetch_texts, _jaccard_similarity(config))
        retained = scratch.keep(
            materialize_step(
                _collect_positions_by_document(
                    _deduplicate_occurrences(occurrences, roots)
                ),
                "kept-lines",
            )
        )

    positions = F.coalesce("positions", F.array().cast("array<int>"))
    rebuilt = rows.join(retained, DOC_KEY, "left").select(
        "row", F.inline(F.array(_rebuild_text(row_text(), positions)))
    )
    return with_results(
        rebuilt,
        text=F.when(F.col("row.text").isNotNull(), F.col("text")),
        n_lines=F.col("n_lines").cast("long"),
        n_removed_lines=F.col("n_removed_lines").cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)) == ""


def _trim_line(line: Column) -> Column:
    # Right-trimming scans the entire line, even if there is nothing to trim.
    needs_rtrim = reduce(or_, (line.endswith(char) for char in _WHITESPACE))
    return F.when(needs_rtrim, F.btrim(line, F.lit(_WHITESPACE))).otherwise(
        F.ltrim(line, F.lit(_WHITESPACE))
    )


def _last_shingle_start(chars: Column, size: int) -> Column:
    return F.greatest(F.length(chars) - size * _CHAR_BYTES + 1, F.lit(1))


def _shingle_starts(chars: Column, size: int, stride: int = 1) -> Column:
    return F.sequence(
        F.lit(1), _last_shingle_start(chars, size), F.lit(stride * _CHAR_BYTES)
    )


def _hash_shingle(chars: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.substring(chars, start, size * _CHAR_BYTES))


def _band_signatures(lines: DataFrame, config: LineMinHash) -> DataFrame:
    """Replace each ``line``, keyed by the other columns, with the hashed ``bands`` of its MinHash signature.

    Updating an aggregate costs far more than a comparison, so each row pre-aggregates the minima of a chunk of
    shingles. A line's last chunk is padded with its last shingle. Input that is already grouped is not shuffled.
    """
    chars = F.col("chars")
    size = config.shingle_chars
    keys = lines.drop("line").columns
    starts = (
        F.least(F.col("start") + i * _CHAR_BYTES, "last")
        for i in range(_SHINGLES_PER_CHUNK)
    )
    chunk = {
        f"shingle_{i}": F.shiftrightunsigned(_hash_shingle(chars, start, size), 32)
        for i, start in enumerate(starts)
    }
    # Multiplying by an odd number permutes the 32-bit hashes.
    factors = random.Random(config.seed).sample(
        range(2**30 + 1, 2**31, 2), config.bands * config.band_rows
    )
    permuted = (
        ", ".join(f"{shingle} * {factor}L & {2**32 - 1}" for shingle in chunk)
        for factor in factors
    )
    min_hashes = {
        f"least_{i}": F.expr(f"min(least({hashes}))")
        for i, hashes in enumerate(permuted)
    }
    # The products fit in 63 bits, so disable ANSI overflow checks, which would take a third of the runtime.
    with switched(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
        signatures = (
            lines.select(*keys, F.encode("line", "UTF-32").alias("chars"))
            .withColumn("last", _last_shingle_start(chars, size))
            .withColumn(
                "start", F.explode(_shingle_starts(chars, size, _SHINGLES_PER_CHUNK))
            )
            .withColumns(chunk)
            .groupBy(keys)
            .agg(*(min_hash.alias(name) for name, min_hash in min_hashes.items()))
        )
    bands = [
        F.xxhash64(F.lit(band), *list(min_hashes)[band :: config.bands])
        for band in range(config.bands)
    ]
    return signatures.select(*keys, F.array(bands).alias("bands"))


def _jaccard_similarity(config: LineMinHash) -> Similarity:
    size = config.shingle_chars
    threshold = config.threshold - TOLERANCE

    def min_overlap(a: Column, b: Column) -> Column:
        return (a + b) * (threshold / (1 + threshold))

    def shingle_list(line: Column) -> Column:
        def hash_shingles(chars: Column) -> Column:
            return F.transform(
                _shingle_starts(chars, size),
                lambda start: _hash_shingle(chars, start, size),
            )

        return let(F.encode(line, "UTF-32"), hash_shingles)

    def shingle_set(line: Column) -> Column:
        return F.array_distinct(shingle_list(line))

    def is_similar(left: Column, right: Column) -> Column:
        # Set operations only use codegen outside a lambda.
        a = F.size(shingle_set(left))
        b = F.size(shingle_set(right))
        return a + b - F.size(
            F.array_union(shingle_list(left), shingle_list(right))
        ) >= min_overlap(a, b)

    return Similarity(is_similar, shingle_set, threshold, min_overlap)


def _first_occurrences(
    occurrences: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    first_per_group = occurrences.groupBy(group_col).agg(
        F.min(F.struct(*DOC_KEY, "position")).alias("first"), *extra_aggs
    )
    return first_per_group.select("*", "first.*").drop("first")


def _deduplicate_occurrences(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the first occurrence in each connected component. Unlinked lines, the majority, skip the aggregation."""
    linked = roots.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()
    # Apply the inner join's implicit null filter up front so that both joins reuse the same shuffle.
    occurrences = occurrences.filter("node IS NOT NULL")
    first_per_component = _first_occurrences(
        occurrences.join(linked, "node"), "root"
    ).drop("root")
    return (
        occurrences.join(linked, "node", "left_anti")
        .drop("node")
        .unionByName(first_per_component)
    )


def _collect_positions_by_document(occurrences: DataFrame) -> DataFrame:
    # A document's lines are spread across partitions, so map-side aggregation would yield about one position per list.
    return (
        occurrences.repartition(*DOC_KEY)
        .groupBy(DOC_KEY)
        .agg(F.collect_list("position").alias("positions"))
    )


def _rebuild_text(text: Column, retained_positions: Column) -> Column:
    """Return a struct of ``text`` with only its blank and retained lines, ``n_lines`` and ``n_removed_lines``."""

    def rebuild(lines: Column, blank_positions: Column) -> Column:
        retained_lines = F.transform(
            F.sort_array(F.concat(retained_positions, blank_positions)),
            lambda i: lines[i],
        )
        n_lines = F.size(lines) - F.size(blank_positions)
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_positions)).alias("n_removed_lines"),
        )

    def find_blank_positions(lines: Column) -> Column:
        return F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )

    return let(
        _split_lines(text),
        lambda lines: let(
            find_blank_positions(lines), lambda blank: rebuild(lines, blank)
        ),
    )
