"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.documents import with_doc_key, row_text, with_results

UNDETERMINED = "und"
EXCERPT_CHARS = 256
# Faster compression levels miss the short matches that distinguish languages.
_COMPRESSION_LEVEL = 7
# Compress texts in chunks of this size; beyond it, matches mostly come from the text rather than the dictionary.
_CHUNK_BYTES = 2048
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def fit_dictionaries(
    labelled_docs: DataFrame,
    *,
    excerpts_per_language: int = 512,
    max_excerpts: int = 2**17,
    seed: int = 42
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from a seeded sample of its texts, one excerpt per text.

    The sample holds at most ``excerpts_per_language`` distinct excerpts of ``EXCERPT_CHARS`` characters. With
    many languages this limit is reduced, to a minimum of one, to keep the total within ``max_excerpts``.
    Only ``text`` and ``lang`` are used. Rows with no language or no letters are skipped, and duplicate texts
    yield one excerpt. Languages are ordered by descending row count.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    rows = rows.filter(F.isnotnull("lang") & _has_letter(F.col("text")))
    row_counts = dict(
        labelled_docs.groupBy(F.col("lang").cast("string")).count().collect()
    )
    quota = max(1, min(excerpts_per_language, max_excerpts // max(1, len(row_counts))))

    text_hash = F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = rows.select(
        "lang",
        text_hash.alias("draw"),
        F.substring("text", start, EXCERPT_CHARS).alias("excerpt"),
    )
    # Each task applies the per-language limit before the shuffle, so a dominant language is never sorted in full.
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        excerpts.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= quota)
    )

    parts = defaultdict(list)
    for lang, _, excerpt in sorted(
        sample.select("lang", "place", _normalize_text(F.col("excerpt"))).collect()
    ):
        parts[lang].append(excerpt)
    return {
        lang: " ".join(parts[lang]).encode()
        for lang in sorted(parts, key=row_counts.get, reverse=True)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language by choosing the dictionary that compresses its full text best.

    Adds ``lang_pred``, a ``score`` from 0 to 1 (the fraction of bytes saved relative to the runner-up), and
    ``rejected``, which is true if that margin is below ``min_margin``. With a single language, the runner-up
    is compression without a dictionary. These overwrite input columns of the same names; all other columns
    are preserved, and only ``text`` affects the prediction. Case, digits and punctuation are ignored.

    Ties resolve to the first dictionary and score 0. A text that is null or has no letters, or any text if
    there are no dictionaries, is labelled ``und`` with a score of 0 and is rejected. Each row is classified
    independently, regardless of its id and length. Empty input produces empty output.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dictionaries.value.items()
        }
        baseline = _build_compressor(b"")
        for texts in batches:
            yield pa.array(
                [
                    _predict_language(text.as_py(), compressors, baseline)
                    for text in texts
                ],
                _PREDICTION_TYPE,
            )

    normalized_text = F.when(_has_letter(row_text()), _normalize_text(row_text())).cast(
        "binary"
    )
    score = F.col("guess.score")
    return with_results(
        with_doc_key(docs).select(
            "row", predict_batches(normalized_text).alias("guess")
        ),
        lang_pred=F.col("guess.lang_pred"),
        score=F.zeroifnull(score),
        rejected=F.coalesce(score < min_margin, F.lit(True)),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )


def _predict_language(
    text: bytes | None,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    baseline: zstandard.ZstdCompressor,
) -> tuple[str, float | None]:
    if not text or not compressors:
        return UNDETERMINED, None
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]

    def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    sizes = {
        lang: get_compressed_size(compressor)
        for lang, compressor in compressors.items()
    }
    best_lang, *other_langs = sorted(sizes, key=sizes.get)
    runner_up_size = (
        sizes[other_langs[0]] if other_langs else get_compressed_size(baseline)
    )
    return best_lang, max(0.0, 1 - sizes[best_lang] / runner_up_size)
