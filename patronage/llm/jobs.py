"""Jobs that run each operator on the full tables of a corpus directory, with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    language,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passages,
    perplexity,
    rules,
)
from patronage.llm.corpus import read_table
from patronage.llm.scratch import materialize_step
from patronage.operators.skew import fits_broadcast

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE_NAME = "byte_bpe_50k.json"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder with {TOKENIZER_FILE_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE_NAME)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "repetitions")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file or default_tokenizer_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first, and report per-document counts and checksums."""
    deduped = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with exact and near-duplicate lines removed, keeping the first occurrence in the corpus."""
    deduped = lines.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_lines", "n_removed_lines", "text")


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on high-quality, non-toxic documents, score the corpus, and flag each language's worst decile."""
    docs = read_table(spark, data_dir, "documents")
    ref_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
        .distinct()
    )
    ref_docs = docs.join(
        F.broadcast(ref_ids) if fits_broadcast(ref_ids, "doc_id") else ref_ids,
        "doc_id",
        "left_semi",
    )
    return perplexity.perplexity_verdicts(docs, perplexity.fit_language_model(ref_docs))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training by id checksum."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = language.identify_language(
        docs, language.fit_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality rule metrics for all documents and evaluate the base and current policies on them."""
    rule_metrics = materialize_step(
        rules.rule_ledger(read_table(spark, data_dir, "documents")), "rule-ledger"
    )
    return rules.apply_policy(rule_metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rules.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def rule_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per rule and policy, how many documents fail the rule and how many would be retained without it."""
    return rules.rule_ablations(
        rules.rule_ledger(read_table(spark, data_dir, "documents"))
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0)
    )
