"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except
the last preserve their input columns. See each operator's docstring for how it handles edge cases.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import language, lines, mixing, near_duplicates, packing
from patronage.llm.corpus import read_table
from patronage.llm.jobs import SOURCE_WEIGHT_CYCLE, default_tokenizer_file
from patronage.llm.scratch import materialize_step
from patronage.sources.storage import ScratchScope


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop documents without a confident prediction.

    Documents whose text is null or has no letters are dropped. If no document is labelled, all are dropped.
    """
    predictions = language.identify_language(
        _select_operator_input(docs, "text"), language.fit_dictionaries(docs)
    )
    return predictions.filter("NOT rejected").select("original.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines (keeping the first), drop documents with all lines removed, and update ``n_chars``."""
    deduped = lines.drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    filtered = deduped.filter("n_lines = 0 OR n_removed_lines < n_lines")
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return filtered.select(
        [
            updated_cols.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated documents keep their id."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    mix = mixing.mix_sources(_select_operator_input(docs, "text", "source"), weights)
    return mixing.repeat_documents(mix.select("original", "repetitions")).select(
        "original.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences. Return one row per piece, with its token ids and their checksum."""
    return packing.pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchScope() as pipeline_scope:
        for name, stage in STAGES:
            with ScratchScope() as stage_scope:
                docs = stage_scope.keep(
                    materialize_step(stage(spark, docs, sf_dir), name)
                )
            pipeline_scope.release(*previous_outputs)
            previous_outputs = [docs]
        return pipeline_scope.keep(docs)


def _select_operator_input(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct that its output columns cannot overwrite."""
    return docs.select("doc_id", *required_cols, F.struct("*").alias("original"))
