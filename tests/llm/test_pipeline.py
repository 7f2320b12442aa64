from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.sources.storage import find_paths, get_shared_dir
from tests.llm.corpora import (
    make_document_table,
    documents,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 10)
    languages = ("north", "south")
    clean_rows = [
        (
            n,
            f"{generate_text(n, 150, languages[n % 2])}\n{footer}",
            languages[n % 2],
            "abc"[n % 3],
        )
        for n in range(30)
    ]
    words = generate_text(2, 150).split()
    rewrapped_text = "\n".join(" ".join(words[i : i + 15]) for i in range(0, 150, 15))
    rows = [
        *clean_rows,
        (40, clean_rows[4][1]),
        (41, rewrapped_text),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["language_id"].keys() >= {
        *range(30),
        40,
        41,
        905,
        906,
        907,
        -908,
        None,
    }
    assert id_counts["language_id"].keys().isdisjoint({900, 901, 902, 903, 904})
    assert id_counts["language_id"] - id_counts["line_dedup"] == {40: 1}
    assert [row.doc_id for row in results["line_dedup"] if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {41: 1, 906: 2}
    assert set(results["source_mixing"]) <= set(results["near_dedup"])
    assert max(Counter(results["source_mixing"]).values()) == 2
    assert {(row.size, row.score) for row in results["source_mixing"]} == {
        ("theirs", "theirs")
    }
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == id_counts["source_mixing"]
    )


def test_run_leaves_only_final_output_in_shared_dir(spark, small_shop):
    scratch_pattern = f"{get_shared_dir(spark)}/patronage/scratch-*"
    initial_path_count = len(find_paths(spark, scratch_pattern))
    sequence_lengths = (
        corpus_pipeline.run(spark, small_shop)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert len(sequence_lengths) > 100 and all(
        length <= 1024 for _, length in sequence_lengths
    )
    assert len(find_paths(spark, scratch_pattern)) == initial_path_count + 1


def test_empty_input(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
