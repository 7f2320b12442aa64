import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.llm import jobs
from patronage.llm.language import EXCERPT_CHARS, fit_dictionaries, identify_language
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

LABELS = ["south", "north", "south", "east"] * 30
LABELLED_DOCS = [
    (n, generate_text(("labelled", n), 60, lang), lang) for n, lang in enumerate(LABELS)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(documents(spark, LABELLED_DOCS + make_edge_case_rows()))


def test_held_out_accuracy_without_label_leakage(spark, medium_shop, tmp_path):
    docs_by_id = {doc["doc_id"]: doc for doc in read_rows(medium_shop, "documents")}
    result = jobs.language_predictions(spark, medium_shop).collect()
    held_out_ids = {
        doc_id for doc_id in docs_by_id if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {row.doc_id for row in result if row.held_out} == held_out_ids and len(
        result
    ) == len(docs_by_id)
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in result
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in result]) < 0.02 and all(
        0 <= row.score <= 1 for row in result
    )

    mislabelled_docs = [
        doc | {"lang": "wrong"} if doc_id in held_out_ids else doc
        for doc_id, doc in docs_by_id.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_docs), tmp_path / "documents.parquet"
    )
    assert sort_rows(
        jobs.language_predictions(spark, str(tmp_path)).collect()
    ) == sort_rows(result)


def test_handles_edge_cases_and_ties_and_scores_full_text(spark, dictionaries):
    mostly_east_text = (
        f"{generate_text(1, 1500, 'south')} {generate_text(1, 6000, 'east')}"
    )
    rows = [
        *make_edge_case_rows(),
        (1, mostly_east_text),
        (2, generate_text(2, 30, "south").upper(), "east"),
        (3, "未知的文字在这里"),
    ]
    result = identify_language(documents(spark, rows), dictionaries).collect()
    assert len(result) == len(rows) and {row.guess for row in result} == {"theirs"}
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in result}
    assert {predictions[doc_id] for doc_id in (900, 901, 902, 903)} == {("und", True)}
    assert {predictions[doc_id] for doc_id in (905, 906, 907, -908)} == {
        ("north", False)
    }
    assert (predictions[1], predictions[2]) == (("east", False), ("south", False))
    assert predictions[3] == predictions[904] == ("south", True)
    assert {row.score for row in result if row.doc_id in (3, 900, 904)} == {0}


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    small_dictionaries = fit_dictionaries(
        documents(spark, LABELLED_DOCS, 1), max_excerpts=30
    )
    assert list(small_dictionaries) == ["south", "east", "north"]
    assert all(
        9 * EXCERPT_CHARS < len(content.decode()) < 10 * (EXCERPT_CHARS + 1)
        for content in small_dictionaries.values()
    )
    assert (
        fit_dictionaries(
            documents(spark, LABELLED_DOCS * 3, 7), excerpts_per_language=10
        )
        == small_dictionaries
    )


def test_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = documents(
        spark, [(1, generate_text(1, 60, "east")), (2, generate_text(2, 60, "north"))]
    )
    single_language_df = identify_language(
        docs_df, {"east": dictionaries["east"]}
    ).select("doc_id", "lang_pred", "rejected")
    assert sort_rows(single_language_df.collect()) == [
        (1, "east", False),
        (2, "east", True),
    ]
    untrained_df = identify_language(docs_df, fit_dictionaries(documents(spark, [])))
    assert set(untrained_df.select("lang_pred", "score", "rejected").collect()) == {
        ("und", 0, True)
    }
    assert identify_language(documents(spark, []), dictionaries).isEmpty()
