import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import jobs, passages
from patronage.llm.suffix_sort import suffix_array
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def deduplicate_passages_brute_force(rows, window_size):
    """Return (doc_id, n_bytes, removed spans, retained bytes) rows, removing every previously seen byte window."""
    seen_windows, results = set(), {}
    for doc_id, text in sort_rows({(row[0], row[1] or "") for row in rows}):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen_windows:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen_windows.add(data[start : start + window_size])
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = len(data), spans, retained_bytes
    return sort_rows((row[0], *results[row[0], row[1] or ""]) for row in rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 9, b"\x00", b"\xff", b"b"]), max_size=40
    ),
    st.integers(1, 50),
)
def test_deep_shallow_suffix_sort_matches_builtin_sort(parts, depth):
    data = b"".join(parts) + b"z" * depth
    suffixes = np.arange(len(data) - depth + 1)
    keys = [(start // 150, data[start : start + depth]) for start in suffixes]
    order, is_first = suffix_array(
        np.frombuffer(data, np.uint8), suffixes, suffixes // 150, depth
    )
    assert order.tolist() == sorted(suffixes, key=keys.__getitem__)
    assert order[is_first].tolist() == [keys.index(key) for key in sorted(set(keys))]


def test_matches_require_full_window_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    rows = [
        (1, text[:200]),
        (2, text[200:]),
        (3, f"({text[:99]})"),
        (4, f"<{text[:100]}>"),
        (5, text[120:280]),
    ]
    result = passages.remove_repeated_passages(
        documents(spark, [*rows, (6, "=" * 101)])
    ).collect()
    assert {row.doc_id: row.removed_spans for row in result if row.removed_spans} == {
        4: [(1, 100)],
        6: [(1, 100)],
    }


@pytest.mark.parametrize(
    ("window", "max_anchor_runs"), [(100, 4096), (100, 3), (8, 50), (37, 4096)]
)
def test_edge_cases_match_brute_force(spark, monkeypatch, window, max_anchor_runs):
    monkeypatch.setattr(passages, "_BLOCK_BYTES", 1000)
    monkeypatch.setattr(passages, "_SUFFIXES_PER_SORT", 500)
    base_text = generate_text("base", 200)
    passage = generate_text("passage", 20, "east")
    texts = [
        *[base_text] * 3,
        *(replace_random_words(base_text, seed, 6) for seed in range(8)),
        *(
            f"{generate_text(seed, 15)} {passage} {generate_text(-seed, seed % 3)}"
            for seed in range(30)
        ),
        *("a" * 5000, "ab" * 700, "a" * 99, "spam and eggs " * 200, passage * 3),
    ]
    rows = [*zip(range(len(texts), 0, -1), texts, strict=True), (None, base_text)]
    rows += [
        row
        for row in make_edge_case_rows()
        if window == 100 or row[0] not in (None, 907)
    ]
    result_df = passages.remove_repeated_passages(
        documents(spark, rows), window=window, max_anchor_runs=max_anchor_runs
    )
    assert sort_rows(result_df.collect()) == deduplicate_passages_brute_force(
        rows, window
    )


def test_sample_corpus_matches_brute_force(spark, medium_shop):
    expected = deduplicate_passages_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(medium_shop, "documents")],
        100,
    )
    assert sort_rows(jobs.repeated_passages(spark, medium_shop).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert sort_rows(
        passages.remove_repeated_passages(documents(spark, rows)).collect()
    ) == deduplicate_passages_brute_force(rows, 100)
