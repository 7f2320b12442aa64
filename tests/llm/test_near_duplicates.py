from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import alignment, jobs
from patronage.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
    order_sketches,
)
from tests.llm.corpora import (
    find_connected_components,
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for left_item in left:
        row = [previous_row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    previous_row[i] + (left_item != right_item),
                    previous_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def find_duplicate_classes_brute_force(rows):
    """Return (doc_id, class_id, class_size) rows by comparing all pairs of texts."""
    words = {row[1] or "": (row[1] or "").lower().split() for row in rows}
    shingles = {
        text: [tuple(text_words[i : i + 5]) for i in range(max(1, len(text_words) - 4))]
        for text, text_words in words.items()
    }
    shingle_counts = {
        text: Counter(text_shingles) for text, text_shingles in shingles.items()
    }

    def is_similar(a, b):
        max_length = max(len(shingles[a]), len(shingles[b]))
        is_candidate = (
            words[a]
            and not shingle_counts[a].keys().isdisjoint(shingle_counts[b])
            and 5 * (shingle_counts[a] & shingle_counts[b]).total() >= 4 * max_length
        )
        return (
            is_candidate and 5 * edit_distance(shingles[a], shingles[b]) <= max_length
        )

    components = find_connected_components(words, is_similar)
    ids_by_component = {
        component: [row[0] for row in rows if (row[1] or "") in component]
        for component in set(components.values())
    }
    classes = {
        component: (min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for component, doc_ids in ids_by_component.items()
    }
    return sort_rows((row[0], *classes[components[row[1] or ""]]) for row in rows)


def sketch_similarity(left, right):
    minhash = OrderMinHash(sketches=2000)
    return np.mean(
        np.equal(*order_sketches(pa.array([left, right]), minhash).to_pylist())
    )


@pytest.mark.parametrize("first_band", [1, 256])
@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=40)] * 2)
def test_banded_alignment_matches_full_edit_distance(first_band, left, right):
    distance = edit_distance(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_FIRST_BAND", first_band)
        patch.setattr(alignment, "_CELLS_PER_BLOCK", 64)
        for limit in {0, max(0, distance - 1), distance, distance + 3}:
            assert alignment.within_edit_distance(
                np.array(left), np.array(right), limit
            ) == (distance <= limit)


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [generate_text(block, 300) for block in range(8)]
    text = " ".join(blocks)
    assert sketch_similarity(text, f"  {text.upper()}\n") == 1
    assert sketch_similarity(text, replace_random_words(text, 0, 10)) > 0.8
    assert sketch_similarity(text, " ".join(reversed(blocks))) < 0.1
    assert sketch_similarity(text, f"{text} {text}") < 0.2


def test_duplicate_classes_match_brute_force(spark):
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 70)
    edit_chain = [generate_text("chain", 150)]
    for step in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    texts = [
        *edit_chain,
        *[base_text] * 5,
        *(replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(50)),
        *(f"{passage} {generate_text(seed, 25)}" for seed in range(80)),
        " ".join(base_text.split()[60:] + base_text.split()[:60]),
        *("two words", "Two  words", "two words more"),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, base_text)]
    result = near_duplicate_classes(documents(spark, rows)).collect()
    assert sort_rows(row[:3] for row in result) == find_duplicate_classes_brute_force(
        rows
    )
    representatives = [row for row in result if row.is_representative]
    assert all(row.doc_id == row.class_id for row in representatives)
    assert sum(row.class_size for row in representatives) == len(rows)


def test_sample_corpus_matches_brute_force(spark, small_shop):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(small_shop, "documents")]
    result = jobs.duplicate_classes(spark, small_shop).collect()
    assert sort_rows(row[:3] for row in result) == find_duplicate_classes_brute_force(
        rows
    )


def test_keeps_one_complete_row_per_class_and_compares_full_text(spark):
    long_text = generate_text("long", 30_000)
    shared_prefix_text = (
        f"{long_text[: len(long_text) // 2]} {generate_text('ending', 15_000)}"
    )
    rows = [
        (5, long_text),
        (3, replace_random_words(long_text, 0, 300)),
        (4, shared_prefix_text),
    ]
    docs_df = documents(
        spark, [*rows, (8, "same", "north", "b"), (8, "same", "north", "a")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "source", "id").collect()) == [
        (3, "web", "theirs"),
        (4, "web", "theirs"),
        (8, "a", "theirs"),
    ]


def test_empty_input_and_blank_text(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert order_sketches(pa.array(["", " \n"]), OrderMinHash()).to_pylist() == [[], []]


def test_ignores_trailing_whitespace_regardless_of_adjacent_memory(monkeypatch):
    original_split = pc.utf8_split_whitespace

    def split_with_trailing_invalid_byte(texts):
        # Simulate uninitialized memory with a synthetic byte that is not valid UTF-8.
        return original_split(
            pa.array([*texts.cast(pa.binary()).to_pylist(), b"\xff"]).view(pa.string())[
                :-1
            ]
        )

    monkeypatch.setattr(pc, "utf8_split_whitespace", split_with_trailing_invalid_byte)
    for texts in (["", " \n"], ["one two", "one two\n"]):
        unpadded_sketches, padded_sketches = order_sketches(
            pa.array(texts), OrderMinHash()
        ).to_pylist()
        assert unpadded_sketches == padded_sketches
