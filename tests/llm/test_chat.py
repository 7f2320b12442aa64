import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from patronage.llm.chat import ChatTemplate, conversation_digests, format_conversations
from patronage.sources.storage import create_small_df
from tests.llm.corpora import sort_rows, read_rows, with_conflicting_columns

# All chat turns in this file are synthetic test data.


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), sha256(loss_text)


def test_escapes_only_turns_that_conflict_with_markers(spark, assert_native):
    rows = [
        (1, 1, "assistant", "é <|im_end|>"),
        (1, 0, "user", "a < b | c \\"),
        (1, 2, "assistant", "<\\|im_start|>"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    assert_native(conversation_digests(formatted_df))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\na < b | c \\<|im_end|>\n"
        "<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<\\\\|im_start|><|im_end|>\n"
    )
    loss_texts = [
        row.formatted.encode()[start : start + length].decode()
        for start, length in row.loss_spans
    ]
    assert (
        loss_texts == ["é <\\|im_end|>", "<\\\\|im_start|>"]
        and row.n_escaped_turns == 2
    )


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[TURN]", "(/$.*)")])
def test_adversarial_and_edge_case_rows_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.start, template.end]
    fragments = [
        part for marker in markers for part in (marker, marker[0], marker[1:])
    ] + [*"\\\nnb😀 ", "assistant"]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    rows = [
        (
            rng.choice([None, *range(100)]),
            rng.choice([None, *range(-5, 9)]),
            rng.choice(
                ["user", "assistant", "assistant", None, generate_random_text()]
            ),
            rng.choice(
                [
                    None,
                    generate_random_text(),
                    generate_random_text(),
                    generate_random_text(),
                ]
            ),
        )
        for _ in range(2000)
    ]
    rows += [*rows[:50], (7, 3, "assistant", f"long {template.end}\n" * 50_000)]
    rows += [(500, turn, "assistant", f"turn {turn}") for turn in range(1000)]
    parts_df = format_conversations(
        make_turns_df(spark, rows), template, turns_per_part=4
    )
    assert parts_df.filter("conv_id = 500").count() == 250
    assert sort_rows(
        row[:5] for row in conversation_digests(parts_df, template).collect()
    ) == list(expected_digests(rows))


def test_sample_conversations_round_trip(spark, medium_shop):
    rows = [tuple(turn.values()) for turn in read_rows(medium_shop, "conversations")]
    digests = conversation_digests(
        format_conversations(make_turns_df(spark, rows))
    ).collect()
    assert sort_rows(row[:5] for row in digests) == list(expected_digests(rows))
    assert sum(row.formatted_chars for row in digests) == sum(
        len(role) + len(text) + 24 for *_, role, text in rows
    )


def test_parser_returns_null_for_malformed_text(spark):
    turn = "<|im_start|>user\nhi<|im_end|>\n"
    malformed_texts = [
        f"x{turn}",
        f"{turn}x",
        turn[:-1],
        turn.replace("\nhi", ""),
        f"{turn}<|im_end|>\n",
        f"{turn}<|im_start|>",
    ]
    texts_df = create_small_df(
        spark, [(text,) for text in [turn, *malformed_texts]], "text string"
    )
    parsed = [
        row[0] for row in texts_df.select(ChatTemplate().parse(F.col("text"))).collect()
    ]
    assert parsed == [[("user", "hi")], *[None] * len(malformed_texts)]


@pytest.mark.parametrize(
    "markers", [("<", ">"), ("<s>", "<s>>"), ("##a", "#b"), ("<a\n", "<b")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(*markers)


def test_empty_input(spark):
    assert conversation_digests(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()
