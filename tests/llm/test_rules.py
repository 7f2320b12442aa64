import random
from collections import Counter

import numpy as np
import regex

from patronage.llm import jobs, rules
from patronage.llm.documents import WORD_PATTERN
from patronage.llm.rules import Rule, RulePolicy
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

BASE_COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_counts(doc_id, text):
    words = regex.findall(WORD_PATTERN, text or "")
    lines = [
        line for line in (text or "").split("\n") if regex.search(WORD_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_on_edge_cases(spark, assert_native):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices([*"aab  \n\t\r#😀", "\u00a0"], k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*noise, "a a a", "a a a a", "spam " * 100_000]),
    ]
    ledger_df = rules.rule_ledger(documents(spark, rows))
    assert_native(rules.rule_ablations(ledger_df))
    assert sort_rows(ledger_df.select(BASE_COUNTS).collect()) == sort_rows(
        expected_counts(*row[:2]) for row in rows
    )


def test_rules_set_failure_bits_and_policy_sets_kept_flag(spark):
    words = generate_text("clean", 100).split()
    # Each text is crafted to target specific rules: (text, expected failures, expected kept flag).
    cases = [
        (" ".join(words[:50]), Rule(0), True),
        (" ".join(words[:49]), Rule.TOO_FEW_WORDS, False),
        (None, Rule.TOO_FEW_WORDS, False),
        (" ".join(words[:75] + words[:25]), Rule(0), True),
        (" ".join(words[:74] + words[:26]), Rule.REPEATED_PHRASES, False),
        (" ".join(words) + "#" * 11, Rule.MANY_SYMBOLS, False),
        (" ".join(words).upper(), Rule.MOSTLY_CAPITALS, False),
        (" ".join(f"{i:04}" for i in range(100)), Rule.FEW_LETTERS, False),
        (" ".join(words) + "\nend\nend", Rule.REPEATED_LINES, True),
        (" ".join(2 * word for word in words), Rule.ODD_WORD_LENGTH, True),
        (
            " ".join(2 * word for word in words) + "\nend\nend",
            Rule.REPEATED_LINES | Rule.ODD_WORD_LENGTH,
            False,
        ),
    ]
    ledger_df = rules.rule_ledger(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    verdicts = (
        rules.apply_policy(ledger_df)
        .orderBy("doc_id")
        .select("failures", "kept")
        .collect()
    )
    assert verdicts == [case[1:] for case in cases]


def test_ablations_match_hand_computed_values(spark):
    short = Rule.TOO_FEW_WORDS
    phrases = Rule.REPEATED_PHRASES
    symbols = Rule.MANY_SYMBOLS
    rows = [
        (0, 1),
        (short, 10),
        (short, 20),
        (short | phrases, 100),
        (phrases | symbols, 1000),
    ]
    ledger_df = spark.createDataFrame(
        [(int(mask), n_words) for mask, n_words in rows], "failures long, n_words long"
    )
    policies = [
        RulePolicy(1, fatal=short | phrases),
        RulePolicy(2, fatal=short, warnings=phrases | symbols, tolerated=1),
    ]
    ablations = {
        row[:2]: row[2:] for row in rules.rule_ablations(ledger_df, policies).collect()
    }
    assert len(ablations) == 2 * len(Rule)
    assert ablations[1, "too_few_words"] == (3, 2, 30, 0, phrases)
    assert ablations[2, "too_few_words"] == (3, 3, 130, 0, phrases)
    assert ablations[1, "many_symbols"] == (1, 0, 0, phrases, phrases)
    assert ablations[2, "many_symbols"] == (1, 1, 1000, phrases, phrases)
    assert ablations[2, "few_letters"] == (0, 0, 0, None, None)


def test_sample_corpus_verdicts_agree_with_quality_labels(spark, medium_shop):
    result = jobs.rule_verdicts(spark, medium_shop).collect()
    expected = [
        expected_counts(doc["doc_id"], doc["text"])
        for doc in read_rows(medium_shop, "documents")
    ]
    assert sort_rows(row[:6] for row in result) == sort_rows(expected)
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in result
    )
    assert not any(row.kept for row in result if row.base_failed)
    quality_labels = {
        label["doc_id"]: label["quality"] for label in read_rows(medium_shop, "labels")
    }
    labeled_rows = [
        row for row in result if row.doc_id in quality_labels and row.n_words >= 50
    ]
    assert (
        np.mean([row.kept == quality_labels[row.doc_id] for row in labeled_rows]) > 0.93
    )


def test_empty_input_returns_empty_results(spark):
    ledger_df = rules.rule_ledger(documents(spark, []))
    assert (
        rules.apply_policy(ledger_df).isEmpty()
        and rules.rule_ablations(ledger_df).isEmpty()
    )
