"""Rule-based quality filtering using a per-document failure bitmask. Built from DataFrame functions only.

The texts are scanned once to build a ledger of rule results. Applying another policy or measuring a rule's
impact then only requires bitwise operations on that narrow table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.documents import WORD_PATTERN, let

_POSITION_MASK = 2**31 - 1


class Rule(IntFlag):
    """Bit flags for the quality rules. Stored ledgers depend on these values, so add new rules at the end."""

    TOO_FEW_WORDS = auto()
    REPEATED_PHRASES = auto()
    MANY_SYMBOLS = auto()
    REPEATED_LINES = auto()
    ODD_WORD_LENGTH = auto()
    MOSTLY_CAPITALS = auto()
    FEW_LETTERS = auto()


FAILURE_CONDITIONS = {
    Rule.TOO_FEW_WORDS: "n_words < 50",
    Rule.REPEATED_PHRASES: "100 * n_repeat_words > 50 * n_words",
    Rule.MANY_SYMBOLS: "100 * n_symbols > 10 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 30 * n_lines",
    Rule.ODD_WORD_LENGTH: "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    Rule.MOSTLY_CAPITALS: "100 * n_capitals > 50 * n_letters",
    Rule.FEW_LETTERS: "100 * n_letters < 60 * word_chars",
}


@dataclass(frozen=True)
class RulePolicy:
    """A document is kept if it fails no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: int
    fatal: Rule
    warnings: Rule = Rule(0)
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the ``failures`` bitmask passes this policy."""
        warning_count = F.bit_count(failures.bitwiseAND(int(self.warnings)))
        return (failures.bitwiseAND(int(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = RulePolicy(1, fatal=Rule.TOO_FEW_WORDS | Rule.REPEATED_PHRASES)
CURRENT_POLICY = RulePolicy(
    2,
    fatal=BASE_POLICY.fatal
    | Rule.MANY_SYMBOLS
    | Rule.MOSTLY_CAPITALS
    | Rule.FEW_LETTERS,
    warnings=Rule.REPEATED_LINES | Rule.ODD_WORD_LENGTH,
    tolerated=1,
)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Compute text metrics and evaluate every rule in one pass. Save the result before applying policies.

    Returns each row's ``doc_id``, its ``failures`` as a ``Rule`` bitmask, and these counts:

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their total length
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` (including combining marks), and ``n_capitals``
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line
    - ``n_repeat_words``, the words covered by trigrams that occur more than once in the text

    Rows are evaluated independently and without truncation, regardless of id, so duplicate rows get identical
    results. A null or empty text has all-zero counts and fails only ``TOO_FEW_WORDS``. A value exactly at a
    threshold passes. Other columns are ignored, and empty input returns no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def compute_metrics(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_letters": word_chars
            - F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words, 3),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    failures = sum(
        F.when(F.expr(condition), int(rule)).otherwise(0)
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return docs.select(
        "doc_id", F.inline(F.array(let(tokenized, compute_metrics)))
    ).withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, policy: RulePolicy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the applied ``policy_version`` to each document."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def rule_ablations(
    ledger: DataFrame, policies: Sequence[RulePolicy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Measure each rule's impact under each policy, using document counts per failure bitmask.

    Returns one row per ``policy_version`` and ``rule``, or no rows for an empty ledger. ``failing_docs`` counts
    the documents that fail the rule. ``rescued_docs`` and ``rescued_words`` count the additional documents and
    words kept if it were disabled. ``always_also_fail`` and ``ever_also_fail`` are bitmasks of the other rules
    failed by all or any of the failing documents, and are null if there are no such documents.
    """
    failures = F.col("failures")
    doc_count = F.col("docs")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name.lower()).alias("rule"),
            F.when(
                failures.bitwiseAND(int(rule)) != 0, failures.bitwiseXOR(int(rule))
            ).alias("others"),
            (
                policy.keeps(failures.bitwiseAND(~int(rule))) & ~policy.keeps(failures)
            ).alias("is_rescued"),
        )
        for policy in policies
        for rule in Rule
    ]
    counts_by_mask = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    return (
        counts_by_mask.select("docs", "words", F.inline(F.array(ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(F.when(F.isnotnull("others"), doc_count).otherwise(0)).alias(
                "failing_docs"
            ),
            F.sum(F.when(F.col("is_rescued"), doc_count).otherwise(0)).alias(
                "rescued_docs"
            ),
            F.sum(F.when(F.col("is_rescued"), F.col("words")).otherwise(0)).alias(
                "rescued_words"
            ),
            F.bit_and("others").alias("always_also_fail"),
            F.bit_or("others").alias("ever_also_fail"),
        )
    )


def _words_in_repeated_windows(words: Column, size: int) -> Column:
    """Count the words covered by repeated n-grams of length ``size``.

    Sorting integers is much faster than sorting strings, so only n-grams that share a hash are compared.
    """

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + offset] for offset in range(size)))

    def unpack_start(key: Column) -> Column:
        return key.bitwiseAND(_POSITION_MASK).cast("int")

    def pack_key(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, size))
        return F.xxhash64(word, *next_words).bitwiseAND(~_POSITION_MASK) + start

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0))), pack_key
    )
    candidates = _filter_duplicated(keys, lambda key: key.bitwiseAND(~_POSITION_MASK))
    ngrams = F.transform(
        candidates,
        lambda key: F.struct(
            ngram_at(unpack_start(key)).alias("phrase"), key.alias("tag")
        ),
    )
    starts = F.transform(
        _filter_duplicated(ngrams, lambda ngram: ngram.phrase),
        lambda ngram: unpack_start(ngram.tag),
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.sequence(start, start + size - 1))
            )
        )
    )


def _filter_duplicated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Values must sort by that key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, index - 1)),
                key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return let(F.sort_array(values), filter_sorted)
