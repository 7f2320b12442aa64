import random

from patronage.llm import jobs
from patronage.llm.lines import LineMinHash, _band_signatures, drop_repeated_lines
from tests.llm.corpora import (
    find_connected_components,
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def deduplicate_lines_brute_force(rows):
    """Return (doc_id, n_lines, n_removed_lines, text) rows, deduplicating lines by all-pairs Jaccard similarity."""
    distinct_lines = {
        line.strip(" \t\v\f\r") for row in rows for line in (row[1] or "").split("\n")
    }
    shingles = {
        line: {line[i : i + 8] for i in range(max(1, len(line) - 7))}
        for line in distinct_lines
    }

    def is_similar(a, b):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        return 5 * min_size >= 4 * max_size and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * (min_size + max_size)

    components = find_connected_components(distinct_lines, is_similar)
    seen = set()
    results = {}
    for doc_id, text in sort_rows({row[:2] for row in rows}):
        lines = (text or "").split("\n")
        retained_lines = []
        nonblank_count = 0
        for line in lines:
            content = line.strip(" \t\v\f\r")
            nonblank_count += bool(content)
            if not content or components[content] not in seen:
                retained_lines.append(line)
            seen.add(components[content])
        results[doc_id, text] = (
            nonblank_count,
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return sort_rows((row[0], *results[row[:2]]) for row in rows)


def test_similarity_uses_character_shingles_and_inclusive_threshold(spark):
    # A 16-character line has 9 shingles. Changing the last character gives a Jaccard similarity of 8/10.
    line = "😀бвгдежзиклмнопр"
    shorter_line = "ABCDEFGHIJKLMNO"
    rows = [
        (1, f"{line}\n{shorter_line}\nok"),
        (2, f"{line[:-1]}!\n{shorter_line[:-1]}!\n\n  ok\r\nok!"),
    ]
    result_df = drop_repeated_lines(
        documents(spark, rows), LineMinHash(bands=20, band_rows=2)
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: rows[0][1],
        2: f"{shorter_line[:-1]}!\n\nok!",
    }


def test_edge_cases_match_brute_force(spark, assert_native):
    footer = generate_text("footer", 9)
    notice = generate_text("notice", 60)
    edit_chain = [generate_text("chain", 60)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    texts = [
        *(
            f"{generate_text(seed, 12)}\n\n{replace_random_words(notice, seed, 1)}\n{footer}"
            for seed in range(60)
        ),
        *(f"{footer} {generate_text(seed, 4, 'south')}" for seed in range(150)),
        *edit_chain,
        "\n".join([footer] * 500),
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts, strict=True),
        *make_edge_case_rows(),
        (None, footer),
    ]
    docs_df = documents(spark, rows)
    result_df = drop_repeated_lines(docs_df)
    assert_native(result_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_removed_lines"]
    assert sort_rows(
        result_df.select("doc_id", "n_lines", "n_removed_lines", "text").collect()
    ) == deduplicate_lines_brute_force(rows)


def test_sample_corpus_matches_brute_force(spark, small_shop):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(small_shop, "documents")]
    assert sort_rows(
        jobs.unique_lines(spark, small_shop).collect()
    ) == deduplicate_lines_brute_force(rows)


def test_signatures_cover_all_shingles_for_any_line_length(spark):
    text = "😀" + generate_text("signed", 200)
    lengths = [*range(1, 110), len(text)]
    lines_df = spark.createDataFrame(
        [(length, text[:length]) for length in lengths], "node long, line string"
    )
    shingle_hash_expr = (
        "shiftrightunsigned(xxhash64(encode(substr(line, at, 8), 'UTF-32')), 32)"
    )
    hashed_df = lines_df.selectExpr(
        "node",
        f"transform(sequence(1, greatest(length(line) - 7, 1)), at -> {shingle_hash_expr}) AS own",
    )
    multipliers = random.Random(42).sample(range(2**30 + 1, 2**31, 2), 40)
    minhash_exprs = [
        f"array_min(transform(own, shingle -> shingle * {multiplier} % {2**32}))"
        for multiplier in multipliers
    ]
    bands_sql = ", ".join(
        f"xxhash64({band}, {', '.join(minhash_exprs[band::10])})" for band in range(10)
    )
    expected_df = hashed_df.selectExpr("node", f"array({bands_sql})")
    assert dict(_band_signatures(lines_df, LineMinHash()).collect()) == dict(
        expected_df.collect()
    )


def test_identical_lines_are_deduplicated_before_shingling(spark, written_plans):
    original_ansi_mode = spark.conf.get("spark.sql.ansi.enabled")
    drop_repeated_lines(
        documents(spark, [(doc_id, generate_text("footer", 9)) for doc_id in range(9)])
    )
    (signature_plan,) = (plan for plan in written_plans if "explode(sequence" in plan)
    after_last_shuffle, _, before_last_shuffle = signature_plan.partition(
        "Exchange hashpartitioning(node"
    )
    assert (
        "explode(sequence" in after_last_shuffle
        and before_last_shuffle
        and "explode(sequence" not in before_last_shuffle
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == original_ansi_mode


def test_buckets_are_shuffled_only_once(spark, written_plans):
    notice = generate_text("notice", 60)
    result_df = drop_repeated_lines(
        documents(spark, [(1, notice), (2, replace_random_words(notice, 0, 1))])
    )
    assert dict(result_df.select("doc_id", "n_removed_lines").collect()) == {1: 0, 2: 1}
    assert sum(plan.count("Generate explode(bands") for plan in written_plans) == 1


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
