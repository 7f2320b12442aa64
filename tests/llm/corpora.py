"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = {
    "north": (
        "sk",
        "vol",
        "ind",
        "hja",
        "rek",
        "ström",
        "ull",
        "gard",
        "fj",
        "en",
        "borg",
        "ny",
    ),
    "south": (
        "ma",
        "lio",
        "ta",
        "quez",
        "ri",
        "dón",
        "pa",
        "cchi",
        "o",
        "sa",
        "belu",
        "zi",
    ),
    "east": (
        "да",
        "ров",
        "ни",
        "ска",
        "лю",
        "ще",
        "мир",
        "ой",
        "ту",
        "жен",
        "ко",
        "вы",
    ),
}
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id",
        "fingerprint",
        "node",
        "root",
        "bucket",
        "count",
        "size",
        "weight",
        "draw",
        "source_key",
        "copy",
    ),
    *(
        "start",
        "length",
        "offset",
        "position",
        "positions",
        "bytes",
        "line",
        "score",
        "kept",
        "failures",
        "n_words",
    ),
    *(
        "language",
        "gram",
        "serial",
        "guess",
        "leaf",
        "block",
        "part",
        "rendered",
        "original",
        "rest",
        "odd.name",
    ),
)


def generate_text(seed, num_words, lang="north"):
    """Generate a single line of random words in the given language."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_table(rows):
    """Build an Arrow table from (doc_id, text) rows, optionally followed by lang and source."""
    padded = [(*row, *("north", "web")[len(row) - 2 :]) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in padded],
        DOCUMENT_SCHEMA,
    )


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``make_document_table``, with extra columns that conflict with internal names."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t \r\n"),
        (903, "12345 ... 678"),
        (904, "x"),
        (None, generate_text("no id", 70)),
        (None, generate_text("no id either", 60)),
        (None, None, None, None),
        (905, generate_text("no labels", 80), None, None),
        *[(906, generate_text("repeated", 90))] * 3,
        (907, generate_text("one", 55)),
        (907, generate_text("another", 65)),
        (-908, "\n".join(generate_text(("long", line), 400) for line in range(30))),
        (909, "ünï 😀 çödé\u00a0joined \u2028 漢字 " * 12),
    ]


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def find_connected_components(nodes, has_edge):
    """Map each node to its connected component, using brute-force pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            comp for comp in components if any(has_edge(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            frozenset([node]).union(*adjacent)
        ]
    return {node: comp for comp in components for node in comp}
