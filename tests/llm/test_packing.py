import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import jobs, packing, tokens
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

TOKENIZER_FILE = jobs.default_tokenizer_file()
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = tokens.Encoder(Path(TOKENIZER_FILE).read_text())
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u3000as'éíßàж😀7!_",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def encode_token_bytes(text):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def sequence_lengths(pieces):
    """Return the unpadded length of each sequence, asserting that its pieces are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(lengths_by_sequence[piece.sequence_id])
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    return [sum(lengths) for lengths in lengths_by_sequence.values()]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_word_cache_preserves_token_ids(texts):
    encoded = [ids.tolist() for ids in ENCODER.encode(pa.array(texts, pa.string()))]
    assert encoded == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE_NAME, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(TOKENIZER_FILE).with_name(name).read_text()
    texts = ["", " ", *(generate_text(n, 60) for n in range(20))]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        ids.tolist() for ids in tokens.Encoder(tokenizer_json).encode(pa.array(texts))
    ] == [e.ids for e in expected]


def test_bins_hold_fixed_number_of_pieces_per_size_class():
    pieces = [
        packing.Piece(0, length, 0, length, b"")
        for length in (40, 30, 70, 26, 50, 33, 10, 45)
    ]
    bins = [
        [piece.length for piece in packed_bin]
        for packed_bin in packing.pack_harmonic_bins(pieces, 100)
    ]
    assert bins == [[70], [40, 50], [30, 26, 33], [45, 10]]


def test_repeated_documents_are_packed_into_different_bins():
    pieces = [packing.Piece(doc_id, 50, 0, 50, b"") for doc_id in (1, 1, 2, 3, 3, 4)]
    assert [
        [piece.doc_id for piece in packed_bin]
        for packed_bin in packing.pack_harmonic_bins(pieces, 100)
    ] == [[1, 2], [1, 3], [3, 4]]


def test_splits_pieces_only_when_padding_would_exceed_slack():
    assert list(packing.piece_lengths(2048 + 900, 1024, 32)) == [
        1024,
        1024,
        512,
        341,
        47,
    ]
    assert list(packing.piece_lengths(2048 + 900, 1024, 512)) == [1024, 1024, 900]
    assert list(packing.piece_lengths(1000, 1024, 32)) == [1000]


def test_sample_corpus_is_packed_losslessly_with_low_padding(spark, medium_shop):
    pieces = jobs.packed_pieces(spark, medium_shop).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_rows(medium_shop, "documents"):
        token_bytes, doc_pieces = encode_token_bytes(doc["text"]), pieces_by_doc.pop(
            doc["doc_id"]
        )
        assert [0, *accumulate(piece.length for piece in doc_pieces)] == [
            *(piece.start for piece in doc_pieces),
            len(token_bytes) // 4,
        ]
        for piece in doc_pieces:
            assert piece.doc_tokens == len(token_bytes) // 4
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * piece.start : 4 * (piece.start + piece.length)]
            )
    lengths = sequence_lengths(pieces)
    assert not pieces_by_doc and max(lengths) <= 1024 and np.mean(lengths) > 0.98 * 1024


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    pieces_df = packing.pack_documents(
        documents(spark, make_edge_case_rows()), TOKENIZER_FILE, capacity=128, slack=4
    )
    sequences = {}
    for sequence_id, token_bytes, lengths in packing.assemble_sequences(
        pieces_df, capacity=128, pad_id=7
    ).collect():
        sequences[sequence_id] = np.frombuffer(token_bytes, "<u4").tolist()
        assert sequences[sequence_id][sum(lengths) :] == [7] * (128 - sum(lengths))
    actual_tokens = Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in pieces_df.collect()
        for i, token in enumerate(
            sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        )
    )
    assert actual_tokens == Counter(
        (row[0], i, token)
        for row in make_edge_case_rows()
        for i, token in enumerate(np.frombuffer(encode_token_bytes(row[1]), "<u4"))
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs_df = documents(spark, make_edge_case_rows(), partitions=1)
    packed_dfs = [
        packing.pack_documents(docs_df.sortWithinPartitions(key), TOKENIZER_FILE)
        for key in ("doc_id", "text")
    ]
    assert sort_rows(packed_dfs[0].collect()) == sort_rows(packed_dfs[1].collect())


def test_empty_input(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER_FILE).isEmpty()
