"""Encode full texts as token ids using the ``tokenizers`` library."""

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronage.llm.buffers import lengths_to_offsets, flatten_texts, ranges, iter_slices

_SLICE_BYTES = 2**22
_MAX_REMEMBERED_BYTES = 2**24

# Byte pairs that a byte-level tokenizer always splits: an ASCII letter followed by an ASCII non-letter,
# and a visible ASCII character followed by whitespace.
_ENDS_WORD = np.zeros((256, 256), bool)
_ENDS_WORD[list(ascii_letters.encode()), :128] = [
    not chr(code).isalpha() for code in range(128)
]
_ENDS_WORD[0x21:0x7F, list(b" \t\r\n")] = True

# Matching words skip pre-tokenization and go straight to the BPE merges, which takes a third of the work.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
# Byte-level vocabularies map bytes that are not visible in Latin-1 to code points starting at 256.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    256 + _INVISIBLE_BYTES.index(code) if code in _INVISIBLE_BYTES else code
    for code in range(256)
]


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word, producing the same ids several times faster.

    Per-word caching is valid for plain byte-level tokenizers, whose tokens never cross a word boundary.
    With any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._splits_words = _splits_words(json.loads(tokenizer_json))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each non-null text, without adding special tokens."""
        for batch_slice in iter_slices(texts, _SLICE_BYTES):
            data, text_bounds = flatten_texts(texts[batch_slice])
            offsets = self._word_bounds(data, text_bounds)
            words = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
            )
            cache_indices = self._remember(words)
            counts = self._counts[cache_indices]
            ids = self._ids[
                ranges(lengths_to_offsets(self._counts)[cache_indices], counts)
            ]
            for start, end in pairwise(
                lengths_to_offsets(counts)[
                    np.searchsorted(offsets, text_bounds)
                ].tolist()
            ):
                yield ids[start:end]

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_boundary[1:-1] = _ENDS_WORD[data[:-1], data[1:]]
            # All two-byte UTF-8 whitespace characters have the lead byte 0xC2.
            is_boundary[2:-1] |= (data[2:] == 0x20) & (data[:-2] > 0xC2)
            for match in (
                match
                for pattern in self._added_tokens
                for match in pattern.finditer(data)
            ):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every input word."""
        if self._words.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        ids, counts = array("I"), array("q")
        for word in encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False):
            token_ids = self._encode_word(word)
            ids.extend(token_ids)
            counts.append(len(token_ids))
        self._words = encoded.dictionary
        self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
            [self._counts, counts]
        )
        return encoded.indices.to_numpy()[n_cached:]

    def _encode_word(self, word: str) -> list[int]:
        if self._splits_words and _LATIN_WORD.fullmatch(word):
            symbols = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            return [token.id for token in self._model.tokenize(symbols)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, "<u4")
        self._counts = np.empty(0, np.int64)


def _splits_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
