"""Encode batches of text as token ids, using a `tokenizers` vocabulary file."""

import json
import os
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from canvass.llm.words import (
    to_binary_array,
    to_list_array,
    concat_text_bytes,
    iter_text_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The UTF-8 lead bytes of all whitespace: ASCII controls and space, U+0085 and U+00A0, U+1680,
# U+2000 to U+205F, and U+3000.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_IS_ALPHANUMERIC_BYTE = np.array([bytes([byte]).isalnum() for byte in range(256)])

# Latin and Cyrillic letters after an optional space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


def extract_merge_ranks(vocabulary: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if rank-based merging may differ from the tokenizer.

    Merging by lowest id is provably equivalent for a plain byte-level BPE whose ids follow merge
    order and whose tokens all encode to themselves: two adjacent tokens that concatenate to another
    token are then always its listed merge pair.
    """
    config = json.loads(vocabulary)
    model = Tokenizer.from_str(vocabulary).model
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in config["model"]
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(set(" \n") & set(token["content"]) for token in added_tokens)
    ):
        return None
    token_ids = config["model"]["vocab"]
    merges = config["model"]["merges"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in merges]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *codepoint_to_byte]), *merged_tokens]
    if any(
        [piece.value for piece in model.tokenize(token)] != [token] for token in tokens
    ):
        return None
    if (np.diff([token_ids[token] for token in merged_tokens]) <= 0).any():
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_ids[token]
        for token in tokens
    }


class Encoder:
    """Batch encoder that matches the tokenizer's ids for each text, without adding special tokens.

    Passing the result of `extract_merge_ranks` enables a path that is several times faster. A
    compatible tokenizer always starts a token at the last space before a word, at punctuation that
    ends a word, and after a single newline. Texts are split at those boundaries, each distinct word
    is encoded once, and plain words use tiktoken's faster BPE implementation.
    """

    def __init__(self, vocabulary: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = ranks and tiktoken.Encoding(
            "words", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={}
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_tokens = [token.content.encode() for token in added_tokens]
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        punctuation_bytes = set(punctuation.encode()).difference(*added_tokens)
        self._is_mark = bytes(byte in punctuation_bytes for byte in range(256))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text. A null text gives an empty list."""
        if not self._merger:
            return self._encode_each(texts.fill_null("").cast(pa.large_binary()))
        data, offsets = concat_text_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return to_list_array(encoded.values, np.diff(token_offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        interior = data[1:-1]
        begins_word = self._begins_word
        spaces, newlines = (np.flatnonzero(interior == byte) + 1 for byte in b" \n")
        punct_positions = (
            np.flatnonzero(
                np.frombuffer(interior.tobytes().translate(self._is_mark), bool)
            )
            + 1
        )
        prev_bytes = data[newlines - 1]
        next_bytes = data[newlines + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            spaces[begins_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        is_boundary[
            punct_positions[_IS_ALPHANUMERIC_BYTE[data[punct_positions - 1]]]
        ] = True
        is_boundary[
            newlines[
                (prev_bytes < 0x80) & begins_word[prev_bytes] & begins_word[next_bytes]
            ]
            + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        lines, _ = concat_text_bytes(words.filter(is_plain), b"\n")
        ids = self._merger.encode_to_numpy(lines.tobytes().decode()).view(np.int32)
        is_separator = ids == self._merger.encode_single_token(b"\n")
        plain_ids = to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )
        fallback_ids = self._encode_each(words.filter(pc.invert(is_plain)))
        original_order = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays([fallback_ids, plain_ids]).take(original_order)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for rows in iter_text_slices(texts, 1 << 16):
            batch = [text.decode(errors="replace") for text in texts[rows].to_pylist()]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            chunks.append(to_list_array(ids, [len(encoding) for encoding in encodings]))
        return pa.concat_arrays(chunks)
