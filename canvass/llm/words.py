"""Vectorized tokenization and hashing of text batches in a task, with no Python object per word."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text processed at once. Intermediate arrays take roughly 40 times as much memory.
CHUNK_BYTES = 1 << 19

# Lookup tables for word bytes: all but ASCII whitespace, or letters, digits and all non-ASCII.
IS_NON_SPACE_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
IS_ALPHANUMERIC_BYTE = bytes(
    bytes([byte]).isalnum() or byte > 127 for byte in range(256)
)

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is at most `limit`."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of about `limit` bytes, counting a fixed overhead per text."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, limit
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts in chunks of about `chunk_bytes`."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_text_slices(texts, chunk_bytes)]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Split `values` into consecutive runs of `sizes` elements and return each run's raw bytes."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine the given columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def concat_text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by `terminator`, and their offsets.

    Nulls are treated as empty strings.
    """
    suffix, empty = pa.array([terminator, b""], pa.large_binary())
    joined = pc.binary_join_element_wise(
        texts.cast(suffix.type).fill_null(empty), suffix, empty
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        mixed *= np.uint64(multiplier)
        mixed ^= mixed >> shift
    return mixed


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each complete word n-gram, indexed by start position."""
    n_grams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_grams] + np.uint64(n)
    for offset in range(1, n):
        hashes *= np.uint64(_HASH_BASE)
        hashes += word_hashes[offset : offset + n_grams]
    return mix64(hashes)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Attributes:
        data: The concatenated bytes of the texts, each followed by a space.
        offsets: The start offset of each text in `data`.
        starts, ends: The start and end offsets of each word in `data`.
        firsts: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = IS_NON_SPACE_BYTE):
        self.data, self.offsets = concat_text_bytes(texts, b" ")
        self._in_word = np.frombuffer(
            self.data.tobytes().translate(word_bytes), np.bool_
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hashes_up_to(self.ends)

    def stem_hashes(self, prefix_lengths: Sequence[int]) -> np.ndarray:
        """Return the hash of each word's prefix, with one row per prefix length in bytes."""
        return self._hashes_up_to(
            np.minimum(self.ends, self.starts + np.array(prefix_lengths)[:, None])
        )

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        """Hash each word from its start to `ends`, using prefix sums of a polynomial hash."""
        n_bytes = len(self.data)
        powers = np.cumprod(np.full(n_bytes + 1, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(n_bytes + 1, np.uint64)
        np.cumsum(powers[:-1] * self.data, out=prefix_sums[1:])
        inverse_powers = powers[n_bytes - self.starts] * np.uint64(
            pow(_HASH_BASE, -n_bytes, 1 << 64)
        )
        lengths = (ends - self.starts).astype(np.uint64)
        return mix64(
            (prefix_sums[ends] - prefix_sums[self.starts]) * inverse_powers + lengths
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by a single space, and their offsets in the result."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)
