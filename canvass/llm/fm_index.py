"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard.

All queries against a shard are vectorized, so each step takes only a few array operations.
"""

import numpy as np

_NO_DOC_ID = np.iinfo(np.int64).max


class WaveletTree:
    """A wavelet tree in the pointer-free matrix layout, using about 1.5 bits per symbol per level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            padded = np.append(is_set, np.zeros(64 - len(is_set) % 64, bool))
            bitvector = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(bitvector)
            block_ranks = np.cumsum(popcounts, dtype=np.int32) - popcounts
            self._levels.append(
                (bitvector, block_ranks, len(is_set) - np.count_nonzero(is_set))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the symbols smaller than each given symbol, or equal and before its position."""
        for bit, (bitvector, block_ranks, n_zeros) in enumerate(self._levels):
            block = positions >> 6
            prefix_mask = (
                np.uint64(1) << (positions & 63).view(np.uint64)
            ) - np.uint64(1)
            n_ones = block_ranks[block] + np.bitwise_count(
                bitvector[block] & prefix_mask
            )
            positions = np.where(
                symbols >> bit & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class _RangeMinimumTree:
    """A tournament tree for batched range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [np.append(values, _NO_DOC_ID)]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(np.append(values, _NO_DOC_ID))

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range, or `_NO_DOC_ID` if the range is empty."""
        minimums = np.full(len(low), _NO_DOC_ID)
        query_indices = np.arange(len(low))
        for values in self._levels:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            query_indices = query_indices[active]
            low = low[active]
            high = high[active]
            boundary_min = np.minimum(values[low], values[high - 1])
            minimums[query_indices] = np.minimum(minimums[query_indices], boundary_min)
            low, high = (low + 1) >> 1, high >> 1
        return minimums


def _build_suffix_array(
    symbols: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `max_depth` + 1 symbols, using prefix doubling.

    Also returns the longest common prefix (LCP) length of each suffix and its predecessor, capped
    at `max_depth`. Separators never compare equal, so a common prefix cannot span one.
    """
    size = len(symbols)
    separators = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int32) + len(separators)
    rank[separators] = np.arange(len(separators))
    ranks = []
    for level in range(max_depth.bit_length()):
        ranks.append(rank)
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << level))
        suffix_array = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=-1) != 0)
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.minimum(lcp, max_depth).astype(np.int32)


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position.

    The first value is a sentinel and must be smaller than every interior value.
    """
    previous = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class FMIndex:
    """Finds matches of up to `max_depth` symbols and the smallest document id containing each.

    Args:
        symbols: Passages of positive integers, each followed by the separator 0.
        doc_ids: For each symbol, the smallest id of a document that contains its passage.
        max_depth: The length at which matches are capped.
    """

    def __init__(self, symbols: np.ndarray, doc_ids: np.ndarray, max_depth: int):
        suffix_array, lcp = _build_suffix_array(symbols, max_depth)
        self._size, self._depth = len(symbols), max_depth
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._holders = _RangeMinimumTree(doc_ids[suffix_array])
        self._shared = np.concatenate([[-1], lcp, [-1]], dtype=np.int32)
        self._before = _find_previous_smaller(self._shared)
        self._after = (
            self._size - _find_previous_smaller(self._shared[::-1].copy())[::-1]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        query_doc_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics for the queries `symbols[start:end]`, from right to left.

        Returns, for each position, the length (up to `max_depth`) of the longest match starting
        there that occurs in a document with a smaller id than the query's, and the smallest such id.

        A match is extended to the left by backward search. When that fails, it is truncated on the
        right to its longest prefix with more occurrences (Ohlebusch, Gog and Kügel, 2010).
        """
        lengths = np.zeros(len(symbols), np.int64)
        source_ids = np.full(len(symbols), _NO_DOC_ID)
        pos = ends - 1
        length = np.zeros(len(ends), np.int64)
        intervals = np.stack([length, length + self._size])
        while len(active := np.flatnonzero(pos >= starts)):
            pos = pos[active]
            starts = starts[active]
            query_doc_ids = query_doc_ids[active]
            length = length[active]
            intervals = intervals[:, active]
            extended = self._preceding.sorted_rank(symbols[pos], intervals)
            truncated, truncated_length = self._shorten(extended)
            extended = np.where(
                (truncated_length == self._depth) & (extended[0] < extended[1]),
                truncated,
                extended,
            )
            source_id = self._holders.least(*extended)
            matched = source_id < query_doc_ids

            parent, parent_length = self._shorten(intervals)
            unmatched = ~matched & (length == 0)
            intervals = np.where(
                matched, extended, np.where(unmatched, intervals, parent)
            )
            length = np.where(matched, length + 1, parent_length).clip(0, self._depth)
            lengths[pos[matched]], source_ids[pos[matched]] = (
                length[matched],
                source_id[matched],
            )
            pos = pos - (matched | unmatched)
        return lengths, source_ids

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent of each suffix array interval and the parent's common prefix length."""
        lcp = self._shared[intervals]
        boundary = np.where(lcp[0] >= lcp[1], intervals[0], intervals[1])
        return np.stack([self._before[boundary], self._after[boundary]]), lcp.max(
            axis=0
        )
