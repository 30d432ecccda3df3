"""Task-local bit-sliced Hamming search, comparing one fingerprint with 64 others per operation."""

from collections.abc import Iterator

import numpy as np

from canvass.llm.words import iter_slices_by_size, expand_ranges

# Number of (fingerprint, block) comparisons per batch.
_BATCH_SIZE = 1 << 15

_ALL_BITS_MASK = ~np.uint64(0)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit `i` of `[p, b]` is bit `p` of fingerprint `64 b + i`."""
    padded = np.append(
        fingerprints, np.zeros(-len(fingerprints) % 64, np.int64)
    ).astype("<i8")
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the given lanes of its block. Return matching (query, lane) indices.

    The counters are also bit-sliced, and are initialized to overflow at `radius` + 1 differences.
    Four planes are added at a time, and a block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 2)
    initial_count = (1 << width) - radius - 1
    counters = [
        np.full(len(lanes), _ALL_BITS_MASK * (initial_count >> bit & 1))
        for bit in range(width)
    ]
    query_indices = np.arange(len(lanes))
    for start_bit in range(0, 64, 4):
        a, b, c, d = (
            planes[bit][blocks] ^ (-(queries >> bit & 1)).view(np.uint64)
            for bit in range(start_bit, start_bit + 4)
        )
        ones, carry_ab = _carry_save_add(counters[0], a, b)
        counters[0], carry_cd = _carry_save_add(ones, c, d)
        counters[1], carry = _carry_save_add(counters[1], carry_ab, carry_cd)
        for bit in range(2, width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lanes = lanes & ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            query_indices, queries, blocks, lanes, *counters = (
                values[active]
                for values in (query_indices, queries, blocks, lanes, *counters)
            )
    bits = np.unpackbits(lanes.astype("<u8").view(np.uint8), bitorder="little")
    matches = np.flatnonzero(bits)
    return query_indices[matches >> 6], matches & 63


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs `i < j < ends[i]` with Hamming distance at most `radius`."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    block_counts = np.where(starts < ends, ((ends - 1) >> 6) - (starts >> 6) + 1, 0)
    for rows in iter_slices_by_size(block_counts, _BATCH_SIZE):
        query_indices = np.repeat(starts[rows] - 1, block_counts[rows])
        blocks = expand_ranges(starts[rows] >> 6, block_counts[rows])
        skip_low = (query_indices + 1 - 64 * blocks).clip(min=0).view(np.uint64)
        skip_high = (
            (64 * (blocks + 1) - ends[query_indices]).clip(min=0).view(np.uint64)
        )
        lanes = (_ALL_BITS_MASK << skip_low) & (_ALL_BITS_MASK >> skip_high)
        matches, lane_indices = _find_lanes_within_radius(
            planes, fingerprints[query_indices], blocks, lanes, radius
        )
        yield query_indices[matches], 64 * blocks[matches] + lane_indices
