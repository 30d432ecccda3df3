"""Heavy-hitter detection with mergeable Misra-Gries summaries (Agarwal et al., 2012).

A key is the high-order bits of a hash, and the key's own leading bits select its hash partition.
Map tasks pre-aggregate their input and shuffle the counts by partition. Each partition merges these
summaries incrementally and keeps at most `capacity` counters. This undercounts a key by at most
mass / (capacity + 1), where mass is the partition's total count, so a capacity above
mass / threshold retains every key that reaches the threshold.

Summaries are shuffled as packed arrays. Each task has a bounded fan-out, and larger partition
counts are reached through multiple shuffle stages. This keeps rows densely packed at any scale.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Number of bits that distinguish keys within a partition.
_LOCAL_BITS = 32

# Multiplier on the minimum safe summary capacity. It keeps the error far enough below the
# threshold to distinguish most rare keys from frequent ones.
_SLACK_FACTOR = 2

_PACKED_SUMMARY_SCHEMA = "prefix long, mass long, size long, keys binary, counts binary"


class FrequencySummary(NamedTuple):
    """Sorted keys and their counts, underestimated by at most `error`. Missing keys count as 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0


def merge(
    summaries: list[FrequencySummary], capacity: int | None = None
) -> FrequencySummary:
    """Merge summaries, then decrement all counters equally until at most `capacity` remain."""
    all_keys, weights, errors = zip(*summaries)
    all_keys = np.concatenate(all_keys)
    weights = np.concatenate(weights, dtype=np.int64)
    keys, counts = np.unique(all_keys, return_counts=True)
    weighted_indices = np.flatnonzero(weights > 1)
    np.add.at(
        counts,
        np.searchsorted(keys, all_keys[weighted_indices]),
        weights[weighted_indices] - 1,
    )
    if capacity is None or len(keys) <= capacity:
        return FrequencySummary(keys, counts, sum(errors))
    cutoff = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    above_cutoff = counts > cutoff
    return FrequencySummary(
        keys[above_cutoff], counts[above_cutoff] - cutoff, sum(errors) + cutoff
    )


@dataclass(frozen=True)
class PartitionConfig:
    """Key partitioning settings. They do not affect which frequent keys are found.

    Attributes:
        bits: Keys are distributed across 2 ** bits hash partitions.
        step_bits: A task's fan-out is at most 2 ** step_bits per shuffle stage.
        buffer: Approximate number of counters a task buffers before merging them.
    """

    bits: int
    step_bits: int = 11
    buffer: int = 1 << 21

    @classmethod
    def for_mass(cls, mass: int, at_least: int, partition_mass: int = 1 << 24) -> Self:
        """Choose a partition count that gives each partition about `partition_mass` occurrences."""
        return cls((max(mass // partition_mass, at_least) - 1).bit_length())

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate unsigned 64-bit hashes to keys. Hashes that share a key are counted together."""
        return hashes >> (64 - _LOCAL_BITS - self.bits)

    def steps(self) -> list[int]:
        """Return the number of partition id bits left unresolved after each shuffle stage."""
        return [*range(self.bits - self.step_bits, 0, -self.step_bits), 0]


def _buffer_summaries(
    summaries: Iterable[FrequencySummary], buffer_size: int
) -> Iterator[list[FrequencySummary]]:
    buffered, n_counters = [], 0
    for summary in summaries:
        buffered.append(summary)
        if (n_counters := n_counters + len(summary.keys)) >= buffer_size:
            yield buffered
            buffered, n_counters = [], 0
    if n_counters:
        yield buffered


def _to_narrowest_bytes(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _pack_by_prefix(
    summaries: Iterable[FrequencySummary], open_bits: int, buffer_size: int
) -> Batches:
    """Merge exact summaries one buffer at a time and emit one packed row per key prefix."""
    shift = _LOCAL_BITS + open_bits
    for keys, counts, _ in map(merge, _buffer_summaries(summaries, buffer_size)):
        prefixes, suffixes = (keys >> shift).view(np.int64), keys & ((1 << shift) - 1)
        group_starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        group_slices = [
            slice(*bounds) for bounds in pairwise([*group_starts, len(keys)])
        ]
        yield pa.record_batch(
            {
                "prefix": prefixes[group_starts],
                "mass": np.add.reduceat(counts, group_starts),
                "size": np.diff(group_starts, append=len(keys)),
                "keys": [
                    _to_narrowest_bytes(suffixes[group]) for group in group_slices
                ],
                "counts": [
                    _to_narrowest_bytes(counts[group]) for group in group_slices
                ],
            }
        )


def _unpack_summaries(batches: Batches, open_bits: int) -> Iterator[FrequencySummary]:
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        packed = row.as_py()
        suffixes, counts = (
            np.frombuffer(packed[name], f"u{len(packed[name]) // packed['size']}")
            for name in ("keys", "counts")
        )
        prefix = np.uint64(packed["prefix"] << (_LOCAL_BITS + open_bits))
        yield FrequencySummary(prefix | suffixes, counts.astype(np.int64))


def build_partitioned_summaries(
    df: DataFrame,
    hash_fn: Callable[[Batches], Iterator[np.ndarray]],
    layout: PartitionConfig,
) -> DataFrame:
    """Build packed exact summaries of the keys in `df`, with one `task` per hash partition."""

    def summarize(batches: Batches, open_bits: int) -> Batches:
        unit_summaries = (
            FrequencySummary(layout.keys(hashes), np.ones(len(hashes), np.int8))
            for hashes in hash_fn(batches)
        )
        return _pack_by_prefix(unit_summaries, open_bits, layout.buffer)

    def repack(batches: Batches, prev_open_bits: int, open_bits: int) -> Batches:
        return _pack_by_prefix(
            _unpack_summaries(batches, prev_open_bits), open_bits, layout.buffer
        )

    stage_fn = summarize
    for open_bits in layout.steps():
        # A prefix has one task per partition it covers. Each mapper picks one, the same on retry.
        task_id = F.expr(
            f"int(prefix * {1 << open_bits} + spark_partition_id() % {1 << open_bits})"
        )
        packed = df.mapInArrow(
            partial(stage_fn, open_bits=open_bits), _PACKED_SUMMARY_SCHEMA
        )
        df = packed.withColumn("task", task_id).repartitionById(
            1 << layout.bits, "task"
        )
        stage_fn = partial(repack, prev_open_bits=open_bits)
    return df


def find_frequent_keys(
    summaries: DataFrame, threshold: int, layout: PartitionConfig
) -> DataFrame:
    """Return every `key` that occurs at least `threshold` times, plus a few that nearly do.

    `summaries` is the output of `build_partitioned_summaries`.
    """

    def find_candidates(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        capacity = _SLACK_FACTOR * first_batch["mass"][0].as_py() // threshold + 1
        merged = FrequencySummary(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for buffered in _buffer_summaries(
            _unpack_summaries(chain([first_batch], batches), 0), layout.buffer
        ):
            merged = merge([merged, *buffered], capacity)
        candidate_keys = merged.keys[merged.counts + merged.error >= threshold]
        yield pa.record_batch({"key": candidate_keys.view(np.int64)})

    partition_mass = F.sum("mass").over(Window.partitionBy("task"))
    return summaries.withColumn("mass", partition_mass).mapInArrow(
        find_candidates, "key long"
    )
