"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The trie is traversed in pairs of nodes. Descending into children with different bits adds one to
a pair's distance, and the pair is pruned as soon as it exceeds the maximum distance.

Near the root all nodes are within range of each other, so a naive traversal would replicate each
subtrie to many tasks. However, with a maximum distance of ``k`` bits, at least one of ``k + 1``
bands of the fingerprint must match exactly. The trie is therefore built once per band, with that
band rotated to the front and used as an exact-match prefix; the ``turn`` column holds the rotation
in bits. Below the prefix, Spark splits node pairs that are too large for one task, and each task
traverses the remaining levels locally.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, run_offsets
from skyledger.llm.balanced import salted_left_join
from skyledger.scratch import materialize

BITS = 64

# Number of trie levels to descend each time Spark splits an oversized node pair.
_STRIDE = 4

# Maximum number of node pairs that a task expands at once.
_FRONTIER = 2**17


def _rotate_left(value: Column, bits: Column) -> Column:
    """Rotate ``value`` left. Shifts are modulo 64, so a negative ``bits`` rotates right."""
    high = F.call_function("shiftleft", value, bits)
    return high.bitwiseOR(F.call_function("shiftrightunsigned", value, -bits))


def _node_id(depth: int) -> Column:
    """Return the id of the trie node at ``depth`` that contains the row's ``key``."""
    return F.shiftrightunsigned("key", BITS - depth)


def _node_pair_id(depth: int) -> Column:
    """Return an order-independent id for the pair of the row's node and its ``partner`` node."""
    a, b = (func(_node_id(depth), "partner") for func in (F.least, F.greatest))
    return F.struct("turn", F.lit(depth).alias("depth"), a.alias("a"), b.alias("b"))


def _split_oversized_pairs(
    members: DataFrame, depth: int, max_distance: int, max_task_rows: int
) -> DataFrame:
    """Return (``pair``, ``key``) rows, splitting node pairs larger than ``max_task_rows`` keys."""
    completed = []
    while True:
        members = members.withColumn("pair", _node_pair_id(depth))
        oversized = (
            members.groupBy("pair").count().filter(F.col("count") > max_task_rows)
        )
        if depth == BITS or not oversized.count():
            return reduce(DataFrame.union, completed, members.select("pair", "key"))
        members = materialize(
            salted_left_join(members, oversized, "pair", spread_by="key")
        )
        completed.append(members.filter(F.col("count").isNull()).select("pair", "key"))

        stride = min(_STRIDE, BITS - depth)
        depth += stride
        first_child = F.shiftleft("partner", stride)
        children = F.sequence(first_child, first_child + (2**stride - 1))
        members = (
            members.filter(F.col("count").isNotNull())
            .withColumn("partner", F.explode(children))
            .filter(
                F.bit_count(_node_id(depth).bitwiseXOR(F.col("partner")))
                <= max_distance
            )
            .select("turn", "key", "partner")
        )


def _expand_child_pairs(
    pairs: np.ndarray, ones_prefix_sum: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the child node pairs that can still contain a match.

    A node is a range of sorted keys. Each column of ``pairs`` holds two nodes and the Hamming
    distance between their prefixes.
    """
    a_start, a_stop, b_start, b_stop, distance = pairs
    a_split = a_stop - (ones_prefix_sum[a_stop] - ones_prefix_sum[a_start])
    b_split = b_stop - (ones_prefix_sum[b_stop] - ones_prefix_sum[b_start])
    children = np.hstack(
        [
            np.stack([a_start, a_split, b_start, b_split, distance]),
            np.stack([a_split, a_stop, b_split, b_stop, distance]),
            np.stack([a_start, a_split, b_split, b_stop, distance + 1]),
            np.stack([a_split, a_stop, b_start, b_split, distance + 1])[
                :, a_start != b_start
            ],
        ]
    )
    return _prune_pairs(children, max_distance)


def _prune_pairs(pairs: np.ndarray, max_distance: int) -> np.ndarray:
    a_start, a_stop, b_start, b_stop, distance = pairs
    min_keys = np.where(a_start == b_start, 2, 1)
    return pairs[
        :,
        (distance <= max_distance)
        & (a_stop - a_start >= min_keys)
        & (b_stop > b_start),
    ]


def _iter_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the matching leaf pairs below ``pairs`` at ``depth``, depth-first to bound memory."""
    stack = [(depth, _prune_pairs(pairs, max_distance))]
    while stack:
        depth, pairs = stack.pop()
        if depth == BITS:
            yield pairs
        elif pairs.shape[1] > _FRONTIER:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
        elif pairs.size:
            ones_prefix_sum = lengths_to_offsets((keys >> (BITS - 1 - depth)) & 1)
            stack.append(
                (depth + 1, _expand_child_pairs(pairs, ones_prefix_sum, max_distance))
            )


def _rebatch_by_node_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into arrays of columns so that no node pair spans two batches."""
    remainder = np.empty((5, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [remainder, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_pair_start = run_offsets(*rows[:-1])[-2]
        if last_pair_start:
            yield rows[:, :last_pair_start]
        remainder = rows[:, last_pair_start:]
    if remainder.size:
        yield remainder


def _match_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rotations, depths, a, b, keys in _rebatch_by_node_pair(batches):
        bounds = run_offsets(rotations, depths, a, b)
        starts, stops = bounds[:-1], bounds[1:]
        nodes = (keys.view(np.uint64) >> (BITS - depths).view(np.uint64)).view(np.int64)
        a_stops = starts + np.add.reduceat(nodes == a, starts, dtype=np.int64)
        b_starts = stops - np.add.reduceat(nodes == b, starts, dtype=np.int64)
        distances = np.bitwise_count((a ^ b)[starts].view(np.uint64))
        pairs = np.stack([starts, a_stops, b_starts, stops, distances])
        for depth in np.unique(depths):
            for leaves in _iter_leaf_pairs(
                keys, pairs[:, depths[starts] == depth], int(depth), max_distance
            ):
                left, right = leaves[0], leaves[2]
                columns = {
                    "turn": rotations[left].astype(np.int32),
                    "a": keys[left],
                    "b": keys[right],
                }
                yield pa.record_batch(columns)


def hamming_self_join(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 100_000
) -> DataFrame:
    """Return each fingerprint pair ``a`` < ``b`` with Hamming ``distance`` <= ``max_distance`` once.

    ``fingerprints`` must have a single column of distinct, non-null 64-bit integers.
    ``max_task_rows`` limits how many keys a task holds at a time and does not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The budget must be between 0 and {BITS - 1} bits")
    band_bits = BITS // (max_distance + 1)
    rotations = F.lit([index * band_bits for index in range(max_distance + 1)])
    rotation = F.col("turn")
    members = (
        fingerprints.toDF("fingerprint")
        .withColumn("turn", F.explode(rotations))
        .select(rotation, _rotate_left(F.col("fingerprint"), rotation).alias("key"))
        .withColumn("partner", _node_id(band_bits))
    )
    matches = (
        _split_oversized_pairs(members, band_bits, max_distance, max_task_rows)
        .repartition("pair")
        .select("pair.*", "key")
        .sortWithinPartitions("a", "b", "turn", "depth", "key")
        .mapInArrow(
            lambda batches: _match_keys(batches, max_distance),
            "turn int, a long, b long",
        )
    )
    a = _rotate_left(F.col("a"), -rotation)
    b = _rotate_left(F.col("b"), -rotation)
    diff_bits = a.bitwiseXOR(b)
    matching_rotations = F.filter(
        rotations,
        lambda r: F.shiftright(_rotate_left(diff_bits, r), BITS - band_bits) == 0,
    )
    return matches.filter(rotation == F.get(matching_rotations, 0)).select(
        F.least(a, b).alias("a"),
        F.greatest(a, b).alias("b"),
        F.bit_count(diff_bits).alias("distance"),
    )
