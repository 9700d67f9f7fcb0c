"""Pack pieces into training sequences using minimum bin slack (Gupta and Ho 1999).

Each sequence is filled by solving subset-sum over the remaining lengths and removing the fullest
combination. Pieces of equal length are interchangeable, so planning only needs a length histogram:
at most ``capacity`` entries regardless of corpus size. Spark computes the histogram, ranks the
pieces within each length, and joins them to their placements. Packing is therefore global: any
pieces can share a sequence, and no space is wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.balanced import hash_bucket, with_exclusive_prefix_sum
from skyledger.scratch import materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "base",
)


def find_fullest_combination(
    available: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the number of pieces of each length that best fills ``capacity``.

    Uses a subset-sum bitset in which bit ``s`` is set if the lengths processed so far can sum to
    ``s``. Ties are broken in favour of longer pieces, leaving short ones to fill later gaps.
    """
    lengths = sorted(available)
    capacity_mask = (2 << capacity) - 1
    reachable, prefix_bitsets = 1, []
    for length in lengths:
        prefix_bitsets.append(reachable)
        remaining = min(available[length], capacity // length)
        batch_size = 1
        while remaining and reachable != capacity_mask:
            reachable = (reachable | reachable << batch_size * length) & capacity_mask
            remaining -= batch_size
            batch_size = min(2 * batch_size, remaining)

    target_sum = reachable.bit_length() - 1
    combination = {}
    for length, bitset in zip(reversed(lengths), reversed(prefix_bitsets)):
        count = min(available[length], target_sum // length)
        while not bitset >> (target_sum - count * length) & 1:
            count -= 1
        if count:
            combination[length] = count
            target_sum -= count * length
        if not target_sum:
            break
    return combination


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict, int]]:
    """Yield (combination, number of sequences) pairs until ``length_counts`` is exhausted.

    A combination stays optimal while enough pieces remain, so all its repeats are removed at once.
    """
    available = dict(sorted(length_counts.items()))
    while available:
        combination = find_fullest_combination(available, capacity)
        repeats = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= count * repeats
            if not available[length]:
                del available[length]
        yield combination, repeats


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map piece rank ranges to sequences and offsets, with one row per combination and length."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for combination, repeats in plan_sequences(length_counts, capacity):
        base_offset = 0
        for length, count in combination.items():
            first_rank = next_rank[length]
            end_rank = next_rank[length] + count * repeats
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (length, first_rank, end_rank, count, sequence_id, base_offset),
                    )
                )
            )
            next_rank[length] = end_rank
            base_offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        placements, pa.schema((name, pa.int64()) for name in _PLACEMENT_COLUMNS)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; pieces are contiguous from offset 0.

    Pieces of equal length are ordered by a hash of ``key_cols``, so the result is deterministic.
    Rows with duplicate or null keys each get their own placement. All columns are preserved, except
    that existing ``sequence_id`` and ``offset`` columns are overwritten. Lengths must be between 1
    and ``capacity``.
    """
    passthrough_cols = [
        F.col(f"`{name}`") for name in pieces.drop("sequence_id", "offset").columns
    ]
    rows = pieces.select(
        F.struct(*passthrough_cols).alias("row"),
        F.col(length_col).cast("long").alias("length"),
        F.xxhash64(*key_cols).alias("order"),
    )
    rows = materialize(rows)
    length = F.col("length")
    length_counts = dict(
        rows.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(length_counts, capacity)
    )
    bucket = hash_bucket(F.col("order"), max(length_counts.values(), default=0))
    ranked = with_exclusive_prefix_sum(
        rows, "rank", F.lit(1), "length", bucket, ["order"]
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("per_sequence")
    )
    offset = F.col("base") + relative_rank % F.col("per_sequence") * length
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated binary ``ids`` and the start ``offsets`` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["offset"].alias("offsets"),
    )
