"""Exact nearest-neighbour search over binary codes by multi-index hashing (Norouzi et al. 2014).

Codes are split into 16-bit segments, each with its own hash table. A query probes the tables with
its own segments, widening the radius by one bit for one segment per step. After ``t + 1`` steps,
any code not yet retrieved differs in more than ``t`` bits. The search therefore stops once the
k-th best verified distance is at most ``t``, by which point all ties have been retrieved too.

Spark hash-partitions the codes into shards and the queries into blocks. Each task indexes one
shard and searches it for one query block, and the per-shard top-k results are then merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    bounded_slices,
    expand_ranges,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
)
from skyledger.scratch import materialize

_SEGMENT_BITS = 16
_BATCH_SIZE = 2**18

# A match packs its distance into the high bits and its row index into the low bits, so that
# matches sort by distance and then by id.
_ROW_BITS = 32
_NOT_FOUND = 2**62


def sign_code(vector: Column) -> Column:
    """Binarise a vector to one bit per component, set if it is positive, padded to whole bytes.

    Null and NaN components count as 0. A null or empty vector yields null.
    """

    def encode_hex_byte(start: Column) -> Column:
        bits = F.transform(F.slice(vector, start, 8), lambda x: (x > 0) & ~F.isnan(x))
        bit_string = F.array_join(
            bits.cast("array<int>").cast("array<string>"), "", "0"
        )
        return F.lpad(F.conv(F.rpad(bit_string, 8, "0"), 2, 16), 2, "0")

    byte_starts = F.sequence(F.lit(1), F.size(vector), F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_starts, encode_hex_byte), "")),
    )


def _segments(codes: pa.ChunkedArray) -> np.ndarray:
    """Split equal-length codes into a matrix with one row per segment and one column per code."""
    data = from_binary_array(codes, np.uint8).reshape(len(codes), -1)
    return np.pad(data, [(0, 0), (0, data.shape[1] % 2)]).view(np.uint16).T.copy()


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, matches: np.ndarray
) -> None:
    """Merge ``matches`` into the sorted rows of ``top_k`` in place, dropping duplicates."""
    is_better = matches < top_k[query_indices, -1]
    updated_queries = np.unique(query_indices[is_better])
    k = top_k.shape[1]
    if len(updated_queries):
        query_indices = np.concatenate(
            [query_indices[is_better], np.repeat(updated_queries, k)]
        )
        matches = np.concatenate([matches[is_better], top_k[updated_queries].ravel()])
        order = np.lexsort([matches, query_indices])
        order = order[run_offsets(query_indices[order], matches[order])[:-1]]
        top_k[updated_queries] = matches[order][
            run_offsets(query_indices[order])[:-1, None] + np.arange(k)
        ]


class _MultiIndex:
    """An index over a shard's codes, with one hash table per segment."""

    def __init__(self, segments: np.ndarray):
        self._segments = segments
        self._rows = np.argsort(segments, axis=1, kind="stable")
        self._sizes = [
            np.bincount(values, minlength=2**_SEGMENT_BITS) for values in segments
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        self._bits_set = np.bitwise_count(np.arange(2**_SEGMENT_BITS))

    def _probe(self, segment: int, values: np.ndarray, radius: int) -> Iterator[tuple]:
        """Yield positions in ``values`` paired with rows whose segment is ``radius`` bits away."""
        flip_masks = np.flatnonzero(self._bits_set == radius)
        for chunk in bounded_slices(np.full(len(values), len(flip_masks)), _BATCH_SIZE):
            buckets = (values[chunk, None] ^ flip_masks).ravel()
            non_empty = np.flatnonzero(self._sizes[segment][buckets])
            positions = chunk.start + non_empty // len(flip_masks)
            buckets = buckets[non_empty]
            starts = self._starts[segment][buckets]
            sizes = self._sizes[segment][buckets]
            for batch in bounded_slices(sizes, _BATCH_SIZE):
                row_indices = self._rows[segment][
                    expand_ranges(starts[batch], sizes[batch])
                ]
                yield np.repeat(positions[batch], sizes[batch]), row_indices

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` packed matches. The index must have at least ``k`` rows."""
        top_k = np.tile(_NOT_FOUND + np.arange(k), (queries.shape[1], 1))
        active_queries, step = np.arange(len(top_k)), 0
        while len(active_queries):
            radius, segment = divmod(step, len(queries))
            for positions, row_indices in self._probe(
                segment, queries[segment, active_queries], radius
            ):
                query_indices = active_queries[positions]
                distances = np.zeros(len(row_indices), np.int64)
                for query_segment, indexed_segment in zip(queries, self._segments):
                    distances += np.bitwise_count(
                        query_segment[query_indices] ^ indexed_segment[row_indices]
                    )
                _merge_top_k(top_k, query_indices, distances << _ROW_BITS | row_indices)
            active_queries = active_queries[
                top_k[active_queries, -1] >> _ROW_BITS > step
            ]
            step += 1
        return top_k


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard, k, matches = shard.sort_by("id"), min(k, len(shard)), np.empty(0, np.int64)
    if k and len(queries):
        matches = (
            _MultiIndex(_segments(shard["code"]))
            .search(_segments(queries["code"]), k)
            .ravel()
        )
    distances, row_indices = np.divmod(matches, 2**_ROW_BITS)
    repeated_queries = queries.select(["id", "code"]).take(
        np.repeat(np.arange(len(queries)), k)
    )
    neighbours = repeated_queries.append_column(
        "neighbour_id", shard["id"].take(row_indices)
    )
    return neighbours.append_column("distance", pa.array(distances, pa.int32()))


def _group_by_grid_cell(
    df: DataFrame,
    hash_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition rows along one grid axis, replicate them along the other and group by cell."""
    return (
        df.withColumn("width", F.length("code"))
        .withColumn(
            hash_col, F.pmod(F.xxhash64("id", "code"), num_partitions).cast("int")
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        .groupBy("width", "shard", "block")
    )


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = 2**18,
    block_queries: int = 2**15,
) -> DataFrame:
    """Return each ``query_id``'s ``neighbour_id`` and Hamming ``distance`` at ``rank`` 1 to ``k``.

    Ties are broken by ascending id, nulls last. A query that is in ``corpus`` matches itself.
    Codes are binary and are compared only with codes of the same length; null and empty codes are
    dropped from both inputs. Duplicate queries are deduplicated, while duplicate corpus rows each
    count as a match. If there are fewer than ``k`` rows, all are returned. Other columns are
    ignored. ``shard_rows`` and ``block_queries`` control task size and do not affect the result.
    """
    columns = F.col(id_col).alias("id"), F.col(code_col).alias("code")
    queries, corpus = (
        df.select(*columns).filter(F.length("code") > 0) for df in (queries, corpus)
    )
    # Among rows with the same code, only the first k by id can be in any query's top k.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("id"))
    )
    corpus = materialize(
        corpus.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k)
        .drop("copy")
    )
    queries = materialize(queries.distinct())

    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = corpus.count() // shard_rows + 1
    num_blocks = max(queries.count() // block_queries + 1, parallelism // num_shards)
    query_id_type, corpus_id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, corpus)
    )
    schema = (
        f"id {query_id_type}, code binary, neighbour_id {corpus_id_type}, distance int"
    )
    matches = (
        _group_by_grid_cell(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(_group_by_grid_cell(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(lambda block, shard: _search_shard(block, shard, k), schema)
    )
    rank_window = Window.partitionBy("id", "code").orderBy(
        "distance", F.asc_nulls_last("neighbour_id")
    )
    return (
        matches.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", "neighbour_id", "distance")
    )
