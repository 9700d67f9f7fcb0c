"""Near-duplicate detection for embeddings using a subspace (pigeonhole) similarity join.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most
``2 - 2t``. After rotating them and splitting them into equal blocks, at least one block must be
within its proportional share of that bound. Each block is therefore range-joined independently,
in low dimensions. Candidate pairs are verified on the full vectors, only in the first block that
matches, so every link is counted exactly once.

The range join sorts a block's points in grid order (Böhm et al. 2001), splits them into tiles of
bounded size, and compares tiles whose bounding boxes are in range. Matching pairs are never
shuffled: each task emits only a link count and a local component root for each linked vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_single_row_list,
    expand_ranges,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)
from skyledger.llm.balanced import salted_left_join, linked_classes
from skyledger.scratch import materialize

# Rotated coordinates are scaled by this factor and rounded to integers. This makes distances
# exact, so all tasks agree on the first block in which a pair matches.
_SCALE = 2**20

_GRID_DIMENSIONS = 8
_GRID_BITS = 7
_RUN_ROWS = 128


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _padded_width(dimensions: int) -> int:
    return 1 << (int(dimensions) - 1).bit_length()


def rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Apply a randomized Walsh-Hadamard transform to spread any direction across all blocks."""
    count = len(vectors)
    width = _padded_width(vectors.shape[1])
    signs = np.where(splitmix64(np.arange(1, width + 1, dtype=np.uint64)) & 1, 1, -1)
    columns = (np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])]) * signs).T
    for _ in range(width.bit_length() - 1):
        even, odd = columns[::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns.T.reshape(count, width) / np.sqrt(width)


def _within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    left_terms = (np.square(left).sum(axis=1) - np.floor(radius**2)) / 2
    return left @ right.T >= left_terms[:, None] + np.square(right).sum(axis=1) / 2


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of sets in place. ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


@dataclass(frozen=True)
class _RangeJoin:
    """Executor-side logic of the range join. Only vectors in the same ``space`` are compared."""

    threshold: float
    block_dimensions: int
    tile_values: int

    def _block_count(self, dimensions: int) -> int:
        return max(_padded_width(dimensions) // self.block_dimensions, 1)

    def _blocks(self, unit_vectors: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Return each block's points and the per-block search radius, padded for rounding error."""
        blocks = np.hsplit(
            np.rint(rotate_vectors(unit_vectors) * _SCALE),
            self._block_count(unit_vectors.shape[1]),
        )
        radius = _SCALE * np.sqrt((2 - 2 * self.threshold) / len(blocks))
        return blocks, radius + np.sqrt(self.block_dimensions) + 1

    def grid_cells(self, vectors: pa.Array) -> pa.Array:
        """Return a sortable grid cell id per vector and block. Cells are at least a radius wide."""
        widths = pc.list_value_length(vectors).to_numpy()
        offsets = lengths_to_offsets([self._block_count(width) for width in widths])
        cell_ids = np.zeros(offsets[-1], np.int64)
        for width in np.unique(widths):
            width_rows = np.flatnonzero(widths == width)
            for rows in np.array_split(
                width_rows, -(-len(width_rows) // self._tile_rows(width))
            ):
                blocks, radius = self._blocks(_unit_vectors(vectors.take(rows)))
                cell_size = max(radius, 2 * _SCALE / (2**_GRID_BITS - 1))
                cells = (
                    np.stack(blocks, axis=1)[..., :_GRID_DIMENSIONS] + _SCALE
                ) // cell_size
                shifts = _GRID_BITS * np.arange(cells.shape[2])[::-1]
                indices = expand_ranges(offsets[rows], np.full(len(rows), len(blocks)))
                cell_ids[indices] = (
                    (cells.astype(np.int64) << shifts).sum(axis=2).ravel()
                )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cell_ids)

    def _tile_rows(self, dimensions: int) -> int:
        return max(self.tile_values // _padded_width(dimensions), 1)

    def cut_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split sorted points into tiles, yielding each tile's bounding box and members as a row."""
        for batch in filter(len, batches):
            spaces = batch["space"].dictionary_encode().indices.to_numpy()
            bounds = run_offsets(spaces, batch["block"].to_numpy())
            for start, stop in zip(bounds, bounds[1:]):
                size = self._tile_rows(len(batch["vector"][start]))
                for tile in (
                    batch[i : min(i + size, stop)] for i in range(start, stop, size)
                ):
                    blocks, radius = self._blocks(_unit_vectors(tile["vector"]))
                    points = blocks[tile["block"][0].as_py()] / radius
                    members = tile.select(
                        ["node", "copies", "vector"]
                    ).to_struct_array()
                    bbox = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
                    keys = {"space": tile["space"][:1], "block": tile["block"][:1]}
                    yield pa.record_batch(
                        keys | bbox | {"members": to_single_row_list(members)}
                    )

    def _links(
        self, unit_vectors: np.ndarray, block: int, split: int
    ) -> Iterator[tuple]:
        """Yield links between rows on either side of ``split``, or self-join if none follow it."""
        blocks, radius = self._blocks(unit_vectors)
        points = blocks[block]
        for start in range(0, split, _RUN_ROWS):
            left = np.arange(start, min(start + _RUN_ROWS, split))
            right = np.arange(
                split if split < len(unit_vectors) else start, len(unit_vectors)
            )
            nearest = np.clip(
                points[right], points[left].min(axis=0), points[left].max(axis=0)
            )
            right = right[np.square(points[right] - nearest).sum(axis=1) <= radius**2]
            candidates = _within_radius(points[left], points[right], radius) & (
                left[:, None] < right
            )
            rows = candidates.any(axis=1)
            columns = candidates.any(axis=0)
            left = left[rows]
            right = right[columns]
            candidates = candidates[rows][:, columns]
            for prior_block in blocks[:block]:
                if candidates.any():
                    candidates &= ~_within_radius(
                        prior_block[left], prior_block[right], radius
                    )
            if candidates.any():
                rows, columns = np.nonzero(
                    candidates
                    & (unit_vectors[left] @ unit_vectors[right].T >= self.threshold)
                )
                yield left[rows], right[columns]

    def compare_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``links`` count and local ``root`` of each linked node, per tile or tile pair."""
        for block, split, members in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            nodes, copies, vectors = members.values.flatten()
            nodes = nodes.to_numpy()
            copies = copies.to_numpy()
            link_counts = np.zeros(len(nodes), np.int64)
            roots = np.arange(len(nodes))
            for left, right in self._links(
                _unit_vectors(vectors), block.as_py(), split.as_py()
            ):
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                _union_sets(roots, left, right)
            summary = pa.record_batch(
                {"node": nodes, "links": link_counts, "root": nodes[roots]}
            )
            yield summary.filter(link_counts > 0)


def _build_tiles(nodes: DataFrame, range_join: _RangeJoin) -> DataFrame:
    @F.arrow_udf("array<long>")
    def grid_cells(vectors: pa.Array) -> pa.Array:
        return range_join.grid_cells(vectors)

    grid_order = "space", "block", "cell", "node"
    member_type = nodes.select("node", "copies", "vector").schema.simpleString()
    bbox_schema = "low array<double>, high array<double>"
    return materialize(
        nodes.select(
            "space", "node", "copies", "vector", grid_cells("vector").alias("cells")
        )
        .select("*", F.posexplode_outer("cells").alias("block", "cell"))
        .drop("cells")
        .repartitionByRange(*grid_order)
        .sortWithinPartitions(*grid_order)
        .mapInArrow(
            range_join.cut_tiles,
            f"space string, block int, {bbox_schema}, members array<{member_type}>",
        )
        .withColumn("tile", F.monotonically_increasing_id())
    )


def _candidate_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return tile pairs (``a``, ``b``) whose bounding boxes are at most one radius apart.

    Box coordinates are in units of the radius. The join key includes a ``slab``, a unit-width
    bucket of the first coordinate.
    """

    def explode_slabs(alias: str, padding: int) -> DataFrame:
        slabs = F.sequence(
            F.floor(F.col("low")[0]) - padding, F.floor(F.col("high")[0]) + padding
        )
        bbox = F.struct("tile", "low", "high").alias(alias)
        return tiles.select("space", "block", F.explode(slabs).alias("slab"), bbox)

    def axis_gaps(upper: str, lower: str) -> Column:
        return F.zip_with(
            f"{upper}.low", f"{lower}.high", lambda x, y: F.greatest(x - y, F.lit(0))
        )

    gaps = F.concat(axis_gaps("a", "b"), axis_gaps("b", "a"))
    squared_distance = F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
    return (
        explode_slabs("a", 1)
        .join(explode_slabs("b", 0), ["space", "block", "slab"])
        .filter((F.col("a.tile") < F.col("b.tile")) & (squared_distance <= 1 + 1e-9))
        .select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))
        .distinct()
    )


def _summarise_links(nodes: DataFrame, range_join: _RangeJoin) -> DataFrame:
    tiles = _build_tiles(nodes, range_join)
    split = F.size("members").alias("split")
    left_tiles = tiles.select(F.col("tile").alias("a"), "block", "members")
    right_tiles = tiles.select(
        F.col("tile").alias("b"), F.col("members").alias("others")
    )
    tile_pairs = (
        _candidate_tile_pairs(tiles)
        .join(left_tiles.hint("merge"), "a")
        .join(right_tiles.hint("merge"), "b")
    )
    comparisons = tiles.select("block", split, "members").union(
        tile_pairs.select("block", split, F.concat("members", "others"))
    )
    return materialize(
        comparisons.mapInArrow(
            range_join.compare_tiles, "node long, links long, root long"
        )
    )


def embedding_classes(
    embeddings: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    block_dimensions: int = 8,
    tile_values: int = 2**19,
) -> DataFrame:
    """Cluster vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Each output row has the id, ``n_links`` (the number of other rows it matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that smallest id).
    Vectors are compared only if they have the same length and, when ``label_col`` is set, the same
    label. A row has no links if its label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite element. Duplicate rows link to each other. A null id is never
    kept, and is the ``component_id`` only if the component has no other id. Other columns are
    ignored.

    ``block_dimensions`` (a power of two) and ``tile_values`` (the number of vector elements per
    tile) are tuning parameters and do not affect the result.
    """
    if block_dimensions != _padded_width(block_dimensions) or not -1 <= threshold <= 1:
        raise ValueError(
            "The threshold must be a cosine, and the block size a power of two"
        )
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    space = F.concat_ws(":", F.size(vector), label.cast("string"))
    content_key = F.struct(
        space.alias("space"), *(F.xxhash64(F.lit(seed), vector) for seed in range(2))
    )
    rows = embeddings.select(
        F.col(id_col).alias("id"),
        F.when(is_valid, content_key).alias("content"),
        vector.alias("vector"),
    )
    nodes = materialize(
        rows.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.min("id"), F.count("*"), F.first("vector"))
        .toDF("content", "least", "copies", "vector")
        .withColumns(
            {"space": F.col("content.space"), "node": F.monotonically_increasing_id()}
        )
    )
    summaries = _summarise_links(
        nodes, _RangeJoin(threshold, block_dimensions, tile_values)
    )
    components = linked_classes(
        nodes.drop("vector"), summaries.select("node", "root").toDF("a", "b")
    )
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    components = components.join(link_counts, "node", "left")

    component_id = F.coalesce("least", "id")
    return salted_left_join(
        rows.drop("vector"), components, "content", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
