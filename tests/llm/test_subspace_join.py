"""Test the subspace pigeonhole join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.subspace_join import embedding_classes, rotate_vectors
from tests.llm.corpora import sort_by_repr

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_random_walks(
    rng, dimensions: int, count: int, step_size: float
) -> list[np.ndarray]:
    """Generate random walks with steps above and below the threshold, some along a single axis."""
    vectors = []
    for i in range(count):
        axis = np.eye(dimensions)[i % dimensions]
        delta = rng.normal(size=dimensions) if i % 3 else axis
        start = vectors[-1] if i % 8 else rng.normal(size=dimensions)
        delta *= rng.uniform(0.7, 1.3) * step_size / np.linalg.norm(delta)
        vectors.append(start / np.linalg.norm(start) + delta)
    return vectors


def brute_force_join(rows, threshold):
    for group_key in {(label, len(vector)) for _, vector, label in rows}:
        ids, vectors = zip(
            *((n, v) for n, v, label in rows if (label, len(v)) == group_key)
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        component_ids = np.array(ids)
        while (
            (
                propagated_ids := np.where(adjacency, component_ids, len(rows)).min(
                    axis=1
                )
            )
            < component_ids
        ).any():
            component_ids = propagated_ids
        for vec_id, match_count, component_id in zip(
            ids, adjacency.sum(axis=1).tolist(), component_ids.tolist()
        ):
            yield vec_id, match_count - 1, component_id, vec_id == component_id


@pytest.mark.parametrize(
    ("threshold", "block_dimensions", "tile_values"),
    [(0.93, 8, 2**19), (0.995, 16, 2**12)],
)
def test_finds_each_similar_pair_exactly_once(
    frame, threshold, block_dimensions, tile_values
):
    rng = np.random.default_rng(1)
    step_size = math.tan(math.acos(threshold))
    vectors = [
        v
        for shape in ((64, 400), (20, 120), (3, 80))
        for v in generate_random_walks(rng, *shape, step_size)
    ]
    labels = [i // 160 % 2 for i in range(len(vectors))]
    vectors += [vectors[0] + rng.normal(0, step_size / 11, 64) for _ in range(200)]
    vectors += [vectors[9]] * 150 + [3 * vectors[9]]
    labels += [0] * 351
    rows = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            (v.tolist() for v in vectors),
            labels,
        )
    )
    join_options = {"block_dimensions": block_dimensions, "tile_values": tile_values}
    result_df = embedding_classes(
        frame(rows, SCHEMA), threshold, label_col="label", **join_options
    )
    assert sorted(result_df.collect()) == sorted(brute_force_join(rows, threshold))


def test_pruning_out_of_range_tiles_misses_no_pairs(frame):
    vectors = np.random.default_rng(2).normal(size=(1500, 4)).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    result_df = embedding_classes(
        frame(rows, SCHEMA), 0.995, block_dimensions=2, tile_values=100
    )
    assert sorted(result_df.collect()) == sorted(brute_force_join(rows, 0.995))


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0], 1),
    ]
    expected_unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1e300, 1e300], 1),
        (1, [1e-300, 1e-300], 1),
        (None, [1.0, 1.1], 1),
    ] * 2
    expected_matched = [(2, 5, 1, False), (1, 5, 1, True), (None, 5, 1, False)] * 2
    embeddings_df = frame(rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "kept", "id"], F.lit("x"))
    )
    result_df = embedding_classes(embeddings_df, 0.93, label_col="label")
    assert sort_by_repr(result_df.collect()) == sort_by_repr(
        expected_unmatched + expected_matched
    )


def test_handles_empty_input(frame):
    assert embedding_classes(frame([], SCHEMA), 0.9).collect() == []


def test_rotation_preserves_distances():
    basis = rotate_vectors(np.eye(20))
    assert basis @ basis.T == pytest.approx(np.eye(20))
