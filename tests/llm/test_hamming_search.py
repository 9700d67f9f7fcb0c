"""Tests for multi-index hashing, checked against a brute-force Hamming search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.hamming_search import find_nearest_codes, sign_code
from tests.llm.corpora import sort_by_repr

SCHEMA = "vec_id bigint, code binary"


def brute_force_top_k(queries, rows, k):
    for query_id, query in set(queries):
        neighbors = sorted(
            (
                (int.from_bytes(query) ^ int.from_bytes(code)).bit_count(),
                row_id is None,
                row_id,
            )
            for row_id, code in rows
            if query and code and len(code) == len(query)
        )
        for rank, (distance, _, row_id) in enumerate(neighbors[:k], start=1):
            yield query_id, rank, row_id, distance


@pytest.mark.parametrize(
    ("k", "shard_rows", "block_queries"), [(10, 10**6, 10**6), (3, 300, 40)]
)
def test_nearest_codes_match_brute_force_including_ties(
    frame, k, shard_rows, block_queries
):
    rng = random.Random(1)
    codes = [
        rng.randbytes(width) for width in [8] * 600 + [1] * 100 + [3] * 100 + [16] * 60
    ]
    codes += [(2**40 ^ 1 << rng.randrange(64)).to_bytes(8) for _ in range(100)] + [
        codes[0]
    ] * 400
    rng.shuffle(codes)
    edge_cases = [
        (-1, None),
        (-2, b""),
        (None, codes[1]),
        (-3, b"alone"),
        (-3, b"alone"),
    ]
    rows = list(enumerate(codes)) + edge_cases
    queries = rows[::15] + edge_cases + [(-4, b"no such width")]
    input_dfs = (
        frame(data, SCHEMA).withColumn("distance", F.lit("x"))
        for data in (queries, rows)
    )
    result = find_nearest_codes(
        *input_dfs, k, shard_rows=shard_rows, block_queries=block_queries
    )
    assert sort_by_repr(result.collect()) == sort_by_repr(
        brute_force_top_k(queries, rows, k)
    )


def test_finds_code_at_maximum_hamming_distance(frame):
    result = find_nearest_codes(
        frame([(1, bytes(8))], SCHEMA), frame([(2, b"\xff" * 8)], SCHEMA)
    )
    assert result.collect() == [(1, 1, 2, 64)]


def test_returns_no_rows_when_either_input_is_empty(frame):
    non_empty_df = frame([(1, b"a")], SCHEMA)
    empty_df = frame([], SCHEMA)
    assert (
        find_nearest_codes(non_empty_df, empty_df).collect()
        == find_nearest_codes(empty_df, non_empty_df).collect()
        == []
    )


def test_sign_code_sets_one_bit_per_positive_component(frame):
    vectors_by_code = {
        b"\x81\x80": [1.0, -1.0, 0.0, None, math.nan, -math.inf, -0.0, math.inf, 1e-30],
        b"\xff": [2.0] * 8,
    }
    df = frame(
        [(v,) for v in (*vectors_by_code.values(), [], None)], "vector array<float>"
    ).coalesce(1)
    result = df.select(sign_code(F.col("vector"))).collect()
    assert [code for (code,) in result] == [*vectors_by_code, None, None]
