"""Tests for the executor-side array and tokenization helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import (
    bounded_slices,
    decode_varints,
    coalesce_batches,
    lengths_to_offsets,
    encode_varints,
)
from skyledger.llm.words import split_words
from tests.llm.corpora import words_of


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip_per_group(groups):
    values = np.array([value for group in groups for value in group], np.int64)
    encoded = encode_varints(
        values, lengths_to_offsets([len(group) for group in groups])
    )
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(encoded))
    ] == groups
    assert decode_varints(encoded).tolist() == values.tolist()


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85 ")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words, counts = split_words(pa.array(texts, pa.string()))
    assert words.to_pylist() == [word for text in texts for word in words_of(text)]
    assert counts.tolist() == [len(words_of(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20)))
def test_bounded_slices_cover_input_and_only_single_items_exceed_limit(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in bounded_slices(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


def test_coalesce_batches_preserves_all_batches_and_flushes_at_size_threshold():
    batches = [pa.record_batch({"n": np.array([n])}) for n in range(5)]
    assert [
        table["n"].to_pylist() for table in coalesce_batches(iter(batches), 16)
    ] == [[0, 1], [2, 3], [4]]
    assert list(coalesce_batches(iter([]), 16)) == []
