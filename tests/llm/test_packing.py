"""Test tokenization and sequence packing with round trips and a brute-force reference."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import tokenizing
from skyledger.llm.packing import (
    assemble_sequences,
    find_fullest_combination,
    pack_pieces,
    plan_sequences,
)
from skyledger.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_by_repr,
    make_document,
    generate_text,
)

CAPACITY = 64
EDGE_CASE_TEXT = "It's 'S ΟΔΟΣ J̌ é ́x\x1cy\x85z <|endoftext|>a <| endoftext|> 12,5!? "


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 40), "ou") for _ in range(200)] + [
        generate_text(rng, 5000)
    ]
    texts += [*EDGE_CASE_TEXTS, EDGE_CASE_TEXT, "a " * (CAPACITY - 1), "a " * CAPACITY]
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    return [*rows, *[rows[0]] * 100, make_document(None, "no id")]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6), min_size=1, max_size=4))
def test_fullest_combination_matches_brute_force(length_counts):
    candidates = product(*(range(count + 1) for count in length_counts.values()))
    max_fill = max(
        total
        for counts in candidates
        if (total := np.dot(counts, list(length_counts))) <= 30
    )
    combination = find_fullest_combination(length_counts, 30)
    assert sum(length * count for length, count in combination.items()) == max_fill
    packed_counts = Counter()
    for combination, repeats in plan_sequences(length_counts, 30):
        packed_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert packed_counts == length_counts


def test_plan_uses_fewer_sequences_than_first_fit_decreasing():
    plan = list(plan_sequences({5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, 10))
    assert sum(repeats for _, repeats in plan) <= 2.1 * 10**12
    assert (
        sum(repeats for _, repeats in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_tokenizer_output(frame, rows, name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks = [
            token_ids[start : start + CAPACITY]
            for start in range(0, len(token_ids), CAPACITY)
        ]
        expected += [
            (doc_id, n, n * CAPACITY, len(chunk), chunk)
            for n, chunk in enumerate(chunks)
        ]
    documents_df = frame(rows, DOCUMENTS_SCHEMA).withColumn("length", F.lit("x"))
    pieces = tokenize_into_pieces(
        documents_df, get_tokenizer_path(name), CAPACITY, 0, by_word=by_word
    ).collect()
    assert sort_by_repr(
        (*row[:4], unpack_token_ids(row.ids)) for row in pieces
    ) == sort_by_repr(expected)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    rng = random.Random(2)
    word_encoder = tokenizing._WordEncoder(tokenizer_json)
    text_encoder = tokenizing._TextEncoder(tokenizer_json)
    for num_words in (80, 0, 200, 30, 200):
        texts = pa.array([generate_text(rng, num_words), ""])
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_by_word_rejects_whitespace_sensitive_tokenizer(frame):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            frame([], DOCUMENTS_SCHEMA),
            get_tokenizer_path("byte_bpe_50k.json"),
            8,
            0,
            by_word=True,
        )


def test_pieces_round_trip_through_packed_sequences(frame, rows):
    documents_df = frame(rows, DOCUMENTS_SCHEMA)
    pieces_df = tokenize_into_pieces(
        documents_df, get_tokenizer_path(), CAPACITY, 0, by_word=True
    ).cache()
    conflicting_columns = dict.fromkeys(["rank", "offset"], F.lit("x"))
    packed_df = pack_pieces(pieces_df.withColumns(conflicting_columns), CAPACITY)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    assert sort_by_repr(row[:5] for row in packed_rows) == sort_by_repr(
        pieces_df.collect()
    )
    for row in packed_rows:
        assert (row.offset, row.rank) == (sequence_lengths[row.sequence_id], "x")
        assert sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ] == unpack_token_ids(row.ids)
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == CAPACITY
    length_counts = Counter(row.length for row in packed_rows)
    assert len(sequences) == sum(
        repeats for _, repeats in plan_sequences(length_counts, CAPACITY)
    )

    repacked_rows = pack_pieces(pieces_df.repartition(3), CAPACITY).collect()
    assert sort_by_repr(repacked_rows) == sort_by_repr(
        (*row[:5], *row[6:]) for row in packed_rows
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(frame):
    pieces_df = tokenize_into_pieces(
        frame([], DOCUMENTS_SCHEMA), get_tokenizer_path(), CAPACITY, 0
    )
    assert pack_pieces(pieces_df, CAPACITY).collect() == []
    invalid_df = frame(
        [(1, 0, None), (2, 0, 0), (3, 0, 65)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(invalid_df, CAPACITY)
