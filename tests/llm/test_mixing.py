"""Test source mixing by verifying the mixed output at the word level."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import mixing
from tests.llm.corpora import DOCUMENTS_SCHEMA, sort_by_repr, make_document, words_of

WEIGHTS = {"hot": 1, "mid": 3, "tiny": 5, "blank": 2, None: 1}
BLOCK, SHARD = 16, 8


@pytest.fixture(scope="module")
def rows():
    """Return documents whose words encode their document ID and position for traceability."""
    rng = random.Random(1)
    sources = (
        ["hot"] * 120 + ["mid"] * 40 + ["tiny"] * 2 + [None] * 15 + ["unweighted"] * 3
    )
    sizes = [3000, *(rng.randint(1, 60) for _ in sources[1:])]
    texts = [
        " \n".join(f"{n}.{position}" for position in range(size))
        for n, size in enumerate(sizes)
    ]
    rows = [make_document(n, text, source=sources[n]) for n, text in enumerate(texts)]
    edge_cases = [
        (900, None, "hot"),
        (901, " ", "blank"),
        (None, "no id", "mid"),
        (5, "same id", "hot"),
    ]
    return (
        rows
        + [make_document(n, text, source=source) for n, text, source in edge_cases]
        + [rows[130]]
    )


def run_mix_sources(documents_df):
    return mixing.mix_sources(
        documents_df, WEIGHTS, block_words=BLOCK, shard_blocks=SHARD
    )


@pytest.fixture(scope="module")
def mixture(frame, rows):
    conflicting_columns = dict.fromkeys(
        ["size", "row", "identity", "fragments"], F.lit("kept")
    )
    return run_mix_sources(
        frame(rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)
    )


@pytest.fixture(scope="module")
def usage(mixture):
    return mixing.document_usage(mixture).collect()


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixing.mixed_blocks(mixture).collect()


def test_redistributes_excess_until_targets_are_within_caps():
    targets = mixing.allocate_capped_targets(
        np.array([10, 35, 900, 900]), np.array([5.0, 2, 1, 1]), 100
    )
    assert targets.tolist() == [10, 35, 27.5, 27.5]
    assert mixing.allocate_capped_targets(
        np.array([3, 50]), np.array([1.0, 0]), 20
    ).tolist() == [3, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_permutation(size):
    def permute(key):
        return mixing.permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )

    assert sorted(permute(1)) == sorted(permute(2)) == list(range(size))
    assert size < 16 or permute(1).tolist() != permute(2).tolist()


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    quotas = np.array([70_000, 29_990, 10, 0])
    counts = np.array(
        list(mixing.allocate_slots(np.random.default_rng(0), quotas, 100))
    )
    assert (counts.sum(axis=1) == 100).all() and (counts.sum(axis=0) == quotas).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.7 * 0.3, rel=0.2)


def test_each_source_meets_its_target_word_count(rows, usage):
    assert sort_by_repr((r.doc_id, r.size) for r in usage) == sort_by_repr(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    assert targets["unweighted"] == targets["blank"] == 0
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        epochs = target / max(source_rows[0].source_size, 1)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(
            int(epochs) * r.size <= r.taken <= np.ceil(epochs) * r.size
            for r in source_rows
        )
        assert epochs == 3 if source == "tiny" else epochs <= 3


def test_blocks_are_full_and_shards_have_no_gaps(blocks, usage):
    assert sum(len(block.words) for block in blocks) == sum(row.taken for row in usage)
    assert sorted(block.shard * SHARD + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert max(len(block.words) for block in blocks) == BLOCK
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.words) < BLOCK
            ).values()
        )
        <= 3
    )


def test_documents_and_blocks_contain_same_words(rows, mixture, blocks):
    mixed_df = mixing.mixed_documents(mixture)
    assert mixed_df.columns == mixture.documents.columns
    mixed_rows = mixed_df.collect()
    word_counts = Counter(word for row in mixed_rows for word in words_of(row.text))
    assert word_counts == Counter(word for block in blocks for word in block.words)
    tiny_text_counts = Counter(row.text for row in mixed_rows if row.source == "tiny")
    assert tiny_text_counts == {row[1]: 3 for row in rows if row[3] == "tiny"}


def test_mixture_is_independent_of_row_order_and_partitioning(frame, rows, usage):
    reordered_usage_df = mixing.document_usage(
        run_mix_sources(frame(rows[::-1], DOCUMENTS_SCHEMA).repartition(3))
    )
    assert sort_by_repr(reordered_usage_df.collect()) == sort_by_repr(usage)


def test_empty_input_returns_empty_mixture(frame):
    mixture = run_mix_sources(frame([], DOCUMENTS_SCHEMA))
    assert (
        mixing.document_usage(mixture).collect()
        == mixing.mixed_documents(mixture).collect()
        == []
    )
