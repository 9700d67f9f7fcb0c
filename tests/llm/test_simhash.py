"""Test SimHash and the trie join against pure-Python and brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm.simhash import drop_near_duplicates, near_duplicate_classes, simhash
from skyledger.llm.trie_join import hamming_self_join
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_by_repr,
    make_document,
    split_lowercase_words,
    generate_text,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 400) for _ in range(12)]
    for _ in range(50):
        texts.append(f"{rng.choice(texts[8:])} {generate_text(rng, 2)}")
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\t "),
        *[texts[1]] * 40,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    id_edge_cases = [
        make_document(None, texts[5]),
        make_document(None, "no id"),
        make_document(0, "taken id"),
    ]
    return [*rows, rows[0], *id_edge_cases]


@pytest.fixture(scope="module")
def expected(rows):
    """Return (doc ID, fingerprint, minimum doc ID in cluster, cluster fingerprints) per row."""
    fingerprints = [reference_simhash(row[1]) for row in rows]
    clusters = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(list(clusters), 2):
        if hamming_distance(a, b) <= 2:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    assert max(map(len, clusters.values())) > 3

    def get_min_doc_id(cluster):
        doc_ids = [row[0] for row, value in zip(rows, fingerprints) if value in cluster]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    return [
        (row[0], v, get_min_doc_id(clusters[v]), clusters[v])
        for row, v in zip(rows, fingerprints)
    ]


def test_fingerprints_and_clusters_match_reference(frame, rows, expected):
    result_df = near_duplicate_classes(
        frame(rows, DOCUMENTS_SCHEMA).withColumn("fingerprint", F.lit("x"))
    )
    assert sort_by_repr(result_df.collect()) == sort_by_repr(
        row[:3] for row in expected
    )


def test_keeps_exactly_one_row_per_cluster(frame, rows, expected):
    documents_df = frame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["row", "identity"], F.lit("x"))
    )
    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    min_id_by_cluster = {cluster: min_id for _, _, min_id, cluster in expected}
    assert sort_by_repr([row.doc_id] for row in deduplicated_rows) == sort_by_repr(
        [min_id] for min_id in min_id_by_cluster.values()
    )
    assert all(row[:5] in rows and row[5:] == ("x", "x") for row in deduplicated_rows)


def test_long_text_fingerprint_matches_majority_shingle(frame):
    texts_df = frame([("a " * 300_000 + "b " * 400_000,)], "text string")
    assert texts_df.select(simhash(F.col("text"))).first()[0] == reference_simhash(
        "b b b"
    )


def test_handles_empty_input(frame):
    assert near_duplicate_classes(frame([], DOCUMENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("budget", "task_rows"), [(0, 10**5), (2, 10**5), (6, 10**5), (2, 250)]
)
def test_trie_join_finds_each_pair_once_regardless_of_task_size(
    frame, budget, task_rows
):
    rng = random.Random(2)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    # Add skew: more values sharing one long prefix than fit in a single task.
    values += [values[2] ^ rng.getrandbits(11) << 30 for _ in range(700)]
    values = sorted(set(map(signed, values)))
    pairs_df = hamming_self_join(
        frame([(value,) for value in values], "value bigint"), budget, task_rows
    )
    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= budget
    ]
    assert sorted(pairs_df.collect()) == expected_pairs
