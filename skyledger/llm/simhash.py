"""Near-duplicate text detection using SimHash (Charikar 2002) and a binary trie self-join.

Texts with the same fingerprint share one graph node, so exact duplicates never generate pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.arrays import expand_ranges, from_binary_array, lengths_to_offsets
from skyledger.llm.balanced import (
    salted_left_join,
    linked_classes,
    deduplicate_by_identity,
)
from skyledger.llm.trie_join import hamming_self_join
from skyledger.llm.words import split_words, text_or_empty, text_slices
from skyledger.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_HASH_BATCH_SIZE = 2**17


def _shingle_spans(
    texts: pa.Array, shingle_size: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined words, shingle start and end byte offsets, and shingles per text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    padded_words = pc.binary_join_element_wise(
        words, *(pa.scalar(s, words.type) for s in ("", " "))
    )
    offsets = lengths_to_offsets(pc.binary_length(padded_words).to_numpy())
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    start_word = expand_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    end_word = start_word + np.repeat(
        np.minimum(word_counts, shingle_size), shingle_counts
    )
    return (
        from_binary_array(padded_words, np.uint8).tobytes(),
        offsets[start_word],
        offsets[end_word] - 1,
        shingle_counts,
    )


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    data, starts, ends, shingle_counts = _shingle_spans(texts, shingle_size)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
        chunk = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans], "<u8"
        )
        bin_offsets = text_indices[chunk] * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's XXH64 shingle hashes.

    A shingle is ``shingle_size`` words joined by spaces, with ASCII letters lowercased. Repeated
    shingles count each time. A shorter text forms a single shingle; null or blank text gives 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(texts[chunk], shingle_size)
            for chunk in text_slices(texts)
        ]
        return pa.array(np.concatenate(fingerprints))

    return fingerprint(F.coalesce(text, F.lit("")))


def _row_identity(id_col: str, text_col: str) -> Column:
    """Build a row key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("content"),
    )


def _cluster_fingerprints(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    shingle_size: int,
    max_distance: int,
) -> tuple[DataFrame, DataFrame]:
    """Cluster fingerprints into connected components.

    Returns each row's ``identity`` and fingerprint (``node``), and the minimum identity (``least``)
    in each node's component.
    """
    fingerprint = simhash(text_or_empty(text_col), shingle_size)
    identity = _row_identity(id_col, text_col)
    rows = materialize(
        documents.select(identity.alias("identity"), fingerprint.alias("node"))
    )
    nodes = materialize(rows.groupBy("node").agg(F.min("identity").alias("least")))
    return rows, linked_classes(
        nodes, hamming_self_join(nodes.select("node"), max_distance)
    )


def near_duplicate_classes(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank
    texts have fingerprint 0 and are matched like any other; texts are never truncated. Duplicate
    rows are preserved. Rows with null ids are clustered too, but ``component_id`` is null only if
    all ids in the component are null. Other columns are ignored.
    """
    rows, components = _cluster_fingerprints(
        documents, id_col, text_col, shingle_size, max_distance
    )
    return salted_left_join(rows, components, "node", spread_by="identity").select(
        F.col("identity.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("least.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Components match ``near_duplicate_classes``. Rows with the same id and text are deduplicated.
    """
    _, components = _cluster_fingerprints(
        documents, id_col, text_col, shingle_size, max_distance
    )
    representatives = components.select(F.col("least").alias("identity")).distinct()
    rows = deduplicate_by_identity(documents, _row_identity(id_col, text_col))
    return rows.join(representatives, "identity", "left_semi").select("row.*")
