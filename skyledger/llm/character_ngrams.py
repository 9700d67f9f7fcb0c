"""Character n-grams of normalised text.

Letters and combining marks are lower-cased; each run of other characters becomes a single space.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    expand_ranges,
    coalesce_batches,
    lengths_to_offsets,
    release_memory,
)
from skyledger.llm.words import code_points, text_slices

# Number of characters that a task processes at a time.
CHUNK_SIZE = 2**21

# Bytes of text counted per batch, so that a task pre-aggregates repeated n-grams into one row.
_COUNT_BATCH_BYTES = 20 * 2**20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_symbols(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and offsets of all texts, each left-padded with ``order - 1`` spaces."""
    padded = [f"{' ' * (order - 1)}{text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = code_points("".join(padded))
    code_to_symbol = np.full(codes.max() + 1, _SPACE, "<u4")
    for code in np.flatnonzero(np.bincount(codes)):
        if unicodedata.category(chr(code))[0] in "LM":
            code_to_symbol[code] = ord(chr(code).lower()[0])
    symbols = code_to_symbol[codes]
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[expand_ranges(starts, np.full(len(starts), order - 1))] = True
    return symbols[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def ngram_symbols(ngrams: pa.Array | pa.ChunkedArray, order: int) -> np.ndarray:
    """Convert each n-gram string to a row of symbols, left-padding short ones with zeros."""
    return code_points("".join(pc.utf8_lpad(ngrams, order, "\0").to_pylist())).reshape(
        -1, order
    )


def ngram_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of symbols. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= _HASH_MULTIPLIER
    return hashes


def iter_ngram_chunks(
    symbols: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start offset, its distinct n-grams and each position's index into them."""
    for start in range(0, len(symbols) - order + 1, CHUNK_SIZE):
        ngrams = sliding_window_view(
            symbols[start : start + CHUNK_SIZE + order - 1], order
        )
        encoded = pa.array(ngram_hashes(ngrams)).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        positions = np.empty(len(encoded.dictionary), np.intp)
        positions[ngram_indices] = np.arange(len(ngram_indices))
        yield start, ngrams[positions], ngram_indices


def is_padding(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that end in the padding between two texts."""
    return (ngrams[:, -2:] == _SPACE).all(axis=1)


def count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Return partial counts (``seen``) of each ``ngram`` by ``lang`` and ``fold``."""

    def count_group(texts: pa.Array, group_key: dict) -> Iterator[pa.RecordBatch]:
        for chunk in text_slices(texts, CHUNK_SIZE):
            for _, ngrams, ngram_indices in iter_ngram_chunks(
                text_symbols(texts[chunk], order)[0], order
            ):
                is_valid = ~is_padding(ngrams)
                ngram_strings = pa.array(
                    ngrams[is_valid].view(f"<U{order}").ravel(), pa.string()
                )
                columns = {
                    name: pa.repeat(value, len(ngram_strings))
                    for name, value in group_key.items()
                }
                yield pa.record_batch(
                    columns
                    | {
                        "ngram": ngram_strings,
                        "seen": np.bincount(ngram_indices)[is_valid],
                    }
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for table in coalesce_batches(batches, _COUNT_BATCH_BYTES):
            for group_key in table.group_by(["lang", "fold"]).aggregate([]).to_pylist():
                in_group = pc.and_(
                    *(pc.equal(table[name], value) for name, value in group_key.items())
                )
                yield from count_group(
                    table["text"].filter(in_group).combine_chunks(), group_key
                )

    return labelled_df.mapInArrow(
        count_partition, "lang string, fold long, ngram string, seen long"
    )
