"""Language-agnostic text statistics for distinguishing prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_offsets, splitmix64
from skyledger.llm.words import code_points, split_words, text_slices

CHARACTER_KINDS = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "line_breaks",
    "stops",
    "symbols",
)
FEATURES = (
    *CHARACTER_KINDS,
    "log_words",
    "log_word_length",
    "short_words",
    "plain_words",
    "commonest_word",
    "stutters",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)

# Punctuation that ends a sentence or clause in prose.
_PUNCTUATION = ".,;:?。、，।،"
_SHORT_WORD_LENGTH = 3


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capitals" if category == "Lu" else "letters"
    if character.isspace():
        return "line_breaks" if character == "\n" else "spaces"
    return (
        "digits"
        if category[0] == "N"
        else "stops" if character in _PUNCTUATION else "symbols"
    )


def _character_counts(texts: pa.Array) -> np.ndarray:
    codes = code_points("".join(texts.to_pylist()))
    kind_by_code = np.bincount(codes)
    for code in np.flatnonzero(kind_by_code):
        kind_by_code[code] = CHARACTER_KINDS.index(_classify_character(chr(code)))
    num_kinds = len(CHARACTER_KINDS)
    bins = (
        np.repeat(np.arange(len(texts)) * num_kinds, pc.utf8_length(texts))
        + kind_by_code[codes]
    )
    return np.bincount(bins, minlength=len(texts) * num_kinds).reshape(-1, num_kinds)


def _repetition_counts(
    text_indices: np.ndarray, items: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeated items, in total and for its most frequent item.

    The first occurrence of an item is not counted.
    """
    repeats, max_repeats = np.zeros((2, num_texts), np.int64)
    if len(items):
        index_bits = num_texts.bit_length()
        keys = (
            text_indices.astype(np.uint64) << (64 - index_bits)
            | splitmix64(items) >> index_bits
        )
        keys.sort()
        bounds = run_offsets(keys)
        np.add.at(repeats, text_indices[bounds[:-1]], np.diff(bounds) - 1)
        np.maximum.at(max_repeats, text_indices[bounds[:-1]], np.diff(bounds) - 1)
    return repeats, max_repeats


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _repeated_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.not_equal(lines.flatten(), "")
    text_indices = pc.list_parent_indices(lines).filter(is_nonempty).to_numpy()
    repeats, _ = _repetition_counts(
        text_indices,
        _dictionary_encode(lines.flatten().filter(is_nonempty)),
        len(texts),
    )
    return repeats / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)


def _compute_features(texts: pa.Array) -> np.ndarray:
    char_counts = _character_counts(texts)
    lengths = np.maximum(char_counts.sum(axis=1), 1)
    words, word_counts = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    word_ids = _dictionary_encode(words)

    def count_per_text(mask) -> np.ndarray:
        return np.bincount(text_indices[np.flatnonzero(mask)], minlength=len(texts))

    trigrams = splitmix64(splitmix64(word_ids[:-2] + 1) + word_ids[1:-1]) + word_ids[2:]
    same_text = text_indices[:-2] == text_indices[2:]
    repeats, max_repeats = _repetition_counts(text_indices, word_ids, len(texts))
    word_stats = {
        "short_words": count_per_text(
            pc.utf8_length(words).to_numpy() <= _SHORT_WORD_LENGTH
        ),
        "plain_words": count_per_text(
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        ),
        "commonest_word": max_repeats,
        "stutters": count_per_text(
            (word_ids[1:] == word_ids[:-1]) & (text_indices[1:] == text_indices[:-1])
        ),
        "repeated_words": repeats,
        "repeated_trigrams": _repetition_counts(
            text_indices[2:][same_text], trigrams[same_text], len(texts)
        )[0],
    }
    features = {
        **dict(zip(CHARACTER_KINDS, char_counts.T / lengths)),
        **{
            name: values / np.maximum(word_counts, 1)
            for name, values in word_stats.items()
        },
        "log_words": np.log1p(word_counts),
        "log_word_length": np.log(lengths / np.maximum(word_counts, 1)),
        "repeated_lines": _repeated_line_ratio(texts),
    }
    return np.column_stack([features[name] for name in FEATURES])


def text_features(text: Column) -> Column:
    """Compute the ``FEATURES`` of a full text as an array. Null and empty texts give all zeros.

    Apart from the two log features, each is a fraction of the text's characters, words or lines.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_compute_features(texts[chunk]) for chunk in text_slices(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return features(F.coalesce(text, F.lit("")))
