"""Tokenize texts and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    expand_ranges,
    from_binary_array,
    lengths_to_offsets,
    release_memory,
    to_binary_array,
)
from skyledger.llm.words import split_words, text_or_empty, text_slices

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 6 * 2**20
_ENCODE_BYTES = 2**14
_REMEMBERED_BYTES = 48 * 2**20
_PROBE_TEXT = " It's 12 o'clock,  Zoë.\n\tStill   here? "


class _TextEncoder:
    """Encodes each text by passing it to the tokenizer in full."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for chunk in text_slices(texts, _ENCODE_BYTES):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(lengths)


class _WordEncoder:
    """Encodes word by word with a cache, so only the few cache misses reach the tokenizer."""

    def __init__(self, definition: str):
        self._encoder = _TextEncoder(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        packed_ids = self._ids_of(encoded.dictionary.cast(pa.string())).take(
            encoded.indices
        )
        word_offsets = lengths_to_offsets(pc.binary_length(packed_ids).to_numpy())
        return (
            from_binary_array(packed_ids, ID_TYPE),
            word_offsets[lengths_to_offsets(counts)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding and caching any misses.

        A full cache evicts its newer half, because frequent words tend to be seen early.
        """
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, to_binary_array(*self._encoder.encode(new_words))]
        )
        return self._ids.take(cache_indices)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = expand_ranges(np.zeros(len(piece_counts), np.int64), piece_counts)
    bounds = np.append(offsets[doc_indices] + piece_indices * max_length, len(ids))
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``max_length`` tokens.

    Each output row has the document id, the zero-based ``piece`` index, the piece's ``start`` and
    ``length`` in tokens, and its token ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text produces one piece containing only ``end_id``. Duplicate rows and null ids are
    encoded like any other row. Other columns are ignored. ``tokenizer_file`` is a ``tokenizers``
    JSON file and only needs to exist on the driver.

    ``by_word`` is several times faster because each worker caches token ids per word. It requires
    a tokenizer that splits on whitespace and discards it; a ``ValueError`` is raised if a probe
    text shows otherwise.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_type = _WordEncoder if by_word else _TextEncoder
    if by_word:
        encode = _TextEncoder(definition).encode
        if not np.array_equal(
            encode(pa.array([_PROBE_TEXT]))[0], encode(pa.array(_PROBE_TEXT.split()))[0]
        ):
            raise ValueError(
                "This tokenizer reads white space, so it cannot encode word by word"
            )
    # Workers cache broadcast values across tasks, so an encoder stored in this one is reused.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = encoder_type(broadcast.value["definition"])
        for batch in batches:
            release_memory()
            for chunk in text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = broadcast.value["encoder"].encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["id"][chunk],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    max_length,
                )

    texts = documents.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)
