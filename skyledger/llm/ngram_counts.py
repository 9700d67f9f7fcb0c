"""Corpus-wide word n-gram counts, mapped back to the token positions where the n-grams occur.

Texts are read once into shards of about a million tokens. Each shard's distinct n-grams, as 64-bit
hashes with local counts, are shuffled by hash range. The task for each range sums the counts across
shards and returns the totals in request order. Each n-gram is therefore shuffled once per shard
regardless of its frequency, and no count table is broadcast. All n-grams for a (shard, range) pair
are packed into a single row to amortise the per-row overhead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_single_row_list,
    from_binary_array,
    decode_varints,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    to_binary_array,
    encode_varints,
)
from skyledger.llm.balanced import get_shuffle_partitions
from skyledger.llm.words import split_words, text_slices
from skyledger.scratch import materialize, eager_shuffle_cleanup

_SHARD_BYTES = 5 * 2**20
_RANGE_TOKENS = 2**19

COUNT_TABLE_SCHEMA = "range long, hashes binary, counts binary, size int"

# Words never contain whitespace, so these sentinels cannot clash with a real word.
_START, _END = (
    np.uint64(xxhash.xxh64_intdigest(marker)) for marker in (b" start", b" end")
)


class Shard:
    """A batch of whole texts as a flat array of token hashes, with an end token after each text."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.ids = row["ids"][0].values
        self.is_training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        word_hashes = from_binary_array(row["vocabulary"], np.uint64)[
            decode_varints(row["words"])
        ]
        self._tokens = np.insert(word_hashes, np.cumsum(self.lengths - 1), _END)

    def preceding(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one position within each text, using ``fill_value`` at text starts."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        hashes = self._tokens
        for _ in range(size - 1):
            hashes = splitmix64(self.preceding(hashes, _START)) ^ self._tokens
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class Occurrences:
    """The index (``which``) and training ``count`` of the n-gram ending at each shard position."""

    which: np.ndarray
    count: np.ndarray


@dataclass(frozen=True)
class Totals:
    """The number of texts, tokens and distinct tokens in the training set."""

    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized shards and the training counts of their n-grams of up to ``order`` tokens."""

    shards: DataFrame
    answers: DataFrame
    order: int
    ranges: int
    totals: Totals

    def map_shards(
        self, func: Callable[[Shard, list[Occurrences]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and its occurrences, ordered by ascending n-gram size."""
        sizes = range(1, self.order + 1)

        def process_shard(row: pa.Table, responses: pa.Table) -> pa.Table:
            shard = Shard(row)
            responses = responses.sort_by("range")
            occurrences = []
            for size in sizes:
                encoded_counts = responses["counts"].filter(
                    pc.equal(responses["size"], size)
                )
                _, inverse = shard.ngrams(size)
                occurrences.append(
                    Occurrences(inverse, decode_varints(encoded_counts)[inverse])
                )
            return func(shard, occurrences)

        responses_by_shard = self.answers.groupBy("asker")
        return (
            self.shards.groupBy("shard")
            .cogroup(responses_by_shard)
            .applyInArrow(process_shard, schema)
        )


def _to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _SHARD_BYTES):
            rows = batch[chunk]
            words, word_counts = split_words(pc.ascii_lower(rows["text"]))
            encoded = words.dictionary_encode()
            vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
            )
            yield pa.record_batch(
                {
                    "ids": to_single_row_list(rows["id"]),
                    "training": to_single_row_list(rows["training"]),
                    "lengths": to_single_row_list(pa.array(word_counts + 1)),
                    "vocabulary": [hashes.tobytes()],
                    "words": encode_varints(
                        encoded.indices.to_numpy(), np.array([0, len(words)])
                    ),
                }
            )


def _build_count_requests(shards: DataFrame, size: int, num_ranges: int) -> DataFrame:
    """Build one row per shard and hash range, with its n-gram hashes and local training counts."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            shard = Shard(row)
            hashes, inverse = shard.ngrams(size)
            training_indices = inverse[np.repeat(shard.is_training, shard.lengths)]
            range_ids = ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)
            offsets = run_offsets(range_ids)
            yield pa.record_batch(
                {
                    "asker": pa.repeat(row["shard"][0], len(offsets) - 1),
                    "range": range_ids[offsets[:-1]],
                    "hashes": to_binary_array(hashes, offsets),
                    "counts": encode_varints(
                        np.bincount(training_indices, minlength=len(hashes)), offsets
                    ),
                }
            )

    return shards.mapInArrow(
        build_requests, "asker long, range long, hashes binary, counts binary"
    )


def _sum_counts_by_hash(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one range's distinct hashes, their total counts, and each requested hash's index."""
    hashes, inverse = np.unique(
        from_binary_array(questions["hashes"], np.uint64), return_inverse=True
    )
    totals = np.bincount(inverse, decode_varints(questions["counts"])).astype(np.int64)
    return hashes, totals, inverse


def _resolve_range_counts(questions: pa.Table) -> pa.Table:
    """Sum one range's counts. ``seen`` in the first row is the number of distinct training n-grams."""
    _, totals, inverse = _sum_counts_by_hash(questions)
    offsets = lengths_to_offsets(pc.binary_length(questions["hashes"]).to_numpy() // 8)
    seen_counts = np.zeros(len(questions), np.int64)
    seen_counts[0] = np.count_nonzero(totals)
    response_cols = {
        "counts": encode_varints(totals[inverse], offsets),
        "seen": seen_counts,
    }
    return pa.table(
        {"asker": questions["asker"], "range": questions["range"], **response_cols}
    )


def _resolve_count_requests(questions: DataFrame, size: int) -> DataFrame:
    """Return total counts per request. Rows with a null ``asker`` only contribute to the totals."""
    with eager_shuffle_cleanup(questions.sparkSession):
        by_range = questions.groupBy("range")
        responses = by_range.applyInArrow(
            _resolve_range_counts, "asker long, range long, counts binary, seen long"
        )
        return materialize(
            responses.dropna(subset="asker").withColumn("size", F.lit(size))
        )


def _materialize_shards(texts: DataFrame) -> DataFrame:
    schema = (
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, training array<boolean>, "
        "lengths array<long>, vocabulary binary, words binary"
    )
    shards = texts.mapInArrow(_to_shards, schema)
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()))


def count_ngrams(texts: DataFrame, order: int) -> CountedCorpus:
    """Count n-grams in the rows of ``texts`` (``id``, ``training``, ``text``) flagged ``training``.

    Only ASCII letters are lowercased. N-gram sizes are counted sequentially so that only one
    large shuffle is on disk at a time.
    """
    shards = _materialize_shards(texts)
    stats = shards.select(F.inline(F.arrays_zip("training", "lengths"))).agg(
        F.sum("lengths"),
        F.count_if("training"),
        F.sum(F.when(F.col("training"), F.col("lengths"))),
    )
    total_tokens, training_texts, training_tokens = (
        value or 0 for value in stats.first()
    )

    num_ranges = max(4 * get_shuffle_partitions(texts), total_tokens // _RANGE_TOKENS)
    responses = [
        _resolve_count_requests(_build_count_requests(shards, size, num_ranges), size)
        for size in range(1, order + 1)
    ]
    totals = Totals(
        training_texts, training_tokens, responses[0].agg(F.sum("seen")).first()[0] or 0
    )
    return CountedCorpus(
        shards, reduce(DataFrame.unionByName, responses), order, num_ranges, totals
    )


def build_count_table(corpus: CountedCorpus) -> DataFrame:
    """Return only the training counts, as one ``COUNT_TABLE_SCHEMA`` row per size and hash range."""

    def aggregate_range(questions: pa.Table) -> pa.Table:
        hashes, totals, _ = _sum_counts_by_hash(questions)
        nonzero_indices = np.flatnonzero(totals)
        offsets = np.array([0, len(nonzero_indices)])
        row = {
            "range": questions["range"][:1],
            "hashes": to_binary_array(hashes[nonzero_indices], offsets),
            "counts": encode_varints(totals[nonzero_indices], offsets),
            "size": questions["size"][:1],
        }
        return pa.table(row)

    requests = (
        _build_count_requests(corpus.shards, size, corpus.ranges).withColumn(
            "size", F.lit(size)
        )
        for size in range(1, corpus.order + 1)
    )
    by_range = reduce(DataFrame.union, requests).groupBy("size", "range")
    return by_range.applyInArrow(aggregate_range, COUNT_TABLE_SCHEMA).filter(
        F.length("hashes") > 0
    )


def look_up_ngrams(
    texts: DataFrame,
    count_table: DataFrame,
    order: int,
    num_ranges: int,
    totals: Totals,
) -> CountedCorpus:
    """Look up n-gram counts for ``texts`` (``id``, ``text``) in a ``build_count_table`` result."""
    shards = _materialize_shards(texts.withColumn("training", F.lit(False)))
    responses = []
    for size in range(1, order + 1):
        stored_counts = count_table.filter(F.col("size") == size).drop("size")
        requests = _build_count_requests(shards, size, num_ranges).unionByName(
            stored_counts, allowMissingColumns=True
        )
        responses.append(_resolve_count_requests(requests, size))
    return CountedCorpus(
        shards, reduce(DataFrame.unionByName, responses), order, num_ranges, totals
    )
