"""Weighted mixing of data sources in fixed-length blocks of words.

Each source's documents are concatenated and split into fixed-length blocks. For every output
shard, a multinomial draw determines how many slots each source fills. A source's slots are
numbered consecutively, a pseudorandom permutation maps each number to a block index, and blocks
are joined on that index. There is no global sort, and sources can be of any size.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.evaluation import once
from skyledger.llm.arrays import expand_ranges, splitmix64
from skyledger.llm.balanced import (
    hash_bucket,
    deduplicate_by_identity,
    with_exclusive_prefix_sum,
)
from skyledger.llm.words import WORD_PATTERN, text_or_empty, word_count
from skyledger.scratch import materialize

# Every source needs a weight and every task holds the full source table, so exceeding this limit
# raises an error.
MAX_SOURCES = 100_000

# Maximum number of independently sampled runs of shards.
_RUNS = 4096
_SLOTS_PER_TASK = 2**20
_FEISTEL_ROUNDS = 4

# Weights by source name, or a function from the sorted names to their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def allocate_capped_targets(
    caps: np.ndarray, weights: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, iteratively redistributing any amount that exceeds a cap."""
    is_capped = np.zeros(len(caps), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        shares = (
            (total - caps[is_capped].sum()) * weights / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, shares)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def allocate_slots(
    rng: np.random.Generator, remaining: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the per-source slot counts for successive batches of ``batch_size`` slots.

    Each draw is multinomial, weighted by the slots each source has ``remaining``. Placement is
    random, but each source's counts sum to exactly its quota.
    """
    while remaining.any():
        counts = np.zeros_like(remaining)
        while unfilled := min(batch_size, remaining.sum()) - counts.sum():
            available = remaining - counts
            counts += np.minimum(
                rng.multinomial(unfilled, available / available.sum()), available
            )
        yield counts
        remaining = remaining - counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over a power-of-four domain, cycle-walking until the result is in range.
    Out-of-range indices are returned unchanged.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        shift = half_bits[pending]
        mask = (1 << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_idx) + right) & mask
            )
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class _Schedule:
    """Assignment of blocks to slots, given per-source ``sizes`` and ``quotas`` in words."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def _blocks(self, num_words: np.ndarray) -> np.ndarray:
        return -(-num_words // self.block_words)

    def _shard(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the slot assignments for one shard.

        Each ``epoch`` (pass over a source) ends with the source's partial block, if any. The block
        that reaches the quota is truncated.
        """
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(
            expand_ranges(offsets, counts), self._blocks(sizes)
        )
        keys = splitmix64(
            splitmix64((sources << 32 | epochs).astype(np.uint64))
            + np.uint64(self.seed)
        )
        epoch_words = np.minimum(sizes, self.quotas[sources] - epochs * sizes)
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self.seed, 2, shard]).permutation(
                    len(sources)
                ),
                "source_index": sources,
                "epoch": epochs,
                "block": permute_indices(positions, sizes // self.block_words, keys),
                "words": np.minimum(
                    self.block_words, epoch_words - positions * self.block_words
                ),
            }
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Allocate slots to runs of shards, then to the shards within each run.

        The run-level allocation is deterministic, so every task can recompute it independently.
        """
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        slot_quotas = epochs * self._blocks(self.sizes) + self._blocks(remainder)
        shards_per_run = int(slot_quotas.sum()) // (self.shard_blocks * _RUNS) + 1
        num_tasks = min(int(slot_quotas.sum()) // _SLOTS_PER_TASK + 1, _RUNS)

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_ids = {
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            }
            rng = np.random.default_rng([self.seed, 0])
            offsets = np.zeros_like(slot_quotas)
            for run, run_counts in enumerate(
                allocate_slots(rng, slot_quotas, shards_per_run * self.shard_blocks)
            ):
                if run % num_tasks not in task_ids:
                    offsets = offsets + run_counts
                    continue
                run_rng = np.random.default_rng([self.seed, 1, run])
                shard_counts = allocate_slots(run_rng, run_counts, self.shard_blocks)
                for shard, counts in enumerate(
                    shard_counts, start=run * shards_per_run
                ):
                    yield self._shard(shard, offsets, counts)
                    offsets = offsets + counts

        schema = "shard long, slot long, source_index long, epoch long, block long, words long"
        return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            generate_slots, schema
        )


@dataclass(frozen=True)
class Mixture:
    """A planned mixture that can be read as usage statistics, blocks or documents.

    ``placed`` holds each document's position within its source. Each row of ``fragments`` maps
    ``length`` words of a document, from word ``start``, to ``offset`` in a shard slot's block.
    """

    documents: DataFrame
    id_col: str
    text_col: str
    identity: Column
    placed: DataFrame
    fragments: DataFrame


def _build_source_table(
    sizes_df: DataFrame, weights: Weights, total_words: int | None, max_repeats: int
) -> pa.Table:
    source_stats = (
        sizes_df.groupBy("identity.source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"A mix cannot have more than {MAX_SOURCES} sources")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, row_counts = (
        [row[index] for row in source_stats] for index in range(3)
    )
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    source_weights = np.array(source_weights, float)
    sizes = np.array(sizes, np.int64)
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative")
    targets = allocate_capped_targets(
        max_repeats * sizes,
        source_weights,
        sizes.sum() if total_words is None else total_words,
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_index": np.arange(len(names)),
            "source_size": sizes,
            "source_rows": np.array(row_counts, np.int64),
            "target": targets,
        }
    )


def _build_fragments(
    positions_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("size")
    block_bounds = (
        F.call_function("div", pos, F.lit(block_words))
        for pos in (doc_start, doc_end - 1)
    )
    block_start = F.col("block") * block_words
    fragment_start = F.greatest(doc_start, block_start)
    # Force a sort-merge join: Spark would estimate the size of the slots from the few rows they
    # are generated from, and broadcast them.
    return (
        positions_df.filter(F.col("size") > 0)
        .withColumn("block", F.explode(F.sequence(*block_bounds)))
        .join(slots_df.hint("merge"), ["source_index", "block"])
        .select(
            *("shard", "slot", "source", "epoch", "number", "identity", "size"),
            (fragment_start - block_start).alias("offset"),
            (fragment_start - doc_start).alias("start"),
            (F.least(doc_end, block_start + F.col("words")) - fragment_start).alias(
                "length"
            ),
        )
        .filter(F.col("length") > 0)
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Plan a mixture of ``total_words`` words, which defaults to the corpus word count.

    Each source is capped at ``max_repeats`` epochs, and any shortfall is redistributed to the other
    sources by weight. Each source meets its target to the nearest word, and its blocks are sampled
    without replacement within an epoch. The result depends on the rows and the seed, not on
    partitioning.

    Sources are sorted by code point, and null counts as a source that sorts last. Sources without
    a weight contribute nothing. Null and blank texts have no words and are never sampled, and long
    texts span multiple blocks. Duplicate rows and null ids are treated as ordinary documents.
    """
    spark = documents.sparkSession
    text = text_or_empty(text_col)
    source = F.col(source_col).cast("string").alias("source")
    identity = F.struct(
        F.col(id_col).alias("id"), source, F.xxhash64(text).alias("content")
    )
    sizes_df = documents.select(
        identity.alias("identity"), word_count(text).alias("size")
    )
    sizes_df = materialize(sizes_df)
    sources = _build_source_table(sizes_df, weights, total_words, max_repeats)

    join_condition = F.col("identity.source").eqNullSafe(F.col("source"))
    joined_df = sizes_df.join(
        F.broadcast(spark.createDataFrame(sources.drop("source_rows"))), join_condition
    )
    shuffle_key = F.xxhash64(F.lit(seed), "identity")
    bucket = hash_bucket(
        shuffle_key, max(sources["source_rows"].to_pylist(), default=0)
    )
    sort_keys = [shuffle_key, "identity"]
    positions_df = with_exclusive_prefix_sum(
        joined_df, "first", F.col("size"), "source_index", bucket, sort_keys
    )
    positions_df = materialize(
        positions_df.withColumn("number", F.monotonically_increasing_id())
    )

    quotas = np.rint(sources["target"].to_numpy()).astype(np.int64)
    schedule = _Schedule(
        sources["source_size"].to_numpy(), quotas, block_words, shard_blocks, seed
    )
    fragments_df = _build_fragments(positions_df, schedule.slots(spark), block_words)
    return Mixture(documents, id_col, text_col, identity, positions_df, fragments_df)


def document_usage(mixture: Mixture) -> DataFrame:
    """Return each document's ``size`` and words ``taken``, and its source's size and ``target``."""
    usage_df = mixture.fragments.groupBy("number").agg(F.sum("length").alias("taken"))
    return mixture.placed.join(usage_df, "number", "left").select(
        F.col("identity.id").alias(mixture.id_col),
        *("size", "source_size", "target"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
    )


def _fragments_by_document(mixture: Mixture, *fields: str) -> DataFrame:
    """Return the ``row`` and sorted ``fragments``, with ``fields``, per document and epoch."""
    fragments = F.array_sort(F.collect_list(F.struct("start", "length", *fields)))
    grouped = mixture.fragments.groupBy("identity", "number", "epoch", "size")
    deduplicated_df = deduplicate_by_identity(mixture.documents, mixture.identity)
    return grouped.agg(fragments.alias("fragments")).join(deduplicated_df, "identity")


def mixed_blocks(mixture: Mixture) -> DataFrame:
    """Return the training blocks: the ``source`` and ``words`` for each ``shard`` and ``slot``."""
    words = F.regexp_extract_all(F.col("row")[mixture.text_col], F.lit(WORD_PATTERN), 0)
    fragment_words = F.slice(
        "words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    )
    sorted_fragments = F.array_sort(
        F.collect_list(F.struct("offset", fragment_words.alias("words")))
    )
    return (
        _fragments_by_document(mixture, "shard", "slot", "offset")
        .select("identity.source", "fragments", once(words).alias("words"))
        .select("source", "words", F.inline("fragments"))
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(sorted_fragments["words"]).alias("words"))
    )


def _extract_excerpt(text: str, fragments: list[dict]) -> str:
    word_spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    starts = {fragment["start"] for fragment in fragments}
    ends = {fragment["start"] + fragment["length"] for fragment in fragments}
    merged_ranges = zip(sorted(starts - ends), sorted(ends - starts))
    return "\n".join(
        text[word_spans[start][0] : word_spans[end - 1][1]]
        for start, end in merged_ranges
    )


def mixed_documents(mixture: Mixture) -> DataFrame:
    """Return the sampled documents with all their columns, one row per document and epoch.

    Fully sampled documents are unchanged. For partially sampled ones, the text is the sampled
    spans joined by newlines. A document sampled twice appears twice with the same id.
    """

    @F.arrow_udf("string")
    def extract_excerpts(texts: pa.Array, fragments: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), fragments)
        return pa.array(
            [text and _extract_excerpt(text, spans.as_py()) for text, spans in rows],
            pa.string(),
        )

    text = F.col("row")[mixture.text_col]
    fragments = F.col("fragments")
    is_partial = (
        F.aggregate(
            fragments["length"], F.col("size"), lambda acc, length: acc - length
        )
        > 0
    )
    sampled_text = F.coalesce(
        extract_excerpts(F.when(is_partial, text), fragments), text
    )
    updated_row = (
        F.col("row").withField(f"`{mixture.text_col}`", sampled_text).alias("row")
    )
    return _fragments_by_document(mixture).select(updated_row).select("row.*")
