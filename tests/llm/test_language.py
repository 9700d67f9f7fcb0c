"""Test language identification against held-out texts and a reference Kneser-Ney model."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.arrays import bounded_slices
from skyledger.llm.kneser_ney import COST_PER_BIT, ngram_costs
from skyledger.llm.language import (
    drop_unknown_languages,
    identify_languages,
    train_language_models,
)
from tests.llm.corpora import DOCUMENTS_SCHEMA, SYLLABLES, make_document, generate_text

ORDER = 3


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [6, 2, 1], k=count)
    return [
        make_document(n, generate_text(rng, rng.randint(4, 90), lang), lang)
        for n, lang in enumerate(langs)
    ]


TRAINING_DOCUMENTS = make_labelled_documents(1, 400)
TRAINING_DOCUMENTS += TRAINING_DOCUMENTS[:2]


@pytest.fixture(scope="module")
def models(frame):
    invalid_rows = [
        make_document(1, None, "xx"),
        make_document(2, "123", "xx"),
        make_document(None, "zzz", None),
    ]
    return train_language_models(
        frame(TRAINING_DOCUMENTS + invalid_rows, DOCUMENTS_SCHEMA), order=ORDER
    )


def identify_texts(frame, models, texts) -> dict:
    rows = identify_languages(
        frame([(text,) for text in texts], "text string"), models
    ).collect()
    return {row.text: row for row in rows}


def extract_ngrams(text: str) -> list[str]:
    padded = " " * (ORDER - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def reference_cross_entropy(text: str, lang: str) -> float:
    counts_by_order = [
        Counter(
            ngram
            for row in TRAINING_DOCUMENTS
            if row[2] == lang
            for ngram in extract_ngrams(row[1])
        )
    ]
    while len(counts_by_order) < ORDER:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    alphabet_size = (
        len(
            {
                ngram[-1]
                for row in TRAINING_DOCUMENTS
                for ngram in extract_ngrams(row[1])
            }
        )
        + 1
    )

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / alphabet_size
        counts = counts_by_order[len(ngram) - 1]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(counts[ngram] - discount, 0) + backoff_mass) / sum(successor_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_interpolated_kneser_ney(frame, models):
    texts = ["Karito, misu!", "GENBRÜ 12 lock", "ou", "xyz kari"]
    for text, row in identify_texts(frame, models, texts).items():
        entropy, lang = min(
            (reference_cross_entropy(text, lang), lang) for lang in SYLLABLES
        )
        assert (row.lang_pred, row.cross_entropy) == (lang, pytest.approx(entropy))


def test_identifies_and_accepts_held_out_texts(frame, models):
    rows = identify_languages(
        frame(make_labelled_documents(2, 300), DOCUMENTS_SCHEMA), models
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows) <= 1


def test_rejects_unknown_languages_and_texts_without_letters(frame, models):
    unknown_lang_texts = [
        "the quick brown fox jumps over the lazy dog",
        "съешь же ещё этих булок",
    ]
    non_alpha_texts = [None, "", " \n", "12 + 3 😀", "́"]
    rows = identify_texts(frame, models, unknown_lang_texts + non_alpha_texts)
    assert all(row.rejected for row in rows.values())
    assert all(rows[text].lang_pred in SYLLABLES for text in unknown_lang_texts)
    assert {(rows[text].lang_pred, rows[text].score) for text in non_alpha_texts} == {
        ("und", 0)
    }


def test_classifies_long_text_without_truncation(frame, models):
    rng = random.Random(3)
    text = (
        f"{generate_text(rng, 1000, 'ka')} " * 320
        + f"{generate_text(rng, 1000, 'br')} " * 600
    )
    assert identify_texts(frame, models, [text])[text].lang_pred == "br"


def test_overwrites_output_columns_and_preserves_others(frame, models):
    extra_columns = dict.fromkeys(
        ["score", "fit", "row", "has_letter", "a.b"], F.lit("mine")
    )
    row = identify_languages(
        frame([("kari",)], "text string").withColumns(extra_columns), models
    ).first()
    assert (row.lang_pred, row.fit, row.row, row.has_letter, row["a.b"]) == (
        "ka",
        *["mine"] * 4,
    )
    assert isinstance(row.score, float)


def test_results_are_independent_of_broadcast_and_shard_size(
    frame, models, monkeypatch
):
    texts = [row[1] for row in make_labelled_documents(4, 40)] + [
        "xyz 𐐷𐐷 kari",
        "ещё",
        "",
        None,
    ]
    expected = identify_texts(frame, models, texts)
    monkeypatch.setattr("skyledger.llm.kneser_ney._COSTS_PER_TASK", 2000)
    training_df = frame(TRAINING_DOCUMENTS, DOCUMENTS_SCHEMA)
    sharded_models = train_language_models(
        training_df, order=ORDER, broadcast_costs=150, shard_ngrams=100
    )
    assert (
        0 < sharded_models.characters.frequent[1].size <= 150
        and sharded_models.characters.grid > 1
    )
    assert (sharded_models.usual, sharded_models.tolerance) == (
        models.usual,
        models.tolerance,
    )
    assert identify_texts(frame, sharded_models, texts) == expected


def test_conditional_probabilities_sum_to_one(frame, models):
    symbols = {
        ngram[-1] for row in TRAINING_DOCUMENTS for ngram in extract_ngrams(row[1])
    } | {"?"}
    ngrams_df = frame(
        [(symbol, f"ka{symbol}") for symbol in symbols], "owner string, ngram string"
    )
    costs = np.array(
        [row.costs for row in ngram_costs(ngrams_df, models.characters).collect()]
    )
    assert np.exp2(-costs / COST_PER_BIT).sum(axis=0) == pytest.approx(
        [1] * len(SYLLABLES)
    )


def test_filter_drops_rejected_rows_and_fills_missing_languages(frame, models):
    text = generate_text(random.Random(5), 60, "ka")
    valid_rows = [
        make_document(1, text, None),
        make_document(1, text, "br"),
        make_document(None, text, None),
    ] * 2
    rejected_rows = [
        make_document(1, "съешь же ещё этих булок", "ka"),
        make_document(None, None, None),
    ]
    documents_df = frame(valid_rows + rejected_rows, DOCUMENTS_SCHEMA).withColumn(
        "rejected", F.lit("mine")
    )
    actual = (
        drop_unknown_languages(documents_df, models)
        .select("doc_id", "lang", "rejected")
        .collect()
    )
    assert Counter(actual) == {
        (1, "ka", "mine"): 2,
        (1, "br", "mine"): 2,
        (None, "ka", "mine"): 2,
    }


def test_breaks_ties_by_language_name(frame):
    same_text_df = frame(
        [make_document(1, "kari", "b"), make_document(2, "kari", "a")], DOCUMENTS_SCHEMA
    )
    row = identify_texts(frame, train_language_models(same_text_df), ["kari"])["kari"]
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_handles_empty_input_and_empty_training_set(frame, models):
    empty_df = frame([], DOCUMENTS_SCHEMA)
    assert identify_languages(empty_df, models).collect() == []
    rows = identify_texts(frame, train_language_models(empty_df), ["kari", None])
    assert {text: (row.lang_pred, row.rejected) for text, row in rows.items()} == {
        "kari": ("und", False),
        None: ("und", True),
    }


def test_worker_batch_size_is_bounded(spark, models, monkeypatch):
    def slice_with_batch_size_check(sizes, limit):
        if sizes.sum() > 4 * 2**20:
            raise MemoryError(f"A batch of {sizes.sum()} bytes")
        return bounded_slices(sizes, limit)

    monkeypatch.setattr(
        "skyledger.llm.kneser_ney.bounded_slices", slice_with_batch_size_check
    )
    text = generate_text(random.Random(6), 2000, "ka")[:5000]
    texts_df = spark.range(2000, numPartitions=1).select(
        F.concat(F.lit(text), "id").alias("text")
    )
    lang_counts_df = (
        identify_languages(texts_df, models, keep_text=False)
        .groupBy("lang_pred")
        .count()
    )
    assert lang_counts_df.collect() == [("ka", 2000)]
