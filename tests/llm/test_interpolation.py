"""Test deleted interpolation against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.interpolation import (
    fit_interpolated_model,
    maximise_likelihood,
    save_model,
    score_texts,
    score_with_saved_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_repr,
    split_lowercase_words,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, training boolean, score string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    phrases = [generate_text(rng, 5) for _ in range(60)]
    texts = [
        " ".join([*rng.choices(phrases, k=6), generate_text(rng, 9)])
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0], "never seen anywhere"]
    rows = [(n, text, n % 5 > 0, "clash") for n, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[1], None, None)]


@pytest.fixture(scope="module")
def model(frame, rows):
    return fit_interpolated_model(frame(rows, SCHEMA).repartition(3), F.col("training"))


def extract_trigrams(text):
    tokens = ["<s>", "<s>", *split_lowercase_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    ngrams = [
        gram[-size:]
        for text in texts
        for gram in extract_trigrams(text)
        for size in (1, 2, 3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def compute_bucket_and_estimates(trigram, ngram_counts, context_counts, vocab_size):
    ngrams = [
        trigram[-size:] for size in (1, 2, 3) if context_counts[trigram[-size:-1]]
    ]
    bucket = 64 * len(ngrams) + context_counts[ngrams[-1][:-1]].bit_length()
    return bucket, [
        1 / (vocab_size + 1),
        *(ngram_counts[gram] / context_counts[gram[:-1]] for gram in ngrams),
    ]


def test_scores_match_reference_implementation(rows, model):
    ngram_counts, context_counts = count_ngrams(
        text for _, text, training, _ in rows if training
    )
    total_tokens = context_counts[()]
    vocab_size = sum(len(gram) == 1 for gram in ngram_counts)
    scored = score_texts(model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    scored = {row.doc_id: row for row in scored}
    for doc_id, text, training, _ in rows:
        unigram_counts = [ngram_counts[gram[2:]] for gram in extract_trigrams(text)]
        base_score = sum(
            math.log10((c + 0.1) / (total_tokens + 0.1 * (vocab_size + 1)))
            for c in unigram_counts
        )
        estimates = (
            compute_bucket_and_estimates(g, ngram_counts, context_counts, vocab_size)
            for g in extract_trigrams(text)
        )
        score = sum(
            math.log10(model.weights[bucket, : len(p)] @ p) for bucket, p in estimates
        )
        n_known = np.count_nonzero(unigram_counts)
        assert scored[doc_id][1:5] == (
            not training,
            len(unigram_counts),
            n_known,
            total_tokens,
        )
        assert scored[doc_id][5:] == pytest.approx((base_score, score))


def test_weights_maximise_leave_one_out_likelihood(rows, model):
    texts = [text for _, text, training, _ in rows if training]
    ngram_counts, context_counts = count_ngrams(texts)
    estimates_by_bucket = defaultdict(list)
    vocab_size = model.corpus.totals.vocabulary
    for text in texts:
        remaining_counts = [
            total - held_out
            for total, held_out in zip(
                (ngram_counts, context_counts), count_ngrams([text])
            )
        ]
        for trigram in extract_trigrams(text):
            bucket, estimates = compute_bucket_and_estimates(
                trigram, *remaining_counts, vocab_size
            )
            estimates_by_bucket[bucket].append(estimates)
    for bucket, bucket_estimates in estimates_by_bucket.items():
        expected_weights = maximise_likelihood(
            np.array(bucket_estimates), np.ones(len(bucket_estimates))
        )
        assert model.weights[bucket, : len(expected_weights)] == pytest.approx(
            expected_weights, abs=0.1
        )
    assert model.weights.sum(axis=1) == pytest.approx(1)


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[0.5, 0.1], [0.3, 0.1], [0.2, 0.8]])
    token_counts = 1e6 * components @ [0.25, 0.75]
    assert maximise_likelihood(components, token_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_model_outperforms_baseline_on_held_out_texts(model):
    score, base_score = (
        score_texts(model)
        .filter("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert score > 0.8 * base_score


def test_counts_all_tokens_in_text_larger_than_shard(frame):
    rows = [(1, "abcdefghi " * 600_000 + "last", True, None), (2, "last", False, None)]
    model = fit_interpolated_model(
        frame(rows, SCHEMA).coalesce(1), F.col("training"), order=2
    )
    scored_df = score_texts(model).select("n_tokens", "n_known", "train_tokens")
    assert sorted(scored_df.collect()) == [(2, 2, 600_002), (600_002, 600_002, 600_002)]


@pytest.mark.parametrize("count", [0, 2])
def test_scores_are_zero_without_training_data(frame, count):
    documents_df = frame([(n, "a b", False, None) for n in range(count)], SCHEMA)
    scored_df = score_texts(fit_interpolated_model(documents_df, F.col("training")))
    assert sorted(scored_df.collect()) == [
        (n, True, 3, 0, 0, 0.0, 0.0) for n in range(count)
    ]


def test_saved_model_reproduces_scores(frame, rows, model, tmp_path):
    save_model(model, str(tmp_path))
    rescored_df = score_with_saved_model(frame(rows, SCHEMA), str(tmp_path)).filter(
        "held_out"
    )
    expected = sort_by_repr(score_texts(model).drop("held_out").collect())
    assert sort_by_repr(rescored_df.drop("held_out").collect()) == expected
    assert score_with_saved_model(frame([], SCHEMA), str(tmp_path)).collect() == []


def test_saved_empty_model_treats_all_tokens_as_unknown(frame, tmp_path):
    documents_df = frame([(1, "a b", False, None)], SCHEMA)
    save_model(
        fit_interpolated_model(documents_df, F.col("training"), order=1), str(tmp_path)
    )
    scored_df = score_with_saved_model(documents_df, str(tmp_path))
    assert scored_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
