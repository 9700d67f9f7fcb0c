"""Test positive-unlabelled learning on held-out texts, using corrupted texts as negatives."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.quality import fit_quality_model, minimise_pu_risk, quality_score
from skyledger.llm.text_features import FEATURES, text_features
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, generate_text

GOOD_FRACTION = 0.7
CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join([words[0]] * len(words)),
    lambda words: "\n".join([" ".join(words[:6])] * 12),
)


@pytest.fixture(scope="module")
def measured(frame):
    def build_features_df(rows):
        texts_df = frame(rows, "doc_id bigint, text string, is_good boolean")
        return texts_df.withColumns(
            {"features": text_features(F.col("text")), "count": F.lit("x")}
        )

    return build_features_df


def generate_web_corpus(seed: int, count: int, good_fraction: float = GOOD_FRACTION):
    rng = random.Random(seed)
    for doc_id in range(count):
        text = generate_text(rng, rng.randint(20, 120), rng.choice(list(SYLLABLES)))
        is_good = doc_id < good_fraction * count
        yield doc_id, (
            text if is_good else rng.choice(CORRUPTIONS)(text.split())
        ), is_good


@pytest.fixture(scope="module")
def model(measured):
    edge_cases = [(None, text, None) for text in EDGE_CASE_TEXTS] * 2
    positives_df = measured(list(generate_web_corpus(1, 600, 1)))
    unlabelled_df = measured([*generate_web_corpus(2, 1500), *edge_cases])
    return fit_quality_model(
        positives_df.cache(), unlabelled_df.cache(), sample_rows=1000
    )


def test_estimates_prior_and_classifies_held_out_texts(measured, model):
    assert model.prior == pytest.approx(GOOD_FRACTION, abs=0.05)
    scored_df = measured(list(generate_web_corpus(3, 500))).select(
        "is_good", quality_score(model, F.col("features"))
    )
    assert (
        np.mean([is_good == (score >= 0.5) for is_good, score in scored_df.collect()])
        >= 0.98
    )


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    positives, unlabelled = np.split(np.eye(60), [20])
    weights = minimise_pu_risk(10 * positives, 10 * unlabelled, prior=0.5)
    loss_on_positives, loss_on_unlabelled = (
        np.logaddexp(0, 10 * x @ weights).mean() for x in (positives, unlabelled)
    )
    assert loss_on_unlabelled - 0.5 * loss_on_positives > -0.05


def test_features_cover_full_text_and_ignore_adjacent_rows(measured):
    text = "go go go go.\nAB 12%\nAB 12%"
    features_df = measured(
        [(0, "go go", None), (1, text, None), (2, "12% " * 400_000 + "a", None)]
    )
    _, short_features, long_features = (
        dict(zip(FEATURES, row.features)) for row in features_df.coalesce(1).collect()
    )
    char_counts = {
        "letters": 8,
        "capitals": 4,
        "digits": 4,
        "spaces": 5,
        "line_breaks": 2,
    }
    word_counts = {
        "short_words": 8,
        "plain_words": 5,
        "commonest_word": 2,
        "stutters": 2,
    }
    assert short_features == pytest.approx(
        {
            name: count / 26
            for name, count in (char_counts | {"stops": 1, "symbols": 2}).items()
        }
        | {
            name: count / 8
            for name, count in (word_counts | {"repeated_words": 4}).items()
        }
        | {"log_words": math.log(9), "log_word_length": math.log(26 / 8)}
        | {"repeated_trigrams": 0, "repeated_lines": 1 / 3}
    )
    assert long_features["letters"] > 0 and long_features["repeated_trigrams"] > 0.99


def test_scores_edge_cases_and_treats_null_as_empty_text(measured, model):
    features_df = measured([(1, text, None) for text in EDGE_CASE_TEXTS])
    scores = dict(
        features_df.select("text", quality_score(model, F.col("features"))).collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]


def test_score_is_one_half_without_positives(measured):
    features_df = measured([(1, None, None)])
    model = fit_quality_model(measured([]), features_df)
    assert features_df.select(quality_score(model, F.col("features"))).collect() == [
        (0.5,)
    ]
