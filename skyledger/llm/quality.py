"""A text quality classifier trained with positive-unlabelled (PU) learning.

There are no negative labels. The unlabelled set is a mixture of positives and negatives, so the
negative risk is the unlabelled risk minus the positives' contribution. Training minimises this
unbiased risk estimate with a non-negativity correction (Kiryo et al. 2017). The class prior, i.e.
the fraction of positives, is estimated first (Garg et al. 2021).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_features import FEATURES

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_PRIOR_BINS = 1000
_PRIOR_CONFIDENCE = 0.9

# Lower bound on the scaling factor, for features that are nearly constant among the positives.
_MIN_SPREAD = 0.02


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each feature's deviation above or below its median among positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix. The first column is the intercept."""
        scaled = np.arcsinh((features - self.centre) / self.spread)
        return np.hstack(
            [np.ones((len(scaled), 1)), scaled.clip(min=0), (-scaled).clip(min=0)]
        )


def _minimise_with_adam(gradient_fn, num_weights: int, num_rows: int) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L2 penalty scaled by ``1 / num_rows``."""
    weights, moment1, moment2 = np.zeros((3, num_weights))
    l2_penalty = (np.arange(num_weights) > 0) / num_rows
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + l2_penalty * weights
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive versus unlabelled rows."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = _sigmoid(-(positives @ weights)) @ positives / len(positives)
        return (
            _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_term
        )

    return _minimise_with_adam(gradient, positives.shape[1], len(positives))


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise ``prior * R+(P) + max(0, R-(U) - prior * R-(P))``.

    ``R+`` and ``R-`` are the mean logistic losses for positive and negative labels. A difference
    below zero indicates overfitting, so that step performs gradient ascent on it instead.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_grad = _sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
        negative_grad -= prior * _sigmoid(positive_logits) @ positives / len(positives)
        if negative_risk < 0:
            return -negative_grad
        return negative_grad - prior * _sigmoid(-positive_logits) @ positives / len(
            positives
        )

    return _minimise_with_adam(gradient, positives.shape[1], len(positives))


def _sample_features(df: DataFrame, id_col: str, sample_size: int) -> np.ndarray:
    """Return the feature matrix of up to ``sample_size`` rows, taking those with the lowest hashes."""
    sample_key = F.pmod(F.xxhash64(id_col, "features"), 2**40) / 2**40
    candidates = df.filter(sample_key * df.count() < 1.1 * sample_size + 100)
    sample = (
        candidates.orderBy(sample_key, "features")
        .select("features")
        .limit(sample_size)
        .toArrow()
    )
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )


def _estimate_prior(
    positives: DataFrame, unlabelled: DataFrame, baseline_model: QualityModel
) -> float:
    """Estimate the class prior over all rows using best bin estimation.

    Above a score threshold that only positives reach, the ratio of the unlabelled to the positive
    tail fraction equals the prior. The threshold with the lowest upper confidence bound is used.
    """
    score_bin = F.floor(quality_score(baseline_model, F.col("features")) * _PRIOR_BINS)
    tails, uncertainty = [], 0.0
    for df in (positives, unlabelled):
        bins, counts = np.array(df.groupBy(score_bin).count().collect()).T
        tails.append(
            np.cumsum(np.bincount(bins, counts, _PRIOR_BINS + 1)[::-1]) / counts.sum()
        )
        uncertainty += np.sqrt(np.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * counts.sum()))
    positive_tail, unlabelled_tail = (tail[tails[0] > 0] for tail in tails)
    best_bin = np.argmin((unlabelled_tail + uncertainty) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 1 / _PRIOR_BINS, 1)
    )


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    id_col: str = "doc_id",
    prior: float | None = None,
    sample_rows: int = 30_000,
) -> QualityModel:
    """Fit a model on two DataFrames with an id and a ``features`` column from ``text_features``.

    Weights are fitted on a deterministic hash-based sample of up to ``sample_rows`` rows from each
    input. If ``prior`` is not given, it is estimated over all rows. Rows are not deduplicated, ids
    may be null, and other columns are ignored. If either input is empty, returns an untrained
    model that scores every text 0.5.
    """
    x_positive, x_unlabelled = (
        _sample_features(df, id_col, sample_rows) for df in (positives, unlabelled)
    )
    num_features = len(FEATURES)
    model = QualityModel(
        np.zeros(num_features),
        np.ones(num_features),
        np.zeros(2 * num_features + 1),
        0.5,
    )
    if not len(x_positive) or not len(x_unlabelled):
        return model
    p05, median, p95 = np.quantile(x_positive, [0.05, 0.5, 0.95], axis=0)
    model = replace(model, centre=median, spread=np.maximum(p95 - p05, _MIN_SPREAD))
    x_positive = model.basis(x_positive)
    x_unlabelled = model.basis(x_unlabelled)
    if prior is None:
        baseline_model = replace(
            model, weights=_fit_logistic_regression(x_positive, x_unlabelled)
        )
        prior = _estimate_prior(positives, unlabelled, baseline_model)
    return replace(
        model, weights=minimise_pu_risk(x_positive, x_unlabelled, prior), prior=prior
    )


def quality_score(model: QualityModel, features: Column) -> Column:
    """Return the probability that a text is high quality, given its ``text_features``."""

    @F.arrow_udf("double")
    def score(feature_vectors: pa.Array) -> pa.Array:
        design_matrix = model.basis(
            feature_vectors.flatten().to_numpy().reshape(-1, len(FEATURES))
        )
        return pa.array(_sigmoid((design_matrix * model.weights).sum(axis=1)))

    return score(features)
