"""Language identification with interpolated Kneser-Ney character models.

Each text is assigned the language with the lowest per-character cross-entropy, and is rejected if
that cross-entropy exceeds a threshold calibrated on held-out texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import lookup, once
from skyledger.llm.kneser_ney import (
    COST_PER_BIT,
    CharacterModels,
    fit_character_models,
    text_costs,
)
from skyledger.llm.words import text_or_empty
from skyledger.scratch import materialize, stored

UNDETERMINED = "und"

# One in every N labelled texts is held out to calibrate the rejection threshold.
_HOLDOUT_EVERY = 10

# Number of cross-validation folds used when a corpus is scored against itself.
_FOLDS = 5

# Below roughly this many characters, sampling noise affects cross-entropy more than style does.
_SHORT_TEXT_LENGTH = 200

# Lower bound on the tolerance, in bits per character, in case the holdout set is small and uniform.
_MIN_TOLERANCE = 0.5

# Texts above this excess entropy are suspect: they are rescored by a model trained without them.
_SUSPECT_EXCESS = _MIN_TOLERANCE / 2

# Texts above this multiple of the baseline entropy are excluded from the tolerance estimate.
# Otherwise they would inflate it enough to be accepted.
_OUTLIER_RATIO = 2


@dataclass(frozen=True)
class LanguageModels:
    """Character models and their rejection thresholds.

    ``usual`` is each language's baseline cross-entropy on held-out texts, and ``tolerance`` is how
    far a long text may exceed that baseline. Both are in bits per character.
    """

    characters: CharacterModels
    usual: dict[str, float]
    tolerance: float


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _assign_fold(text: Column, num_folds: int) -> Column:
    """Assign a fold by hashing the text, so that duplicates land in the same fold."""
    return F.pmod(F.xxhash64(text), num_folds).cast("int")


def _select_labelled(
    documents: DataFrame, text: Column, lang_col: str, fold: Column
) -> DataFrame:
    return documents.filter(F.col(lang_col).isNotNull() & _has_letter(text)).select(
        F.col(lang_col).cast("string").alias("lang"),
        fold.alias("fold"),
        text.alias("text"),
    )


def _known_languages(models: Sequence[CharacterModels]) -> Column:
    """Return the languages of the models that hold out the row's ``fold``."""
    languages_by_fold = {
        model.fold: F.lit(model.languages).cast("array<string>") for model in models
    }
    return F.coalesce(
        *(
            F.when(F.col("fold") == fold, langs)
            for fold, langs in languages_by_fold.items()
        )
    )


def _predict_best_fits(
    df: DataFrame,
    models: Sequence[CharacterModels],
    row: Column,
    text: Column,
    fold: Column,
) -> DataFrame:
    """Return each ``row`` with its text's ``length`` and best ``fit`` (null if there is none)."""
    scorable_text = F.when(_has_letter(text), text).otherwise("")
    texts_df = df.select(
        row.alias("row"), fold.alias("fold"), scorable_text.alias("text")
    )
    costs_df = text_costs(texts_df, models)
    min_cost, length = F.col("least"), F.col("length")
    odds = F.transform(
        "costs", lambda cost: F.pow(2.0, (min_cost - cost) / COST_PER_BIT)
    )
    languages = _known_languages(models)
    fit = F.struct(
        F.get(languages, F.array_position("costs", min_cost).cast("int") - 1).alias(
            "lang"
        ),
        (1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)).alias("score"),
        (min_cost / COST_PER_BIT / length).alias("entropy"),
    )
    fit = once(F.when(min_cost.isNotNull() & (length > 0), fit)).alias("fit")
    return costs_df.withColumn("least", F.array_min("costs")).select(
        "row", "length", fit
    )


def _baseline_entropy(baselines: dict[str, float]) -> Column:
    return lookup(baselines, F.col("fit.lang"), "double")


def _excess_entropy(baseline: Column) -> Column:
    """Return the fit's cross-entropy minus the baseline, scaled down for short texts."""
    excess = F.col("fit.entropy") - baseline
    return excess / F.sqrt(1 + F.try_divide(F.lit(_SHORT_TEXT_LENGTH), "length"))


def _estimate_tolerance(
    fits_df: DataFrame, baselines: dict[str, float], false_rejection_rate: float
) -> float:
    """Return an excess entropy threshold that rejects at most ``false_rejection_rate`` of fits."""
    excess = _excess_entropy(_baseline_entropy(baselines))
    histogram_df = fits_df.groupBy((F.ceil(excess * 100) / 100).alias("excess")).count()
    excesses, counts = np.array(sorted(histogram_df.collect())).reshape(-1, 2).T
    thresholds = excesses[
        np.cumsum(counts) >= (1 - false_rejection_rate) * counts.sum()
    ]
    return float(max([_MIN_TOLERANCE, *thresholds[:1]]))


def _calibrate(
    final_models: CharacterModels,
    holdout_models: CharacterModels,
    holdout_df: DataFrame,
    false_rejection_rate: float,
) -> LanguageModels:
    """Calibrate the baselines and the tolerance on held-out texts.

    A language with no held-out texts defaults to the entropy of a uniform guess over the alphabet.
    """
    fits_df = _predict_best_fits(
        holdout_df,
        [holdout_models],
        F.col("lang"),
        F.col("text"),
        F.lit(holdout_models.fold),
    )
    fits_df = materialize(fits_df).filter(F.col("fit.lang") == F.col("row"))
    mean_entropy = F.round(
        F.sum(F.col("fit.entropy") * F.col("length")) / F.sum("length"), 6
    )
    baselines = dict.fromkeys(
        final_models.languages, float(np.log2(final_models.alphabet))
    )
    baselines.update(fits_df.groupBy("fit.lang").agg(mean_entropy).collect())
    return LanguageModels(
        final_models,
        baselines,
        _estimate_tolerance(fits_df, baselines, false_rejection_rate),
    )


def train_language_models(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 5,
    false_rejection_rate: float = 0.001,
    broadcast_costs: int = 1_000_000,
    shard_ngrams: int = 100_000,
) -> LanguageModels:
    """Train on every n-gram of every labelled row. Duplicate rows are counted each time.

    A calibration model, counted in the same pass, holds out a tenth of the texts. Their scores set
    a tolerance that rejects at most ``false_rejection_rate`` of them. The tolerance is only valid
    for unseen texts, because the models memorize their training data; to filter the training
    corpus itself, use ``drop_language_outliers``.

    ``broadcast_costs`` caps the number of costs broadcast to each task, and ``shard_ngrams`` sizes
    the model shards, which are stored in the shared directory. Neither affects the results.
    """
    text = text_or_empty(text_col)
    fold = F.least(_assign_fold(text, _HOLDOUT_EVERY), F.lit(1))
    labelled_df = _select_labelled(documents, text, lang_col, fold)
    holdout_models, final_models = fit_character_models(
        labelled_df, order, 1, broadcast_costs, shard_ngrams
    )
    return _calibrate(
        final_models,
        holdout_models,
        labelled_df.filter(F.col("fold") == holdout_models.fold),
        false_rejection_rate,
    )


def identify_languages(
    documents: DataFrame,
    models: LanguageModels,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` to each row.

    ``score`` is the predicted language's posterior under a uniform prior. Ties are broken by
    language name. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected. Models with no languages label every text ``und`` and reject only those texts.

    Texts are never truncated, and duplicate rows are preserved. Existing columns with any of the
    four output names are replaced. ``keep_text=False`` drops the text to avoid shuffling it.
    """
    is_outlier = _excess_entropy(_baseline_entropy(models.usual)) > models.tolerance
    outputs = {
        "lang_pred": F.coalesce("fit.lang", F.lit(UNDETERMINED)),
        "score": F.coalesce("fit.score", F.lit(0.0)),
        "cross_entropy": F.col("fit.entropy"),
        "rejected": F.coalesce(is_outlier, F.col("length") == 0),
    }
    passthrough_cols = [
        name
        for name in documents.drop(*outputs).columns
        if keep_text or name != text_col
    ]
    row = F.struct(*(documents[f"`{name}`"] for name in passthrough_cols))
    char_models = models.characters
    fits_df = _predict_best_fits(
        documents, [char_models], row, text_or_empty(text_col), F.lit(char_models.fold)
    )
    return fits_df.select(
        "row.*", *(column.alias(name) for name, column in outputs.items())
    )


def _apply_predictions(
    documents: DataFrame, join_key: Column, predictions_df: DataFrame, lang_col: str
) -> DataFrame:
    lang = F.coalesce(
        F.col("row")[lang_col], F.nullif("lang_pred", F.lit(UNDETERMINED))
    )
    return (
        documents.select(F.struct("*").alias("row"), join_key)
        .join(stored(predictions_df, "languages"), "identity", "left")
        .filter(~F.col("rejected").eqNullSafe(True))
        .select(F.col("row").withField(f"`{lang_col}`", lang).alias("row"))
        .select("row.*")
    )


def drop_unknown_languages(
    documents: DataFrame,
    models: LanguageModels,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Drop rows rejected by ``identify_languages`` and fill null languages with the prediction.

    All columns are kept, and ids may be null or duplicated. Only predictions that drop or update a
    row are joined back, so the texts are not shuffled as long as there are few of those.
    """
    join_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)))
    join_key = join_key.alias("identity")
    is_unlabelled = F.col(lang_col).isNull().alias("lacks_lang")
    texts_df = documents.select(join_key, is_unlabelled, F.col(text_col).alias("text"))
    predictions_df = identify_languages(texts_df, models, keep_text=False).filter(
        "rejected OR lacks_lang"
    )
    predictions_df = predictions_df.select(
        "identity", "lang_pred", "rejected"
    ).distinct()
    return _apply_predictions(documents, join_key, predictions_df, lang_col)


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("identity")


def _calibrate_out_of_fold(
    fits_df: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Estimate the baseline cross-entropies and tolerance from fits that may include outliers."""
    entropy = F.col("fit.entropy")
    correct_df = fits_df.filter(F.col("fit.lang") == F.col("tag"))
    baselines = dict(
        correct_df.groupBy("tag").agg(F.median(F.round(entropy, 3))).collect()
    )
    is_inlier = F.col("tag").isNotNull() & (
        entropy <= _OUTLIER_RATIO * _baseline_entropy(baselines)
    )
    return baselines, _estimate_tolerance(
        fits_df.filter(is_inlier), baselines, false_rejection_rate
    )


def drop_language_outliers(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 5,
    false_rejection_rate: float = 0.001,
    broadcast_costs: int = 1_000_000,
    shard_ngrams: int = 100_000,
) -> DataFrame:
    """Drop texts that have no letters or match no corpus language, and fill null languages.

    Every labelled text is scored out of fold, and these scores set the tolerance. Outliers in
    different folds can leak their language into each other's models, so suspect texts are then
    rescored by a model trained on none of them. That model pools all languages, so texts that mix
    known languages are kept.

    A language with no correct out-of-fold prediction, such as one with a single text, has no
    baseline, so its texts are kept. Duplicate texts get the same result. The parameters are the
    same as for ``train_language_models``; ``broadcast_costs`` applies per fold.
    """
    text = F.col("text")
    label = F.col("tag")
    is_unlabelled = F.col("tag").isNull()
    texts_df = documents.select(
        text_or_empty(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("tag"),
    ).select("*", _text_digest(text))
    fold = F.when(is_unlabelled, _FOLDS).otherwise(_assign_fold(text, _FOLDS))
    labelled_df = _select_labelled(texts_df, text, "tag", fold)
    models = fit_character_models(
        labelled_df, order, _FOLDS, broadcast_costs, shard_ngrams
    )
    fits_df = _predict_best_fits(
        texts_df, models, F.struct("identity", label), text, fold
    )
    fits_df = stored(fits_df.select("row.*", "length", "fit"), "language-fits")

    baselines, tolerance = _calibrate_out_of_fold(fits_df, false_rejection_rate)
    label_baseline = lookup(baselines, label, "double")
    uniform_entropy = F.log2(F.lit(models[-1].alphabet))
    fits_df = fits_df.withColumn(
        "usual",
        F.coalesce(_baseline_entropy(baselines), label_baseline, uniform_entropy),
    )
    is_suspect = (is_unlabelled | label_baseline.isNotNull()) & (
        _excess_entropy(F.col("usual")) > _SUSPECT_EXCESS
    )
    suspect_df = (
        fits_df.filter(is_suspect)
        .groupBy("identity")
        .agg(F.max("usual").alias("usual"))
    )
    suspect_df = stored(suspect_df, "doubtful-texts")

    rejected_df = fits_df.filter(F.col("length") == 0).select("identity")
    if not suspect_df.isEmpty():
        trusted_df = texts_df.filter(~is_unlabelled).join(
            suspect_df, "identity", "left_anti"
        )
        pooled_df = _select_labelled(
            trusted_df.withColumn("tag", F.lit(UNDETERMINED)), text, "tag", F.lit(0)
        )
        models = fit_character_models(
            pooled_df, order, 0, broadcast_costs, shard_ngrams
        )
        row = F.struct("identity", "usual")
        rescored_df = _predict_best_fits(
            texts_df.join(suspect_df, "identity"), models, row, text, F.lit(0)
        )
        outliers_df = rescored_df.filter(
            _excess_entropy(F.col("row.usual")) > tolerance
        )
        rejected_df = rejected_df.union(outliers_df.select("row.identity"))

    imputed_df = fits_df.filter(is_unlabelled).select(
        "identity", F.col("fit.lang").alias("lang_pred")
    )
    predictions_df = (
        imputed_df.unionByName(
            rejected_df.withColumn("rejected", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("identity")
        .agg(F.max("lang_pred").alias("lang_pred"), F.max("rejected").alias("rejected"))
    )
    return _apply_predictions(
        documents, _text_digest(text_or_empty(text_col)), predictions_df, lang_col
    )
