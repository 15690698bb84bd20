"""A text quality classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mixture of positive (high-quality) and negative examples. Given the positive class
prior, the loss on negatives is the loss on unlabelled text minus the prior times the same loss on trusted
text. That estimate is unbiased, but overfitting drives it below zero; training then reverses its gradient
to keep the risk non-negative. The prior is estimated from a preliminary model's scores (Garg et al., 2021).

Features are text statistics rather than vocabulary, so one model works for all languages with
space-delimited words.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfwise.llm import words as kinds
from shelfwise.llm.arrays import to_list_array, to_matrix, sigmoid
from shelfwise.llm.corpus import sample_documents, spread, text_bytes
from shelfwise.llm.words import TokenisedTexts, decode_in_chunks, combine_hashes

TRAINING_STEPS = 400
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-4
# Quantiles of the trusted documents that bound each statistic's inlier range.
INLIER_QUANTILES = (0.02, 0.98)
# Short texts are noisy, so a text of n words may fall outside the range by LEEWAY / sqrt(n) times the range width.
LEEWAY = 4.0
MIN_WIDTH = 0.04


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on how far a text's statistics fall below `low` or above `high`; the last weight is the bias."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Return each deviation from the inlier range, mapped to [0, 1] with tanh, plus a constant bias feature."""
        word_counts, stats = np.hsplit(stats, [1])
        range_width = np.tile(self.high - self.low, 2)
        tolerance = range_width * LEEWAY / np.sqrt(word_counts)
        deviations = np.maximum(
            np.hstack([self.low - stats, stats - self.high]) - tolerance, 0
        )
        return np.hstack(
            [np.tanh(deviations / (range_width + MIN_WIDTH)), np.ones_like(word_counts)]
        )

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for a text with no words."""
        words = TokenisedTexts(texts)
        return sigmoid(self.features(measure(words)) @ self.weights) * (
            words.counts > 0
        )


def fit_quality(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Fit a model using documents whose `doc_id` is in `trusted` as positives and all of `docs` as unlabelled data.

    At most `max_examples` distinct ids are sampled from each set. Texts with no words carry no signal
    and are skipped. If either set has fewer than two examples, there is no evidence for rejecting any
    text, so the model accepts all of them.
    """
    good, mixed = (
        _collect_features(sample_documents(docs, df.select("doc_id"), max_examples))
        for df in (trusted, docs)
    )
    if min(len(good), len(mixed)) < 2:
        zeros = np.zeros(good.shape[1] - 1)
        return QualityModel(zeros, zeros, np.concatenate([zeros, zeros, [np.inf]]), 1.0)
    untrained_model = QualityModel(
        *np.quantile(good[:, 1:], INLIER_QUANTILES, axis=0), np.empty(0), 1.0
    )
    good = untrained_model.features(good)
    mixed = untrained_model.features(mixed)
    prior = estimate_prior(good, mixed)
    return replace(
        untrained_model,
        weights=_optimise_adam(
            partial(risk_gradient, good, mixed, prior), good.shape[1]
        ),
        prior=prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite a `score` column with the quality of each full `text`, from 0 to 1.

    Null texts and texts with no words score 0. All rows and other columns are preserved.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(chunk) for chunk in decode_in_chunks(texts)])
        )

    return spread(docs).withColumn("score", score_texts(text_bytes()))


def measure(words: TokenisedTexts) -> np.ndarray:
    """Compute one row of statistics per text: word count, character class ratios, word lengths and repetition rates."""
    n_texts = len(words.counts)
    text_lengths = np.diff(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    bin_indices = (
        np.repeat(np.arange(n_texts) * len(kinds.KINDS), text_lengths) + words.kinds
    )
    char_counts = np.bincount(
        bin_indices, minlength=n_texts * len(kinds.KINDS)
    ).reshape(n_texts, len(kinds.KINDS))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[: len(values)], values, n_texts) / word_counts

    # Salt each word hash with its text index so that identical words in different texts do not match.
    word_hashes = combine_hashes(words.hashes(), words.text_of.astype(np.uint64))
    trigram_hashes = combine_hashes(
        combine_hashes(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:]
    )
    is_duplicate_trigram = np.ones(len(trigram_hashes))
    is_duplicate_trigram[np.unique(trigram_hashes, return_index=True)[1]] = 0
    return np.column_stack(
        [
            word_counts,
            char_counts / text_lengths[:, None],
            np.log1p(average_over_words(words.lengths)),
            average_over_words(words.lengths <= 3),
            average_over_words(word_hashes[:-1] == word_hashes[1:]),
            average_over_words(is_duplicate_trigram),
        ]
    )


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Estimate the class prior: the fraction of positives among the unlabelled rows in `mixed`.

    Half of the rows train a classifier to separate `good` from `mixed`. Above some score, the held-out
    unlabelled rows are assumed to be all positive, so the ratio of the fractions of each set reaching that
    score gives the prior. The threshold is chosen to minimise the upper confidence bound of this ratio.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _logistic_loss(good[::2], weights, 1)[1]
            + _logistic_loss(mixed[::2], weights, -1)[1]
        )

    weights = _optimise_adam(compute_gradient, good.shape[1])
    good_scores = np.sort(good[1::2] @ weights)
    mixed_scores = np.sort(mixed[1::2] @ weights)
    good_fraction, mixed_fraction = (
        1 - np.searchsorted(s, good_scores) / len(s)
        for s in (good_scores, mixed_scores)
    )
    error_margin = 1 / np.sqrt(len(good_scores)) + 1 / np.sqrt(len(mixed_scores))
    best_index = np.argmin((mixed_fraction + error_margin) / good_fraction)
    return min(float(mixed_fraction[best_index] / good_fraction[best_index]), 1.0)


def risk_gradient(
    good: np.ndarray, mixed: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the non-negative PU risk gradient, or the reversed negative-class gradient if that loss is below zero."""
    (mixed_loss, mixed_grad), (good_loss, good_grad) = _logistic_loss(
        mixed, weights, -1
    ), _logistic_loss(good, weights, -1)
    negative_loss = mixed_loss - prior * good_loss
    negative_grad = mixed_grad - prior * good_grad
    return (
        prior * _logistic_loss(good, weights, 1)[1] + negative_grad
        if negative_loss >= 0
        else -negative_grad
    )


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when every row has the given `label` (1 or -1)."""
    negated_margins = -label * (features @ weights)
    return np.logaddexp(0, negated_margins).mean(), -label * sigmoid(
        negated_margins
    ) @ features / len(features)


def _optimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with linear learning rate decay. Non-bias weights are capped at 0 so deviations can only lower a score."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _collect_features(sample: DataFrame) -> np.ndarray:
    @arrow_udf("array<double>")
    def compute_stats(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [
                row
                for chunk in decode_in_chunks(texts)
                for row in measure(TokenisedTexts(chunk))
            ],
            float,
        )

    docs_with_words = sample.filter(col("utf8").cast("string").rlike(r"[\p{L}\p{Nd}]"))
    stats_table = (
        docs_with_words.select("doc_id", compute_stats("utf8").alias("measures"))
        .toArrow()
        .sort_by("doc_id")
    )
    return to_matrix(stats_table["measures"], measure(TokenisedTexts([])).shape[1])
