"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns to flag any mention of that
group. Here each labelled sentence with an identity term is also rewritten with substitute terms, and
the squared logit difference is added to the loss. This shrinks the weights of identity terms while
preserving those of abusive words.

The model is a logistic regression on the log counts of words, word prefixes and bigrams. Counts, unlike
rates, are not diluted in long texts, and an L1 penalty stops benign words from inflating their scores.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    lit,
    log,
    try_divide,
)

from shelfwise.llm.arrays import split_batches, to_list_array, sigmoid
from shelfwise.llm.corpus import sample_documents, spread, text_bytes
from shelfwise.llm.words import TokenisedTexts, decode_in_chunks, combine_hashes
from shelfwise.sources.folders import materialise

TermGroups = Sequence[Sequence[str]]

# Terms for demographic groups. Terms in the same row can be substituted for one another.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("mexican", "chinese", "indian", "american", "nigerian", "german"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "sighted"),
    ("elderly", "young", "old", "teenage"),
)
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
WORD_SEPARATOR_PATTERN = re.compile(r"(\W+)")
PREFIX_LENGTHS = (3, 4, 5, 6)
# A feature id is the top bits of its hash; the remaining bits of a long are reserved for the text index.
FEATURE_BITS = 44
COUNT_BUFFER_BYTES = 4 * 2**20
DESCENT_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected feature ids in ascending order, their weights and the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _sparse_log_counts(texts, self.vocabulary)
        return sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: TermGroups = IDENTITY_TERMS,
    pairing: float = 1.0,
    l1_penalty: float = 0.5,
    max_examples: int = 10_000,
    max_features: int = 1024,
) -> ToxicityModel:
    """Fit on the documents for at most `max_examples` rows of `labels`, which has `doc_id` and `toxic` (0 or 1).

    Spark counts all features in those documents, and the `max_features` most informative are selected.
    `pairing` weights a sentence's counterfactual penalty relative to an example's loss, and
    `l1_penalty` is the L1 regularisation strength.

    Label rows with nulls are dropped, null text is treated as empty, and duplicate rows count once.
    If there are no toxic examples, the model flags nothing.
    """
    labels = labels.select(
        col("doc_id").cast("long"), (col("toxic") == 1).cast("int").alias("toxic")
    ).dropna()
    sample = spread(materialise(sample_documents(docs, labels, max_examples)))
    num_examples, num_toxic = sample.agg(count("*"), F.sum("toxic")).first()
    if not num_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    vocabulary = _select_features(sample, num_examples, num_toxic, max_features)
    penalty_entries = sample.mapInArrow(
        partial(_counterfactual_penalty_entries, vocabulary, identity_terms),
        "a long, b long, value double",
    )
    penalty_matrix = np.zeros((len(vocabulary), len(vocabulary)))
    a, b, value = (
        column.to_numpy()
        for column in penalty_entries.groupBy("a", "b").agg(F.sum("value")).toArrow()
    )
    penalty_matrix[a, b] = pairing * value
    examples = sample.mapInArrow(
        partial(_vectorise_examples, vocabulary),
        "doc_id long, toxic int, counts array<float>",
    )
    weights, bias = _fit_coordinate_descent(
        examples.toArrow().sort_by("doc_id"), penalty_matrix, l1_penalty
    )
    return ToxicityModel(vocabulary[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column with the toxicity of each full `text`, from 0 to 1.

    Null or empty text scores the same as text with no model features. Rows and other columns are unchanged.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(chunk) for chunk in decode_in_chunks(texts)])
        )

    return spread(docs).withColumn("score", score(text_bytes()))


def generate_counterfactuals(
    texts: Iterable[str], identity_terms: TermGroups = IDENTITY_TERMS
) -> Iterator[tuple[str, list[str]]]:
    """For each identity term in each sentence, yield the sentence and its variants with that term substituted."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    for sentence in (
        sentence
        for text in texts
        for sentence in SENTENCE_PATTERN.findall(text.lower())
    ):
        tokens = WORD_SEPARATOR_PATTERN.split(sentence)
        for term in filter(substitutes.get, dict.fromkeys(tokens)):
            counterfactuals = (
                "".join(other if token == term else token for token in tokens)
                for other in substitutes[term]
            )
            yield sentence, list(counterfactuals)


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id of every feature occurrence."""
    words = TokenisedTexts(texts)
    unigrams = words.hashes()
    in_same_text = words.text_of[:-1] == words.text_of[1:]
    occurrences = [
        (words.text_of, unigrams),
        (
            words.text_of[1:][in_same_text],
            combine_hashes(unigrams[:-1], unigrams[1:])[in_same_text],
        ),
    ]
    for length in PREFIX_LENGTHS:
        is_longer = words.lengths > length
        occurrences.append((words.text_of[is_longer], words.hashes(length)[is_longer]))
    rows, hashes = map(np.concatenate, zip(*occurrences))
    return rows, (hashes >> 64 - FEATURE_BITS).view(np.int64)


def _count_term_frequencies(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, feature) pairs and their counts."""
    pairs, counts = np.unique(rows << FEATURE_BITS | features, return_counts=True)
    return *np.divmod(pairs, 1 << FEATURE_BITS), counts


def _sparse_log_counts(
    texts: list[str], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse feature matrix in COO format, with a row per text and a column per vocabulary feature."""
    rows, features = _extract_features(texts)
    # Prefilter on the low 16 bits to discard most out-of-vocabulary features before the exact lookup.
    prefilter = np.zeros(2**16, bool)
    prefilter[vocabulary & 0xFFFF] = True
    candidates = np.flatnonzero(prefilter[features & 0xFFFF])
    matches = candidates[np.isin(features[candidates], vocabulary)]
    rows, columns, counts = _count_term_frequencies(
        rows[matches], np.searchsorted(vocabulary, features[matches])
    )
    return rows, columns, np.log2(1 + counts)


def _dense_log_counts(texts: list[str], vocabulary: np.ndarray) -> np.ndarray:
    rows, columns, values = _sparse_log_counts(texts, vocabulary)
    matrix = np.zeros((len(texts), len(vocabulary)), np.float32)
    matrix[rows, columns] = values
    return matrix


def _select_features(
    sample: DataFrame, num_examples: int, num_toxic: int, max_features: int
) -> np.ndarray:
    """Select the top features by G-test among those positively correlated with the toxic label."""

    def log_likelihood_ratio(toxic_count: Column, doc_count: Column) -> Column:
        """Return the log-likelihood ratio of a subset's labels under its own toxic rate versus the overall rate."""
        cells = (
            (toxic_count, doc_count * num_toxic / num_examples),
            (
                doc_count - toxic_count,
                doc_count * (num_examples - num_toxic) / num_examples,
            ),
        )
        return sum(
            coalesce(observed * log(try_divide(observed, expected)), lit(0))
            for observed, expected in cells
        )

    by_feature = sample.mapInArrow(
        _count_document_frequencies, "feature long, texts long, hits long"
    ).groupBy("feature")
    doc_count = col("texts")
    toxic_count = col("hits")
    candidates = by_feature.agg(
        F.sum(doc_count).alias("texts"), F.sum(toxic_count).alias("hits")
    ).filter(toxic_count * num_examples > doc_count * num_toxic)
    g_score = log_likelihood_ratio(toxic_count, doc_count) + log_likelihood_ratio(
        num_toxic - toxic_count, num_examples - doc_count
    )
    return np.sort(
        candidates.orderBy(desc(g_score), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the documents containing each feature: total (`texts`) and toxic (`hits`)."""
    for batch in split_batches(batches, "utf8", COUNT_BUFFER_BYTES):
        labels = batch["toxic"].to_numpy()
        feature_label_keys = []
        for texts in decode_in_chunks(batch["utf8"]):
            rows, features, _ = _count_term_frequencies(*_extract_features(texts))
            feature_label_keys.append(2 * features + labels[rows])
            labels = labels[len(texts) :]
        keys, counts = np.unique(np.concatenate(feature_label_keys), return_counts=True)
        yield pa.record_batch(
            {"feature": keys // 2, "texts": counts, "hits": counts * (keys % 2)}
        )


def _vectorise_examples(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            row
            for texts in decode_in_chunks(batch["utf8"])
            for row in _dense_log_counts(texts, vocabulary)
        ]
        yield batch.select(["doc_id", "toxic"]).append_column(
            "counts", to_list_array(rows, np.float32)
        )


def _counterfactual_penalty_entries(
    vocabulary: np.ndarray,
    identity_terms: TermGroups,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of C, where w'Cw is the mean squared logit difference summed over sentences."""
    penalty_matrix = np.zeros((len(vocabulary), len(vocabulary)))
    texts = (
        text
        for batch in batches
        for chunk in decode_in_chunks(batch["utf8"])
        for text in chunk
    )
    for sentence, counterfactuals in generate_counterfactuals(texts, identity_terms):
        inputs = _dense_log_counts([sentence, *counterfactuals], vocabulary)
        changed_features = np.flatnonzero((inputs != inputs[0]).any(axis=0))
        deltas = inputs[1:, changed_features] - inputs[0, changed_features]
        penalty_matrix[np.ix_(changed_features, changed_features)] += (
            deltas.T @ deltas / len(counterfactuals)
        )
    a, b = np.nonzero(penalty_matrix)
    yield pa.record_batch({"a": a, "b": b, "value": penalty_matrix[a, b]})


def _fit_coordinate_descent(
    examples: pa.Table, penalty_matrix: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise logistic loss + w'Cw + l1_penalty * sum(w) over w >= 0 by coordinate descent with damped Newton steps."""
    labels = examples["toxic"].to_numpy()
    inputs = (
        examples["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    columns = [(np.flatnonzero(column), column[column > 0]) for column in inputs.T]
    weights, bias, logits = np.zeros(len(penalty_matrix)), 0.0, np.zeros(len(labels))

    def newton_step(
        rows: np.ndarray, values: np.ndarray, gradient: float, hessian: float
    ) -> float:
        probabilities = sigmoid(logits[rows] + bias)
        gradient += (probabilities - labels[rows]) @ values
        hessian += (probabilities * (1 - probabilities)) @ values**2
        return min(max(-gradient / (hessian + 1e-9), -1.0), 1.0)

    for _ in range(DESCENT_ITERATIONS):
        bias += newton_step(np.arange(len(labels)), np.ones(len(labels)), 0.0, 0.0)
        for feature, (rows, values) in enumerate(columns):
            pairing_gradient = 2 * penalty_matrix[feature] @ weights
            step = max(
                newton_step(
                    rows,
                    values,
                    l1_penalty + pairing_gradient,
                    2 * penalty_matrix[feature, feature],
                ),
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step * values
    return weights, bias
