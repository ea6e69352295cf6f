"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some documents as toxic, but none are confirmed as clean. Given the class prior
(the fraction of toxic documents), the loss on clean documents can still be estimated: it is the
loss on unlabelled documents minus the contribution of the toxic ones among them. Overfitting drives
this estimate below zero, so training takes a corrective step whenever it is negative (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in the log counts of words and word stems. Length normalization downweights an
isolated term in a long text, but never to zero, and all weights are non-negative, so toxic content
cannot be hidden by padding it with benign text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import bounded_sample, join_sample_texts
from millrace.llm.logistic import logit, sigmoid
from millrace.llm.words import WordBatch, tokenize, mix64
from millrace.scratch import materialize, scratch_scope

STEM_LENGTHS = (3, 4, 5, 6, 7)


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with a row per text and a column per term."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        """Multiply the matrix by a weight vector."""
        return np.bincount(self.rows, weights[self.columns] * self.values, row_count)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights, and the bias (the log-odds when no term matches)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            weighted_sums = _extract_features(texts, self.terms).times(
                self.weights, len(texts)
            )
            return pa.array(sigmoid(self.bias + weighted_sums))

        return toxicity(text)

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving duplicates and all columns."""
        return docs.filter(self.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    min_llr: float = 4.0,
) -> ToxicityModel:
    """Train on the `docs` whose `doc_id` is in `confirmed` as positives and all as unlabelled.

    `prior` is the fraction of toxic documents. Training samples at most `max_examples` confirmed
    IDs and as many unlabelled IDs by hash; null IDs are excluded and duplicate rows count once.
    The vocabulary has at most `max_terms` terms, each of which favours the confirmed documents by a
    log-likelihood ratio of at least `min_llr`. If no term qualifies, as when a table is empty,
    every text scores `prior`.
    """
    ids = docs.select("doc_id").dropna()
    toxic_ids = confirmed.select("doc_id").join(ids, "doc_id", "left_semi")
    sample = bounded_sample(toxic_ids, max_examples).withColumn(
        "confirmed", F.lit(True)
    )
    sample = sample.union(
        bounded_sample(ids, max_examples).withColumn("confirmed", F.lit(False))
    )
    with scratch_scope():
        examples = materialize(
            join_sample_texts(docs, sample)
            .groupBy("doc_id", "confirmed")
            .agg(F.max("text").alias("text"))
        )
        terms = _select_informative_terms(examples, prior, max_terms, min_llr)
        if not len(terms):
            return ToxicityModel(terms, np.zeros(0), logit(prior))
        features, is_confirmed = _build_feature_matrix(examples, terms)
    weights, bias = minimize_risk(features, is_confirmed, prior, len(terms))
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def minimize_risk(
    features: SparseFeatures,
    is_confirmed: np.ndarray,
    prior: float,
    term_count: int,
    num_steps: int = 600,
    learning_rate: float = 0.2,
    l1_strength: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative PU risk under sigmoid loss with Adam; return the weights and bias.

    The L1 penalty per unit of weight equals a loss of `l1_strength` on one unlabelled example.
    """
    # Sample weights for the toxic (positive) and clean (negative) risk terms. Confirmed examples
    # have a clean weight below zero to cancel out the toxic documents in the unlabelled set.
    toxic_weights = prior * is_confirmed / is_confirmed.sum()
    clean_weights = ~is_confirmed / (~is_confirmed).sum() - toxic_weights
    penalty = l1_strength / (~is_confirmed).sum()

    parameters = np.append(np.zeros(term_count), logit(prior))
    avg_grad = np.zeros_like(parameters)
    avg_sq_grad = np.zeros_like(parameters)
    for step in range(1, num_steps + 1):
        scores = sigmoid(parameters[-1] + features.times(parameters, len(is_confirmed)))
        clean_risk = clean_weights @ scores
        logit_grads = (
            (clean_weights - toxic_weights if clean_risk >= 0 else -clean_weights)
            * scores
            * (1 - scores)
        )
        term_grads = np.bincount(
            features.columns, logit_grads[features.rows] * features.values, term_count
        )
        gradient = np.append(term_grads + penalty, logit_grads.sum())

        avg_grad += 0.1 * (gradient - avg_grad)
        avg_sq_grad += 0.01 * (gradient**2 - avg_sq_grad)
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= learning_rate * (1 - step / num_steps) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _select_informative_terms(
    examples: DataFrame, prior: float, max_terms: int, min_llr: float
) -> np.ndarray:
    """Select the terms that most strongly indicate a document is more likely toxic than clean.

    Near-duplicates are deduplicated first; otherwise all of their words would appear informative.
    """
    deduplicated = materialize(
        examples.groupBy("confirmed", _minhash("text").alias("family")).agg(
            F.min_by("text", "doc_id").alias("text")
        )
    )
    toxic_total, total = deduplicated.agg(F.count_if("confirmed"), F.count("*")).first()
    if toxic_total in (0, total):
        return np.zeros(0, np.uint64)
    other_total = total - toxic_total

    toxic, other = F.col("toxic"), F.col("other")

    def compute_class_llr(count: Column, class_total: int) -> Column:
        return count * F.log(
            F.greatest(count, F.lit(1)) / ((toxic + other) * class_total / total)
        )

    llr = compute_class_llr(toxic, toxic_total) + compute_class_llr(other, other_total)
    is_mostly_toxic = prior * toxic / toxic_total > 0.5 * other / other_total
    is_overrepresented = toxic / toxic_total > other / other_total
    top_terms = (
        deduplicated.mapInArrow(_count_terms, "term bigint, toxic bigint, other bigint")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(other).alias("other"))
        .filter(is_mostly_toxic & is_overrepresented & (llr >= min_llr))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _build_feature_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseFeatures, np.ndarray]:
    """Return the feature matrix and confirmed mask without collecting any text to the driver."""

    @F.arrow_udf("array<struct<column: bigint, value: double>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, terms)
        pairs = pa.StructArray.from_arrays(
            [features.columns, features.values], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(features.rows, range(len(texts) + 1)), pairs
        )

    table = examples.select(
        "doc_id", "confirmed", vectorize("text").alias("entries")
    ).toArrow()
    table = table.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
    entries = table["entries"].combine_chunks()
    parts = entries.value_parent_indices(), *entries.flatten().flatten()
    return (
        SparseFeatures(*(part.to_numpy() for part in parts)),
        table["confirmed"].to_numpy(),
    )


def _minhash(text_col: str) -> Column:
    """Return the minimum word trigram hash, which near-duplicate texts are likely to share."""

    @F.arrow_udf("bigint")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        for words in tokenize(texts):
            rows = words.owners() + words.first_row
            hashes = words.hashes
            trigrams = hashes.copy()
            for offset in (1, 2):
                next_hashes = hashes[offset:] * (rows[offset:] == rows[:-offset])
                trigrams[:-offset] += next_hashes * np.uint64(2 * offset + 1)
            np.minimum.at(min_hashes, rows, mix64(trigrams).view(np.int64))
        return pa.array(min_hashes)

    return compute_minhash(text_col)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's confirmed and unlabelled document frequencies per chunk of examples."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            examples = batch.slice(start, 500)
            is_confirmed = examples["confirmed"].to_numpy(zero_copy_only=False)
            term_sets = [
                terms
                for words in _words(examples["text"])
                for terms in _iter_term_sets(words)
            ]
            terms, term_indices = np.unique(
                np.concatenate(term_sets), return_inverse=True
            )
            in_toxic = np.repeat(is_confirmed, list(map(len, term_sets)))
            indices_by_class = term_indices[in_toxic], term_indices[~in_toxic]
            counts = (
                np.bincount(indices, minlength=len(terms))
                for indices in indices_by_class
            )
            yield pa.record_batch(
                [terms.view(np.int64), *counts], ["term", "toxic", "other"]
            )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseFeatures:
    """Compute log(1 + length-normalized count) per text and term of the sorted `vocabulary`."""
    slot_mask = (1 << 18) - 1
    occupied = np.zeros(slot_mask + 1, bool)
    occupied[vocabulary.view(np.int64) & slot_mask] = True

    flat_indices = [np.zeros(0, np.int64)]
    scales = np.zeros(len(texts))
    for words in _words(texts):
        scales[words.rows] = 0.35 + 330 / (words.counts + 200)
        terms, is_valid = _extract_terms(words)
        term_types, positions = np.nonzero(
            occupied[terms.view(np.int64) & slot_mask] & is_valid
        )
        candidate_terms = terms[term_types, positions]
        columns = np.searchsorted(vocabulary, candidate_terms)
        in_vocabulary = vocabulary.take(columns, mode="clip") == candidate_terms
        rows = words.owners()[positions] + words.first_row
        flat_indices.append((rows * len(vocabulary) + columns)[in_vocabulary])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, len(vocabulary))
    return SparseFeatures(rows, columns, np.log1p(counts * scales[rows]))


def _words(texts: pa.Array) -> Iterator[WordBatch]:
    return tokenize(texts, STEM_LENGTHS)


def _extract_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes, one column per word, and a mask of the stems each word has."""
    is_valid = words.lengths >= np.array([0, *STEM_LENGTHS])[:, None]
    return np.vstack([words.hashes, ~words.stems]), is_valid


def _iter_term_sets(words: WordBatch) -> Iterator[np.ndarray]:
    terms, is_valid = _extract_terms(words)
    ends = np.cumsum(words.counts)
    for start, end in zip(ends - words.counts, ends):
        yield np.unique(terms[:, start:end][is_valid[:, start:end]])
