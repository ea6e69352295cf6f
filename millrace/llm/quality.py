"""Rank documents by quality from pairwise preferences, and filter them at a quantile.

In the Bradley-Terry model each document has a strength, and A is preferred to B with probability
sigmoid(strength(A) - strength(B)). Here strength is linear in the text features, so the model is
fitted by logistic regression on feature differences. Strengths have no natural zero, so the cutoff
is a quantile of the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import bounded_sample, join_sample_texts
from millrace.llm.logistic import logit, sigmoid
from millrace.llm.words import WordBatch, tokenize

# Byte features are based on a text's fraction of bytes in each class, and of all other bytes.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "\"'()-",
    "#$%&*+^~",
    "/<=>@[\\]_`{}",
)
WORD_FEATURE_COUNT = 8
FEATURE_COUNT = len(BYTE_CLASSES) + 1 + WORD_FEATURE_COUNT

# Strengths are quantized and clipped so that their exact histogram has a bounded size.
STRENGTH_STEP = 1 / 256
STRENGTH_LIMIT = 64.0


@dataclass(frozen=True)
class Ranker:
    """A linear model of text features, where `centre` is the feature vector with strength zero."""

    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Return the strength of the full text. Null is treated as empty, and equal texts tie."""

        @F.arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            raw = ((extract_text_features(texts) - self.centre) * self.weights).sum(
                axis=1
            )
            clipped = np.clip(raw, -STRENGTH_LIMIT, STRENGTH_LIMIT)
            return pa.array(np.round(clipped / STRENGTH_STEP) * STRENGTH_STEP)

        return strength(text)

    def without_weakest(self, docs: DataFrame, fraction: float) -> DataFrame:
        """Drop the bottom `fraction` of `docs` by strength, preserving all columns.

        Tied and duplicate rows are kept or dropped together. Empty input returns an empty result.
        """
        ranking = Ranking.of(docs.select(self.strength().alias("strength")))
        return docs.filter(self.strength() >= ranking.quantile(fraction))


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs from a table of `doc_id` and the boolean `good`.

    At most `max_examples` documents per class are sampled by hash. Each document in the majority
    class appears in `pairs_per_doc` pairs. Rows with nulls are dropped, and no pairs are returned
    if only one class is present.
    """
    valid_labels = labels.dropna(subset=["doc_id", "good"]).select(
        F.col("doc_id").cast("bigint"), "good"
    )
    good_ids, bad_ids = (
        bounded_sample(valid_labels.filter(condition), max_examples)
        .toArrow()["doc_id"]
        .to_numpy()
        for condition in (F.col("good"), ~F.col("good"))
    )
    num_pairs = (
        pairs_per_doc * max(len(good_ids), len(bad_ids))
        if len(good_ids) and len(bad_ids)
        else 0
    )
    loser_ids = np.random.default_rng(0).permutation(np.resize(bad_ids, num_pairs))
    pairs = pa.table(
        {"winner_id": np.resize(good_ids, num_pairs), "loser_id": loser_ids}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 80_000,
    l2_penalty: float = 1e-6,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` (`winner_id`, `loser_id`) rows, sampled by hash.

    Duplicate pairs count once, and pairs with a null or unknown id are dropped. If no pairs remain,
    all texts get strength zero.
    """
    pairs = bounded_sample(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    )
    sampled_ids = pairs.select(
        F.explode(F.array("winner_id", "loser_id")).alias("doc_id")
    ).distinct()

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * FEATURE_COUNT
        return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())

    featurized = join_sample_texts(docs, sampled_ids).select(
        "doc_id", featurize("text").alias("features")
    )
    table = (
        featurized.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    pair_ids = np.array([column.to_numpy() for column in pairs.toArrow().columns])
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker(np.zeros(FEATURE_COUNT), np.zeros(FEATURE_COUNT))
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    weights = fit_pairwise_logistic(features[winners] - features[losers], l2_penalty)
    return Ranker(weights, features.mean(axis=0))


def fit_pairwise_logistic(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights that minimize logistic loss on winner-minus-loser rows using Newton's method."""
    num_pairs, num_features = differences.shape

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).mean()
            + l2_penalty * candidate @ candidate / 2
        )

    weights = np.zeros(num_features)
    for _ in range(50):
        residuals = sigmoid(-differences @ weights)
        gradient = l2_penalty * weights - residuals @ differences / num_pairs
        hessian = (
            (differences.T * (residuals * (1 - residuals))) @ differences / num_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(num_features), gradient)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.3, 0.1, 0.01)), key=loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Ranking:
    """A histogram of a corpus's distinct strengths, in ascending order, with their row counts."""

    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> "Ranking":
        """Build the histogram over all rows of a `strength` column from `Ranker.strength`."""
        table = scored.groupBy("strength").count().toArrow().sort_by("strength")
        return cls(table["strength"].to_numpy(), table["count"].to_numpy())

    def rows_below(self, strengths: np.ndarray) -> np.ndarray:
        """Count the rows with a strength strictly below each of `strengths`."""
        return np.append(0, np.cumsum(self.counts))[
            np.searchsorted(self.strengths, strengths)
        ]

    def quantile(self, fraction: float) -> float:
        """Return the cutoff with as close to `fraction` of the rows below it as ties allow.

        The cutoff lies midway between two strengths, so tied documents are kept or dropped
        together. Returns 0 if there are no rows.
        """
        cutoffs = self.cutoffs()
        rank_errors = np.abs(self.rows_below(cutoffs) - fraction * self.counts.sum())
        return float(cutoffs[np.argmin(rank_errors)])

    def cutoffs(self) -> np.ndarray:
        """Return one candidate cutoff for each possible split of the rows by strength."""
        if not len(self.strengths):
            return np.zeros(1)
        padded = np.concatenate(
            [self.strengths[:1] - 1, self.strengths, self.strengths[-1:] + 1]
        )
        return (padded[:-1] + padded[1:]) / 2

    def share_to_drop(self, good: "Ranking", bad: "Ranking") -> float:
        """Return the quantile of this corpus that best separates the `good` and `bad` samples.

        Error counts are smoothed, which favours the middle of a gap between the two classes.
        """
        cutoffs = self.cutoffs()
        margins = np.linspace(-2, 2, 17)[:, None]
        errors = good.rows_below(cutoffs + margins) - bad.rows_below(cutoffs + margins)
        smoothed_errors = (errors * np.exp(-4 * np.abs(margins))).sum(axis=0)
        best = cutoffs[smoothed_errors == smoothed_errors.min()]
        middle = best[np.argmin(np.abs(best - (best[0] + best[-1]) / 2))]
        return float(self.rows_below(middle) / max(self.counts.sum(), 1))


def quality_score(strength: Column, cutoff: float, at_cutoff: float = 0.5) -> Column:
    """Convert `strength` to a win probability, shifted so that `cutoff` scores `at_cutoff`."""
    return 1 / (1 + F.exp(cutoff - logit(at_cutoff) - strength))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURE_COUNT` features, each roughly in [0, 1], for every full text."""
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_index, characters in enumerate(BYTE_CLASSES):
        byte_to_class[list(characters.encode())] = class_index
    one_hot = np.eye(len(BYTE_CLASSES) + 1)[byte_to_class]

    features = np.zeros((len(texts), FEATURE_COUNT))
    for words in tokenize(texts):
        encoded = (np.frombuffer(text.encode(), np.uint8) for text in words.texts)
        counts = (
            np.array([np.bincount(text, minlength=256) for text in encoded]) @ one_hot
        )
        # Smooth the denominator so that one capital or full stop can't dominate a very short text.
        fractions = counts / (counts.sum(axis=1, keepdims=True) + 20)
        features[words.rows] = np.hstack(
            [np.sqrt(fractions), _extract_word_features(words)]
        )
    return features


def _extract_word_features(words: WordBatch) -> np.ndarray:
    """Compute word count, word length and repetition features for each text."""
    doc_indices, hashes = words.owners(), words.hashes

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(words.texts)) / np.maximum(
            words.counts, 1
        )

    def is_duplicate(values: np.ndarray) -> np.ndarray:
        repeated = np.ones(len(values), bool)
        repeated[
            np.unique(values + doc_indices.astype(np.uint64), return_index=True)[1]
        ] = False
        return repeated

    prev_hashes = np.roll(hashes, 1) * (np.diff(doc_indices, prepend=-1) == 0)
    return np.column_stack(
        [
            words.counts / (words.counts + 10),
            words.counts / (words.counts + 200),
            mean_per_doc(np.minimum(words.lengths, 20) / 20),
            mean_per_doc(words.lengths <= 3),
            mean_per_doc(words.lengths > 20),
            mean_per_doc(hashes == prev_hashes),
            mean_per_doc(is_duplicate(hashes)),
            mean_per_doc(is_duplicate(hashes + np.uint64(3) * prev_hashes)),
        ]
    )
