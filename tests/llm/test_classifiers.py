"""Test toxicity and quality classifiers on held-out rows. Insults and junk text are synthetic."""

import re
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import quality, queries, toxicity, words
from millrace.llm.logistic import sigmoid
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grubnik", "snarfle", "blorth", "quizzard"]


def test_tokenize_is_independent_of_case_and_chunking(monkeypatch):
    texts = [None, "Éa, b-ÉA\n", "", "文字a", generate_text(Random(0), 300)]
    expected = [
        [],
        ["éa", "b", "éa"],
        [],
        ["文", "字", "a"],
        re.findall(r"\w+", texts[-1]),
    ]
    monkeypatch.setattr(words, "CHUNK", 64)
    chunks = list(words.tokenize(pa.array(texts)))
    assert [n for chunk in chunks for n in chunk.counts] == list(map(len, expected))
    tokens = [word for text in expected for word in text]
    hashes = np.concatenate([chunk.hashes for chunk in chunks])
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train a model on a corpus that is 20% toxic, with a third of the toxic documents labeled."""
    rng = Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 2 * (n % 5 == 0)))}",
        )
        for n in range(600)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    return toxicity.fit_toxicity(
        docs, docs.where("doc_id % 15 = 0 AND doc_id < 600"), prior=0.2
    )


def test_removes_unlabeled_toxic_documents(spark, toxicity_model):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 80) + " GRUBNIK, blorth!" * (n % 2)) for n in range(60)
    ]
    rows.append((61, f"{generate_text(rng, 30_000)} {' '.join(INSULTS * 3)}"))
    filtered_df = toxicity_model.without_toxic(create_documents_df(spark, rows))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 60, 2))


def test_toxicity_filter_keeps_edge_case_rows(spark, toxicity_model):
    filtered_df = toxicity_model.without_toxic(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert filtered_df.count() == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(filtered_df)


def test_negative_class_risk_estimate_stays_non_negative():
    """Each labeled positive has a unique feature, so the model could overfit by memorizing it."""
    is_labeled = np.arange(120) < 20
    features = toxicity.SparseFeatures(np.arange(20), np.arange(20), np.ones(20))
    weights, bias = toxicity.minimize_risk(features, is_labeled, 0.3, 20)
    scores = sigmoid(bias + features.times(weights, 120))
    assert scores[~is_labeled].mean() - 0.3 * scores[is_labeled].mean() > -0.01


def test_score_equals_prior_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    score = toxicity.fit_toxicity(empty_df, empty_df, prior=0.25).score()
    assert empty_df.select(score).isEmpty()
    scores = create_documents_df(spark, [(1, None), (2, "a b")]).select(score).collect()
    assert [row[0] for row in scores] == pytest.approx([0.25, 0.25])


def test_pairwise_ranker_generalizes_to_unseen_documents(spark):
    rng = Random(3)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:9] * 40,
    ]
    rows = [
        (
            n,
            (
                corruptions[n % 3](generate_text(rng, 50))
                if n % 2
                else generate_text(rng, 50)
            ),
        )
        for n in range(120)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    pairs = [(n, n + 1) for n in range(0, 60, 2)] + [(0, 1), (None, 1), (0, 5555)]
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )

    scored_df = docs.select("doc_id", ranker.strength().alias("strength"))
    strengths = dict(scored_df.collect())
    assert (
        strengths[901] == strengths[902] and np.isfinite(list(strengths.values())).all()
    )
    cutoff = quality.Ranking.of(scored_df.where("doc_id BETWEEN 60 AND 119")).quantile(
        0.5
    )
    assert [n for n in range(60, 120) if strengths[n] >= cutoff] == list(
        range(60, 120, 2)
    )

    filtered_df = ranker.without_weakest(docs.where("doc_id BETWEEN 60 AND 119"), 0.5)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(60, 120, 2)
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert ranker.without_weakest(docs, 0).count() == docs.count()
    assert ranker.without_weakest(docs.limit(0), 0.5).isEmpty()


def test_pairwise_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0])
    differences = rng.normal(size=(20_000, 2))
    differences[rng.random(20_000) > sigmoid(differences @ true_weights)] *= -1
    assert quality.fit_pairwise_logistic(differences, 1e-6) == pytest.approx(
        true_weights, abs=0.1
    )


def test_quantile_does_not_split_ties():
    ranking = quality.Ranking(np.array([0.0, 1.0, 5.0]), np.array([1, 6, 3]))
    assert [ranking.quantile(fraction) for fraction in (0, 0.3, 0.5, 1)] == [
        -0.5,
        0.5,
        3.0,
        5.5,
    ]


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
        (queries.quality_scores, "quality", 0.3, 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels(
    spark, larger_tables, query, label, threshold, least_recall
):
    labels = spark.read.parquet(f"{larger_tables}/labels.parquet").toPandas()
    scores = query(spark, larger_tables).toPandas()
    folds = scores.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5)
    assert (scores.held_out == (folds == 0)).all() and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    test_set = scores[scores.held_out].merge(labels)
    assert (test_set.predicted == test_set[label]).groupby(
        test_set[label]
    ).mean().min() >= least_recall


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path, query):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = {
        name: F.abs(F.col(name) - held_out.cast("int")) for name in ("toxic", "quality")
    }
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet").withColumns(flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, sample_tables)
    )
