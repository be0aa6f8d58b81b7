"""Test the label model, logistic regression, and quality and toxicity classifiers on synthetic junk and insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.linear import CSRMatrix, fit_logistic, find_sample_cutoff, lot
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.weak_labels import ABSTAIN, fit_label_model
from tests.llm.support import collect_by_doc_id, documents, random_text, table, words

TOXIC_WORDS = ["zhwyck", "quvjex", "ÖXÖCHY"]


def test_em_recovers_labeller_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.65, 0.6, 0.55])
    y_true = rng.random((40_000, 1)) < 0.7
    votes = (y_true == (rng.random((len(y_true), 5)) < accuracies)).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true[:, 0]).mean() > (
        majority_vote == y_true[:, 0]
    ).mean() + 0.04


def test_logistic_regression_converges_to_mean_soft_target_per_group():
    matrix = CSRMatrix(np.arange(2001), np.repeat([0, 1], 1000), np.ones(2000))
    model = fit_logistic(
        matrix,
        np.repeat([0.1, 0.3, 0.8, 1.0], 500),
        features=2,
        penalty=1e-3,
        prior=0.5,
    )
    assert model.probabilities(matrix)[[0, -1]] == pytest.approx([0.2, 0.9], abs=0.005)


def test_sample_nearly_fills_budget_without_exceeding_it(spark):
    df = spark.range(200_000).select(lot("id").alias("lot"), F.lit(3).alias("size"))
    assert 90 <= df.filter(F.col("lot") <= find_sample_cutoff(df, 300)).count() <= 100


def make_natural_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.35 else word
        for word in words(seed, count)
    ]


JUNK_GENERATORS = [
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: "$$$ ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:12] for _ in range(9)),
]


def test_quality_model_trains_without_labels_and_generalizes_to_unseen_texts(spark):
    def make_corpus(seeds: range):
        generators = JUNK_GENERATORS + [" ".join] * 12
        return documents(
            spark,
            (
                (seed, generators[seed % 16](make_natural_words(seed, 40 + seed % 90)))
                for seed in seeds
            ),
        )

    model = train_quality(make_corpus(range(400)))
    held_out_df = make_corpus(range(400, 560)).union(
        documents(spark, [(0, None), (1, " ")])
    )
    scores = collect_by_doc_id(score_quality(held_out_df, model), "score")
    assert all((score >= 0.5) == (doc_id % 16 >= 4) for doc_id, score in scores.items())
    assert (scores[0], scores[1]) == (0, 0) and model.labels.accuracies().min() > 0.7


def make_comment(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(seed, 20 + seed % 150)
    if seed % 5 == 0:
        tokens[5:5] = [
            insult + rng.choice(["", "s!", "ish"])
            for insult in rng.sample(TOXIC_WORDS, 2)
        ]
    return " ".join(tokens)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = documents(spark, ((seed, make_comment(seed)) for seed in range(500)))
    return train_toxicity(
        docs, labels(spark, ((seed, int(seed % 5 == 0)) for seed in range(400)))
    )


def test_toxicity_model_classifies_held_out_texts(spark, toxicity_model):
    held_out_df = documents(
        spark, ((seed, make_comment(seed)) for seed in range(400, 700))
    )
    scores = collect_by_doc_id(score_toxicity(held_out_df, toxicity_model), "score")
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items())


def test_long_text_is_not_truncated_or_flagged_for_length(spark, toxicity_model):
    long_text = f"{random_text('long', 3_000)} " * 20
    texts = [long_text, long_text + " ".join(TOXIC_WORDS).swapcase(), None, ""]
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, enumerate(texts)), toxicity_model), "score"
    )
    assert scores[0] < 0.5 < scores[1] and 0 < scores[2] == scores[3] < 0.5


def test_training_ignores_invalid_labels(spark):
    docs = documents(spark, ((seed, make_comment(seed)) for seed in range(3)))
    model = train_toxicity(
        docs, labels(spark, [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (9, 1)])
    )
    assert list(
        collect_by_doc_id(score_toxicity(docs, model), "score").values()
    ) == pytest.approx([0.1] * 3, abs=1e-3)


def test_trains_on_small_sample_of_many_labels_and_rejects_empty_sample(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'zhwyck' AS text", "1 AS toxic"
    )
    model = train_toxicity(docs, docs, max_examples=100, max_entries=50)
    assert score_toxicity(docs.limit(1), model).first().score > 0.9
    with pytest.raises(ValueError, match="admits none"):
        train_toxicity(docs, docs, max_examples=100, max_entries=0)
