"""Test the attention network against numerical and token-by-token references, and the scores against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.attention import NetworkConfig, AttentionNetwork
from tallyhouse.llm.blocks import lengths_to_offsets
from tallyhouse.llm.encoded_corpus import (
    encode_corpus,
    decode_lexicon_counts,
    count_training_tokens,
)
from tallyhouse.llm.language_model import score_corpus, train_language_model
from tallyhouse.llm.piece_classes import PieceHierarchy
from tallyhouse.llm.pieces import default_model_path
from tallyhouse.llm.tables import in_fold, read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents

# The first word of each synthetic sentence determines its last, so a bigram model cannot predict the last word.
SENTENCES = [
    f"{first} is the {last}"
    for first, last in [("red", "fire"), ("blue", "sea"), ("green", "grass")]
]
RIGHT = "red is the fire blue is the sea " * 9
WRONG = "red is the sea blue is the fire " * 9
TEXTS = [
    RIGHT,
    WRONG,
    *EDGE_CASE_TEXTS * 2,
    *(" ".join(random.Random(n).choices(SENTENCES, k=600)) for n in range(900)),
]
FIRST_TRAINING_INDEX = 2 + len(EDGE_CASE_TEXTS)


@pytest.fixture(scope="module")
def corpus(spark):
    return encode_corpus(
        documents(spark, enumerate(TEXTS)),
        F.col("doc_id") >= FIRST_TRAINING_INDEX,
        default_model_path(),
        1 << 19,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus)


@pytest.fixture(scope="module")
def scores(corpus, model):
    return sorted(score_corpus(corpus, model).collect())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    config = NetworkConfig(context=5, overlap=1, width=3, hidden=4, classes=6)
    windows = np.arange(10).reshape(2, 5)
    classes = rng.integers(6, size=(2, 5))
    priors = rng.dirichlet(np.ones(6), 10)
    weights = rng.normal(
        size=len(AttentionNetwork.untrained(config, priors).parameters)
    )

    def loss_bits(parameters: np.ndarray) -> float:
        return -AttentionNetwork(config, parameters, priors).log_probabilities(
            windows, classes
        ).sum() / math.log(2)

    numerical_grads = [
        (loss_bits(weights + step) - loss_bits(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    analytic_grads = AttentionNetwork(config, weights, priors).gradients(
        windows, classes
    )
    assert np.concatenate(analytic_grads, axis=None) == pytest.approx(
        numerical_grads, abs=1e-5
    )


def test_overlapping_windows_score_each_piece_once_using_only_its_left_context(
    corpus, model
):
    rng = np.random.default_rng(3)
    end_id = corpus.vocabulary.end_id
    config = model.sizes
    sequences = [
        [*rng.choice(np.flatnonzero(model.rows), length), end_id]
        for length in (0, 14, 15, 16, 27, 28, 70)
    ]
    network = AttentionNetwork(config, model.parameters, model.priors)
    stride = config.context - config.overlap
    expected = []
    for ids in sequences:
        for pos, piece in enumerate(ids):
            context = [end_id, *ids][
                max(pos - config.overlap, 0) // stride * stride : pos + 1
            ]
            window = model.rows[context + [0] * (config.context - len(context))][None]
            log_probs = network.log_probabilities(
                window, np.full(window.shape, model.classes[piece])
            )
            in_class_log_prob = model.pair_log_shares[
                tuple(model.groups.slots[[context[-1], piece]])
            ]
            expected.append(
                log_probs[0, len(context) - 1]
                + in_class_log_prob
                + model.groups.log_shares[piece]
            )
    actual = model.log_probabilities(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("start", ["", "red is the", "zebra"])
def test_next_piece_probabilities_sum_to_one(corpus, model, start):
    vocab_size = corpus.vocabulary.size
    context = corpus.vocabulary.library.encode(start)
    ids = np.array(
        [[*context, piece, corpus.vocabulary.end_id] for piece in range(vocab_size)]
    )
    log_probs = model.log_probabilities(
        ids.ravel(), ids.shape[1] * np.arange(vocab_size + 1)
    ).reshape(ids.shape)
    assert np.exp(log_probs[:, -2]).sum() == pytest.approx(1, abs=1e-4)


def test_rare_pieces_are_pooled_by_class_and_still_counted():
    ids = np.array([0, 1, 0, 1, 0, 2, 3, 4, 0, 1])
    hierarchy = PieceHierarchy.of(
        np.bincount(ids, minlength=6), np.zeros(6, bool), classes=2, common_pieces=2
    )
    assert hierarchy.slots.tolist() == [
        1,
        2,
        0,
        0,
        0,
        0,
    ] and hierarchy.classes.tolist() == [1, 0, 1]
    class_probs, log_probs = hierarchy.next_shares(
        np.bincount(hierarchy.pairs(ids), minlength=hierarchy.pair_cells)
    )
    probs = (class_probs[:, hierarchy.classes] * np.exp(log_probs))[
        :, hierarchy.slots
    ] * np.exp(hierarchy.log_shares)
    assert probs.sum(axis=1) == pytest.approx(1)
    # Piece 0 occurs 4 times with 2 distinct successors. Piece 1 follows it 3 times and has unigram probability 3.5/13.
    assert probs[hierarchy.slots[0], 1] == pytest.approx((3 + 3 * 3.5 / 13) / (4 + 3))


def test_attention_beats_bigram_and_word_unigram_baselines_on_held_out_prose(
    spark, large_sample_dir
):
    prose_corpus = encode_corpus(
        read_corpus_table(spark, large_sample_dir, "documents"),
        ~in_fold(1),
        default_model_path(),
    )
    trained = train_language_model(prose_corpus)
    bigram_baseline = trained._replace(
        parameters=AttentionNetwork.untrained(trained.sizes, trained.priors).parameters
    )

    def score_per_word(model) -> tuple[float, float]:
        held_out_df = score_corpus(prose_corpus, model).filter("held_out")
        return held_out_df.selectExpr(
            "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)"
        ).first()

    score, base_score = score_per_word(trained)
    assert score > max(base_score, score_per_word(bigram_baseline)[0] + 0.1)


def test_model_uses_earlier_context_and_beats_unigram_on_held_out_text(scores):
    right, wrong = scores[:2]
    assert right.held_out and right.base_score == pytest.approx(wrong.base_score)
    assert wrong.score + 10 < right.score > 0.5 * right.base_score


def test_unigram_columns_match_python_reference(corpus, scores):
    tokenized = [[*(text or "").encode().lower().split(), None] for text in TEXTS]
    counts = Counter(
        token for tokens in tokenized[FIRST_TRAINING_INDEX:] for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, tokens in zip(scores, tokenized, strict=True):
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert row[1:6] == (
            row.doc_id < FIRST_TRAINING_INDEX,
            len(tokens),
            n_known,
            counts.total(),
            pytest.approx(base_score),
        )
        assert (
            row.n_pieces
            == len(corpus.vocabulary.library.encode(b" ".join(tokens[:-1]))) + 1
            and row.score < 0
        )


def test_empty_training_set_gives_no_known_tokens_and_uniform_piece_probabilities(
    spark,
):
    held_out_corpus = encode_corpus(
        documents(spark, [(1, "the sea")]), F.lit(None), default_model_path()
    )
    (row,) = score_corpus(
        held_out_corpus, train_language_model(held_out_corpus)
    ).collect()
    assert row == (
        1,
        True,
        3,
        0,
        0,
        0,
        pytest.approx(-3 * math.log10(held_out_corpus.vocabulary.size)),
        3,
    )


def test_word_counts_do_not_depend_on_bucket_count(corpus):
    def collect_counts(bucket_entries: int):
        totals_df, *sums = count_training_tokens(corpus, bucket_entries)
        return {
            row.block: decode_lexicon_counts(row.totals).tolist()
            for row in totals_df.collect()
        }, sums

    assert collect_counts(3) == collect_counts(10**6)
