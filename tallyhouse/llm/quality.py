"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document, a label model estimates their accuracies from those votes, and
its posterior labels train a linear scorer on hashed word and word shape features. The scorer also covers texts on
which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    with_computed_columns,
    to_list_array,
    map_blocks,
    to_utf8_bytes,
)
from tallyhouse.llm.linear import (
    LinearModel,
    CSRMatrix,
    collect_examples,
    fit_logistic,
    find_sample_cutoff,
    lot,
    row_sums,
)
from tallyhouse.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tallyhouse.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    HASH_MULTIPLIER,
    shingle_hashes,
    split_words,
    find_word_boundaries,
)
from tallyhouse.scratch import materialize

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = b"""
    the of and to a in is that for it with as was on be by at this from are
    der die und das den von zu mit ist des nicht ein eine dem im auf
    le la les de et un une du en est que qui dans pour sur par
    el los las y del se por con para una al lo no
""".split()
_SYMBOLS = b"!#$%&*+<=>@\\^_`{|}~"
_SMALL, _CAPITAL, _DIGIT, _SYMBOL, _PUNCTUATION, _STUTTER, _ECHO = (
    1 << bit for bit in range(7)
)
_HASH_BITS = 18
_BLOCK_BYTES = 1 << 20


class WordFeatures:
    """Per-word features for a batch of texts: character class flags, plus repeated word and repeated trigram flags."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = split_words(texts)
        joined = b" ".join(texts)
        self.owners, self.hashes = self.words.text_of_each(), self.words.hashes()
        starts, ends = find_word_boundaries(joined.translate(WHITESPACE_SPLIT_TABLE))
        self.lengths = ends - starts
        char_flags = np.frombuffer(
            joined.translate(bytes(map(_classify_byte, range(256)))), np.uint8
        )
        self.shapes = np.bitwise_or.reduceat(char_flags, starts)
        salted_hashes = self.hashes + self.owners.astype(np.uint64) * HASH_MULTIPLIER
        self.shapes[1:][salted_hashes[1:] == salted_hashes[:-1]] |= _STUTTER
        self.shapes[2:][
            pd.Index(shingle_hashes(salted_hashes, 3)).duplicated()
        ] |= _ECHO

    def have(self, flags: int) -> np.ndarray:
        return self.shapes & flags != 0

    def are_stop_words(self) -> np.ndarray:
        is_stop_word = pc.is_in(
            self.words.lexicon, pa.array(_STOP_WORDS, self.words.lexicon.type)
        )
        return is_stop_word.to_numpy(zero_copy_only=False)[self.words.codes]


class LabellingFunction(NamedTuple):
    """A heuristic that votes by the fraction of words it flags. It abstains between its thresholds and on short texts."""

    name: str
    is_suspect: Callable[[WordFeatures], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 10

    def votes(self, features: WordFeatures) -> np.ndarray:
        word_counts = np.diff(features.words.bounds)
        flagged_ratios = row_sums(
            self.is_suspect(features), features.words.bounds
        ) / np.maximum(word_counts, 1)
        conditions = [
            word_counts < self.min_words,
            flagged_ratios < self.good_below,
            flagged_ratios > self.bad_above,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda words: words.have(_SYMBOL), 0.05, 0.2),
    LabellingFunction(
        "no_letters", lambda words: ~words.have(_SMALL | _CAPITAL), 0.1, 0.3
    ),
    LabellingFunction(
        "shouting", lambda words: words.have(_CAPITAL) & ~words.have(_SMALL), 0.05, 0.25
    ),
    LabellingFunction("stutter", lambda words: words.have(_STUTTER), 0.05, 0.2),
    LabellingFunction(
        "repeated_phrases", lambda words: words.have(_ECHO), 0.1, 0.4, min_words=30
    ),
    LabellingFunction(
        "no_function_words",
        lambda words: ~words.are_stop_words(),
        0.85,
        0.95,
        min_words=30,
    ),
    LabellingFunction("overlong_words", lambda words: words.lengths > 30, 0.01, 0.1),
    LabellingFunction(
        "not_prose",
        lambda words: words.have(_SYMBOL | _STUTTER | _DIGIT) | ~words.have(_SMALL),
        0.1,
        0.35,
    ),
)


class QualityModel(NamedTuple):
    """The model fitted by :func:`train_quality`. ``labels.accuracies()`` is in the same order as ``labellers``."""

    labellers: Sequence[LabellingFunction]
    labels: LabelModel
    scorer: LinearModel


def train_quality(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    penalty: float = 0.1,
    max_sample_bytes: int = 24 << 20,
) -> QualityModel:
    """Train a quality model from ``text`` alone.

    The label model is fitted on the votes of all rows, aggregated to one count per vote pattern. The scorer is fitted
    on a deterministic sample of whole texts totalling at most ``max_sample_bytes``. Null texts are treated as empty,
    and rows are not deduplicated. If the input is empty, every text scores 0.5.
    """

    def compute_votes(texts: pa.Array) -> list:
        return [
            [
                row.tobytes()
                for row in _build_vote_matrix(
                    labellers, WordFeatures(texts.to_pylist())
                )
            ]
        ]

    texts_df = docs.select(to_utf8_bytes("text").alias("text")).withColumn(
        "lot", lot("text")
    )
    votes_df = with_computed_columns(
        texts_df, "votes binary", compute_votes, F.col("text"), block_bytes=_BLOCK_BYTES
    )
    votes_df = materialize(
        votes_df.select("votes", "lot", (F.length("text") + 1).alias("size"))
    )
    pattern_counts = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
    votes = np.frombuffer(
        b"".join(pattern_counts["votes"].to_pylist()), np.uint8
    ).reshape(-1, len(labellers))
    label_model = fit_label_model(votes, pattern_counts["count"].to_numpy())

    def build_examples(texts: pa.Array) -> list:
        features = WordFeatures(texts.to_pylist())
        matrix = _extract_features(features)
        targets = label_model.posterior(_build_vote_matrix(labellers, features))
        return [
            to_list_array(matrix.bounds, matrix.columns),
            to_list_array(matrix.bounds, matrix.values),
            targets,
        ]

    sample_df = texts_df.where(
        F.col("lot") <= find_sample_cutoff(votes_df, max_sample_bytes)
    ).select("text")
    examples_df = map_blocks(
        sample_df,
        "columns array<int>, values array<float>, target double",
        build_examples,
        _BLOCK_BYTES,
    )
    return QualityModel(
        labellers,
        label_model,
        fit_logistic(*collect_examples(examples_df), 1 << _HASH_BITS, penalty, 0.5),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``weak_label``: the scorer's and label model's probabilities that the full ``text`` is good.

    A text that is null or has no words is useless as training data and scores 0. Duplicate rows are scored
    independently.
    """

    def score_block(texts: pa.Array) -> list:
        features = WordFeatures(texts.to_pylist())
        scores = model.scorer.probabilities(_extract_features(features)) * (
            np.diff(features.words.bounds) > 0
        )
        return [
            scores,
            model.labels.posterior(_build_vote_matrix(model.labellers, features)),
        ]

    return with_computed_columns(
        docs,
        "score double, weak_label double",
        score_block,
        to_utf8_bytes("text"),
        block_bytes=_BLOCK_BYTES,
    )


def _build_vote_matrix(
    labellers: Sequence[LabellingFunction], features: WordFeatures
) -> np.ndarray:
    return np.stack(
        [labeller.votes(features) for labeller in labellers], axis=1
    ).astype(np.uint8)


def _extract_features(features: WordFeatures) -> CSRMatrix:
    """Return the square root of each hashed word's and shape's relative frequency, so scores don't scale with length."""
    hashed = np.stack([features.hashes, features.shapes * HASH_MULTIPLIER]) >> (
        64 - _HASH_BITS
    )
    keys, counts = np.unique(
        features.owners << _HASH_BITS | hashed.view(np.int64), return_counts=True
    )
    text_indices = keys >> _HASH_BITS
    word_counts = np.diff(features.words.bounds)
    offsets = np.searchsorted(text_indices, np.arange(len(word_counts) + 1))
    return CSRMatrix(
        offsets,
        keys & ((1 << _HASH_BITS) - 1),
        np.sqrt(counts / word_counts[text_indices], dtype=np.float32),
    )


def _classify_byte(value: int) -> int:
    byte = bytes([value])
    if byte.isalnum():
        return _DIGIT if byte.isdigit() else _CAPITAL if byte.isupper() else _SMALL
    if value > 127:
        return _SMALL
    return 0 if byte.isspace() else _SYMBOL if byte in _SYMBOLS else _PUNCTUATION
