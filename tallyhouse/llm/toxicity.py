"""A toxicity classifier: logistic regression on character n-grams, each scaled by its naive Bayes log-count ratio.

Follows Wang and Manning, "Baselines and bigrams" (ACL 2012). Character n-grams are language-independent, need no word
list, and still match insults that are inflected or concatenated with other characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import with_computed_columns, to_list_array, to_utf8_bytes
from tallyhouse.llm.linear import (
    LinearModel,
    CSRMatrix,
    collect_examples,
    fit_logistic,
    find_sample_cutoff,
    lot,
)
from tallyhouse.llm.words import PUNCTUATION_SPLIT_TABLE, HASH_MULTIPLIER
from tallyhouse.scratch import materialize, materialize_with_metrics

_HASH_BITS = 22
_CHARACTERS_PER_BATCH = 1 << 18
_PRIOR = 0.1
# Common n-grams have small but highly significant ratios, and would only make the feature rows denser.
_MIN_RATIO = 1.0
# Term frequency saturates below this value, so that one repeated benign n-gram cannot dominate the score.
_SATURATION = 3


class NgramFeatures(NamedTuple):
    """The model's vocabulary: sorted n-gram hashes and their log-count ratios."""

    lengths: range
    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, texts: Sequence[bytes]) -> CSRMatrix:
        """Vectorize the texts, one row each, weighting every vocabulary n-gram by its ratio times a saturated count."""
        hash_to_column = np.full(1 << _HASH_BITS, -1, np.int32)
        hash_to_column[self.hashes] = np.arange(len(self.hashes))
        in_vocabulary = hash_to_column >= 0
        num_columns = max(len(self.hashes), 1)
        flat_indices = [
            hash_to_column[chunk[in_vocabulary[chunk]]] + np.int64(row * num_columns)
            for row, text in enumerate(texts)
            for chunk in _hash_ngrams(text, self.lengths)
        ]
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        offsets = np.searchsorted(
            unique_indices, np.arange(len(texts) + 1) * num_columns
        )
        columns = unique_indices % num_columns
        return CSRMatrix(
            offsets,
            columns,
            self.ratios[columns] * _SATURATION * counts / (counts + _SATURATION - 1),
        )


class ToxicityModel(NamedTuple):
    """The n-gram features and linear model fitted by :func:`train_toxicity`."""

    features: NgramFeatures
    linear: LinearModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ngram_lengths: range = range(3, 6),
    max_features: int = 1 << 15,
    min_evidence: float = 10.0,
    penalty: float = 3.0,
    max_examples: int = 200_000,
    max_entries: int = 5_000_000,
) -> ToxicityModel:
    """Train a classifier on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

    A deterministic sample of at most ``max_examples`` labels is broadcast to avoid shuffling the corpus. The ratios are
    computed from all sampled texts. The features are the ``max_features`` n-grams most associated with the label, among
    those with a G-statistic of at least ``min_evidence``; without that threshold, noise from thousands of benign
    n-grams accumulates in long texts. The weights are fitted on a subsample limited to ``max_entries`` feature entries.

    Null labels, labels with a null id and conflicting labels are ignored, and duplicate labels count once. Every row
    with a labelled id is a training example. With no examples, every text scores 0.1. Raises ``ValueError`` if there
    are examples but none fit within ``max_entries``.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("target"))
        .filter("target IN (0, 1)")
    )
    sampled_labels = materialize(
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = _select_features(examples, ngram_lengths, max_features, min_evidence)

    def featurize_block(texts: pa.Array) -> list:
        matrix = features.of(texts.to_pylist())
        return [
            to_list_array(matrix.bounds, matrix.columns),
            to_list_array(matrix.bounds, matrix.values),
        ]

    featurized = with_computed_columns(
        examples,
        "columns array<int>, values array<float>",
        featurize_block,
        to_utf8_bytes("text"),
    )
    # Salt the hash: the sample holds the smallest id hashes, which would otherwise fall into a few coarse buckets.
    size = (F.size("columns") + 1).alias("size")
    sample_bucket = lot(F.lit("weights"), "doc_id").alias("lot")
    featurized = materialize(
        featurized.select("columns", "values", "target", sample_bucket, size)
    )
    feature_matrix, targets = collect_examples(
        featurized.filter(F.col("lot") <= find_sample_cutoff(featurized, max_entries))
    )
    if not len(targets) and not featurized.isEmpty():
        raise ValueError(
            f"There are labelled texts, but max_entries={max_entries} admits none of them"
        )
    return ToxicityModel(
        features,
        fit_logistic(feature_matrix, targets, len(features.hashes), penalty, _PRIOR),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add ``output_column`` with the probability that the whole ``text`` is toxic. No other column affects the score.

    A null or empty text has no n-grams and is scored from the bias alone. Every row is scored, including duplicates.
    """

    def score_block(texts: pa.Array) -> list:
        return [model.linear.probabilities(model.features.of(texts.to_pylist()))]

    return with_computed_columns(
        docs, f"`{output_column}` double", score_block, to_utf8_bytes("text")
    )


def _select_features(
    examples: DataFrame, lengths: range, max_features: int, min_evidence: float
) -> NgramFeatures:
    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for text, target in zip(*batch.columns):
                counts[int(target.as_py())][
                    _merge_distinct(_hash_ngrams(text.as_py(), lengths))
                ] += 1
        seen_hashes = np.flatnonzero(counts[0] | counts[1])
        yield pa.record_batch(
            {
                "ngram": seen_hashes,
                "clean": counts[0, seen_hashes],
                "toxic": counts[1, seen_hashes],
            }
        )

    partial_counts = examples.select(to_utf8_bytes("text"), "target").mapInArrow(
        count_partition_ngrams, "ngram long, clean int, toxic int"
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in ("clean", "toxic")}
    counts, totals = materialize_with_metrics(
        partial_counts.groupBy("ngram").agg(*sum_exprs.values()), **sum_exprs
    )
    totals = {name: (total or 0) + 1 for name, total in totals.items()}
    class_shares = {
        name: total / sum(totals.values()) for name, total in totals.items()
    }
    occurrences = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.col(name)
        * F.log(F.greatest(name, F.lit(1)) / occurrences / class_shares[name])
        for name in class_shares
    )
    # Split the two pseudo-counts in proportion to the class totals, so smoothing favours neither class for rare n-grams.
    ratio = F.log(
        (F.col("toxic") / class_shares["toxic"] + 2)
        / (F.col("clean") / class_shares["clean"] + 2)
    )
    is_informative = (g_statistic >= min_evidence) & (F.abs(ratio) >= _MIN_RATIO)
    selected = (
        counts.filter(is_informative)
        .orderBy(g_statistic.desc(), "ngram")
        .limit(max_features)
    )
    table = (
        selected.select("ngram", ratio.cast("float").alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    return NgramFeatures(
        lengths, table["ngram"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()
    )


def _hash_ngrams(text: bytes, lengths: range) -> Iterator[np.ndarray]:
    """Yield chunks of n-gram hashes after lower-casing, replacing punctuation with spaces and padding both ends."""
    normalized = (
        f" {text.translate(PUNCTUATION_SPLIT_TABLE).decode(errors='replace').lower()} "
    )
    for start in range(0, len(normalized), _CHARACTERS_PER_BATCH):
        chunk = normalized[start : start + _CHARACTERS_PER_BATCH + lengths[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        rolling_hashes = np.zeros(len(code_points) + 1, np.uint64)
        ngram_hashes = []
        for length in range(1, lengths[-1] + 1):
            rolling_hashes = (
                rolling_hashes[:-1] + code_points[length - 1 :]
            ) * HASH_MULTIPLIER
            if length in lengths:
                ngram_hashes.append(
                    rolling_hashes[:_CHARACTERS_PER_BATCH] >> (64 - _HASH_BITS)
                )
        yield np.concatenate(ngram_hashes).view(np.int64)


def _merge_distinct(chunks: Iterable[np.ndarray]) -> np.ndarray:
    distinct = np.empty(0, np.uint32)
    for chunk in chunks:
        distinct = np.sort(np.concatenate([distinct, chunk.astype(np.uint32)]))
        distinct = np.concatenate(
            [distinct[:1], distinct[1:][distinct[1:] != distinct[:-1]]]
        )
    return distinct
