"""Scoring documents with a causal self-attention language model that is trained on the corpus itself.

The network predicts the class of the next subword piece, and corpus counts give the piece within its class (Goodman,
"Classes for fast maximum entropy training", 2001). That is a proper distribution over the whole vocabulary, at a
small part of the cost of a full softmax. The counts are of neighbouring pieces, so they also connect the last piece
directly to the output (as in Mikolov et al., "Strategies for training large scale neural network language models",
2011), and the small network need not spend itself on learning to spell.

Training passes once over every training token, in a few legs. In each leg all tasks start from the same parameters and
learn from their own partitions, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.attention import NetworkConfig, AttentionNetwork, Trainer
from tallyhouse.llm.blocks import (
    arrow_layout,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    to_record_batch,
)
from tallyhouse.llm.encoded_corpus import (
    BLOCK_COLUMNS,
    EncodedBlock,
    EncodedCorpus,
    iter_rows,
    decode_lexicon_counts,
    count_training_tokens,
    unpack,
)
from tallyhouse.llm.piece_classes import PieceHierarchy

# One (cumulative fraction of training tokens, learning rate) pair per round. Early rounds are short because replicas
# that diverge before learning a shared representation don't average well.
TRAINING_SCHEDULE = ((0.02, 1e-2), (0.15, 1e-2), (0.55, 6e-3), (1.0, 2e-3))
_TOKENS_PER_STEP = 2048
_SCORED_BLOCKS_SCHEMA = """
    block long, doc_ids array<long>, is_training array<boolean>, n_tokens array<long>, codes binary,
    scores array<double>, n_pieces array<long>
"""
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double, n_pieces long
"""


class LanguageModel(NamedTuple):
    """Network parameters and priors, each piece id's embedding row and class, and the within-class probabilities."""

    sizes: NetworkConfig
    parameters: np.ndarray
    priors: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    groups: PieceHierarchy
    pair_log_shares: np.ndarray

    def log_probabilities(
        self, piece_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of every piece in a batch of documents, each terminated by the end id.

        The end id also serves as the start token. Every window after a document's first begins with ``overlap``
        context-only pieces, so each piece is scored exactly once and never attends to another document.
        """
        context = self.sizes.context
        overlap = self.sizes.overlap
        stride = context - overlap
        n_extra_windows = np.maximum(-(-(np.diff(bounds) - context) // stride), 0)
        extra_starts = (
            np.repeat(bounds[:-1], n_extra_windows)
            + concat_ranges(np.ones_like(n_extra_windows), n_extra_windows) * stride
        )
        network = AttentionNetwork(self.sizes, self.parameters, self.priors)
        log_probs = self.pair_log_shares.take(
            self.groups.pairs(piece_ids)
        ) + self.groups.log_shares.take(piece_ids)
        inputs = np.roll(self.rows.take(piece_ids), 1)
        targets = self.classes.take(piece_ids)

        def score_windows(
            starts: np.ndarray, ends: np.ndarray, n_context_only: int
        ) -> None:
            for batch in _batch_slices(len(starts), context):
                positions = starts[batch, None] + np.arange(context)
                windows = inputs.take(positions, mode="clip")
                positions = positions[:, n_context_only:]
                class_log_probs = network.log_probabilities(
                    windows, targets.take(positions, mode="clip")
                )
                in_document = positions < ends[batch, None]
                log_probs[positions[in_document]] += class_log_probs[in_document]

        score_windows(bounds[:-1], bounds[1:], 0)
        score_windows(extra_starts, np.repeat(bounds[1:], n_extra_windows), overlap)
        return log_probs


def train_language_model(
    corpus: EncodedCorpus,
    config: NetworkConfig = NetworkConfig(),
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
) -> LanguageModel:
    """Train on all training documents, including duplicate rows. Without training data, the distribution is uniform.

    The model is reproducible up to rounding for a given partitioning; a different partitioning changes it slightly.
    """
    vocab_size = corpus.vocabulary.size
    lexicons_df = corpus.blocks.select("pieces", "piece_lengths", "counts")
    piece_counts = _sum_partition_vectors(
        lexicons_df, partial(_count_pieces, vocab_size), vocab_size
    )
    groups = PieceHierarchy.of(
        piece_counts, corpus.vocabulary.opens_word, config.classes, config.common_pieces
    )
    blocks_df = corpus.blocks.select(*BLOCK_COLUMNS)
    pair_counts = _sum_partition_vectors(
        blocks_df, partial(_count_pairs, groups), groups.pair_cells
    )
    class_priors, pair_log_probs = groups.next_shares(pair_counts)
    # Pieces unseen in training share one embedding per slot.
    embedding_keys = np.where(
        piece_counts > 0, np.arange(vocab_size), vocab_size + groups.slots
    )
    _, representative_ids, embedding_rows = np.unique(
        embedding_keys, return_index=True, return_inverse=True
    )
    priors = class_priors[groups.slots[representative_ids]]
    classes = groups.classes[groups.slots]
    parameters = AttentionNetwork.untrained(config, priors).parameters
    model = LanguageModel(
        config,
        parameters,
        priors,
        embedding_rows.astype(np.int32),
        classes,
        groups,
        pair_log_probs,
    )

    start_fraction = 0.0
    for end_fraction, rate in schedule:
        sums = _sum_partition_vectors(
            blocks_df,
            partial(_train_partition, model, (start_fraction, end_fraction), rate),
            len(parameters) + 1,
        )
        model = model._replace(
            parameters=(model.parameters + sums[:-1] / max(sums[-1], 1)).astype(
                np.float32
            )
        )
        start_fraction = end_fraction
    return model


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return one row per document, with ``score`` as the log10 probability of its ``n_pieces``, end token included.

    ``base_score`` is a word-level unigram baseline: the sum over the document's ``n_tokens`` of
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``, where ``c`` is the token's training count, ``N`` is ``train_tokens`` and
    ``V`` is the number of distinct training tokens. ``n_known`` counts the tokens with ``c > 0``. ``held_out`` marks
    rows excluded from training.

    Null texts and texts without words consist of the end token only. Rows with null or duplicate ids are scored
    normally, other input columns are ignored, and an empty corpus returns no rows.
    """
    totals_df, n_train_tokens, n_distinct = count_training_tokens(corpus)
    arrow_schema = arrow_layout(_SCORES_SCHEMA)

    def add_baseline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            codes = unpack(row["codes"])
            doc_starts = lengths_to_offsets(row["n_tokens"])[:-1]
            counts = decode_lexicon_counts(row["totals"])
            unigram_log_probs = np.log10(
                (counts + 0.5) / (n_train_tokens + 0.5 * (n_distinct + 1))
            )
            columns = (
                row["doc_ids"],
                np.logical_not(row["is_training"]),
                row["n_tokens"],
                np.add.reduceat((counts > 0).take(codes), doc_starts, dtype=np.int64),
                [n_train_tokens] * len(doc_starts),
                np.add.reduceat(unigram_log_probs.take(codes), doc_starts),
                row["scores"],
                row["n_pieces"],
            )
            yield to_record_batch(columns, arrow_schema)

    return (
        _score_corpus_blocks(corpus, model)
        .join(totals_df, "block", "left")
        .mapInArrow(add_baseline, _SCORES_SCHEMA)
    )


def _score_corpus_blocks(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    arrow_schema = arrow_layout(_SCORED_BLOCKS_SCHEMA)

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block = EncodedBlock(row)
            token_pieces = block.pieces(block.codes)
            bounds = list_offsets(token_pieces)[block.bounds]
            log_probs = model.log_probabilities(
                token_pieces.flatten().to_numpy(), bounds
            )
            row["scores"] = np.add.reduceat(
                log_probs, bounds[:-1], dtype=np.float64
            ) / np.log(10)
            row["n_pieces"] = np.diff(bounds)
            yield to_record_batch(
                [[row[name]] for name in arrow_schema.names], arrow_schema
            )

    return corpus.blocks.select("block", "doc_ids", *BLOCK_COLUMNS).mapInArrow(
        score_blocks, _SCORED_BLOCKS_SCHEMA
    )


def _sum_partition_vectors(
    blocks_df: DataFrame,
    compute_vector: Callable[[Iterable[dict]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute one vector per partition and sum them in a shuffle, so the driver collects only a single vector."""

    def emit_sparse_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(iter_rows(batches))
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = (
        blocks_df.mapInArrow(emit_sparse_entries, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value"))
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in sums.columns), size).astype(
        np.float64
    )


def _count_pieces(pieces: int, rows: Iterable[dict]) -> np.ndarray:
    counts = np.zeros(pieces)
    for row in rows:
        weights = np.repeat(unpack(row["counts"]), unpack(row["piece_lengths"]))
        counts += np.bincount(unpack(row["pieces"]), weights, pieces)
    return counts


def _count_pairs(groups: PieceHierarchy, rows: Iterable[dict]) -> np.ndarray:
    counts = np.zeros(groups.pair_cells, np.int64)
    for block in map(EncodedBlock, rows):
        np.add.at(
            counts,
            groups.pairs(block.pieces(block.training_codes()).flatten().to_numpy()),
            1,
        )
    return counts


def _train_partition(
    model: LanguageModel, shares: tuple[float, float], rate: float, rows: Iterable[dict]
) -> np.ndarray:
    """Train on the slice of each block's training tokens given by the start and end fractions in ``shares``.

    Returns the parameter delta weighted by the number of pieces trained on, with that count appended.
    """
    network = AttentionNetwork(model.sizes, model.parameters.copy(), model.priors)
    context = model.sizes.context
    trainer, n_pieces = Trainer(network, rate), 0
    for block in map(EncodedBlock, rows):
        codes = block.training_codes()
        start, end = (round(fraction * len(codes)) for fraction in shares)
        piece_ids = block.pieces(codes[start:end]).flatten().to_numpy()
        # Documents are packed into fixed-length windows, and the last window is padded by wrapping around.
        shape = -(-len(piece_ids) // context), context
        inputs = np.resize(np.roll(piece_ids, 1), shape)
        targets = np.resize(piece_ids, shape)
        order = np.random.default_rng(0).permutation(len(inputs))
        for batch in _batch_slices(len(order), context):
            trainer.step(
                model.rows.take(inputs[order[batch]]),
                model.classes.take(targets[order[batch]]),
            )
        n_pieces += len(piece_ids)
    return np.append(network.parameters - model.parameters, 1.0) * n_pieces


def _batch_slices(n_windows: int, context: int) -> Iterator[slice]:
    batch_size = max(_TOKENS_PER_STEP // context, 1)
    return (
        slice(start, start + batch_size) for start in range(0, n_windows, batch_size)
    )
