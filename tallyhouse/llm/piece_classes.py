"""The output classes of the language model, and what corpus counts say of them and of the pieces within them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class PieceHierarchy(NamedTuple):
    """A two-level vocabulary hierarchy: ``slots`` maps each piece to a slot, and ``classes`` maps each slot to a class.

    Each frequent piece has its own slot, and the remaining pieces of a class share one. ``log_shares`` holds each
    piece's natural log probability within its slot. This bounds the size of the slot bigram table for any corpus while
    still counting every token.
    """

    slots: np.ndarray
    log_shares: np.ndarray
    classes: np.ndarray
    slot_weights: np.ndarray

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        classes: int,
        common_pieces: int,
    ) -> PieceHierarchy:
        """Build the hierarchy from training ``counts``, with additive smoothing of 0.5 to avoid zero probabilities."""
        weights = counts + 0.5
        piece_classes = _assign_frequency_classes(weights, is_word_start, classes)
        common_ids = np.argsort(-counts, kind="stable")[
            : min(common_pieces, np.count_nonzero(counts))
        ]
        labels = piece_classes.copy()
        labels[common_ids] = classes + np.arange(len(common_ids))
        _, representative_ids, slots = np.unique(
            labels, return_index=True, return_inverse=True
        )
        slot_weights = np.bincount(slots, weights)
        log_probs = np.log(weights / slot_weights[slots], dtype=np.float32)
        return cls(
            slots.astype(np.int32),
            log_probs,
            piece_classes[representative_ids],
            slot_weights,
        )

    @property
    def pair_cells(self) -> int:
        return len(self.classes) ** 2

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Return each piece's flat index in the slot bigram table.

        Expects whole documents terminated by the end id. The last id wraps around as the context of the first piece.
        """
        slots = self.slots.take(ids)
        return np.roll(slots, 1) * len(self.classes) + slots

    def next_shares(self, bigram_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next class probabilities and within-class slot natural log probabilities, given the previous slot.

        Uses Witten-Bell smoothing (Witten and Bell, 1991): counts are interpolated with the unigram distribution,
        weighted by the previous slot's number of distinct successors.
        """
        counts = bigram_counts.reshape(len(self.classes), -1)
        num_successors = np.count_nonzero(counts, axis=1, keepdims=True) + 1
        smoothed = counts + num_successors * (
            self.slot_weights / self.slot_weights.sum()
        )
        class_counts = smoothed @ np.eye(self.classes.max() + 1)[self.classes]
        class_probs = class_counts / class_counts.sum(axis=1, keepdims=True)
        return class_probs.astype(np.float32), np.log(
            smoothed / class_counts[:, self.classes], dtype=np.float32
        )


def _assign_frequency_classes(
    weights: np.ndarray, is_word_start: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin pieces into classes of similar total weight, most frequent first, grouping word-initial pieces separately."""
    order = np.lexsort((-weights, is_word_start))
    cum_weights = np.cumsum(weights[order])
    classes = np.empty(len(weights), np.int64)
    start = 0
    for remaining in range(num_classes, 0, -1):
        assigned_weight = cum_weights[start] - weights[order[start]]
        end = np.searchsorted(
            cum_weights,
            assigned_weight + (cum_weights[-1] - assigned_weight) / remaining,
            side="right",
        )
        end = min(max(end, start + 1), len(weights) - remaining + 1)
        classes[order[start:]], start = num_classes - remaining, end
    return classes
