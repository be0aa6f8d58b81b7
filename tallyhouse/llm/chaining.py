"""Collinear chaining and word-level alignment of the matches between one document and one source."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.blocks import concat_ranges
from tallyhouse.llm.words import HASH_MULTIPLIER

# Penalty per edit. A matching word scores 1, so an alignment extends through regions where four words in five match.
_EDIT_COST = 3
# Consecutive matching words needed to outweigh an edit. An alignment therefore ends with at least this many.
ANCHOR_WORDS = _EDIT_COST + 1
# X-drop threshold: stop extending once the score falls this far below the best score.
_MAX_DROP = 20
# Maximum number of words an extension can examine without finding a match.
_LOOKAHEAD_WORDS = _MAX_DROP // _EDIT_COST + 2
_NO_CHAIN = (float("-inf"), -1)
_ANCHOR_HASH_WEIGHTS = np.cumprod(np.full(ANCHOR_WORDS, HASH_MULTIPLIER))[::-1].copy()


class Match(NamedTuple):
    """A match of ``length`` words, at ``start`` in the document and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Document and source word ranges that differ by ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, match index)`` pairs."""

    def __init__(self, size: int):
        self._nodes = [_NO_CHAIN] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        nodes, index = self._nodes, index + 1
        while index < len(nodes) and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        best = _NO_CHAIN
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


class InvertedIndex:
    """Maps each hash to the texts that contain it."""

    def __init__(self, texts: Sequence[np.ndarray]):
        unique_per_text = [np.unique(text) for text in texts]
        hashes = np.concatenate(unique_per_text)
        order = np.argsort(hashes)
        self._count = len(texts)
        self._hashes = hashes[order]
        self._texts = np.repeat(np.arange(len(texts)), list(map(len, unique_per_text)))[
            order
        ]

    def having(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per text and one column per entry of ``hashes``."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        starts = self._hashes.searchsorted(unique_hashes)
        counts = self._hashes.searchsorted(unique_hashes, side="right") - starts
        mask = np.zeros((self._count, len(unique_hashes)), bool)
        mask[
            self._texts[concat_ranges(starts, counts)],
            np.repeat(np.arange(len(unique_hashes)), counts),
        ] = True
        return mask[:, inverse]


def candidate_window_mask(
    has_word: np.ndarray, has_anchor: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return, for each source, a mask of the ``min_words`` windows that could lie within a passage copied from it.

    A passage must start and end with an anchor (``ANCHOR_WORDS`` consecutive words) found in the source, and at least
    ``min_identity`` of its words must occur in the source.
    """
    prefix_sums = np.zeros((len(has_word), has_word.shape[1] + 1))
    np.cumsum(has_word - min_identity, axis=1, out=prefix_sums[:, 1:])
    start_min = np.minimum.accumulate(
        np.where(has_anchor, prefix_sums[:, :-ANCHOR_WORDS], np.inf), axis=1
    )
    end_max = np.maximum.accumulate(
        np.where(has_anchor, prefix_sums[:, ANCHOR_WORDS:], -np.inf)[:, ::-1], axis=1
    )[:, ::-1]
    end_max = end_max[:, min_words - ANCHOR_WORDS :]
    return start_min[:, : end_max.shape[1]] <= end_max + 1e-6


def run_hashes(words: np.ndarray) -> np.ndarray:
    """Return the rolling hash of every window of ``ANCHOR_WORDS`` words."""
    if len(words) < ANCHOR_WORDS:
        return np.empty(0, np.uint64)
    return np.correlate(words, _ANCHOR_HASH_WEIGHTS)


def find_maximal_matches(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> list[Match]:
    """Find the maximal exact matches of at least ``ANCHOR_WORDS`` words in regions that could contain a passage.

    Two runs of a single repeated word match at every offset, so they are aligned only at their starts and their ends.
    """
    doc_hashes = run_hashes(words)
    source_hashes = run_hashes(source)
    starts = _is_in(doc_hashes, source_hashes).nonzero()[0]
    if not len(starts) or starts[-1] + ANCHOR_WORDS - starts[0] < min_words:
        return []
    starts = _filter_candidate_seeds(
        starts, _is_in(words, source), min_words, min_identity
    )
    if not len(starts):
        return []
    # Keep left-maximal seeds: at least one occurrence in the source must not be preceded by the same word.
    seed_hashes = doc_hashes[starts]
    extendable_counts = _count_occurrences(
        seed_hashes ^ words[starts - 1], source_hashes[1:] ^ source[:-ANCHOR_WORDS]
    )
    starts = starts[
        (starts == 0)
        | (_count_occurrences(seed_hashes, source_hashes) > extendable_counts)
    ]
    source_starts = _is_in(source_hashes, doc_hashes[starts]).nonzero()[0]
    doc_in_run = _is_inside_run(doc_hashes, starts)
    source_in_run = _is_inside_run(source_hashes, source_starts)
    if has_runs := doc_in_run.any() or source_in_run.any():
        # A seed inside a run of one repeated word can only match a complete run of the same remaining length.
        doc_run_lengths = _remaining_run_lengths(words)
        source_run_lengths = _remaining_run_lengths(source)
        doc_remaining = doc_run_lengths[starts]
        source_remaining = source_run_lengths[source_starts]
        starts = starts[
            ~doc_in_run | _is_in(doc_remaining, source_remaining[~source_in_run])
        ]
        source_starts = source_starts[
            ~source_in_run | _is_in(source_remaining, doc_remaining[~doc_in_run])
        ]
    seed_index = defaultdict(lambda: defaultdict(list))
    matches = []
    for source_start in source_starts.tolist():
        seed_index[source_hashes.item(source_start)][
            source.item(source_start - 1) if source_start else None
        ].append(source_start)
    for start in starts.tolist():
        doc_prev_word = words.item(start - 1) if start else -1
        run_length = doc_run_lengths.item(start) if has_runs else 0
        for source_prev_word, source_starts in seed_index[
            doc_hashes.item(start)
        ].items():
            is_inside_run = run_length >= ANCHOR_WORDS and words.item(start) in (
                source_prev_word,
                doc_prev_word,
            )
            for source_start in (
                source_starts if source_prev_word != doc_prev_word else []
            ):
                if not is_inside_run or run_length == source_run_lengths.item(
                    source_start
                ):
                    max_length = min(len(words) - start, len(source) - source_start)
                    if (
                        length := (
                            words[start : start + max_length]
                            != source[source_start : source_start + max_length]
                        )
                        .tobytes()
                        .find(1)
                    ):
                        matches.append(
                            Match(
                                start,
                                source_start,
                                length if length > 0 else max_length,
                            )
                        )
    return matches


def build_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[list[Match]]:
    """Partition the matches into collinear chains, highest-scoring first, in O(n log n).

    A chain's score is its number of matched words minus ``gap_cost`` per word skipped in either text. The gap cost is
    separable into one term per adjacent match, so the best predecessor is a prefix maximum over source end positions.
    """
    matches = sorted(matches)
    source_ends = sorted({source_start + length for _, source_start, length in matches})
    # Fast path for repetitive text: all matches overlap in the source, so none can be chained.
    if max(map(attrgetter("source_start"), matches), default=0) < min(
        source_ends, default=1
    ):
        return [
            [match] for match in sorted(matches, key=attrgetter("length"), reverse=True)
        ]
    ends = [start + length for start, _, length in matches]
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for start, source_start, length in matches:
        while ends[pending[-1]] <= start:
            match_idx = pending.pop()
            source_end = matches[match_idx].source_end
            adjusted_score = scores[match_idx] + gap_cost * (
                ends[match_idx] + source_end
            )
            tree.offer(
                bisect_left(source_ends, source_end), (adjusted_score, match_idx)
            )
        adjusted_score, match_idx = tree.best_before(
            bisect_right(source_ends, source_start)
        )
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(match_idx if gain > 0 else -1)

    chains, visited = [], {-1}
    for match_idx in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while match_idx not in visited:
            visited.add(match_idx)
            chain.append(matches[match_idx])
            match_idx = predecessors[match_idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match], max_gap_edits: int
) -> Iterator[Alignment]:
    """Align the words along a chain and extend each alignment in both directions with X-drop.

    The chain is split at gaps of more than ``max_gap_edits`` edits, so that original text between two copied passages
    is not included in either.
    """
    aligned_end = 0
    for core in _align_gaps(words, source, chain, max_gap_edits):
        if core.end > aligned_end:
            doc_left, source_left, left_edits = _extend_xdrop(
                words[: core.start][::-1], source[: core.source_start][::-1]
            )
            doc_right, source_right, right_edits = _extend_xdrop(
                words[core.end :], source[core.source_end :]
            )
            aligned_end = core.end + doc_right
            source_range = (
                core.source_start - source_left,
                core.source_end + source_right,
            )
            yield Alignment(
                core.start - doc_left,
                aligned_end,
                *source_range,
                left_edits + core.edits + right_edits,
            )


def edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    left = memoryview(left)
    right = memoryview(right)
    wavefront = {0: 0}
    if abs(len(left) - len(right)) > limit or len(set(left).difference(right)) > limit:
        return None
    for edits in range(limit + 1):
        wavefront = _extend_diagonals(wavefront, left, right)
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits
        wavefront = _advance_wavefront(wavefront, len(left), len(right))
    return None


def _is_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    if not len(reference):
        return np.zeros(len(values), bool)
    sorted_reference = np.sort(reference)
    return (
        sorted_reference.take(sorted_reference.searchsorted(values), mode="clip")
        == values
    )


def _count_occurrences(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    sorted_reference = np.sort(reference)
    return sorted_reference.searchsorted(
        values, side="right"
    ) - sorted_reference.searchsorted(values)


def _filter_candidate_seeds(
    starts: np.ndarray, in_source: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Keep seeds within a seed-to-seed span that meets ``min_words`` and, ignoring word order, ``min_identity``."""
    prefix_sums = np.zeros(len(in_source) + 1)
    (in_source - min_identity).cumsum(out=prefix_sums[1:])
    max_deficits = np.maximum.accumulate(-prefix_sums[starts])
    span_starts = starts.take(
        max_deficits.searchsorted(-prefix_sums[starts + ANCHOR_WORDS] - 1e-6),
        mode="clip",
    )
    span_starts[starts + ANCHOR_WORDS - span_starts < min_words] = len(in_source)
    return starts[np.minimum.accumulate(span_starts[::-1])[::-1] <= starts]


def _is_inside_run(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the ``ANCHOR_WORDS`` words at each position all repeat the preceding word, using rolling hashes."""
    return (hashes[positions] == hashes[positions - 1]) & (positions > 0)


def _remaining_run_lengths(words: np.ndarray) -> np.ndarray:
    run_ends = np.flatnonzero(np.append(words[1:] != words[:-1], True))
    positions = np.arange(len(words))
    return run_ends[run_ends.searchsorted(positions)] + 1 - positions


def _align_gaps(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match], max_edits: int
) -> list[Alignment]:
    cores = []
    for match in chain:
        mismatches = int(
            np.count_nonzero(
                words[match.start : match.end]
                != source[match.source_start : match.source_end]
            )
        )
        core = Alignment(
            match.start, match.end, match.source_start, match.source_end, mismatches
        )
        if cores:
            prev = cores[-1]
            gap_edits = edit_distance(
                words[prev.end : core.start],
                source[prev.source_end : core.source_start],
                max_edits,
            )
            if gap_edits is not None:
                cores[-1] = Alignment(
                    prev.start,
                    core.end,
                    prev.source_start,
                    core.source_end,
                    prev.edits + gap_edits + mismatches,
                )
                continue
        cores.append(core)
    return cores


def _extend_xdrop(left: np.ndarray, right: np.ndarray) -> tuple[int, int, int]:
    """Return the lengths and edit count of the best-scoring prefix pair, using greedy X-drop (Zhang et al., 2000)."""
    left = memoryview(left)
    right = memoryview(right)
    wavefront = {0: 0}
    left_length = len(left)
    right_length = len(right)
    best_score = 0
    best = (0, 0, 0)
    edits = 0
    if set(left[:_LOOKAHEAD_WORDS]).isdisjoint(right[:_LOOKAHEAD_WORDS]):
        return best
    while wavefront:
        next_wavefront = {}
        cost = (1 + _EDIT_COST) * edits
        for diagonal, left_pos in wavefront.items():
            right_pos = left_pos + diagonal
            while (
                in_bounds := left_pos < left_length and right_pos < right_length
            ) and left[left_pos] == right[right_pos]:
                left_pos, right_pos = left_pos + 1, right_pos + 1
            score = (right_pos if diagonal > 0 else left_pos) - cost
            if score > best_score:
                best_score = score
                best = (left_pos, right_pos, edits)
            if in_bounds and score >= best_score - _MAX_DROP:
                if next_wavefront.get(diagonal, -1) <= left_pos:
                    next_wavefront[diagonal] = left_pos + 1
                if next_wavefront.get(diagonal - 1, -1) <= left_pos:
                    next_wavefront[diagonal - 1] = left_pos + 1
                if next_wavefront.get(diagonal + 1, -1) < left_pos:
                    next_wavefront[diagonal + 1] = left_pos
        wavefront, edits = next_wavefront, edits + 1
    return best


def _extend_diagonals(
    wavefront: dict[int, int], left: memoryview, right: memoryview
) -> dict[int, int]:
    """Extend each diagonal over matching words. A wavefront maps each diagonal to its furthest position in ``left``."""
    extended = {}
    for diagonal, left_pos in wavefront.items():
        stop = min(len(left), len(right) - diagonal)
        while left_pos < stop and left[left_pos] == right[left_pos + diagonal]:
            left_pos += 1
        extended[diagonal] = left_pos
    return extended


def _advance_wavefront(
    wavefront: dict[int, int], left_length: int, right_length: int
) -> dict[int, int]:
    next_wavefront = {}
    for diagonal, left_pos in wavefront.items():
        for next_diagonal, next_pos in (
            (diagonal, left_pos + 1),
            (diagonal - 1, left_pos + 1),
            (diagonal + 1, left_pos),
        ):
            if (
                next_wavefront.get(next_diagonal, -1) < next_pos <= left_length
                and next_pos + next_diagonal <= right_length
            ):
                next_wavefront[next_diagonal] = next_pos
    return next_wavefront
