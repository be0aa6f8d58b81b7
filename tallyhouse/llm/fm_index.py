"""An FM-index over one shard's word codes (Ferragina and Manzini, FOCS 2000). All queries are vectorized."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.blocks import lengths_to_offsets, concat_ranges

NO_SYMBOL, PADDING = -1, -2


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            np.uint64
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per tree level.

    Uses the wavelet matrix layout: on each level all left children precede all right children, so nodes need no
    pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = symbols & (1 << level) != 0
            left_symbols = np.compress(~bits, symbols)
            self._levels.append((RankBitVector(bits), len(left_symbols)))
            symbols = np.concatenate([left_symbols, np.compress(bits, symbols)])
        # Partitioning by the least significant bit first puts the leaves in symbol order.
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=alphabet_size))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self.smaller[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_set = bits.at(positions)
            n_ones = bits.rank(positions)
            symbols += is_set * (1 << level)
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self.smaller[symbols]


class FMIndex:
    """Phrase search over positive integer symbols, with the suffix array sampled every ``sample_every`` positions."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._length = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], int(text.max()) + 1)
        is_sampled = suffix_array % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence, using backward search.

        Each row of ``phrases`` is one phrase, left-padded with ``PADDING``. Phrases with ``NO_SYMBOL`` never match.
        """
        active = np.flatnonzero((phrases != NO_SYMBOL).all(axis=1))
        ranges = np.tile([[0], [self._length]], len(active))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active, column]
            has_symbol = symbols != PADDING
            symbols = symbols[has_symbol]
            ranges[:, has_symbol] = self._preceding.smaller[
                symbols
            ] + self._preceding.rank(symbols, ranges[:, has_symbol])
            has_match = ranges[0] < ranges[1]
            active = active[has_match]
            ranges = ranges[:, has_match]
        counts = ranges[1] - ranges[0]
        return np.repeat(active, counts), self._locate(concat_ranges(ranges[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._preceding.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    length = len(text)
    symbol_bits = max(int(text.max()), 1).bit_length()
    prefix_length = min(63 // symbol_bits, length)
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: length - offset] |= text[offset:]
    suffix_array = np.arange(length)
    tied = np.arange(length)
    ranks = np.empty(length, np.int64)
    while len(tied):
        order = np.argsort(keys)
        starts = suffix_array[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        suffix_array[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, starts = tied[is_tied], starts[is_tied]
        keys = ranks[starts] * length + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffix_array
