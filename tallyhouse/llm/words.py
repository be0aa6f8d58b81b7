"""Tokenize blocks of texts into words, and remove word spans from texts.

Texts are UTF-8 bytes. Only A to Z are lower-cased and only ASCII characters act as delimiters, so results do not depend
on the locale or Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    with_computed_columns,
    lengths_to_offsets,
    plain_values,
    temp_column_name,
    to_utf8_bytes,
)

# Byte translation tables that lower-case a text and replace its word delimiters with spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

# 2**64 divided by the golden ratio (Fibonacci hashing): an odd multiplier that mixes its input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of several texts, in order. Text ``i`` is ``codes[bounds[i] : bounds[i + 1]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    lexicon: pa.Array

    def text_of_each(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        lexicon_hashes = map(
            xxhash.xxh3_64_intdigest, self.lexicon.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(lexicon_hashes, np.uint64, len(self.lexicon))[self.codes]


def split_words(
    texts: Sequence[bytes], split_table: bytes = WHITESPACE_SPLIT_TABLE
) -> TokenizedTexts:
    """Tokenize the texts into lower-cased words, encoded as ``codes`` into a ``lexicon`` of distinct words."""
    normalized = b" ".join(texts).translate(split_table)
    starts, ends = find_word_boundaries(normalized)
    words = to_binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(offsets, words.indices.to_numpy(), words.dictionary)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ``bounds`` as :func:`split_words` and a 64-bit hash of each word, without building a lexicon.

    Words of up to 16 bytes are hashed from their length and their first and last eight bytes, each read as an integer.
    """
    normalized = b" ".join([*texts, b" " * 8]).translate(WHITESPACE_SPLIT_TABLE)
    starts, ends = find_word_boundaries(normalized)
    lengths = ends - starts
    uint64_windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
    hashes = uint64_windows[starts]
    hashes &= _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes += lengths.view(np.uint64) * HASH_MULTIPLIER
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = (
        _mix_bits(hashes[long_indices]) + uint64_windows[ends[long_indices] - 8]
    )
    long_indices = long_indices[lengths[long_indices] > 16]
    long_words = (
        normalized[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_indices)
    )
    return np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    ), _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a hash finalizer in place, so that each output bit depends on every input bit."""
    for shift in 31, 29:
        values ^= values >> shift
        values *= HASH_MULTIPLIER
    values ^= values >> 32
    return values


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(text, np.uint8) != 32, prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]


def to_binary_array(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``length`` consecutive words."""
    if len(word_hashes) < length:
        return np.empty(0, np.uint64)
    return sliding_window_view(word_hashes, length) @ np.cumprod(
        np.full(length, HASH_MULTIPLIER)
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans, and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def subtract_spans(
    spans: Iterable[tuple[int, int]], exclusions: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the parts of ``spans`` not covered by ``exclusions``. Both must be sorted and non-overlapping."""
    remaining, index = [], 0
    for start, end in spans:
        while index < len(exclusions) and exclusions[index][0] < end:
            exclusion_start, exclusion_end = exclusions[index]
            if start < exclusion_start:
                remaining.append((start, exclusion_start))
            start = max(start, exclusion_end)
            if exclusion_end > end:
                break
            index += 1
        if start < end:
            remaining.append((start, end))
    return remaining


def remove_word_spans(docs: DataFrame, spans: Column, split_table: bytes) -> DataFrame:
    """Remove the words in ``spans`` from ``text``, and add their count as ``n_removed``.

    Each span has 0-based word positions ``start`` (inclusive) and ``end`` (exclusive). The delimiters on both sides are
    kept, so neighbouring words are never joined. A text with every word removed becomes empty; one without spans is
    unchanged.
    """

    def clean_block(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list:
        return remove_spans_from_texts(
            texts, map(zip, plain_values(starts), plain_values(ends)), split_table
        )

    cleaned_column = temp_column_name()
    affected_text = to_utf8_bytes(F.when(F.size(spans) > 0, F.col("text")))
    cleaned_df = with_computed_columns(
        docs,
        f"{cleaned_column} binary, n_removed long",
        clean_block,
        affected_text,
        spans["start"],
        spans["end"],
    )
    return with_cleaned_text(cleaned_df, cleaned_column)


def remove_spans_from_texts(
    texts: pa.Array, span_lists: Iterable[Iterable[tuple[int, int]]], split_table: bytes
) -> list:
    """Return two columns: each text with its spans removed (null if it has none), and the number of words removed."""
    merged_span_lists = map(merge_spans, span_lists)
    results = [
        _remove_spans(text, spans, split_table) if spans else (None, 0)
        for text, spans in zip(texts.to_pylist(), merged_span_lists)
    ]
    return list(zip(*results))


def with_cleaned_text(docs: DataFrame, cleaned_column: str) -> DataFrame:
    """Overwrite ``text`` with ``cleaned_column`` (from :func:`remove_spans_from_texts`) where non-null, then drop it."""
    return docs.withColumn(
        "text", F.coalesce(F.col(cleaned_column).cast("string"), "text")
    ).drop(cleaned_column)


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], split_table: bytes
) -> tuple[bytes, int]:
    starts, ends = find_word_boundaries(text.translate(split_table))
    segments, position, num_removed = [], 0, 0
    for start, end in spans:
        segments.append(text[position : starts[start]])
        position = ends[end - 1]
        num_removed = num_removed + end - start
    return (
        b"".join([*segments, text[position:]]) if num_removed < len(starts) else b""
    ), num_removed
