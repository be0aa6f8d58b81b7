"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies with byte fallback.

A text starts as single characters. A merge queue holds every adjacent symbol pair that forms a piece, and the
highest-scoring pair is merged next, with ties going to the leftmost. Pieces never cross word boundaries, so each
distinct word in a block is encoded once, and merges are vectorized across all of the block's words.
"""

from __future__ import annotations

import heapq
import os
import re
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.blocks import (
    with_computed_columns,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tallyhouse.llm.words import to_binary_array

_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Scanning an array-backed merge queue is quadratic in word length, so longer words use a heap.
_ARRAY_AGENDA_THRESHOLD = 48
_WORDS_PER_CHECK = 32


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(
    docs: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    check_every: int = 64,
) -> DataFrame:
    """Add ``ids``: the piece ids of the full ``text``, identical to the sentencepiece library's output.

    In each Arrow batch, all distinct words and one full text in every ``check_every`` are verified against the library.
    Any mismatch fails the job. A null text is treated as empty and gets only the requested start and end ids. Duplicate
    rows are encoded independently, and empty input gives empty output. Executors don't need access to ``model_path``.
    """
    vocabulary = Vocabulary(model_path)

    def encode_block(texts: pa.Array) -> list:
        return [_encode_and_verify(vocabulary, texts, add_start, add_end, check_every)]

    return with_computed_columns(
        docs, "ids array<int>", encode_block, to_utf8_bytes("text")
    )


def decode(
    df: DataFrame, model_path: str, output_col: str = "decoded", check_every: int = 64
) -> DataFrame:
    """Add ``output_col``: the text decoded from ``ids``, identical to the sentencepiece library's output.

    In each Arrow batch, one row in every ``check_every`` is verified against the library. Control ids and null ids
    produce no text, a null or empty list decodes to an empty string, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id fails the job.
    """
    vocabulary = Vocabulary(model_path)

    def decode_block(ids: pa.ListArray) -> list:
        ids = to_list_array(
            list_offsets(ids), ids.flatten().fill_null(vocabulary.end_id)
        )
        return [_decode_and_verify(vocabulary, ids, check_every)]

    return with_computed_columns(
        df, f"`{output_col}` string", decode_block, F.col("ids").cast("array<int>")
    )


def round_trip(
    docs: DataFrame, model_path: str, output_col: str = "decoded", check_every: int = 64
) -> DataFrame:
    """Apply :func:`encode` with an end id, then :func:`decode`. Fusing them saves one Python worker per task."""
    vocabulary = Vocabulary(model_path)

    def round_trip_block(texts: pa.Array) -> list:
        ids = _encode_and_verify(
            vocabulary, texts, add_start=False, add_end=True, check_every=check_every
        )
        return [ids, _decode_and_verify(vocabulary, ids, check_every)]

    return with_computed_columns(
        docs,
        f"ids array<int>, `{output_col}` string",
        round_trip_block,
        to_utf8_bytes("text"),
    )


def _encode_and_verify(
    vocabulary: Vocabulary,
    block: pa.Array,
    add_start: bool,
    add_end: bool,
    check_every: int,
) -> pa.Array:
    texts = block.to_pylist()
    ids = vocabulary.encode(texts, add_start, add_end)
    expected = vocabulary.library.encode(
        texts[::check_every], add_bos=add_start, add_eos=add_end, num_threads=1
    )
    _check_library_parity(
        ids[::check_every].equals(pa.array(expected, ids.type)), "encodes a text"
    )
    return ids


def _decode_and_verify(
    vocabulary: Vocabulary, ids: pa.ListArray, check_every: int
) -> list[str]:
    texts = vocabulary.decode(ids)
    expected = [
        vocabulary.library.decode(row) if row else ""
        for row in ids[::check_every].to_pylist()
    ]
    _check_library_parity(texts[::check_every] == expected, "decodes a text")
    return texts


class Vocabulary:
    """Lookup tables for a model's pieces. A symbol is a piece id, or ``size`` plus an out-of-vocabulary code point."""

    def __init__(self, model_path: str):
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        self.size = len(processor)
        self.start_id = processor.bos_id()
        self.end_id = processor.eos_id()
        ids = list(range(self.size))
        raw_pieces = processor.id_to_piece(ids)
        is_special = np.any(
            [
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_byte(ids),
            ],
            axis=0,
        )
        piece_to_id = {
            raw_pieces[piece_id].replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not is_special[piece_id]
        }
        self._byte_ids = np.flatnonzero(processor.is_byte(ids))
        if len(self._byte_ids) != 256 or any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ):
            raise ValueError(
                "The model must have byte fallback, and no piece that spans two words"
            )

        char_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._letters = pd.Index(list(char_to_id))
        self._letter_ids = np.array(list(char_to_id.values()), np.int32)
        merges = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()), np.int32)
        # Equal scores share a rank. The appended rank is a sentinel for pair index -1, which means no merge exists.
        ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[1]
        self._ranks = np.append(ranks[self._merged], self.size).astype(np.int32)
        self._merges = {
            pair: (int(ranks[piece_id]), piece_id) for pair, piece_id in merges.items()
        }

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        # Decoding strips the model's dummy prefix (a leading space) when a text starts with one of these pieces.
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        self.opens_word = np.array(
            [
                adds_dummy_prefix and piece.startswith(_SPACE_MARK)
                for piece in raw_pieces
            ]
        )

    def encode(
        self, texts: Sequence[bytes], add_start: bool, add_end: bool
    ) -> pa.ListArray:
        """Encode each text to piece ids. Raises if the library encodes any of their words differently."""
        normalized = [
            self.library.normalize(decode_utf8_lossy(text))
            .replace(_SPACE_MARK, " ")
            .encode()
            for text in texts
        ]
        data = b"".join(normalized)
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        is_space = np.frombuffer(data, np.uint8) == 32
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_starts] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_string())
        encoded = self.encode_words(distinct_words)
        self._check_words(distinct_words, encoded)

        ids_per_word = encoded.take(words.indices)
        ids = ids_per_word.flatten().to_numpy()
        offsets = list_offsets(ids_per_word)[np.searchsorted(word_offsets, text_starts)]
        if add_start:
            ids = np.insert(ids, offsets[:-1], self.start_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(offsets, ids)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word to piece ids. Words must be non-empty and include their leading spaces."""
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        joined = pc.binary_join(
            to_list_array(np.array([0, len(words)]), words), pa.scalar("", words.type)
        )[0].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        char_indices = self._letters.get_indexer(code_points.astype(np.int64))
        symbols = np.where(
            char_indices < 0, code_points + self.size, self._letter_ids[char_indices]
        )
        merged = self._merge_together(symbols, offsets[:-1], lengths)
        for word_idx in np.flatnonzero(lengths > _ARRAY_AGENDA_THRESHOLD):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[span] = self._merge_with_heap(symbols[span].tolist())
        remaining = np.flatnonzero(merged >= 0)
        return self._with_byte_fallback(
            merged[remaining], np.searchsorted(remaining, offsets)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = list_offsets(id_lists)
        piece_bytes = self._spellings.take(ids)
        byte_offsets = lengths_to_offsets(pc.binary_length(piece_bytes).to_numpy())
        data = piece_bytes.buffers()[2].to_pybytes()
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        is_nonempty = starts < ends
        starts[is_nonempty] += self.opens_word[
            ids[np.searchsorted(byte_offsets, starts[is_nonempty], side="right") - 1]
        ]
        # A control id produces no text, but the bytes on either side of it must not combine into one character.
        breaks = byte_offsets[1:][np.diff(byte_offsets) == 0].tolist()
        row_splits = (
            [a, *breaks[bisect_left(breaks, a) : bisect_left(breaks, b)], b]
            for a, b in zip(starts, ends)
        )
        return [
            "".join(
                decode_utf8_lossy(data[start:end]) for start, end in pairwise(splits)
            )
            for splits in row_splits
        ]

    def _merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized BPE merges to all short words. Each word's output span holds its pieces, padded with -1.

        Words of equal width form a matrix. Each applies its best merge, then joins the matrix one symbol narrower.
        """
        merged = np.full(len(symbols), -1, np.int32)
        max_width = int(
            lengths.max(initial=1, where=lengths <= _ARRAY_AGENDA_THRESHOLD)
        )
        offsets, words, ranks = (
            starts[:0],
            np.empty((0, max_width), np.int32),
            np.empty((0, max_width), np.int32),
        )
        for width in range(max_width, 0, -1):
            new_offsets = starts[lengths == width]
            new_words = symbols[new_offsets[:, None] + np.arange(width)]
            new_ranks = np.full(new_words.shape, self.size, np.int32)
            new_ranks[:, :-1] = self._ranks[
                self._pair(new_words[:, :-1], new_words[:, 1:])
            ]
            offsets, words, ranks = map(
                np.concatenate,
                ([offsets, new_offsets], [words, new_words], [ranks, new_ranks]),
            )

            best = ranks.argmin(axis=1)
            merge_idx = np.arange(len(best)) * width + best
            can_merge = ranks.ravel()[merge_idx] < self.size
            merged[offsets[~can_merge, None] + np.arange(width)] = words[~can_merge]
            offsets, best, merge_idx = (
                offsets[can_merge],
                best[can_merge],
                merge_idx[can_merge],
            )
            words, ranks = words.ravel(), ranks.ravel()
            words[merge_idx] = self._merged[
                self._pair(words[merge_idx], words[merge_idx + 1])
            ]
            ranks[merge_idx] = self.size
            left = merge_idx[best > 0] - 1
            right = merge_idx[best < width - 2]
            ranks[left] = self._ranks[self._pair(words[left], words[left + 1])]
            ranks[right] = self._ranks[self._pair(words[right], words[right + 2])]
            keep_mask = np.repeat(can_merge, width)
            keep_mask[merge_idx + 1] = False
            words, ranks = (
                array[keep_mask].reshape(len(offsets), width - 1)
                for array in (words, ranks)
            )
        return merged

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word in place using a heap. A symbol merged into its left neighbour becomes -1."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def get_merge(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] < 0 or next_idx[left] == end:
                return None
            return self._merges.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_merge(left: int) -> None:
            if merge := get_merge(left):
                heapq.heappush(heap, (merge[0], left, merge[1]))

        for left in range(end):
            push_merge(left)
        while heap:
            rank, left, piece_id = heapq.heappop(heap)
            if get_merge(left) == (rank, piece_id):
                right = next_idx[left]
                symbols[left], symbols[right] = piece_id, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_merge(prev_idx[left])
                push_merge(left)
        return symbols

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        oov_indices = np.flatnonzero(symbols >= self.size)
        code_points = symbols[oov_indices] - self.size
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths)
        symbol_offsets = lengths_to_offsets(widths)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(symbol_offsets[oov_indices], widths[oov_indices])] = (
            self._byte_ids[utf8_bytes]
        )
        return to_list_array(symbol_offsets[offsets], ids)

    def _check_words(self, words: pa.Array, encoded: pa.ListArray) -> None:
        """Verify word encodings against the library, batching words into short lines without the dummy prefix it adds."""
        # A text's trailing spaces would merge into the next word of a line, so only the full-text checks cover them.
        is_nonblank = pc.not_equal(pc.ascii_ltrim(words, " "), "")
        words, encoded = words.filter(is_nonblank), encoded.filter(is_nonblank)
        prefix_length, words_per_line = (
            (1, _WORDS_PER_CHECK) if self.opens_word.any() else (0, 1)
        )
        grouped = to_list_array(
            np.append(np.arange(0, len(words), words_per_line), len(words)), words
        )
        lines = [
            line[prefix_length:]
            for line in pc.binary_join(grouped, pa.scalar("", words.type)).to_pylist()
        ]
        expected = pa.array(self.library.encode(lines, num_threads=1), encoded.type)
        _check_library_parity(
            expected.flatten().equals(encoded.flatten()), "encodes a word"
        )


def decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _check_library_parity(outputs_match: bool, action: str) -> None:
    if not outputs_match:
        raise ValueError(
            f"The sentencepiece library {action} differently. Is the model a plain merge-type one?"
        )
