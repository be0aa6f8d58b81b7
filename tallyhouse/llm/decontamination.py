"""Detect and remove benchmark contamination in a training corpus, using one FM-index per corpus shard.

The corpus is never shuffled. Each task indexes its documents shard by shard, runs a backward search for every
benchmark window, locates the occurrences and merges them into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    with_computed_columns,
    concat_ranges,
    temp_column_name,
    to_utf8_bytes,
)
from tallyhouse.llm.fm_index import NO_SYMBOL, PADDING, FMIndex
from tallyhouse.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    remove_spans_from_texts,
    merge_spans,
    split_words,
    with_cleaned_text,
)
from tallyhouse.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_TEXT_END, _FIRST_WORD = 1, 2
_SHARD_BYTES = _BENCHMARK_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
    benchmark_bytes: int = _BENCHMARK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the ``item_id, text`` rows of ``benchmark``.

    Words are lowercased runs of letters, digits and non-ASCII characters. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. The added columns are ``n_words``; ``spans``, the merged word
    ranges that match a window; ``n_hit``, the number of words in those spans; and ``item_ids``, sorted as strings.

    Tasks receive about ``benchmark_bytes`` of the benchmark at a time. A larger benchmark is split into shards, each
    requiring one pass over the corpus. Sharding does not affect the result.

    Null texts and texts without words never match, whether documents or items. Duplicate item ids are listed once.
    Items with a null id produce matches but are omitted from ``item_ids``. Each document row is scanned independently
    and in full, regardless of its id or length. An empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    return _scan_shard(
        *_scan_all_but_last_shard(
            docs, benchmark, window_words, shard_bytes, benchmark_bytes
        ),
        shard_bytes,
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Run :func:`find_contamination` and remove the matched spans from ``text``. Unmatched texts are unchanged."""
    scanned_df, benchmark_index = _scan_all_but_last_shard(
        docs, benchmark, window_words, _SHARD_BYTES, _BENCHMARK_BYTES
    )
    return _scan_shard(scanned_df, benchmark_index, _SHARD_BYTES, cuts=True)


class _BenchmarkIndex:
    """The distinct windows of a benchmark shard, each mapped to the items that contain it."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        tokenized = split_words([text for _, text in items], PUNCTUATION_SPLIT_TABLE)
        item_lengths = np.diff(tokenized.bounds)
        window_lengths = np.minimum(item_lengths, window_words)
        window_counts = np.where(item_lengths > 0, item_lengths - window_lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        window_ends = concat_ranges(
            tokenized.bounds[:-1] + window_lengths, window_counts
        )
        windows = np.full((len(window_ends), window_words), PADDING, np.int32)
        for offset in range(1, window_words + 1):
            in_window = window_lengths[item_indices] >= offset
            windows[in_window, -offset] = tokenized.codes[
                window_ends[in_window] - offset
            ]
        self._codes, window_ids = np.unique(windows, axis=0, return_inverse=True)
        self._lexicon = tokenized.lexicon
        self._item_ids = [item_id for item_id, _ in items]
        order = np.argsort(window_ids)
        self._owners = item_indices[order]
        self._owner_bounds = np.searchsorted(
            window_ids[order], np.arange(len(self._codes) + 1)
        )
        self.lengths = (self._codes != PADDING).sum(axis=1)

    def spelled_in(self, shard: TokenizedTexts) -> np.ndarray:
        """Re-encode the windows using the symbols of a corpus shard's FM-index."""
        codes = pc.index_in(self._lexicon, shard.lexicon)
        symbols = (
            pc.add(codes, pa.scalar(_FIRST_WORD, codes.type))
            .fill_null(NO_SYMBOL)
            .to_numpy()
        )
        return np.where(
            self._codes == PADDING, PADDING, symbols.take(self._codes, mode="clip")
        )

    def items_with(self, window_ids: np.ndarray) -> set[str]:
        """Return the non-null ids of the items that contain any of the given windows."""
        window_ids = np.unique(window_ids)
        starts = self._owner_bounds[window_ids]
        item_indices = self._owners[
            concat_ranges(starts, self._owner_bounds[window_ids + 1] - starts)
        ]
        return {self._item_ids[item_idx] for item_idx in np.unique(item_indices)} - {
            None
        }


def _iter_benchmark_shards(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    shard, n_bytes = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text")
    ).toLocalIterator():
        if shard and n_bytes + len(text) > max_bytes:
            yield shard
            shard, n_bytes = [], 0
        shard.append((item_id, bytes(text)))
        n_bytes += len(text) + 1
    yield shard


def _scan_all_but_last_shard(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    benchmark_bytes: int,
) -> tuple[DataFrame, _BenchmarkIndex]:
    """Scan against every benchmark shard but the last. Return the annotated documents and the last shard's index."""
    scanned_df = docs.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_TYPE),
        }
    )
    benchmark_shards = _iter_benchmark_shards(benchmark, benchmark_bytes)
    items = next(benchmark_shards)
    for next_items in benchmark_shards:
        scanned_df = materialize(
            _scan_shard(scanned_df, _BenchmarkIndex(items, window_words), shard_bytes)
        )
        items = next_items
    return scanned_df, _BenchmarkIndex(items, window_words)


def _scan_shard(
    docs: DataFrame,
    benchmark_index: _BenchmarkIndex,
    shard_bytes: int,
    cuts: bool = False,
) -> DataFrame:
    """Merge one benchmark shard's matches into the existing results.

    If ``cuts`` is set, also remove the spans in the same pass, which avoids a second Python worker per task.
    """

    def search_shard(
        texts: pa.Array, prev_item_ids: pa.Array, prev_spans: pa.Array
    ) -> list:
        shard = split_words(texts.to_pylist(), PUNCTUATION_SPLIT_TABLE)
        fm_index = FMIndex(
            np.insert(shard.codes + _FIRST_WORD, shard.bounds[1:], _TEXT_END)
        )
        window_ids, positions = fm_index.find(benchmark_index.spelled_in(shard))
        order = np.argsort(positions)
        window_ids = window_ids[order]
        positions = positions[order]

        item_ids = prev_item_ids.to_pylist()
        spans = [
            [(span["start"], span["end"]) for span in doc_spans]
            for doc_spans in prev_spans.to_pylist()
        ]
        text_starts = shard.bounds + np.arange(len(shard.bounds))
        for doc_idx, (lo, hi) in enumerate(
            pairwise(np.searchsorted(positions, text_starts).tolist())
        ):
            if lo < hi:
                starts = positions[lo:hi] - text_starts[doc_idx]
                ends = starts + benchmark_index.lengths[window_ids[lo:hi]]
                spans[doc_idx] = merge_spans(
                    [*spans[doc_idx], *zip(starts.tolist(), ends.tolist())]
                )
                item_ids[doc_idx] = sorted(
                    benchmark_index.items_with(window_ids[lo:hi]).union(
                        item_ids[doc_idx]
                    )
                )
        columns = [
            np.diff(shard.bounds),
            [sum(end - start for start, end in doc_spans) for doc_spans in spans],
            item_ids,
            spans,
        ]
        return (
            columns + remove_spans_from_texts(texts, spans, PUNCTUATION_SPLIT_TABLE)
            if cuts
            else columns
        )

    input_cols = (to_utf8_bytes("text"), F.col("item_ids"), F.col("spans"))
    cleaned_col = temp_column_name()
    schema = (
        f"{_CONTAMINATION_SCHEMA}, {cleaned_col} binary, n_removed long"
        if cuts
        else _CONTAMINATION_SCHEMA
    )
    scanned_df = with_computed_columns(
        docs, schema, search_shard, *input_cols, block_bytes=shard_bytes
    )
    return with_cleaned_text(scanned_df, cleaned_col) if cuts else scanned_df
