"""Tokenize a corpus into words and subword pieces once, for reuse across language-model training and scoring passes.

Each row holds one block of documents as compressed arrays: the block's lexicon of distinct words, each word's pieces,
and the documents dictionary-encoded against that lexicon. Corpus-wide word counts then only shuffle the lexicons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    list_offsets,
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    to_utf8_bytes,
)
from tallyhouse.llm.pieces import Vocabulary, decode_utf8_lossy
from tallyhouse.llm.words import split_words
from tallyhouse.scratch import materialize_with_metrics

_BLOCK_SCHEMA = """
    doc_ids array<long>, is_training array<boolean>, n_tokens array<long>, codes binary,
    lexicon_size long, lexicon binary, counts binary, pieces binary, piece_lengths binary
"""
_TOKEN_COUNTS_SCHEMA = (
    "block long, places binary, totals binary, tokens long, distinct_tokens long"
)
# Columns required by EncodedBlock.
BLOCK_COLUMNS = "is_training", "n_tokens", "codes", "pieces", "piece_lengths"


class EncodedCorpus(NamedTuple):
    """Materialized blocks, their subword vocabulary, and the total number of lexicon entries across blocks."""

    blocks: DataFrame
    vocabulary: Vocabulary
    lexicon_entries: int


class EncodedBlock:
    """One stored block. Document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``, including its end token."""

    def __init__(self, row: dict):
        self.is_training = np.array(row["is_training"])
        self.bounds = lengths_to_offsets(row["n_tokens"])
        self.codes = unpack(row["codes"])
        self._spellings = to_list_array(
            lengths_to_offsets(unpack(row["piece_lengths"])), unpack(row["pieces"])
        )

    def training_codes(self) -> np.ndarray:
        """Return the concatenated token codes of the training documents."""
        return self.codes[np.repeat(self.is_training, np.diff(self.bounds))]

    def pieces(self, codes: np.ndarray) -> pa.ListArray:
        """Return the piece ids for each token code."""
        return self._spellings.take(codes)


def encode_corpus(
    docs: DataFrame, is_training: Column, model_path: str, block_bytes: int = 4 << 20
) -> EncodedCorpus:
    """Tokenize ``text`` and materialize the tokens with ``doc_id``.

    Text is split on whitespace, ASCII letters are lowercased, and an end token is appended. Null text is treated as
    empty. Rows where ``is_training`` is false or null are excluded from training.
    """
    vocabulary = Vocabulary(model_path)

    def encode_block(
        texts: pa.Array, doc_ids: pa.Array, training_mask: pa.Array
    ) -> list:
        tokenized = split_words(texts.to_pylist())
        codes = np.insert(tokenized.codes, tokenized.bounds[1:], len(tokenized.lexicon))
        n_tokens = np.diff(tokenized.bounds) + 1
        training_codes = codes[
            np.repeat(training_mask.to_numpy(zero_copy_only=False), n_tokens)
        ]
        # The end-of-document token is the last lexicon entry, stored as an empty string.
        lexicon = b" ".join([*tokenized.lexicon.to_numpy(zero_copy_only=False), b""])
        space_prefixed = pa.array(
            [" " + decode_utf8_lossy(lexicon).replace(" ", "\n ")], pa.large_string()
        )
        word_pieces = vocabulary.encode_words(
            pc.split_pattern(space_prefixed, "\n").flatten()[:-1]
        )
        row = (
            doc_ids.to_pylist(),
            training_mask.to_pylist(),
            n_tokens,
            compress_ints(codes),
            len(tokenized.lexicon) + 1,
            zstandard.compress(lexicon, 1),
            compress_ints(
                np.bincount(training_codes, minlength=len(tokenized.lexicon) + 1)
            ),
            compress_ints(
                np.append(word_pieces.flatten().to_numpy(), vocabulary.end_id)
            ),
            compress_ints(np.append(np.diff(list_offsets(word_pieces)), 1)),
        )
        return [[value] for value in row]

    input_df = docs.select(
        to_utf8_bytes("text"),
        F.col("doc_id").cast("long"),
        is_training.eqNullSafe(True),
    )
    blocks_df = map_blocks(
        input_df, _BLOCK_SCHEMA, encode_block, block_bytes
    ).withColumn("block", F.monotonically_increasing_id())
    blocks_df, metrics = materialize_with_metrics(
        blocks_df, entries=F.sum("lexicon_size")
    )
    return EncodedCorpus(blocks_df, vocabulary, metrics["entries"] or 0)


def count_training_tokens(
    corpus: EncodedCorpus, bucket_entries: int = 500_000
) -> tuple[DataFrame, int, int]:
    """Return corpus-wide training counts for each ``block``'s lexicon, plus the total and distinct token counts.

    Lexicons are hash-partitioned into buckets of about ``bucket_entries`` entries. A word has at most one entry per
    block regardless of frequency, which avoids skew. Use :func:`decode_lexicon_counts` to read a block's ``totals``.
    """
    n_buckets = corpus.lexicon_entries // bucket_entries + 1

    def partition_lexicons(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words = zstandard.decompress(row["lexicon"]).split(b" ")
            bucket_ids = (
                np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64) % n_buckets
            )
            order = np.sort(bucket_ids << 32 | np.arange(len(words))) & 0xFFFFFFFF
            words, counts, bucket_ids = (
                np.array(words, object)[order],
                unpack(row["counts"])[order],
                bucket_ids[order],
            )
            offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
            bucket_slices = [slice(*bounds) for bounds in pairwise(offsets)]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[offsets[:-1]],
                    "block": [row["block"]] * len(bucket_slices),
                    "places": [
                        compress_ints(np.diff(order[part], prepend=0))
                        for part in bucket_slices
                    ],
                    "words": [
                        zstandard.compress(b" ".join(words[part].tolist()), 1)
                        for part in bucket_slices
                    ],
                    "counts": [compress_ints(counts[part]) for part in bucket_slices],
                }
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        joined_words = pa.array(
            map(zstandard.decompress, bucket["words"].to_pylist()), pa.large_binary()
        )
        words = pc.split_pattern(joined_words, " ")
        codes = words.flatten().dictionary_encode().indices.to_numpy()
        totals = np.zeros(codes.max() + 1, np.int64)
        np.add.at(
            totals,
            codes,
            np.concatenate(
                list(map(unpack, bucket["counts"].to_pylist())), dtype=np.int64
            ),
        )
        block_totals = [
            compress_ints(part)
            for part in np.split(totals[codes], list_offsets(words)[1:-1])
        ]
        is_first_row = np.arange(len(bucket)) == 0
        bucket_stats = {
            "tokens": is_first_row * totals.sum(),
            "distinct_tokens": is_first_row * np.count_nonzero(totals),
        }
        return pa.table(
            {
                "block": bucket["block"],
                "places": bucket["places"],
                "totals": block_totals,
                **bucket_stats,
            }
        )

    bucketed_df = corpus.blocks.select("block", "lexicon", "counts").mapInArrow(
        partition_lexicons,
        "bucket long, block long, places binary, words binary, counts binary",
    )
    totals_df, metrics = materialize_with_metrics(
        bucketed_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, _TOKEN_COUNTS_SCHEMA
        ),
        tokens=F.sum("tokens"),
        distinct=F.sum("distinct_tokens"),
    )
    block_totals_df = totals_df.groupBy("block").agg(
        F.collect_list(F.struct("places", "totals")).alias("totals")
    )
    return block_totals_df, metrics["tokens"] or 0, metrics["distinct"] or 0


def decode_lexicon_counts(totals: list[dict]) -> np.ndarray:
    """Decode a block's ``totals`` from :func:`count_training_tokens` into counts in lexicon order."""
    indices = np.concatenate(
        [np.cumsum(unpack(part["places"]), dtype=np.int64) for part in totals]
    )
    counts = np.empty(len(indices), np.int64)
    counts[indices] = np.concatenate(
        [unpack(part["totals"]) for part in totals], dtype=np.int64
    )
    return counts


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each may be large."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle and zstd. The shuffle helps because high bytes rarely vary."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_ints`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"u{packed[0]}").ravel()
