"""Find the first occurrence of every seed in a corpus, efficiently enough to start a seed at every word.

Each block of texts deduplicates its seeds and hash-partitions them into buckets as packed arrays, rather than one row
per seed. This limits skew: even a hot seed adds only one entry per block to its bucket. Buckets return results only for
seeds that occur in multiple blocks.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    to_list_array,
    map_blocks,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.words import hash_words, shingle_hashes
from tallyhouse.scratch import materialize

# 48 bits suffice because keys only need to be unique within a bucket, which holds about a million seeds.
_KEY = np.dtype([("low", "<u4"), ("high", "<u2")])
# A negative bucket id marks a block's pass-through metadata: its documents and the seeds duplicated within it.
_BUCKET_PAYLOAD_SCHEMA = "block long, bucket int, keys binary, places binary"
_MATCHES_SCHEMA = "matches array<struct<start: int, source_start: int, length: int, source_doc_id: long>>, doc_id long"


def find_seed_matches(
    texts: DataFrame,
    total_bytes: int,
    seed_words: int,
    spacing: int,
    min_text_words: float,
) -> DataFrame:
    """Return ``matches``, sorted by ``start``, for each ``text, doc_id`` row that shares seeds with another document.

    A match is a run of shared seeds whose first occurrences are aligned, possibly within the same document. Seeds are
    minimizers: in each window of ``spacing`` shingles of ``seed_words`` words, the shingle with the lowest hash.
    ``total_bytes`` is the combined size of the texts.
    """
    buckets = max(
        total_bytes // BLOCK_BYTES,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    payloads = map_blocks(
        texts,
        _BUCKET_PAYLOAD_SCHEMA,
        partial(_partition_seeds, seed_words, spacing, min_text_words, buckets),
    )
    resolved = materialize(
        map_groups(
            payloads, ["bucket"], _BUCKET_PAYLOAD_SCHEMA, _resolve_first_occurrences
        )
    )
    return map_groups(
        resolved,
        ["block"],
        _MATCHES_SCHEMA,
        partial(_assemble_matches, seed_words, spacing),
    )


def _select_minimizers(
    offsets: np.ndarray,
    word_hashes: np.ndarray,
    seed_words: int,
    spacing: int,
    min_text_words: float,
) -> tuple[np.ndarray, np.ndarray]:
    kmers = shingle_hashes(word_hashes, seed_words)
    lengths = np.diff(offsets)
    positions = concat_ranges(
        offsets[:-1],
        np.maximum(lengths - seed_words - spacing + 2, 0) * (lengths >= min_text_words),
    )
    if spacing > 1:
        min_hashes = reduce(
            np.minimum, (kmers[positions + shift] for shift in range(spacing))
        )
        is_seed = np.zeros(len(kmers), bool)
        for shift in range(spacing):
            is_seed[positions[kmers[positions + shift] == min_hashes] + shift] = True
        positions = np.flatnonzero(is_seed)
    return kmers[positions], positions


def duplicate_key_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the 32-bit keys that occur more than once.

    Sorts the keys together with their positions, which is much faster than hashing.
    """
    indexed_keys = np.empty((len(keys), 2), "<u4")
    indexed_keys[:, 0], indexed_keys[:, 1] = np.arange(len(keys), dtype=np.uint32), keys
    indexed_keys.view("<u8").ravel().sort()
    positions, sorted_keys = indexed_keys.T
    duplicate_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[positions[duplicate_idx]] = is_duplicate[
        positions[duplicate_idx + 1]
    ] = True
    return is_duplicate


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the 64-bit hashes that duplicate an earlier one, and the index of each first occurrence."""
    candidate_idx = np.flatnonzero(duplicate_key_mask(keys.astype(np.uint32)))
    codes, _ = pd.factorize(keys[candidate_idx])
    first_idx = candidate_idx[
        np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    ][codes]
    return (
        candidate_idx[first_idx != candidate_idx],
        first_idx[first_idx != candidate_idx],
    )


def partition_by_bucket(
    keys: np.ndarray, duplicate_idx: np.ndarray, buckets: int
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the key indices sorted by bucket, excluding ``duplicate_idx``, and each non-empty bucket's slice."""
    bucket_ids = ((keys >> 32).astype(np.uint32) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    bucket_ids[duplicate_idx] = buckets
    bounds = enumerate(
        pairwise(lengths_to_offsets(np.bincount(bucket_ids)[:buckets]).tolist())
    )
    bucket_slices = [
        (bucket, slice(start, end)) for bucket, (start, end) in bounds if start < end
    ]
    return (
        np.argsort(bucket_ids, kind="stable")[: len(keys) - len(duplicate_idx)],
        bucket_slices,
    )


def _partition_seeds(
    seed_words: int,
    spacing: int,
    min_text_words: float,
    buckets: int,
    texts: pa.Array,
    ids: pa.Array,
) -> list:
    id_order = np.argsort(ids.to_numpy(), kind="stable")
    (offsets, word_hashes), doc_ids = (
        hash_words(texts.take(id_order).to_pylist()),
        ids.to_numpy()[id_order],
    )
    seeds, positions = _select_minimizers(
        offsets, word_hashes, seed_words, spacing, min_text_words
    )
    duplicate_idx, first_idx = repeated(seeds)
    metadata = delta_encode(doc_ids, offsets[:-1]), delta_encode(
        positions[duplicate_idx], positions[first_idx]
    )
    block_id = (
        xxhash.xxh3_64_intdigest(
            b"".join([*metadata, xxhash.xxh3_128_digest(word_hashes)])
        )
        >> 1
    )

    bucket_order, bucket_slices = partition_by_bucket(seeds, duplicate_idx, buckets)
    seeds, positions, keys = (
        seeds[bucket_order],
        positions[bucket_order],
        np.empty(len(bucket_order), _KEY),
    )
    keys["low"], keys["high"] = seeds, seeds >> 32
    doc_idx = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(offsets))[
        positions
    ]
    payloads = [
        (
            block_id,
            bucket,
            keys[span].tobytes(),
            delta_encode(
                doc_ids[doc_idx[span]], offsets[doc_idx[span]], positions[span]
            ),
        )
        for bucket, span in bucket_slices
    ]
    return list(zip((block_id, -1 - block_id % 2**31, *metadata), *payloads))


def _resolve_first_occurrences(bucket: pa.Table) -> list:
    """For each block, return the first occurrence of every seed that it shares with other blocks."""
    if bucket["bucket"][0].as_py() < 0:
        return [column.combine_chunks() for column in bucket.columns]
    packed_keys = bucket["keys"].to_pylist()
    keys = np.frombuffer(b"".join(packed_keys), _KEY)
    offsets = lengths_to_offsets(list(map(len, packed_keys))) // _KEY.itemsize
    candidate_idx = np.flatnonzero(duplicate_key_mask(keys["low"]))
    candidate_offsets = candidate_idx.searchsorted(offsets)
    block_candidates = [
        delta_decode(packed, 3).take(candidate_idx[start:end] - offset, axis=1)
        for packed, offset, (start, end) in zip(
            bucket["places"].to_pylist(), offsets, pairwise(candidate_offsets)
        )
    ]
    doc_ids, text_starts, positions = np.concatenate(block_candidates, axis=1)
    codes, seeds = pd.factorize(
        keys["high"][candidate_idx].astype(np.uint64) << 32 | keys["low"][candidate_idx]
    )
    source_ids, source_starts = np.full((2, len(seeds)), np.iinfo(np.int64).max)
    np.minimum.at(source_ids, codes, doc_ids)
    is_first = doc_ids == source_ids[codes]
    is_shared = np.zeros(len(seeds), bool)
    np.minimum.at(source_starts, codes[is_first], (positions - text_starts)[is_first])
    is_shared[codes[~is_first]] = True
    shared_idx = np.flatnonzero(is_shared[codes])
    columns = np.stack(
        [
            positions[shared_idx],
            source_ids[codes[shared_idx]],
            source_starts[codes[shared_idx]],
        ]
    )
    results = [
        delta_encode(*columns[:, start:end])
        for start, end in pairwise(shared_idx.searchsorted(candidate_offsets))
    ]
    routing_columns = (
        bucket["block"].combine_chunks(),
        bucket["bucket"].combine_chunks(),
    )
    return [*routing_columns, [b""] * len(block_candidates), results]


def _assemble_matches(seed_words: int, spacing: int, block: pa.Table) -> list:
    payloads = block.to_pylist()
    metadata = next(payload for payload in payloads if payload["bucket"] < 0)
    (doc_ids, text_starts), (duplicate_positions, first_positions) = delta_decode(
        metadata["keys"], 2
    ), delta_decode(metadata["places"], 2)

    def get_doc_idx(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(text_starts, positions, side="right") - 1

    local_positions = first_positions[
        doc_ids[get_doc_idx(first_positions)]
        != doc_ids[get_doc_idx(duplicate_positions)]
    ]
    results = [
        (
            local_positions,
            doc_ids[get_doc_idx(local_positions)],
            local_positions - text_starts[get_doc_idx(local_positions)],
        )
    ]
    results += [
        delta_decode(payload["places"], 3)
        for payload in payloads
        if payload["bucket"] >= 0
    ]
    size = 1 + max(
        positions.max(initial=0)
        for positions in (duplicate_positions, *(result[0] for result in results))
    )
    source_ids, source_starts = np.full((2, size), -1)
    for positions, source_id, source_start in results:
        source_ids[positions], source_starts[positions] = source_id, source_start
    source_ids[duplicate_positions], source_starts[duplicate_positions] = (
        source_ids[first_positions],
        source_starts[first_positions],
    )

    positions = np.flatnonzero(source_starts >= 0)
    doc_idx = get_doc_idx(positions)
    source_ids = source_ids[positions]
    source_starts = source_starts[positions]
    is_match_start = np.ones(len(positions), bool)
    is_match_start[1:] = (np.diff(positions) > spacing) | np.diff(
        [doc_idx, source_ids, source_starts - positions]
    ).any(axis=0)
    doc_idx = doc_idx[is_match_start]
    lengths = (
        positions[np.roll(is_match_start, -1)] - positions[is_match_start] + seed_words
    )
    fields = (
        positions[is_match_start] - text_starts[doc_idx],
        source_starts[is_match_start],
        lengths,
        source_ids[is_match_start],
    )
    matches = pa.StructArray.from_arrays(
        fields, ["start", "source_start", "length", "source_doc_id"]
    )
    matched_doc_idx, offsets = np.unique(doc_idx, return_index=True)
    return [
        to_list_array(np.append(offsets, len(doc_idx)), matches),
        doc_ids[matched_doc_idx],
    ]


def delta_encode(*columns: np.ndarray) -> bytes:
    """Delta-encode equal-length integer columns, split the deltas into byte planes and compress them with zstd.

    The first byte of the output is the width of each delta in bytes.
    """
    values = np.array(columns, np.int64)
    deltas = values.copy()
    deltas[:, 1:] -= values[:, :-1]
    width = (
        4 if -(2**31) <= deltas.min(initial=0) and deltas.max(initial=0) < 2**31 else 8
    )
    planes = np.ascontiguousarray(deltas.view(np.uint8).reshape(-1, 8).T[:width])
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def delta_decode(packed: bytes, num_columns: int) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    deltas = np.empty(planes.shape[::-1], np.uint8)
    for byte_idx, plane in enumerate(planes):
        deltas[:, byte_idx] = plane
    return (
        deltas.view(f"<i{width}")
        .reshape(num_columns, -1)
        .cumsum(axis=1, dtype=np.int64)
    )
