"""Filter out seed matches that occur by chance and cannot belong to a duplicated passage.

As a corpus grows, more of its short n-grams recur by chance, each in a different document. The seeds of a duplicated
passage, by contrast, all occur in one document and in order. A seed is *linked* if another document also contains it,
closely followed by the same subsequent seed. It takes several nearby edits to break a link, so every passage has a
known minimum fraction of linked seeds. Matches with too few linked seeds nearby can be pruned with no loss of recall.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    list_offsets,
    map_blocks,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.seeds import (
    partition_by_bucket,
    delta_encode,
    duplicate_key_mask,
    repeated,
    delta_decode,
)
from tallyhouse.llm.words import HASH_MULTIPLIER
from tallyhouse.scratch import materialize
from tallyhouse.session import SHUFFLE_PARTITIONS

# Maximum number of edits that a link is guaranteed to span.
_MAX_LINK_EDITS = 3
_MATCHES_PER_BUCKET = 1 << 16
# A negative bucket id marks links that were already resolved within a block.
_BUCKET_PAYLOAD_SCHEMA = "bucket int, keys binary, askers binary"
_NO_REQUESTER = -1
# Per-row position offset, so that links and windows never cross document boundaries.
_ROW_STRIDE = 1 << 32


def with_linked_ends(matches: DataFrame, seed_words: int) -> DataFrame:
    """Add a ``linked`` column with the ``start`` of each match whose last seed is linked.

    Links that can be inferred from the seeds' first occurrences are omitted.
    """
    match_count = matches.agg(F.sum(F.size("matches"))).first()[0] or 0
    buckets = max(
        match_count // _MATCHES_PER_BUCKET,
        int(matches.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )
    payloads = map_blocks(
        matches,
        _BUCKET_PAYLOAD_SCHEMA,
        partial(_partition_seed_pairs, seed_words, buckets),
        block_bytes=1 << 19,
    )
    linked_matches = map_groups(
        payloads, ["bucket"], "doc_id long, start int", _resolve_bucket_links
    )
    links_by_doc = materialize(
        linked_matches.groupBy("doc_id").agg(F.collect_set("start").alias("linked"))
    )
    return matches.join(links_by_doc, "doc_id", "left").select(
        "matches", "doc_id", "linked"
    )


def candidate_match_mask(
    match_lists: pa.Array,
    doc_ids: pa.Array,
    linked: pa.Array,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask of the cross-document matches that lie in a long enough window with enough linked seeds.

    Each edit breaks at most ``seed_words`` of a passage's seeds. Apart from the last one, a surviving seed loses its
    link only after more than ``_MAX_LINK_EDITS`` edits.
    """
    rows, positions, source_starts, lengths, source_ids = _flatten_matches(match_lists)
    linked_positions = (
        np.repeat(np.arange(len(linked)), np.diff(list_offsets(linked))) * _ROW_STRIDE
        + linked.flatten().to_numpy()
    )
    is_linked = np.isin(positions, linked_positions) | _known_link_mask(
        seed_words, positions, source_starts, lengths, source_ids
    )
    cross_doc_idx = np.flatnonzero(source_ids != doc_ids.to_numpy()[rows])
    min_link_ratio = 1 - (seed_words + 1 / (_MAX_LINK_EDITS + 1)) * (1 - min_identity)
    is_candidate = np.zeros(len(positions), bool)
    is_candidate[cross_doc_idx] = True
    if min_link_ratio > 0:
        starts = positions[cross_doc_idx]
        ends = (positions + lengths)[cross_doc_idx]
        cum_links = lengths_to_offsets(
            (lengths - seed_words + is_linked)[cross_doc_idx]
        )
        max_deficits = np.maximum.accumulate(min_link_ratio * starts - cum_links[:-1])
        window_starts = max_deficits.searchsorted(
            min_link_ratio * ends - cum_links[1:] - seed_words - 0.01
        ).clip(max=np.arange(len(starts)))
        is_valid_window = (
            cum_links[1:] - cum_links[window_starts]
            >= min_link_ratio * min_words - seed_words - 0.01
        )
        is_valid_window &= (
            ends - starts[window_starts] >= min_words * min_identity - 0.01
        )
        min_window_starts = np.minimum.accumulate(
            np.where(is_valid_window, window_starts, len(starts))[::-1]
        )[::-1]
        is_candidate[cross_doc_idx] = min_window_starts <= np.arange(len(starts))
    return is_candidate


def _flatten_matches(match_lists: pa.Array) -> tuple[np.ndarray, ...]:
    starts, *other_fields = (
        field.to_numpy().astype(np.int64) for field in match_lists.flatten().flatten()
    )
    rows = np.repeat(np.arange(len(match_lists)), np.diff(list_offsets(match_lists)))
    return rows, rows * _ROW_STRIDE + starts, *other_fields


def _max_link_distance(seed_words: int) -> int:
    """Return the maximum distance between the starts of consecutive intact seeds with ``_MAX_LINK_EDITS`` edits between."""
    return _MAX_LINK_EDITS * seed_words + 1


def _is_known_link(
    max_distance: int,
    source_ids: np.ndarray,
    starts: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return whether the first occurrences of each seed pair are close together in the same document.

    Any document with both seeds can determine this locally, so these pairs need no bucket lookup.
    """
    distances = starts[right] - starts[left]
    return (
        (source_ids[left] == source_ids[right])
        & (distances >= 0)
        & (distances <= max_distance)
    )


def _known_link_mask(
    seed_words: int,
    positions: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
    source_ids: np.ndarray,
) -> np.ndarray:
    """Return a mask of the matches closely followed by another match in both the document and its source."""
    max_distance = _max_link_distance(seed_words)
    last_seed_offsets = lengths - seed_words
    is_known = np.zeros(len(positions), bool)
    for shift in range(1, max_distance + 1):
        left = np.flatnonzero(source_ids[shift:] == source_ids[:-shift])
        doc_gaps, source_gaps = (
            starts[left + shift] - starts[left] - last_seed_offsets[left]
            for starts in (positions, source_starts)
        )
        is_known[
            left[
                (doc_gaps <= max_distance)
                & (source_gaps >= 0)
                & (source_gaps <= max_distance)
            ]
        ] = True
    return is_known


def _partition_seed_pairs(
    seed_words: int, buckets: int, match_lists: pa.Array, doc_ids: pa.Array
) -> list:
    """Hash-partition pairs of nearby seeds into buckets as packed arrays. Seeds are identified by first occurrence."""
    max_distance = _max_link_distance(seed_words)
    rows, *fields = _flatten_matches(match_lists)
    match_positions, source_starts, lengths, source_ids = fields
    # Only seeds near either end of a match can be within link distance of another match.
    seed_counts = lengths - seed_words + 1
    boundary_counts = np.minimum(seed_counts, 2 * max_distance)
    match_idx = np.repeat(np.arange(len(seed_counts)), boundary_counts)
    seed_offsets = concat_ranges(np.zeros_like(boundary_counts), boundary_counts)
    seed_offsets += (seed_offsets >= max_distance) * (seed_counts - boundary_counts)[
        match_idx
    ]
    positions = match_positions[match_idx] + seed_offsets
    source_ids = source_ids[match_idx]
    source_starts = source_starts[match_idx] + seed_offsets
    needs_lookup = (seed_offsets == seed_counts[match_idx] - 1) & ~_known_link_mask(
        seed_words, *fields
    )[match_idx]
    seed_ids = _mix_hash(
        _mix_hash(source_ids.view(np.uint64)) + source_starts.view(np.uint64)
    )

    next_match_offsets = lengths_to_offsets(boundary_counts)[1:][match_idx]
    pair_counts = np.maximum(
        positions.searchsorted(positions + max_distance, side="right")
        - next_match_offsets,
        0,
    )
    left = np.repeat(np.arange(len(positions)), pair_counts)
    right = concat_ranges(next_match_offsets, pair_counts)
    is_unknown = ~_is_known_link(max_distance, source_ids, source_starts, left, right)
    left, right = left[is_unknown], right[is_unknown]
    keys = seed_ids[left] * HASH_MULTIPLIER + seed_ids[right]
    seed_doc_ids = doc_ids.to_numpy()[rows[match_idx]]
    starts = np.where(
        needs_lookup & (source_ids != seed_doc_ids),
        match_positions[match_idx] % _ROW_STRIDE,
        _NO_REQUESTER,
    )

    # Resolve pairs duplicated within the block locally. To limit skew, even a hot pair adds only one entry per block.
    (duplicate_idx, first_idx), is_resolved = repeated(keys), np.zeros(
        len(positions), bool
    )
    is_resolved[left[duplicate_idx]] = is_resolved[left[first_idx]] = True
    is_resolved &= starts != _NO_REQUESTER
    local_links = delta_encode(seed_doc_ids[is_resolved], starts[is_resolved])
    starts[is_resolved] = _NO_REQUESTER

    bucket_order, bucket_slices = partition_by_bucket(keys, duplicate_idx, buckets)
    # A hash collision only adds a false-positive link, so 32-bit keys are sufficient.
    keys, requester_idx = keys.astype(np.uint32)[bucket_order], left[bucket_order]
    payloads = [
        (
            bucket,
            keys[span].tobytes(),
            delta_encode(
                seed_doc_ids[requester_idx[span]], starts[requester_idx[span]]
            ),
        )
        for bucket, span in bucket_slices
    ]
    return list(
        zip(
            (-1 - xxhash.xxh32_intdigest(local_links) // 2, b"", local_links), *payloads
        )
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * HASH_MULTIPLIER


def _resolve_bucket_links(bucket: pa.Table) -> list:
    doc_ids, starts = np.concatenate(
        [delta_decode(packed, 2) for packed in bucket["askers"].to_pylist()], axis=1
    )
    is_linked = starts != _NO_REQUESTER
    if bucket["bucket"][0].as_py() >= 0:
        is_linked &= duplicate_key_mask(
            np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint32)
        )
    return [doc_ids[is_linked], starts[is_linked].astype(np.int32)]
