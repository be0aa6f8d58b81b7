"""Near-duplicate clustering with SimHash fingerprints and pigeonring filtering.

The pigeonring principle (Qin and Xiao, VLDB 2018): split two fingerprints into ``m`` segments on a ring. If they differ
in at most ``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments differs in at
most ``l * d / m`` bits. With ``m = 2 * d + 1`` the first two segments of that chain must match exactly, so they serve
as a join key, and the longer chains prune the joined candidates before the full Hamming distance is computed.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, repeat
from operator import and_, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    with_computed_columns,
    null_safe_join,
    temp_column_name,
    to_utf8_bytes,
)
from tallyhouse.llm.steps import run_step
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_summary
from tallyhouse.scratch import materialize, materialize_with_metrics

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column: the bitwise majority of the XXH64 hashes of the word shingles of ``text``.

    Every occurrence of a shingle is counted. A text shorter than ``shingle_words`` is treated as a single shingle, and
    a null or blank text gets a fingerprint of zero.
    """

    def fingerprint_block(texts: pa.Array) -> list:
        return [
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ]
        ]

    return with_computed_columns(
        docs, "fingerprint long", fingerprint_block, to_utf8_bytes("text")
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its near-duplicate cluster.

    Clusters are the connected components of the near-duplicate graph. Blank and null texts have fingerprint zero and
    are clustered like any other. Duplicate rows and rows that share an id each produce an output row. Rows with a null
    id are clustered too but never supply the ``component_id``, so it is null for a cluster containing only such rows.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    representatives = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    clustered = run_step(
        docs.sparkSession, _with_components, representatives, max_distance
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = join_summary(clustered, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_summary(fingerprints, labels, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`near_duplicate_classes`, preserving all columns.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties between rows with the same id and text are broken
    arbitrarily.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    fingerprints = with_fingerprints(
        docs.select(row_key.alias("row"), "text"), shingle_words
    )
    row_counts = fingerprints.groupBy("fingerprint", "row").count()
    representatives = materialize(
        row_counts.groupBy("fingerprint").agg(
            F.min(F.struct("row", "count")).alias("first")
        )
    )
    clustered = run_step(
        docs.sparkSession, _with_components, representatives, max_distance
    )
    clusters = clustered.groupBy("component").agg(F.min("first").alias("first"))
    tie_col = temp_column_name()
    retained_keys, metrics = materialize_with_metrics(
        clusters.selectExpr(
            "first.row.doc_id",
            "first.row.digest",
            f"IF(first.count > 1, component, NULL) AS {tie_col}",
        ),
        ties=F.count(tie_col),
    )
    deduped = null_safe_join(
        docs, retained_keys, F.col("doc_id"), F.xxhash64("text"), how="inner"
    )
    if metrics["ties"]:
        deduped = deduped.filter(F.isnull(tie_col)).union(
            deduped.filter(F.isnotnull(tie_col)).dropDuplicates([tie_col])
        )
    return deduped.drop(tie_col)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 256
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits. Pairs may repeat.

    Candidates are joined only within buckets of at most ``max_bucket_size`` rows. Members of an oversized bucket share
    its key bits, so the pigeonring principle is reapplied to their remaining bits to split the bucket on longer keys.
    No pairs are lost, and the loop terminates because fewer free bits allow fewer distinct fingerprints.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    is_oversized = F.col("count") > max(max_bucket_size, 4**max_distance)
    members, parent_masks, pair_dfs = (
        fingerprints.select("fingerprint", F.lit(0).alias("parent")),
        [0],
        [],
    )
    while parent_masks:
        # One chain per path through the nested rings, regardless of data size: 5, 25, 125, ... at a distance of 2.
        rings = [
            ring_chain_masks(fixed_mask, max_distance) for fixed_mask in parent_masks
        ]
        chains, chains_per_ring = [chain for ring in rings for chain in ring], len(
            rings[0]
        )
        masks = _masks_by_budget(chains)
        chain_ids = F.expr(
            f"explode(sequence(parent * {chains_per_ring}, (parent + 1) * {chains_per_ring} - 1))"
        )
        keyed = members.select("fingerprint", chain_ids.alias("chain"))
        keyed = keyed.withColumn("key", masks[0].bitwiseAND(F.col("fingerprint")))
        bucket_sizes, metrics = materialize_with_metrics(
            keyed.groupBy("chain", "key").count().filter("count > 1"),
            crowded=F.sort_array(F.collect_set(F.when(is_oversized, F.col("chain")))),
        )
        bucketed = materialize(join_summary(keyed, bucket_sizes, ["chain", "key"]))
        pair_dfs.append(_find_pairs_in_buckets(bucketed.filter(~is_oversized), masks))
        parent_idx = (
            F.array_position(
                F.lit(metrics["crowded"]).cast("array<int>"), F.col("chain")
            ).cast("int")
            - 1
        )
        members = bucketed.filter(is_oversized).select(
            "fingerprint", parent_idx.alias("parent")
        )
        parent_masks = [chains[chain_id][0] for chain_id in metrics["crowded"]]
    return reduce(DataFrame.union, pair_dfs)


def ring_chain_masks(fixed_mask: int, max_distance: int) -> list[list[int]]:
    """Return the longest chain's bitmask per start segment and distance budget, on a ring of the bits outside ``fixed_mask``."""
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    segments = [
        sum(1 << int(bit) for bit in part)
        for part in np.array_split(free_bits, 2 * max_distance + 1)
    ]
    chains = []
    for start in range(len(segments)):
        prefixes = enumerate(accumulate(segments[start:] + segments[:start], or_), 1)
        longest_by_budget = {
            length * max_distance // len(segments): fixed_mask | mask
            for length, mask in prefixes
        }
        chains.append(list(longest_by_budget.values()))
    return chains


def _masks_by_budget(chains: list[list[int]]) -> list[Column]:
    """Return one column per distance budget that looks up the bitmask for the row's ``chain``."""
    signed_masks = np.array(chains, np.uint64).view(np.int64)
    return [
        F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})[chain]")
        for masks in signed_masks.T
    ]


def _find_pairs_in_buckets(members: DataFrame, masks: list[Column]) -> DataFrame:
    """Self-join each bucket and filter on progressively longer chains. The last checks the full Hamming distance."""
    left, right = (
        members.select("chain", "key", F.col("fingerprint").alias(side))
        for side in "ab"
    )
    predicates = (
        F.bit_count(F.expr("a ^ b").bitwiseAND(mask)) <= budget
        for budget, mask in enumerate(masks)
        if budget
    )
    return (
        left.join(right, ["chain", "key"])
        .filter(reduce(and_, predicates, F.expr("a < b")))
        .select("a", "b")
    )


def _with_components(firsts: DataFrame, max_distance: int) -> DataFrame:
    components = connected_components(
        find_near_duplicate_pairs(firsts, max_distance)
    ).toDF("fingerprint", "component")
    joined = firsts.join(components, "fingerprint", "left")
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
