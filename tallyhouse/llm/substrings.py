"""Remove exact and near-duplicate passages across documents with a seed-chain-align pipeline.

1. Every short word n-gram is a seed. Seeds are short enough that every qualifying passage retains at least one.
2. Each occurrence of a seed is joined only to its first occurrence, so the number of matches grows linearly rather
   than quadratically with the number of documents that share a passage.
3. Spurious matches are filtered out, and the rest are grouped into collinear chains per document and source.
4. Each chain is aligned against only the source tiles it overlaps. A passage has a seed at both ends, so a chain
   without a second seed fetches no tiles unless both texts match a common source document nearby.
5. A seed's first occurrence may be in a document that contains only a fragment of the passage. So wherever shared
   seeds are dense and no passage was found, every window of full passage length is also joined as a seed.
6. To find edited passages masked by such fragments, uncovered regions are joined on pairs of seeds a passage length
   apart, which no fragment contains. A region is aligned with each pair's owner, the first region to contain it. If
   still not fully covered, it is aligned with each earlier region linked to that owner that could cover more of it.

Tiles and seed pairs can be larger than the input, so they are shuffled in passes of at most about the input size each.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    null_safe_join,
    list_offsets,
    to_list_array,
    map_blocks,
    map_groups,
    lengths_to_offsets,
    plain_values,
    concat_ranges,
    to_utf8_bytes,
)
from tallyhouse.llm.chaining import (
    ANCHOR_WORDS,
    Alignment,
    Match,
    InvertedIndex,
    align_chain,
    build_collinear_chains,
    candidate_window_mask,
    find_maximal_matches,
    run_hashes,
)
from tallyhouse.llm.seed_links import candidate_match_mask, with_linked_ends
from tallyhouse.llm.seeds import find_seed_matches
from tallyhouse.llm.steps import run_step
from tallyhouse.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    HASH_MULTIPLIER,
    remove_word_spans,
    hash_words,
    merge_spans,
    shingle_hashes,
    subtract_spans,
)
from tallyhouse.operators.joins import join_summary
from tallyhouse.scratch import materialize

_TILE_WORDS = 128
# Disk usage per fetched tile and per seed pair during a pass, and the minimum per-pass budget for small corpora.
_TILE_BYTES = 4 * _TILE_WORDS
_PAIR_BYTES = 40
_LEAST_TURN_BYTES = 64 << 20
# Regions linked to the same owner are compared in blocks of about this many queries and this many sources.
_BLOCK_REGIONS = 1024
# A section's `lenders` column lists the source documents of its seed matches, including those in its margin tiles.
_SECTION_TILES, _MARGIN_TILES = 8, 3
# A collision only costs an extra comparison, so the low bits of a source id are a sufficient hash.
_SOURCE_HASH_MASK = 0x7FFF
_SECTION_SOURCES_SCHEMA = "source_doc_id long, section int, lenders array<short>"
_PASSAGE_FIELDS = "start", "end", "source_doc_id", "source_start", "source_end", "edits"
_PASSAGES_TYPE = "array<struct<start: int, end: int, source_doc_id: long, source_start: int, source_end: int, edits: int>>"
_CANDIDATES_SCHEMA = """
    doc_id long,
    chains binary,
    wanted array<struct<source_doc_id: long, tile: int>>,
    doubts array<struct<source_doc_id: long, first_tile: int, last_tile: int, nearby: array<short>>>,
    dense array<array<int>>,
    borrowed array<array<int>>
"""
_ALIGNED_SCHEMA = f"""
    doc_id long, digest int, passages {_PASSAGES_TYPE},
    seed array<long>, start array<int>, end array<int>, is_first array<boolean>,
    regions array<struct<offset: int, words: binary, is_seed: binary, pairs: long>>
"""
_SEED_PAIRS_SCHEMA = "doc_id long, digest int, offset int, key long, asks boolean"
_COMPARED_SCHEMA = f"doc_id long, digest int, offset int, passages {_PASSAGES_TYPE}, is_settled boolean"
_DOC_PASSAGES_SCHEMA = f"doc_id long, digest int, passages {_PASSAGES_TYPE}"
_REGION_KEYS = "doc_id", "digest", "offset"
_SOURCE_REGION_KEYS = "source_doc_id", "source_digest", "source_offset"
_BLOCK_PAIR_KEYS = *_SOURCE_REGION_KEYS, "asker_block", "source_block"


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search parameters for repeated passage detection. Lengths are in words.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity`` matches the source.
    Seeds are ``seed_words`` long and at most ``seed_spacing`` apart. Ten edits split 50 words into at most 11 runs, one
    of which has four words, so with the defaults every passage retains a seed. Longer or sparser seeds are cheaper but
    miss some edited passages. Chaining applies a penalty of ``gap_cost`` per skipped word, and a gap of more than
    ``max_gap_edits`` edits ends a passage.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    seed_spacing: int = 1
    gap_cost: float = 0.05
    max_gap_edits: int = 12

    def __post_init__(self):
        if (
            not 0
            < self.seed_words
            < self.seed_words + self.seed_spacing
            <= self.min_words + 1
        ):
            raise ValueError(
                "Every passage of min_words must have room for seed_spacing seeds"
            )


def with_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Add a ``passages`` column with the spans of ``text`` that also occur in a document with a smaller integer ``doc_id``.

    Each passage has ``start`` and ``end`` word offsets, the corresponding offsets in its source, and the number of
    ``edits`` between the two. Words are split on whitespace and compared ignoring ASCII case. Outside the passages, no
    run of ``min_words`` words occurs in two documents. An edited passage ends where at most three in four of the words
    beyond it match, and must reach ``min_words`` without those low-identity ends. Repeats within a single document are
    ignored. Repetitive text matches its source at many offsets; only enough matches to cover it are listed.

    Null, empty and short texts and rows with a null id have no passages and are never used as a source. Rows that share
    an id are not compared with each other, so duplicate rows get identical results. Empty input gives empty output.
    """
    doc_id = F.col("doc_id").cast("long")
    digest = F.hash(to_utf8_bytes("text"))
    texts = docs.select(
        to_utf8_bytes("text").alias("text"), doc_id.alias("doc_id")
    ).filter("doc_id IS NOT NULL")
    annotated = null_safe_join(
        docs,
        run_step(docs.sparkSession, _find_passages_by_text, texts, rules),
        doc_id,
        digest,
    )
    return annotated.withColumn(
        "passages", F.coalesce("passages", F.array().cast(_PASSAGES_TYPE))
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Run :func:`with_repeated_passages`, remove the passages from ``text`` and add their word count as ``n_removed``.

    The first occurrence of a passage is kept. Texts without passages are unchanged, and full duplicates become empty.
    """
    return remove_word_spans(
        with_repeated_passages(docs, rules), F.col("passages"), WHITESPACE_SPLIT_TABLE
    )


def _find_passages_by_text(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    budget_bytes = max(total_bytes, _LEAST_TURN_BYTES)
    candidates = run_step(texts.sparkSession, _chain_seeds, texts, total_bytes, rules)
    align = partial(
        _align_candidates,
        texts,
        run_step(texts.sparkSession, _fetch_source_tiles, candidates, texts),
        rules,
    )
    aligned = _run_in_passes(
        candidates, F.size("wanted").cast("long") * _TILE_BYTES, budget_bytes, align
    )
    exact_passages = run_step(
        texts.sparkSession, _find_remaining_exact_passages, aligned
    )
    all_passages = aligned.select("doc_id", "digest", F.inline("passages")).unionByName(
        exact_passages
    )
    all_passages = all_passages.unionByName(
        _find_remaining_fuzzy_passages(aligned, budget_bytes, rules)
    )
    sorted_passages = F.sort_array(F.collect_set(F.struct(*_PASSAGE_FIELDS)))
    return all_passages.groupBy("doc_id", "digest").agg(
        _drop_nested_passages(sorted_passages).alias("passages")
    )


def _run_in_passes(
    df: DataFrame,
    row_bytes: Column,
    budget_bytes: int,
    step: Callable[[DataFrame, int, int], DataFrame],
) -> DataFrame:
    """Union the results of ``step(df, pass_index, num_passes)``, using enough passes for each to fit the budget."""
    num_passes = (df.agg(F.sum(row_bytes)).first()[0] or 0) // budget_bytes + 1
    return reduce(
        DataFrame.union,
        [
            run_step(df.sparkSession, step, df, pass_index, num_passes)
            for pass_index in range(num_passes)
        ],
    )


def _align_candidates(
    texts: DataFrame,
    tiles: DataFrame,
    rules: PassageConfig,
    leads: DataFrame,
    turn: int,
    turns: int,
) -> DataFrame:
    leads = leads.filter(F.pmod(F.xxhash64("doc_id"), F.lit(turns)) == turn)
    doc_tiles = join_summary(
        leads.select("doc_id", F.inline("wanted")), tiles, ["source_doc_id", "tile"]
    )
    doc_tiles = doc_tiles.groupBy("doc_id").agg(
        F.collect_list(F.struct(*tiles.columns)).alias("tiles")
    )
    inputs = texts.join(leads.join(doc_tiles, "doc_id", "left"), "doc_id")
    inputs = inputs.select(
        "text", "doc_id", F.hash("text"), "chains", "tiles", "dense", "borrowed"
    )
    return map_blocks(
        inputs, _ALIGNED_SCHEMA, partial(_align_documents, rules), block_bytes=1 << 20
    )


def _drop_nested_passages(passages: Column) -> Column:
    """Keep the sorted passages that end after all preceding ones, since two searches can find the same words."""

    def append_unless_nested(acc: Column, passage: Column) -> Column:
        return F.when(passage["end"] <= F.array_max(acc["end"]), acc).otherwise(
            F.array_append(acc, passage)
        )

    return F.aggregate(passages, F.array().cast(_PASSAGES_TYPE), append_unless_nested)


def _chain_seeds(texts: DataFrame, size: int, rules: PassageConfig) -> DataFrame:
    matches = find_seed_matches(
        texts,
        size,
        rules.seed_words,
        rules.seed_spacing,
        rules.min_words * rules.min_identity,
    )
    matches = materialize(matches)
    linked = with_linked_ends(matches, rules.seed_words)
    candidates = materialize(
        map_blocks(
            linked,
            _CANDIDATES_SCHEMA,
            partial(_build_candidates, rules),
            block_bytes=1 << 18,
        )
    )
    return _resolve_uncertain_tiles(
        candidates,
        map_blocks(
            matches,
            _SECTION_SOURCES_SCHEMA,
            _collect_section_sources,
            block_bytes=1 << 19,
        ),
    )


def _resolve_uncertain_tiles(leads: DataFrame, section_sources: DataFrame) -> DataFrame:
    """Add an uncertain request (``doubts``) to ``wanted`` if its source section also matches a ``nearby`` document."""
    uncertain = leads.select("doc_id", F.inline("doubts"))
    uncertain = uncertain.withColumn(
        "section", (F.col("first_tile") / _SECTION_TILES).cast("int")
    )
    confirmed = join_summary(
        uncertain, section_sources, ["source_doc_id", "section"]
    ).filter(F.arrays_overlap("nearby", "lenders"))
    tiles = confirmed.select(
        "doc_id",
        "source_doc_id",
        F.explode(F.sequence("first_tile", "last_tile")).alias("tile"),
    )
    added_tiles = tiles.groupBy("doc_id").agg(
        F.collect_set(F.struct("source_doc_id", "tile")).alias("added")
    )
    requested_tiles = F.concat("wanted", F.coalesce("added", F.array()))
    return (
        leads.join(added_tiles, "doc_id", "left")
        .withColumn("wanted", requested_tiles)
        .drop("doubts", "added")
    )


def _collect_section_sources(match_lists: pa.Array, doc_ids: pa.Array) -> list:
    starts, _, lengths, sources = (
        field.to_numpy() for field in match_lists.flatten().flatten()
    )
    row_indices = np.repeat(np.arange(len(doc_ids)), np.diff(list_offsets(match_lists)))
    first_sections = (
        np.maximum(starts // _TILE_WORDS - _MARGIN_TILES, 0) // _SECTION_TILES
    )
    counts = (
        (starts + lengths) // _TILE_WORDS // _SECTION_TILES + 1 - first_sections
    ) * (sources != doc_ids.to_numpy()[row_indices])
    num_buckets = _SOURCE_HASH_MASK + 1
    entries = np.unique(
        concat_ranges((row_indices << 24) + first_sections, counts) * num_buckets
        + np.repeat(sources & _SOURCE_HASH_MASK, counts)
    )
    sections, bounds = np.unique(entries // num_buckets, return_index=True)
    source_hashes = to_list_array(
        np.append(bounds, len(entries)), (entries % num_buckets).astype(np.int16)
    )
    return [
        doc_ids.take(sections >> 24),
        (sections % (1 << 24)).astype(np.int32),
        source_hashes,
    ]


def _join_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Join each occurrence of a seed shared by multiple documents to the position of its first occurrence."""
    first_occurrences = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_doc_id"),
            F.min_by("start", "doc_id").alias("source_start"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    shared_seeds = materialize(
        first_occurrences.filter("source_doc_id < last_doc_id").drop("last_doc_id")
    )
    return join_summary(seeds.drop("is_first"), shared_seeds, ["seed"])


def _fetch_source_tiles(leads: DataFrame, texts: DataFrame) -> DataFrame:
    """Return all requested tiles of word hashes. Each source is read once, however many documents request it."""
    requests = leads.select(F.inline("wanted"))
    requests_by_source = requests.groupBy(F.col("source_doc_id").alias("doc_id")).agg(
        F.collect_set("tile").alias("tiles")
    )
    sources = texts.join(requests_by_source, "doc_id").select("text", "doc_id", "tiles")
    tiles = map_blocks(
        sources, "source_doc_id long, tile int, words binary", _extract_tiles
    )
    return tiles.groupBy("source_doc_id", "tile").agg(F.max("words").alias("words"))


def _find_remaining_exact_passages(aligned: DataFrame) -> DataFrame:
    """Find full-length windows that still occur in two documents, and merge consecutive ones into passages."""
    windows = aligned.select(
        "doc_id", "digest", F.inline(F.arrays_zip("seed", "start", "end", "is_first"))
    )
    duplicates = _join_first_occurrences(windows).filter("source_doc_id < doc_id")
    diagonal_keys = [
        "doc_id",
        "digest",
        "source_doc_id",
        F.col("start") - F.col("source_start"),
    ]
    runs = duplicates.withColumn(
        "run",
        F.col("start")
        - F.dense_rank().over(Window.partitionBy(*diagonal_keys).orderBy("start")),
    )
    merged = runs.groupBy(*diagonal_keys, "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_start").alias("source_start"),
    )
    merged = merged.withColumns(
        {"source_end": F.expr("source_start + end - start"), "edits": F.lit(0)}
    )
    return merged.select("doc_id", "digest", *_PASSAGE_FIELDS)


def _find_remaining_fuzzy_passages(
    aligned: DataFrame, budget_bytes: int, rules: PassageConfig
) -> DataFrame:
    """Find passages shared by uncovered regions. Aligning with owners first resolves common ones before pairwise comparison."""
    known_passages = aligned.select("doc_id", "digest", F.inline("passages"))
    regions = aligned.select("doc_id", "digest", F.inline("regions"))
    owner_links = _run_in_passes(
        regions,
        F.col("pairs") * _PAIR_BYTES,
        budget_bytes,
        partial(_join_seed_pair_owners, rules),
    )
    if owner_links.isEmpty():
        return known_passages.limit(0)
    owner_links = materialize(
        owner_links.groupBy(*_REGION_KEYS, *_SOURCE_REGION_KEYS).agg(
            F.max("asks").alias("asks")
        )
    )
    linked_regions = (
        owner_links.select(*_REGION_KEYS)
        .union(owner_links.select(*_SOURCE_REGION_KEYS))
        .distinct()
    )
    region_words = materialize(
        regions.join(linked_regions, list(_REGION_KEYS), "semi")
        .select(*_REGION_KEYS, "words")
        .distinct()
    )
    # These stages are CPU-heavy relative to their input, so repartition regardless of data size.
    num_partitions = 2 * aligned.sparkSession.sparkContext.defaultParallelism

    pairs = join_summary(owner_links.filter("asks"), region_words, _REGION_KEYS)
    pairs = join_summary(
        pairs, region_words.toDF(*_SOURCE_REGION_KEYS, "source"), _SOURCE_REGION_KEYS
    )
    pairs = pairs.select(
        "words", "source", *_REGION_KEYS, "source_doc_id", "source_offset"
    )
    pairs = pairs.repartition(num_partitions, "doc_id", "source_doc_id")
    owner_results = materialize(
        map_blocks(pairs, _COMPARED_SCHEMA, partial(_compare_regions, rules))
    )
    owner_passages = owner_results.select("doc_id", "digest", F.inline("passages"))

    queries = owner_links.filter("asks").join(
        owner_results.filter("is_settled").select(*_REGION_KEYS),
        list(_REGION_KEYS),
        "anti",
    )
    covered = (
        known_passages.union(owner_passages)
        .groupBy("doc_id", "digest")
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )
    members = join_summary(
        _build_block_pairs(queries, owner_links), region_words, _REGION_KEYS
    )
    members = join_summary(members, covered, ["doc_id", "digest"], "left").repartition(
        num_partitions, *_BLOCK_PAIR_KEYS
    )
    block_results = materialize(
        map_groups(
            members,
            _BLOCK_PAIR_KEYS,
            _DOC_PASSAGES_SCHEMA,
            partial(_compare_block_pair, rules),
        )
    )
    return owner_passages.union(
        block_results.select("doc_id", "digest", F.inline("passages"))
    )


def _join_seed_pair_owners(
    rules: PassageConfig, regions: DataFrame, turn: int, turns: int
) -> DataFrame:
    """Link each region to the owners of those of its seed pairs that it or a later document queries (``asks``)."""
    generate_pairs = partial(_generate_seed_pairs, rules, turn, turns)
    keys = materialize(
        map_blocks(
            regions.select("words", "is_seed", *_REGION_KEYS),
            _SEED_PAIRS_SCHEMA,
            generate_pairs,
            1 << 17,
        )
    )
    last_query_id = F.max(F.when(F.col("asks"), F.col("doc_id")))
    id_ranges = keys.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), last_query_id.alias("last_id")
    )
    keys = materialize(
        join_summary(keys, id_ranges.filter("first_id < last_id"), ["key"]).filter(
            "doc_id <= last_id"
        )
    )
    owners = (
        keys.filter("doc_id = first_id")
        .groupBy("key")
        .agg(F.min(F.struct(*_REGION_KEYS)).alias("owner"))
    )
    owner_links = join_summary(keys, owners, ["key"]).filter(
        F.struct(*_REGION_KEYS) != F.col("owner")
    )
    owner_links = owner_links.groupBy(*_REGION_KEYS, "owner").agg(
        F.max(F.expr("asks AND doc_id > first_id")).alias("asks")
    )
    return owner_links.select(*_REGION_KEYS, "owner.*", "asks").toDF(
        *_REGION_KEYS, *_SOURCE_REGION_KEYS, "asks"
    )


def _build_block_pairs(queries: DataFrame, owner_links: DataFrame) -> DataFrame:
    """Hash each owner's queries and linked regions into bounded blocks, so every query-source pair is compared once."""
    members = owner_links.withColumn("asks", F.lit(False)).unionByName(queries)
    block_counts = members.groupBy(*_SOURCE_REGION_KEYS).agg(
        F.ceil(F.count_if("asks") / _BLOCK_REGIONS).alias("asker_blocks"),
        F.ceil(F.count_if(~F.col("asks")) / _BLOCK_REGIONS).alias("source_blocks"),
        (F.min("doc_id") < F.max(F.when(F.col("asks"), F.col("doc_id")))).alias(
            "is_needed"
        ),
    )
    members = join_summary(
        members, block_counts.filter("is_needed"), _SOURCE_REGION_KEYS
    )
    for side, is_own_side in ("asker", F.col("asks")), ("source", ~F.col("asks")):
        num_blocks = F.col(f"{side}_blocks")
        blocks = F.when(is_own_side, F.array(F.pmod(F.hash(*_REGION_KEYS), num_blocks)))
        members = members.withColumn(
            f"{side}_block",
            F.explode(blocks.otherwise(F.sequence(F.lit(0), num_blocks - 1))),
        )
    return members.select(*_BLOCK_PAIR_KEYS, *_REGION_KEYS, "asks")


def _compare_block_pair(rules: PassageConfig, meeting: pa.Table) -> list:
    """Align each query region, in source order, with the earlier sources that could cover any of its uncovered words."""
    members = sorted(
        meeting.drop_columns(list(_BLOCK_PAIR_KEYS)).to_pylist(),
        key=itemgetter(*_REGION_KEYS),
    )
    # Deduplicate sources by content, since a later copy cannot add any coverage.
    unique_sources = {}
    for member in members:
        if not member["asks"]:
            unique_sources.setdefault(member["words"], member)
    sources = list(unique_sources.values())
    length = max(rules.min_words, ANCHOR_WORDS)
    rows = []
    if not sources:
        return [[]] * 3
    source_words = [np.frombuffer(source["words"], np.uint32) for source in sources]
    word_index = InvertedIndex(source_words)
    run_index = InvertedIndex(list(map(run_hashes, source_words)))
    for query in filter(itemgetter("asks"), members):
        words = np.frombuffer(query["words"], np.uint32)
        offset = query["offset"]
        is_uncovered = np.ones(len(words), bool)
        for start, end in query["spans"] or []:
            is_uncovered[max(start - offset, 0) : max(end - offset, 0)] = False
        num_earlier = bisect_left(sources, query["doc_id"], key=itemgetter("doc_id"))
        if not num_earlier or not is_uncovered.any():
            continue
        shared_masks = (
            word_index.having(words)[:num_earlier],
            run_index.having(run_hashes(words))[:num_earlier],
        )
        coverable = candidate_window_mask(*shared_masks, length, rules.min_identity)
        has_uncovered = _any_in_windows(is_uncovered, length)
        for source_index in np.flatnonzero(
            (coverable & has_uncovered).any(axis=1)
        ).tolist():
            source_id = sources[source_index]["doc_id"]
            source_offset = sources[source_index]["offset"]
            for alignment in (
                _compare(rules, words, source_words[source_index])
                if (coverable[source_index] & has_uncovered).any()
                else []
            ):
                if is_uncovered[alignment.start : alignment.end].any():
                    is_uncovered[alignment.start : alignment.end] = False
                    has_uncovered = _any_in_windows(is_uncovered, length)
                    source_range = (
                        source_offset + alignment.source_start,
                        source_offset + alignment.source_end,
                    )
                    passage = (
                        offset + alignment.start,
                        offset + alignment.end,
                        source_id,
                        *source_range,
                        alignment.edits,
                    )
                    rows.append((query["doc_id"], query["digest"], [passage]))
    return list(zip(*rows)) or [[]] * 3


def _any_in_windows(flags: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[length:] > prefix_sums[:-length]


def _find_partner_seeds(
    rules: PassageConfig, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each seed position in ``places``, return the first index and count of the seeds a passage length ahead."""
    min_distance = math.ceil(rules.min_words * rules.min_identity - 1e-6) - ANCHOR_WORDS
    max_distance = (
        rules.min_words + (rules.max_gap_edits + 1) * ANCHOR_WORDS
    ) / rules.min_identity
    first_indices = places.searchsorted(places + min_distance)
    return (
        first_indices,
        places.searchsorted(places + max_distance, side="right") - first_indices,
    )


def _generate_seed_pairs(
    rules: PassageConfig,
    turn: int,
    turns: int,
    regions: pa.Array,
    masks: pa.Array,
    *names: pa.Array,
) -> list:
    """Generate join keys for every possible pair of a passage's first seed and its first to end ``min_words`` later.

    The source side of a passage can be shorter, so a region also emits closer pairs, without querying them.
    """
    pairs_by_region = []
    for words, is_seed in zip(regions.to_pylist(), masks.to_pylist()):
        positions = np.frombuffer(is_seed, bool).nonzero()[0]
        seeds = run_hashes(np.frombuffer(words, np.uint32))[positions]
        first_indices, counts = _find_partner_seeds(rules, positions)
        partner_indices = concat_ranges(first_indices, counts)
        # The lowest bit is the query flag, so after sorting, the last of equal pairs has it set if any of them does.
        pairs = (
            ((seeds ^ seeds >> 32) * HASH_MULTIPLIER).repeat(counts)
            + seeds[partner_indices]
        ) | 1
        pairs -= positions[partner_indices] < (
            positions + rules.min_words - ANCHOR_WORDS
        ).repeat(counts)
        if turns > 1:
            pairs = pairs[(pairs >> 32) % turns == turn]
        pairs.sort()
        is_last = np.ones(len(pairs), bool)
        is_last[:-1] = (pairs[1:] ^ pairs[:-1]) > 1
        pairs_by_region.append(pairs[is_last])
    row_indices = np.repeat(
        np.arange(len(pairs_by_region)), list(map(len, pairs_by_region))
    )
    pairs = np.concatenate(pairs_by_region).view(np.int64)
    return [
        *(key_column.take(row_indices) for key_column in names),
        pairs >> 1,
        (pairs & 1).astype(bool),
    ]


def _compare_regions(rules: PassageConfig, *columns: pa.Array) -> list:
    rows = []
    for (
        query_bytes,
        source_bytes,
        doc_id,
        digest,
        offset,
        source_id,
        source_offset,
    ) in zip(*(column.to_pylist() for column in columns)):
        words, source = np.frombuffer(query_bytes, np.uint32), np.frombuffer(
            source_bytes, np.uint32
        )
        passages = [
            (
                offset + start,
                offset + end,
                source_id,
                source_offset + source_start,
                source_offset + source_end,
                edits,
            )
            for start, end, source_start, source_end, edits in _compare(
                rules, words, source
            )
        ]
        if passages:
            is_fully_covered = merge_spans(passage[:2] for passage in passages) == [
                (offset, offset + len(words))
            ]
            rows.append((doc_id, digest, offset, passages, is_fully_covered))
    return list(zip(*rows)) or [[]] * 5


def _build_candidates(
    rules: PassageConfig, match_lists: pa.Array, doc_ids: pa.Array, linked: pa.Array
) -> list:
    """Return the chains, tile requests, and dense and matched seed spans of each document that may contain a passage."""
    fields = np.stack([field.to_numpy() for field in match_lists.flatten().flatten()])
    starts = fields[0]
    ends = fields[0] + fields[2]
    bounds = list_offsets(match_lists)
    padding = rules.seed_spacing - 1
    if padding:
        selected = np.flatnonzero(
            fields[3] != np.repeat(doc_ids.to_numpy(), np.diff(bounds))
        )
    else:
        thresholds = rules.seed_words, rules.min_words, rules.min_identity
        selected = np.flatnonzero(
            candidate_match_mask(match_lists, doc_ids, linked, *thresholds)
        )
    *match_fields, sources = fields[:, selected].tolist()
    matches = list(zip(map(Match, *match_fields), sources))
    selected_bounds = selected.searchsorted(bounds)
    rows = []
    plan_requests = partial(
        _plan_tile_requests, rules, match_fields[0], ends[selected].tolist(), sources
    )
    # In an exact duplicate, seeds are at most seed_spacing apart and within that distance of both ends.
    dense_spans = _merge_spans_by_row(
        np.maximum(starts - padding, 0), ends + padding, bounds, rules.min_words
    )
    spans = zip(
        dense_spans,
        _merge_spans_by_row(starts[selected], ends[selected], selected_bounds, 0),
    )
    for doc_id, (first, last), (dense, matched) in zip(
        doc_ids.to_pylist(), pairwise(selected_bounds.tolist()), spans
    ):
        by_source = defaultdict(list)
        for candidate_span in _find_candidate_spans(rules, matched, rules.min_words):
            start, end = (
                bisect_left(match_fields[0], position, first, last)
                for position in candidate_span
            )
            for match, source in matches[start:end]:
                by_source[source].append(match)
        chains = _prune_redundant_chains(rules, by_source) if by_source else []
        if (
            chains
            or dense
            or _find_candidate_spans(
                rules, matched, rules.min_words * rules.min_identity
            )
        ):
            rows.append((doc_id, *plan_requests(first, last, chains), dense, matched))
    return list(zip(*rows)) or [[]] * 6


def _plan_tile_requests(
    rules: PassageConfig,
    starts: list[int],
    ends: list[int],
    owners: list[int],
    first: int,
    last: int,
    chains: list,
) -> tuple[bytes, list, list]:
    """Return the serialized chains that can yield a passage, their required tiles, and the uncertain tile requests.

    One end of any passage is at least half its length from a chain's start. The seed at that end is among the document's
    matches, ``first`` to ``last``, and the source either has its first occurrence or matches the document that does.
    """
    half_length = (rules.min_words - ANCHOR_WORDS) // 2
    has_end_seeds = rules.seed_spacing == 1 and rules.seed_words <= ANCHOR_WORDS
    viable_chains = []
    required = set()
    uncertain = defaultdict(set)
    for source, chain in chains:
        tiles, chain_start, distant_owners = (
            _chain_tile_range(rules, chain),
            chain[0].start,
            [source],
        )
        is_short = (
            chain[-1].end - chain_start < rules.min_words
            and len(tiles) <= _MARGIN_TILES + 1
        )
        if has_end_seeds and is_short and (source, tiles) not in required:
            start, end = _chain_tile_bounds(rules, chain)
            before = bisect_right(starts, chain_start - half_length, first, last)
            after = bisect_left(
                ends, chain_start + half_length + rules.seed_words, first, last
            )
            distant_owners = owners[bisect_right(ends, start, first, last) : before]
            distant_owners += owners[after : bisect_left(starts, end, first, last)]
        if source in distant_owners:
            required.add((source, tiles))
        elif owner_hashes := {
            owner & _SOURCE_HASH_MASK for owner in set(distant_owners) if owner < source
        }:
            uncertain[source, tiles] |= owner_hashes
        else:
            continue
        viable_chains.append((source, chain))
    required_tiles = {(source, tile) for source, tiles in required for tile in tiles}
    uncertain_requests = [
        (source, tiles[0], tiles[-1], list(owner_hashes))
        for (source, tiles), owner_hashes in uncertain.items()
        if not all((source, tile) in required_tiles for tile in tiles)
    ]
    return _serialize_chains(viable_chains), sorted(required_tiles), uncertain_requests


def _serialize_chains(chains: Iterable[tuple[int, list[Match]]]) -> bytes:
    """Pack each chain's source id, match count and matches. Spark only passes them through, so binary is cheapest."""
    values = []
    for source_id, chain in chains:
        values += source_id, len(chain)
        for match in chain:
            values += match
    return array("q", values).tobytes()


def _deserialize_ranked_chains(
    packed: bytes, source_ids: Container[int]
) -> list[tuple[int, list[tuple]]]:
    """Unpack the chains for the given sources, sorted by matched word count in descending order."""
    values = array("q", packed).tolist()
    chains = []
    end = 0
    while end < len(values):
        source_id = values[end]
        start = end + 2
        end = end + 2 + 3 * values[end + 1]
        if source_id in source_ids:
            fields = iter(values[start:end])
            chains.append(
                (
                    sum(values[start + 2 : end : 3]),
                    (source_id, list(zip(fields, fields, fields))),
                )
            )
    return [chain for _, chain in sorted(chains, key=itemgetter(0), reverse=True)]


def _merge_spans_by_row(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, min_length: int
) -> list[list[tuple]]:
    """Merge each row's spans, which must be sorted by start, and keep the merged spans of at least ``min_length``."""
    row_offsets = np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds))
    max_ends = np.maximum.accumulate(ends + row_offsets)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts + row_offsets)[1:] > max_ends[:-1]
    first_indices = np.flatnonzero(is_span_start)
    ends = (max_ends - row_offsets)[np.roll(is_span_start, -1)]
    is_long = ends - starts[first_indices] >= min_length
    spans = list(zip(starts[first_indices[is_long]].tolist(), ends[is_long].tolist()))
    return [
        spans[first:last]
        for first, last in pairwise(
            first_indices[is_long].searchsorted(bounds).tolist()
        )
    ]


def _prune_redundant_chains(
    rules: PassageConfig, by_source: dict[int, list[Match]]
) -> list[tuple[int, list[Match]]]:
    """Build each source's chains, dropping those well inside an exact copy of another source, which is removed anyway."""
    exact_copies = {
        source: spans
        for source, matches in by_source.items()
        if (spans := _exact_copy_spans(rules, matches))
    }
    covered = merge_spans(span for spans in exact_copies.values() for span in spans)

    def is_covered(chain: list[Match]) -> bool:
        start = max(chain[0].start - rules.min_words, 0)
        end = chain[-1].end + rules.min_words
        num_before = bisect_left(covered, (start + 1,))
        return num_before > 0 and end <= covered[num_before - 1][1]

    chains = (
        (source, chain)
        for source, matches in by_source.items()
        for chain in _build_chains(rules, matches)
    )
    return [
        (source, chain)
        for source, chain in chains
        if not covered or source in exact_copies or not is_covered(chain)
    ]


def _exact_copy_spans(
    rules: PassageConfig, matches: list[Match]
) -> list[tuple[int, int]]:
    """Return the spans where the matches with a single source guarantee an exact copy of a full passage."""
    if rules.seed_spacing > 1 or matches[-1].end - matches[0].start < rules.min_words:
        return []
    by_diagonal = defaultdict(list)
    for start, source_start, length in matches:
        by_diagonal[start - source_start].append((start, start + length))
    spans = (
        span
        for diagonal in by_diagonal.values()
        for span in (merge_spans(diagonal) if len(diagonal) > 1 else diagonal)
    )
    return [(start, end) for start, end in spans if end - start >= rules.min_words]


def _find_candidate_spans(
    rules: PassageConfig, spans: Iterable[tuple[int, int]], min_length: float
) -> list[tuple[int, int]]:
    """Find where a passage of at least ``min_length`` can occur, given the sorted spans of seeds in earlier documents.

    If every run of ``ANCHOR_WORDS`` is a seed, a passage starts and ends inside a span, and edits broke every seed in
    between. Each word adds ``1 - min_identity`` to an edit budget, each gap consumes some, and a passage cannot exceed it.
    """
    if rules.seed_spacing > 1 or not 1 < rules.seed_words <= ANCHOR_WORDS:
        return merge_spans(
            (max(start - rules.min_words, 0), end + rules.min_words)
            for start, end in spans
        )
    candidates = []
    starts = []
    max_deficits = []
    edit_cost = 0.0
    prev_end = 0
    for start, end in spans:
        broken_seeds = start - prev_end + rules.seed_words - 1
        if broken_seeds > (rules.max_gap_edits + 1) * rules.seed_words:
            starts, max_deficits = [], []
        else:
            edit_cost += _min_edit_cost(
                broken_seeds, rules.seed_words, rules.min_identity
            )
        starts.append(start)
        max_deficits.append(
            max([edit_cost - (1 - rules.min_identity) * start, *max_deficits[-1:]])
        )
        earliest_start = starts[
            bisect_left(max_deficits, edit_cost - (1 - rules.min_identity) * end - 1e-6)
        ]
        if end - earliest_start >= min_length:
            candidates.append((earliest_start, end))
        prev_end = end
    return merge_spans(candidates)


@cache
def _min_edit_cost(seeds: int, seed_words: int, min_identity: float) -> float:
    """Return the minimum cost of breaking ``seeds`` consecutive seeds. A deletion breaks one fewer, but is discounted for the longer source."""
    return min(
        deletions * min_identity
        + max(math.ceil((seeds - deletions * (seed_words - 1)) / seed_words), 0)
        for deletions in range(seeds + 1)
    )


def _build_chains(rules: PassageConfig, matches: list[Match]) -> list[list[Match]]:
    return (
        build_collinear_chains(matches, rules.gap_cost)
        if len(matches) > 1
        else [matches]
    )


def _chain_tile_range(rules: PassageConfig, chain: list[Match]) -> range:
    start = max(chain[0].source_start - 2 * rules.min_words, 0)
    end = chain[-1].source_end + 2 * rules.min_words
    return range(start // _TILE_WORDS, end // _TILE_WORDS + 1)


def _chain_tile_bounds(rules: PassageConfig, chain: list[Match]) -> tuple[int, int]:
    start = max(chain[0].start - 2 * rules.min_words, 0)
    end = chain[-1].end + 2 * rules.min_words
    return start // _TILE_WORDS * _TILE_WORDS, (end // _TILE_WORDS + 1) * _TILE_WORDS


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    bounds, words = hash_words(texts.to_pylist())
    return [words[start:end] for start, end in pairwise(bounds.tolist())]


def _extract_tiles(texts: pa.Array, doc_ids: pa.Array, tile_lists: pa.Array) -> list:
    rows = [
        (
            doc_id,
            tile,
            words[tile * _TILE_WORDS : (tile + 1) * _TILE_WORDS]
            .astype(np.uint32)
            .tobytes(),
        )
        for words, doc_id, tiles in zip(
            _hash_words_per_text(texts), doc_ids.to_pylist(), tile_lists.to_pylist()
        )
        for tile in tiles
    ]
    return list(zip(*rows))


def _align_documents(
    rules: PassageConfig,
    texts: pa.Array,
    doc_ids: pa.Array,
    digests: pa.Array,
    *leads: pa.Array,
) -> list:
    rows = []
    for words, chains, tiles, dense, matched in zip(
        _hash_words_per_text(texts), *map(plain_values, leads)
    ):
        short_hashes = words.astype(np.uint32)
        passages = (
            _minimal_cover_per_source(
                _iter_passages(rules, short_hashes, chains, tiles)
            )
            if tiles
            else []
        )
        covered = merge_spans(passage[:2] for passage in passages)
        regions = _uncovered_regions(rules, short_hashes, matched, covered)
        rows.append(
            (passages, *_uncovered_windows(rules, words, dense, covered), regions)
        )
    return [doc_ids, digests, *zip(*rows)]


def _minimal_cover_per_source(passages: Iterable[tuple]) -> list[tuple]:
    """For each source, return the smallest subset of its passages that covers the same words."""
    by_source = defaultdict(list)
    for passage in sorted(passages, key=lambda passage: (passage[0], -passage[1])):
        start, end, source_id = passage[:3]
        cover = by_source[source_id]
        if not cover or end > cover[-1][1]:
            if len(cover) > 1 and start <= cover[-2][1]:
                cover.pop()
            cover.append(passage)
    return [passage for cover in by_source.values() for passage in cover]


def _defer_shifted_chains(rules: PassageConfig, chains: Iterable[tuple]) -> list[tuple]:
    """Move ``(source, chain)`` pairs that repeat another at a small offset to the end, as the rest mostly cover them."""
    primary, deferred, last_starts = [], [], {}
    for source_id, matches in chains:
        start, source_start, length = matches[0]
        key = source_id, source_start, length
        if abs(start - last_starts.get(key, math.inf)) < rules.min_words:
            deferred.append((source_id, matches))
        else:
            primary.append((source_id, matches))
            last_starts[key] = start
    return primary + deferred[::-1]


def _iter_passages(
    rules: PassageConfig, words: np.ndarray, chains: bytes, tiles: list[tuple]
) -> Iterator[tuple]:
    tiles_by_source = defaultdict(dict)
    for source_id, tile, content in tiles:
        tiles_by_source[source_id][tile] = content
    is_covered = bytearray(len(words))
    compared = set()
    for source_id, matches in _defer_shifted_chains(
        rules, _deserialize_ranked_chains(chains, tiles_by_source)
    ):
        start, end = matches[0][0], matches[-1][0] + matches[-1][2]
        if (
            is_covered.find(0, max(start - rules.min_words, 0), end + rules.min_words)
            < 0
        ):
            continue
        chain = [Match(*match) for match in matches]
        tile_range = _chain_tile_range(rules, chain)
        contents = list(map(tiles_by_source[source_id].get, tile_range))
        # Tiles are missing if the chain's uncertain request was not confirmed.
        if None in contents:
            continue
        source = np.frombuffer(b"".join(contents), np.uint32)
        source_offset = tile_range[0] * _TILE_WORDS
        # If several texts share an id, a match may belong to another of them.
        chain = [
            Match(start, source_start - source_offset, length)
            for start, source_start, length in matches
            if start + length <= len(words)
            and source_start - source_offset + length <= len(source)
        ]
        is_long = chain and chain[-1].end - chain[0].start >= rules.min_words
        alignments = (
            list(_iter_valid_alignments(rules, words, source, chain)) if is_long else []
        )
        if chain and not alignments:
            # The chain omits seeds that first occurred in other documents, so rematch the surrounding text.
            start, end = _chain_tile_bounds(rules, chain)
            if (comparison_key := (source_id, tile_range, start, end)) not in compared:
                compared.add(comparison_key)
                local_alignments = _compare(rules, words[start:end], source)
                alignments = [
                    local._replace(start=start + local.start, end=start + local.end)
                    for local in local_alignments
                ]
        for alignment in alignments:
            if is_covered.find(0, alignment.start, alignment.end) >= 0:
                _mark_span(is_covered, alignment.start, alignment.end)
                source_range = (
                    source_offset + alignment.source_start,
                    source_offset + alignment.source_end,
                )
                yield alignment.start, alignment.end, source_id, *source_range, alignment.edits


def _compare(
    rules: PassageConfig, words: np.ndarray, source: np.ndarray
) -> Iterator[Alignment]:
    """Yield the passages shared by two word sequences, using all of their maximal matches."""
    matches = find_maximal_matches(words, source, rules.min_words, rules.min_identity)
    is_covered = bytearray(len(words))
    for _, chain in _defer_shifted_chains(
        rules, ((None, chain) for chain in _build_chains(rules, matches) if chain)
    ):
        if is_covered.find(0, chain[0].start, chain[-1].end) >= 0:
            for alignment in _iter_valid_alignments(rules, words, source, chain):
                _mark_span(is_covered, alignment.start, alignment.end)
                yield alignment


def _mark_span(flags: bytearray, start: int, end: int) -> None:
    flags[start:end] = b"\1" * (end - start)


def _iter_valid_alignments(
    rules: PassageConfig, words: np.ndarray, source: np.ndarray, chain: list[Match]
) -> Iterator[Alignment]:
    """Yield the chain's alignments that qualify as passages. If one has too many edits, retry its matches individually."""
    for alignment in align_chain(words, source, chain, rules.max_gap_edits):
        if alignment.end - alignment.start < rules.min_words:
            continue
        if alignment.identity >= rules.min_identity:
            yield alignment
        elif len(chain) > 1:
            prev_end = alignment.start
            for match in chain:
                if prev_end <= match.start < alignment.end:
                    (segment,) = align_chain(
                        words, source, [match], rules.max_gap_edits
                    )
                    prev_end = segment.end
                    if (
                        segment.end - segment.start >= rules.min_words
                        and segment.identity >= rules.min_identity
                    ):
                        yield segment


def _uncovered_windows(
    rules: PassageConfig,
    words: np.ndarray,
    dense: list[list[int]],
    covered: list[tuple],
) -> tuple:
    """Return seeds for the full-length windows in the ``dense`` spans that are not contained in a ``covered`` span."""
    length = rules.min_words
    spans = subtract_spans(
        _run_starts(dense, length, len(words)), _run_starts(covered, length, len(words))
    )
    if not spans:
        return [], [], [], []
    starts = np.concatenate(
        [np.arange(start, end, dtype=np.int32) for start, end in spans]
    )
    seeds = np.concatenate(
        [
            shingle_hashes(words[start : end + length - 1], length)
            for start, end in spans
        ]
    )
    is_first = np.zeros(len(seeds), bool)
    is_first[np.unique(seeds, return_index=True)[1]] = True
    return seeds.view(np.int64), starts, starts + length, is_first


def _uncovered_regions(
    rules: PassageConfig,
    words: np.ndarray,
    matched: list[list[int]],
    covered: list[tuple],
) -> list:
    """Return the offset, words, seed mask and maximum pair count of each region around uncovered matched seeds."""
    padding = rules.seed_spacing - 1
    margin = rules.min_words - ANCHOR_WORDS
    seed_starts = _run_starts(
        [(max(start - padding, 0), end + padding) for start, end in matched],
        ANCHOR_WORDS,
        len(words),
    )
    if covered:
        uncovered = _seed_spans(
            subtract_spans(seed_starts, _run_starts(covered, ANCHOR_WORDS, len(words)))
        )
        nearby_starts = _run_starts(
            [(start - margin, end + margin) for start, end in uncovered],
            ANCHOR_WORDS,
            len(words),
        )
        seed_starts = subtract_spans(
            seed_starts, subtract_spans(seed_starts, nearby_starts)
        )
    is_seed, regions = bytearray(len(words)), []
    for start, end in seed_starts:
        _mark_span(is_seed, start, end)
    for start, end in _find_candidate_spans(
        rules, _seed_spans(seed_starts), rules.min_words * rules.min_identity
    ):
        seed_mask = bytes(is_seed[start : min(end, len(words)) - ANCHOR_WORDS + 1])
        positions = np.frombuffer(seed_mask, bool).nonzero()[0]
        _, partner_counts = _find_partner_seeds(rules, positions)
        max_pairs = min(
            int(partner_counts.sum()),
            len(set(run_hashes(words[start:end])[positions].tolist())) ** 2,
        )
        regions.append((start, words[start:end].tobytes(), seed_mask, max_pairs))
    return regions


def _run_starts(
    spans: Iterable[tuple[int, int]], length: int, limit: int
) -> list[tuple[int, int]]:
    """Return the start position ranges of all ``length``-word runs that fit within a span and end by ``limit``."""
    return merge_spans(
        [
            (start, stop)
            for start, end in spans
            if start < (stop := min(end, limit) - length + 1)
        ]
    )


def _seed_spans(starts: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    return merge_spans([(start, stop + ANCHOR_WORDS - 1) for start, stop in starts])
