"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, PODC 2004).

The dimensions are split into ``m`` slices, so each score is the sum of ``m`` partial scores, one per slice.

1. Each task scores its local top candidates from every slice. The k-th best of these scores is a safe cutoff.
2. A vector that reaches the cutoff has a partial score of at least ``cutoff / m`` in some slice. This threshold is
   broadcast, and every partial score that meets it is collected. The rest are below it, which gives an upper bound on
   each total score.
3. Vectors whose upper bound still reaches the cutoff are looked up and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import list_offsets, map_blocks
from tallyhouse.llm.steps import run_step
from tallyhouse.scratch import materialize

_RESULTS_SCHEMA = "query_id long, rank int, vec_id long, score long"
_SCORES_SCHEMA = "query int, vec_id long, score long"
_SCORE_SENTINEL = -(2**62)
_SCORES_PER_BATCH = 1 << 20


def quantize_vector(vector: str, scale: int = 1024) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Return null if any component is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    slices: int = 2,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array column ``vector``. Ties are broken by id. Queries are broadcast in
    blocks, and each block takes three passes over the vectors.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and an empty input returns no rows. The job fails
    rather than overflow if the product of two vectors' norms reaches 2**62.
    """
    spark, results = vectors.sparkSession, []
    # Only the k + 1 smallest ids among identical vectors can appear in a result, so drop the other duplicates early.
    vectors = materialize(
        _top_k_per_group(
            _clean_vectors(vectors), ["vector"], [F.col("vec_id")], k + 1
        ).select("vector", "vec_id")
    )
    query_rows = _clean_vectors(queries).toLocalIterator()
    while block := list(islice(query_rows, queries_per_block)):
        results.append(
            run_step(
                spark,
                _search_query_block,
                _QueryBlock(block, slices, skip_own_id),
                vectors,
                k,
            )
        )
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], _RESULTS_SCHEMA)
    )


class _QueryBlock:
    """A block of queries, indexed from 0, that can be scored against tiles of vectors."""

    def __init__(
        self, rows: list[tuple[int, list[int]]], slices: int, skip_own_id: bool
    ):
        ids, vectors = zip(*rows)
        self.ids = np.array(ids)
        self.slices = slices
        self._skip_own_id = skip_own_id
        self._matrix = _matrix(
            pa.array(vectors, pa.list_(pa.int64())), max(map(len, vectors))
        )

    def tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a partition's ids and vectors in tiles small enough for their scores to fit in memory."""
        tile_size = max(_SCORES_PER_BATCH // len(self.ids), 256)
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = batch[start : start + tile_size]
                yield tile["vec_id"].to_numpy(), self.aligned(tile["vector"])

    def aligned(self, vectors: pa.ListArray) -> np.ndarray:
        return _matrix(vectors, self._matrix.shape[1])

    def score_lists(self, ids: np.ndarray, tile: np.ndarray) -> np.ndarray:
        """Return partial scores indexed by slice, query and vector."""
        score_bound = (
            np.linalg.norm(self._matrix, axis=1).max()
            * np.linalg.norm(tile, axis=1).max()
        )
        if score_bound >= -_SCORE_SENTINEL:
            raise OverflowError("Scores of these vectors may not fit in 64 bits")
        # float64 matrix multiplication is much faster, and is exact for integers below 2**53.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        sliced_matrices = (
            np.array_split(matrix.astype(dtype), self.slices, axis=1)
            for matrix in (self._matrix, tile)
        )
        partial_scores = np.array(
            [
                query_slice @ tile_slice.T
                for query_slice, tile_slice in zip(*sliced_matrices)
            ],
            np.int64,
        )
        if self._skip_own_id:
            partial_scores[(slice(None), *np.nonzero(self.ids[:, None] == ids))] = (
                _SCORE_SENTINEL
            )
        return partial_scores

    def exact(self, query_indices: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return self._matrix[query_indices] @ vector


def _search_query_block(block: _QueryBlock, vectors: DataFrame, k: int) -> DataFrame:
    cutoffs = _kth_scores(_score_list_heads(block, vectors, k), len(block.ids), k)
    candidates = materialize(_find_threshold_candidates(block, vectors, cutoffs))
    complete_scores = candidates.filter("is_complete").selectExpr(
        "query", "vec_id", "bound AS score"
    )
    cutoffs = np.maximum(cutoffs, _kth_scores(complete_scores, len(block.ids), k))

    cutoff_table = pa.table(
        {
            "query": np.arange(len(cutoffs), dtype=np.int32),
            "query_id": block.ids,
            "cutoff": cutoffs,
        }
    )
    cutoffs_df = F.broadcast(vectors.sparkSession.createDataFrame(cutoff_table))
    to_rescore = candidates.join(cutoffs_df, "query").filter(
        "NOT is_complete AND bound >= cutoff"
    )
    scores = (
        complete_scores.union(_compute_exact_scores(block, to_rescore, vectors))
        .join(cutoffs_df, "query")
        .filter("score >= cutoff")
    )
    ranked = _top_k_per_group(
        scores, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _score_list_heads(block: _QueryBlock, vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` best total scores per partition and query, among vectors in the local top ``k`` of any slice.

    Partial scores can be negative, so all of a candidate's slices are summed; treating the others as zero is unsafe.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(block.ids), k), _SCORE_SENTINEL)
        for ids, tile in block.tiles(batches):
            partial_scores = block.score_lists(ids, tile)
            tile_k = min(k, len(ids))
            top_indices = np.sort(
                np.hstack(np.argpartition(partial_scores, -tile_k)[..., -tile_k:])
            )
            top_partials = np.take_along_axis(partial_scores, top_indices[None], axis=2)
            is_valid = (np.diff(top_indices, prepend=-1) > 0) & (
                top_partials[0] > _SCORE_SENTINEL
            )
            top_scores = np.sort(
                np.hstack(
                    [
                        top_scores,
                        np.where(is_valid, top_partials.sum(axis=0), _SCORE_SENTINEL),
                    ]
                )
            )[:, -k:]
        query_indices, score_indices = np.nonzero(top_scores > _SCORE_SENTINEL)
        yield pa.record_batch(
            {
                "query": query_indices.astype(np.int32),
                "score": top_scores[query_indices, score_indices],
            }
        )

    return vectors.mapInArrow(score_partition, "query int, score long")


def _find_threshold_candidates(
    block: _QueryBlock, vectors: DataFrame, cutoffs: np.ndarray
) -> DataFrame:
    """Return the vectors that meet the threshold in any slice, with an upper ``bound`` on their total score.

    The bound is exact if every slice meets the threshold.
    """
    thresholds = np.where(
        cutoffs > _SCORE_SENTINEL, -(-cutoffs // block.slices), _SCORE_SENTINEL + 1
    )

    def find_partition_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, tile in block.tiles(batches):
            partial_scores = block.score_lists(ids, tile)
            query_indices, vector_indices = np.nonzero(
                (partial_scores >= thresholds[:, None]).any(axis=0)
            )
            max_below_threshold = thresholds[query_indices] - 1
            slice_bounds = np.maximum(
                partial_scores[:, query_indices, vector_indices], max_below_threshold
            )
            bound_columns = {
                "bound": slice_bounds.sum(axis=0),
                "is_complete": (slice_bounds > max_below_threshold).all(axis=0),
            }
            yield pa.record_batch(
                {
                    "query": query_indices.astype(np.int32),
                    "vec_id": ids[vector_indices],
                    **bound_columns,
                }
            )

    return vectors.mapInArrow(
        find_partition_candidates,
        "query int, vec_id long, bound long, is_complete boolean",
    )


def _compute_exact_scores(
    block: _QueryBlock, candidates: DataFrame, vectors: DataFrame
) -> DataFrame:
    def score_block(
        tile: pa.ListArray, ids: pa.Array, query_lists: pa.ListArray
    ) -> list:
        query_indices = query_lists.flatten().to_numpy()
        offsets = list_offsets(query_lists)
        scores = map(
            block.exact, np.split(query_indices, offsets[1:-1]), block.aligned(tile)
        )
        return [
            query_indices,
            np.repeat(ids.to_numpy(), np.diff(offsets)),
            np.concatenate(list(scores)),
        ]

    queries_by_vector = candidates.groupBy("vec_id").agg(
        F.collect_list("query").alias("askers")
    )
    candidate_vectors = vectors.join(queries_by_vector, "vec_id").select(
        "vector", "vec_id", "askers"
    )
    return map_blocks(
        candidate_vectors, _SCORES_SCHEMA, score_block, block_bytes=1 << 17
    )


def _kth_scores(scores: DataFrame, num_queries: int, k: int) -> np.ndarray:
    kth_rows = (
        _top_k_per_group(scores, ["query"], [F.desc("score")], k)
        .filter(F.col("rank") == k)
        .toArrow()
    )
    cutoffs = np.full(num_queries, _SCORE_SENTINEL)
    cutoffs[kth_rows["query"].to_numpy()] = kth_rows["score"].to_numpy()
    return cutoffs


def _top_k_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. Spark also applies the limit before the shuffle."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(keys).orderBy(order_by))
    ).filter(f"rank <= {k}")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = np.diff(list_offsets(vectors))
    padded = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return padded[:, :width]
