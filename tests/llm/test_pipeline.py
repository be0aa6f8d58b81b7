"""Test the pipeline and the directory-level queries on the sample tables and on synthetic rows."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tallyhouse.llm import pieces, queries
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.registry import load_reference_sql
from tests.llm.support import documents, random_text
from tests.support import roc_auc, assert_same_table, rows_of

PASSAGE = random_text("passage", 60)
INSULTS = "you stupid idiot, pathetic moron and worthless disgusting clown"
# The long text repeats a short one because 50,000 random words would contain substrings of insults by chance.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, random_text(1, 40)),
    (4, f"{random_text(2, 40)} " * 1_250),
    *[(5, random_text(3, 60))] * 2,
]


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_table(
            query(spark, sample_dir),
            connection.sql(load_reference_sql(query.__name__)).to_arrow_table(),
        )


def test_round_trip_digests_match_sentencepiece_ids_and_text(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=pieces.default_model_path())
    expected = []
    for doc_id, text in rows_of(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = processor.encode(text or "", add_eos=True)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.sentencepiece_round_trip(spark, sample_dir)) == expected


def test_classifiers_are_accurate_on_held_out_labels(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    toxicity_rows = (
        queries.toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert roc_auc([(row.toxic == 1, row.score) for row in toxicity_rows]) > 0.97
    assert np.mean([row.toxic == row.predicted for row in toxicity_rows]) > 0.98
    quality_rows = (
        queries.quality_scores(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.quality == row.keep for row in quality_rows]) > 0.97
