"""Test every document operator on nulls, empty and long texts, duplicates, column name conflicts and empty input."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import pieces
from tallyhouse.llm.decontamination import remove_contamination
from tallyhouse.llm.encoded_corpus import encode_corpus
from tallyhouse.llm.language_model import score_corpus, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.simhash import near_duplicate_classes
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import run_cases_in_parallel

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    score weak_label licenses ids decoded passages n_removed spans item_ids n_words n_hit fingerprint component_id
    count target lot size columns values votes digest seed start block row _hash a.b
""".split()


def language_scores(docs):
    corpus = encode_corpus(docs, F.col("doc_id") % 2 == 0, pieces.default_model_path())
    return score_corpus(corpus, train_language_model(corpus))


OPERATORS = {
    "substrings": remove_repeated_passages,
    "quality": lambda docs: score_quality(docs, train_quality(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
    ),
    "pieces": lambda docs: pieces.decode(
        pieces.encode(docs, pieces.default_model_path()), pieces.default_model_path()
    ),
    "round trip": lambda docs: pieces.round_trip(docs, pieces.default_model_path()),
    "licenses": scan_licenses,
    "simhash": near_duplicate_classes,
    "language model": language_scores,
    "decontamination": lambda docs: remove_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id")).limit(6)
    ),
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, random_text(1, 60_000)),
    (21, "x" * 30_000),
    *[(30, random_text(2, 70)), (None, "no id")] * 2,
]


@pytest.fixture(scope="module")
def runs(request, spark):
    def run_case(operator: str, case: str) -> pa.Table:
        docs = documents(spark, {"odd": ROWS, "blank": ROWS[:2], "empty": []}[case])
        return OPERATORS[operator](
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        ).toArrow()

    return run_cases_in_parallel(request, run_case)


@pytest.fixture
def result(request, runs) -> pa.Table:
    return runs[request.node.nodeid].result()


@pytest.mark.parametrize("case", ["odd"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_one_result_per_row_and_same_result_for_duplicates(
    result, operator, case
):
    rows = result.to_pylist()
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in ROWS
    )
    assert len(set(result.column_names)) == result.num_columns
    for doc_id in (30, None):
        first, second = (row for row in rows if row["doc_id"] == doc_id)
        assert first == {
            name: pytest.approx(x) if isinstance(x, float) else x
            for name, x in second.items()
        }
    non_null_columns = set(result.column_names) - {"doc_id", "text", "component_id"}
    assert not any(result[name].null_count for name in non_null_columns)
    if "text" in result.column_names:
        assert {
            row[name] for row in rows for name in ("count", "size", "digest", "a.b")
        } == {"mine"}


@pytest.mark.parametrize("case", ["blank", "empty"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_blank_texts_and_empty_input(result, operator, case):
    assert result.num_rows == (2 if case == "blank" else 0)
