"""Queries that run each corpus operator on a directory of tables with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import pieces
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.encoded_corpus import encode_corpus
from tallyhouse.llm.language_model import score_corpus, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.simhash import near_duplicate_classes
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import in_fold, read_corpus_table
from tallyhouse.llm.top_k import quantize_vector, top_inner_products
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.5
_TOXICITY_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the source of each removed passage."""
    cleaned = remove_repeated_passages(_read_documents(spark, sf_dir))
    source_ids = F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
        "source_doc_ids"
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_removed",
        F.size("passages").alias("n_passages"),
        source_ids,
        "passages",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each embedding whose id is divisible by 100.

    Vectors are quantized to units of 1/1024.
    """
    vectors = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model trained on the unlabeled corpus."""
    docs = _read_documents(spark, sf_dir)
    scored = score_quality(docs, train_quality(docs))
    return scored.select(
        "doc_id", "score", (F.col("score") >= 0.5).alias("keep"), "weak_label"
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, holding out 20% as a test set."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(_TOXICITY_TEST_FOLD)
    )
    return train_toxicity(_read_documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = score_toxicity(
        _read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(_TOXICITY_TEST_FOLD).alias("held_out"), "score", predicted
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return pieces.round_trip(
        _read_documents(spark, sf_dir), pieces.default_model_path()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license notices detected in each document and the highest-confidence license."""
    scanned = scan_licenses(_read_documents(spark, sf_dir))
    top_license = F.get("licenses", 0)["license"].alias("license")
    return scanned.select(
        "doc_id", F.size("licenses").alias("n_licenses"), top_license, "licenses"
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(_read_documents(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus, with a unigram baseline."""
    corpus = encode_corpus(
        _read_documents(spark, sf_dir),
        ~in_fold(_LANGUAGE_MODEL_TEST_FOLD),
        pieces.default_model_path(),
    )
    return score_corpus(corpus, train_language_model(corpus))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark text, and a digest of the matched item ids."""
    return find_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
