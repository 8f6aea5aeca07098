"""Runs of the corpus operators over the standard tables.

Every job is a function of ``(spark, data_dir)``; ``data_dir`` holds the tables
``documents``, ``pages``, ``benchmark`` and ``labels``. Jobs set the production
parameters and return one row per document or page with checkable columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.llm import (
    byte_pairs,
    centroids,
    decontamination,
    html_text,
    kd_sharding,
    license_scan,
    mixing,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_text,
    secret_scan,
    simhash,
)

#: Relative weights of the sources, repeating over their sorted names.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 8
#: Rank file of the tokenizer, in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and checksum of every document without its repeated strings of 200 bytes."""
    return repeated_text.repeat_digest(repeated_text.without_repeats(_table(spark, data_dir, "documents"), length=200))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with live-looking and copied ones counted apart."""
    return secret_scan.secret_digest(secret_scan.find_secrets(_table(spark, data_dir, "documents")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that sources meet their target weights."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside a held-out third."""
    return quality_model.score_quality(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
        held_out=lambda k: F.crc32(k.cast("string").cast("binary")) % 3 == 1,
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_pages(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements, failure bits and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    judged = docs.select("doc_id", quality_rules.rule_ledger(docs["text"]).alias("m"))
    return judged.select(
        "doc_id", *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")]
    )


#: A milder choice of rules, to be weighed against the standard one.
LENIENT = quality_rules.Policy("2025-1-lenient", ("too_short", "repeated_words", "symbols"))


def compare_quality_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every rule of the standard and the lenient policy costs in documents."""
    docs = _table(spark, data_dir, "documents")
    ledger = docs.select(quality_rules.rule_ledger(docs["text"]).failed_rules.alias("failed_rules"))
    return quality_rules.ablation(ledger, (quality_rules.STANDARD, LENIENT))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.license_digest(license_scan.find_licenses(_table(spark, data_dir, "documents")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of near-equal bytes and its slot there."""
    placed = kd_sharding.shard_by_metadata(_table(spark, data_dir, "documents"), ("lang",), shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles they hold."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def tokenize_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document as a checksum, with that of the text decoded from them."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = byte_pairs.encode(_table(spark, data_dir, "documents"), ranks_path)
    return byte_pairs.token_digest(byte_pairs.decode(tokens, ranks_path))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 finite components, with distances and centroid checksum."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", centroids.fixed_point(F.col("embedding"), width=64, scale=1024).alias("vector")
    ).where("vector is not null")
    start = centroids.first_by_hash(vectors, "vec_id", "vector", count=8, seed=3)
    return centroids.cluster_digest(*centroids.cluster(vectors, start, rounds=10))
