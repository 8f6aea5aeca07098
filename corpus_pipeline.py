"""From raw documents to training shards.

Five stages, each on all that the one before kept: quality rules, near-duplicate
removal, benchmark decontamination, mixing of sources, sharding. Every stage's
result is stored before the next one reads it, so a lost executor costs only the
tasks of the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billguard.llm import decontamination, kd_sharding, mixing, quality_rules, simhash
from billguard.llm.jobs import SHARDS, SOURCE_WEIGHTS
from billguard.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule of the standard policy."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for: some rows go, others repeat."""
    return mixing.mixed_rows(docs, SOURCE_WEIGHTS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every row of the mix."""
    return kd_sharding.shard_by_metadata(docs, ("lang",), shards=SHARDS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the placement of every row of the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
