"""Prepare a corpus for training: known languages, good quality, no near-duplicates, no benchmark passages, packed.

Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import decontamination, language, packing, quality_rules, simhash
from kassa.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each document's language in ``lang``; drop those whose language can't be told: null, empty and letterless texts.

    If no document names its language, there is nothing to learn from, and every text with a letter stays as it is.
    """
    model = language.fit_languages(docs)
    if not model.families:
        return docs.where(language.with_letters(F.col("text")))
    named = docs.withColumn("_language", language.language_of(F.col("text"), model)["lang"])
    return named.where(F.col("_language") != language.UNDETERMINED).withColumn("lang", F.col("_language")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learned from the ``labels`` table reject."""
    rules = quality_rules.learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge_quality(docs, rules).where("good").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of the ``benchmark`` table, or all of a shorter item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, as rows of document pieces."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
