"""Turn raw documents into token shards for training.

Documents in no known language go, one of each group of near-duplicates stays,
documents with benchmark items go, the sources are mixed to target weights, and
what is left is written as token ids.  Every stage works on all that the one
before it kept, which is written as a table first, so that lost executors repeat
no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, jobs, langid, mixing, simhash
from tidemark.llm.common import read_corpus, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return langid.known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs, weights=(5, 2, 1), most=3.0)


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jobs.tokens_of(spark, docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token shards", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; lists where each document's ids lie."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
