"""Prepare the documents of a data folder for training, stage by stage.

Languages are identified and texts in none of the known ones dropped; near
duplicates are reduced to one document each; documents that contain benchmark
passages are dropped; sources are mixed to their target weights; and the mix is
shuffled into shards. Each stage reads what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulso.llm import language_id
from pulso.llm.decontamination import decontaminated
from pulso.llm.near_duplicates import without_near_duplicates
from pulso.llm.sharding import shard_rows
from pulso.llm.source_mix import mixed_documents
from pulso.llm.staging import staged

SHARDS = 8


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; the model learns from those labels."""
    names = [f"column_{i}" for i in range(len(docs.columns))]  # so no column is taken for a result
    scored = language_id.identify(docs.toDF(*names), language_id.learn(docs), names[docs.columns.index("text")])
    return scored.filter("familiar").select(*names).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix in shuffled order, with each row's ``shard`` and ``slot``."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", free_of_benchmarks),
    ("source_mix", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
