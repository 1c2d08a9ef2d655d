"""Clean, mix and shard a corpus for language-model training.

Toxic documents go first, then near copies, then documents that hold benchmark
items; what is left is mixed to source weights and shuffled into shards. Every
stage takes (spark, docs, folder of tables) and works on the rows its
predecessor kept. ``run`` writes each stage as Parquet to the shared checkpoint
folder and reads it again, so a stage is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumbung.llm.decontamination import drop_leaks
from lumbung.llm.jobs import table
from lumbung.llm.mixing import repeat_documents
from lumbung.llm.ngram_join import keep_one_of_each
from lumbung.llm.sharding import shuffle_into_shards
from lumbung.llm.toxicity import drop_toxic
from lumbung.session import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model does not find toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % similarity on 5-word shingles."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources weigh 5, 2 and 1 in turn."""
    return repeat_documents(docs, weights=[5, 2, 1], cap=3)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard (of 40) and their place in it."""
    return shuffle_into_shards(docs, 40)


STAGES = [
    ("toxicity", toxicity),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the shuffled shards."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
