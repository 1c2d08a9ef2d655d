"""The corpus jobs over a folder of tables: each reads its whole table and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.decontamination import benchmark_leaks
from lumbung.llm.filter_audit import audit_filters, file_stream
from lumbung.llm.language_model import score_texts
from lumbung.llm.mixing import mix_sources
from lumbung.llm.neighbours import nearest
from lumbung.llm.ngram_join import similar_components
from lumbung.llm.repeats import strip_repeats
from lumbung.llm.secrets import scan_secrets
from lumbung.llm.sharding import shard_of, write_shards
from lumbung.llm.simhash import simhash_components
from lumbung.llm.toxicity import grade_toxicity
from lumbung.llm.url_rules import judge_urls
from lumbung.session import scratch_path, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; makes this package available to the Python workers first."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 90 % Jaccard similarity on 3-word shingles."""
    return similar_components(table(spark, folder, "documents"), width=3, num=90, den=100)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the similarity of the closest window."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def graded_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return grade_toxicity(documents, table(spark, folder, "labels")).select("doc_id", "severity", "toxic")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    return mix_sources(table(spark, folder, "documents"), weights=[5, 2, 1], cap=3)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into 40 shuffled shards; returns each one's place there, and its shard if there were one more."""
    path = scratch_path(spark, "shards")
    write_shards(table(spark, folder, "documents"), path, 40)
    stored = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return stored.select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(F.col("doc_id"), 41).alias("grown_shard"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page again: host rules first, then rules mined from the urls they decide."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return judge_urls(table(spark, folder, "pages"), rules)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
    )


def stripped_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 100-byte passages that occur earlier in the corpus."""
    return strip_repeats(table(spark, folder, "documents")).drop("kept")


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the trained model and under plain word frequencies."""
    return score_texts(table(spark, folder, "documents"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order and step."""
    labels = table(spark, folder, "labels")
    return audit_filters(file_stream(spark, f"{folder}/documents.parquet"), labels, scratch_path(spark, "filter-audit"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in at most two bits."""
    return simhash_components(table(spark, folder, "documents"))
