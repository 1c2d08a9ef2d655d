"""Jobs that send batches to the labeller named by the session settings.

With ``spark.lumbung.labeller.baseUrl`` and ``spark.lumbung.labeller.model``
set, requests go to that chat-completions endpoint at temperature 0; without
them the deterministic stand-in answers, so the same plan runs offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.labeling.model import labeller_from_settings
from lumbung.labeling.runner import BEST_EFFORT, label_keys
from lumbung.operators.replies import OK
from lumbung.operators.values import distinct_keys
from lumbung.plans.enrich import append_label_text
from lumbung.session import materialize
from lumbung.sources.tables import read_table


def batch_labels(labelling) -> DataFrame:
    """Per accepted batch reply: its column description and one row per mapped value with labels."""
    accepted = labelling.replies.where(F.col("error_code") == OK)
    return accepted.select(
        "column_name",
        "batch_index",
        "model_name",
        "column_description",
        F.explode("mappings").alias("_m"),
    ).select("column_name", "batch_index", "model_name", "column_description", "_m.raw_value", "_m.labels")


def label_package_and_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Label the distinct package names and staged raw values in batches of 100 (best-effort).

    Both tables' keys are labelled in one run, so their batches share the
    model-call tasks. Returns one row per labelled value of every accepted
    batch reply.
    """
    packages = distinct_keys(read_table(spark, root, "tender_packages"), ["package_name"])
    events = distinct_keys(read_table(spark, root, "event_staging"), ["raw_value"])
    keys = packages.unionByName(events).select("column_name", "raw_value")
    labelling = label_keys(keys, labeller_from_settings(spark), batch_size=100, policy=BEST_EFFORT)
    return batch_labels(labelling)


def enrich_packages_and_events(spark: SparkSession, root: str) -> DataFrame:
    """Row enrichment with the configured model: packages by name and events by raw value.

    One labelling run covers the keys of both tables (fail-fast); each table
    then gets its label text appended and the two are returned as one frame
    of (table_name, row id, target, label text) so both stay whole.
    """
    packages = read_table(spark, root, "tender_packages")
    events = read_table(spark, root, "event_staging")
    counts = materialize(
        distinct_keys(packages, ["package_name"]).unionByName(distinct_keys(events, ["raw_value"]))
    )
    labelling = label_keys(counts.select("column_name", "raw_value"), labeller_from_settings(spark), batch_size=100)
    enriched_packages = append_label_text(packages, ["package_name"], labelling.dictionary, counts)
    enriched_events = append_label_text(events, ["raw_value"], labelling.dictionary, counts)
    return enriched_packages.select(
        F.lit("tender_packages").alias("table_name"),
        F.col("package_id").cast("string").alias("row_id"),
        F.col("package_name").alias("value"),
        F.col("package_name_categorized").alias("label_text"),
    ).unionByName(
        enriched_events.select(
            F.lit("event_staging").alias("table_name"),
            F.col("source_event_id").cast("string").alias("row_id"),
            F.col("raw_value").alias("value"),
            F.col("raw_value_categorized").alias("label_text"),
        )
    )
