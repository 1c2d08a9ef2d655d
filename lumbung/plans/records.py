"""Record ETL: (id, value) records labelled once per distinct value, stamped and delivered.

Records are extracted as stripped text, their distinct values labelled
best-effort, and the records with labels inner-joined to the dictionary and
stamped with provenance. Delivery goes to JSON Lines or the HTTP API in load
batches; rows of failed batches (or ids a sink rejects) become dead letters.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.text import text_key
from lumbung.labeling.model import StandInLabeller
from lumbung.labeling.runner import BEST_EFFORT, Labelling, label_keys
from lumbung.operators.columns import resolve_id_column, resolve_value_column
from lumbung.operators.dictionary import column_dictionary
from lumbung.operators.joins import hot_from_counts, label_records, lookup_join, value_counts
from lumbung.operators.receipts import is_success
from lumbung.session import materialize, scratch_path
from lumbung.sinks.files import write_dead_letters, write_jsonl
from lumbung.sinks.http import AcceptingTransport, SinkAnswer, batch_bodies, load_batches, load_totals, post_batches
from lumbung.sources.tables import read_table, source_records

STORED_MODEL = "labeler-large-v2"


@dataclass
class RecordRun:
    records: DataFrame  # the extracted records
    labelled: DataFrame  # records with labels and provenance
    labelling: Labelling


def label_extracted_records(
    records: DataFrame,
    labeller=None,
    batch_size: int = 100,
    model_name: str | None = None,
    **label_options,
) -> RecordRun:
    """Label the distinct values of extracted records and keep the records that got labels."""
    labeller = labeller or StandInLabeller()
    counts = value_counts(records)
    labelling = label_keys(
        counts.select("column_name", "raw_value"),
        labeller,
        batch_size=batch_size,
        policy=BEST_EFFORT,
        **label_options,
    )
    dictionary = labelling.dictionary.where(F.col("column_name") == "raw_value").select(
        "raw_value", "labels"
    )
    labelled = label_records(records, dictionary, model_name or labeller.model_name, counts=counts)
    return RecordRun(records=records, labelled=labelled, labelling=labelling)


def run_record_etl(
    records: DataFrame,
    path: str,
    labeller=None,
    batch_size: int = 100,
    **label_options,
) -> dict:
    """Label records and write them as JSON Lines (replacing earlier output); return the run summary.

    A file sink rejects nothing, so the run has no dead letters; the HTTP
    path (``deliver_records``) routes rejected rows to the dead-letter output.
    """
    run = label_extracted_records(records, labeller, batch_size, **label_options)
    labelled = materialize(run.labelled)
    loaded = write_jsonl(labelled, path, "overwrite")
    totals = run.records.agg(
        F.count(F.lit(1)).alias("total_records"), F.count_distinct("raw_value").alias("total_values")
    ).first()
    model_errors = run.labelling.errors.count()
    return {
        "total_records": int(totals["total_records"]),
        "total_values": int(totals["total_values"]),
        "total_categorized_records": loaded,
        "total_errors": int(model_errors),
        "sink_type": "jsonl",
        "loaded_records": loaded,
        "failed_records": 0,
        "dead_letter_records": 0,
    }


# Jobs over a folder of tables ------------------------------------------------------------


def staged_records(spark, root: str) -> DataFrame:
    return source_records(read_table(spark, root, "event_staging"), "source_event_id", "raw_value")


def record_etl_records(spark, root: str) -> DataFrame:
    """Labelled records of the staged events (stand-in labeller, model name 'stand-in')."""
    return deliver_run(spark, staged_records(spark, root), "staged-events")


def resolved_column_records(spark, root: str) -> DataFrame:
    """Labelled records of the planned packages, whose id and value columns are chosen by rule."""
    plans = read_table(spark, root, "package_plans")
    id_column = resolve_id_column(plans, "package_plans")
    value_column, _ = resolve_value_column(plans, "package_plans", id_column)
    print(f"package_plans: id column {id_column}, value column {value_column}")
    return deliver_run(spark, source_records(plans, id_column, value_column), "planned-packages")


def deliver_run(spark, records: DataFrame, name: str) -> DataFrame:
    """Label the records, load them in batches of ten and print the totals; returns the labelled records."""
    run = label_extracted_records(records)
    labelled = materialize(run.labelled)
    values = run.labelling.batches.count()
    totals = deliver_records(labelled, "http://localhost", scratch_path(spark, f"{name}-dead-letters")).totals
    print(f"{name}: {records.count()} records, {values} values, {run.labelling.errors.count()} failed batches, load {totals}")
    return labelled


def record_etl_summary(spark, root: str) -> DataFrame:
    """One-row totals of a record ETL run of the staged events into JSON Lines."""
    summary = run_record_etl(staged_records(spark, root), scratch_path(spark, "record-etl"))
    return spark.createDataFrame(
        [tuple(summary.values())],
        "total_records bigint, total_values bigint, total_categorized_records bigint, total_errors bigint, "
        "sink_type string, loaded_records bigint, failed_records bigint, dead_letter_records bigint",
    )


def label_stored_records(spark, root: str) -> DataFrame:
    """Staged event records joined to the merged stored dictionary of column 'raw_value'."""
    entries = read_table(spark, root, "label_dictionary")
    staged = staged_records(spark, root)
    counts = value_counts(staged)
    totals = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("records"), F.count("*").alias("found")).first()
    print(f"staged events: {totals.records} records, {totals.found} distinct values")
    return label_records(staged, column_dictionary(entries, "raw_value"), STORED_MODEL, counts=counts)


@dataclass
class Delivery:
    records: DataFrame  # the delivered records with their outcome: loaded or dead_letter
    totals: dict


def deliver_records(
    labelled: DataFrame,
    base_url: str,
    dead_letter_path: str,
    transport=None,
    batch_size: int = 10,
    with_headers: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    **post_options,
) -> Delivery:
    """Post labelled records to the HTTP API in id-ordered batches; what the target does not take becomes dead letters.

    A record becomes one if the target rejects it by its id, which touches no other record
    of the batch and is not tried again, or if its whole batch still raises after the
    retries, which does not stop the load. Dead letters replace those at ``dead_letter_path``
    when there are some. The records are read several times, so they should be written ones.
    ``with_headers`` takes the request bodies and the numbered records and adds a
    ``headers`` column to the bodies.
    """
    batched = load_batches(labelled, ["source_event_id"], batch_size)
    bodies = batch_bodies(batched, list(labelled.columns), unkeyed=["categorized_at"], id_column="source_event_id")
    receipts = post_batches(
        with_headers(bodies, batched) if with_headers else bodies,
        base_url,
        transport=transport or AcceptingTransport(),
        on_error="dead_letter",
        **post_options,
    )
    totals = load_totals(receipts).first().asDict()
    if not totals["failed_records"]:
        return Delivery(labelled.withColumn("outcome", F.lit("loaded")), {**totals, "dead_letter_records": 0})
    faults = receipts.where("not loaded or failed_rows > 0").select("batch_index", "loaded", "failed_ids")
    # A batch names at most its own few records, so the list of rejected ids stays short.
    taken = F.coalesce(F.col("loaded") & ~F.array_contains("failed_ids", F.col("source_event_id")), F.lit(True))
    outcome = F.when(taken, F.lit("loaded")).otherwise(F.lit("dead_letter")).alias("outcome")
    records = materialize(batched.join(faults, "batch_index", "left").select(*labelled.columns, outcome))
    dead = write_dead_letters(records.where("outcome = 'dead_letter'").drop("outcome"), dead_letter_path)
    return Delivery(records, {**totals, "dead_letter_records": dead})


class RejectingTransport:
    """Stand-in target that takes every batch, but not the records whose ids its ``Stand-In-Rejects`` header lists."""

    def __call__(self, url: str, headers: dict, body: bytes, timeout: float) -> SinkAnswer:
        return SinkAnswer(200, tuple(json.loads(headers.get("Stand-In-Rejects", "[]"))))


def rejecting(ids: DataFrame) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Headers that tell ``RejectingTransport`` to refuse the records whose source_event_id is in ``ids``."""

    def add(bodies: DataFrame, batched: DataFrame) -> DataFrame:
        refused = batched.join(ids.distinct(), "source_event_id", "left_semi")
        per_batch = refused.groupBy(F.col("batch_index").alias("_batch")).agg(F.collect_set("source_event_id").alias("_ids"))
        headers = F.to_json(F.struct(F.to_json("_ids").alias("Stand-In-Rejects")))
        joined = bodies.join(per_batch, F.col("batch_index") == F.col("_batch"), "left")
        return joined.withColumn("headers", F.when(F.col("_ids").isNotNull(), headers)).drop("_batch", "_ids")

    return add


def records_with_rejections(spark, root: str) -> DataFrame:
    """Record ETL of the staged events into a target that refuses every record some stored receipt names as failed."""
    receipts = read_table(spark, root, "load_receipts")
    refused = receipts.select(F.explode("failed_ids").alias("source_event_id")).where("source_event_id <> 'batch'")
    labelled = materialize(label_extracted_records(staged_records(spark, root)).labelled)
    path = scratch_path(spark, "rejected-events")
    delivery = deliver_records(labelled, "http://localhost", path, RejectingTransport(), with_headers=rejecting(refused))
    print(f"staged events: {labelled.count()} labelled records, load {delivery.totals}, dead letters in {path}")
    return delivery.records.select("source_event_id", "raw_value", "labels", "outcome")


def missing_batches(records: DataFrame, receipts: DataFrame, batch_size: int = 10) -> DataFrame:
    """Records of the batches that the newest run in ``receipts`` did not load, numbered as in that run.

    ``records`` (source_event_id, raw_value and more) are ordered by these two columns. A batch
    is loaded if any receipt of it has a 2xx status. Without receipts, all records are missing.
    """
    newest = receipts.agg(F.max("run_id")).first()[0]
    loaded = receipts.where((F.col("run_id") == newest) & is_success(F.col("status_code"))).select("batch_index").distinct()
    batched = load_batches(records, ["source_event_id", "raw_value"], batch_size)
    return batched.join(loaded, "batch_index", "left_anti")


def resume_record_load(spark, root: str, receipt_log: str | None = None) -> DataFrame:
    """Deliver the staged records of every batch that the stopped load left out, and return them with their batch.

    The load keeps its own receipts, by default in a new folder; started again with the same
    ``receipt_log`` after another stop, it posts only what is still missing.
    """
    log = receipt_log or scratch_path(spark, "record-receipts")
    events = read_table(spark, root, "event_staging").select("source_event_id", text_key("raw_value").alias("raw_value"))
    events = events.where("raw_value is not null")
    entries = column_dictionary(read_table(spark, root, "label_dictionary"), "raw_value")
    hot = hot_from_counts(value_counts(events), "raw_value")
    labelled = materialize(lookup_join(events, "raw_value", entries.withColumnRenamed("raw_value", "_v"), "_v", "inner", hot))
    missing = materialize(missing_batches(labelled, read_table(spark, root, "load_receipts")))
    bodies = batch_bodies(missing, labelled.columns, id_column="source_event_id")
    receipts = post_batches(bodies, "http://localhost", transport=AcceptingTransport(), receipt_log=log)
    print(f"staged events: load {load_totals(receipts).first().asDict()}, receipts in {log}")
    return missing.select(F.col("batch_index").alias("load_batch"), "source_event_id", "raw_value", "labels")
