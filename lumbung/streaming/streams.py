"""Structured Streaming versions of the labelling, validation and load jobs.

Each ``start_*`` function takes a streaming DataFrame and output folders and
returns the running ``StreamingQuery``. Progress lives in the checkpoint
folder, so a restarted query neither loses nor repeats input:

* reply checks write to a Parquet file sink, which commits each micro-batch
  exactly once;
* jobs that join or label values run in ``foreachBatch``: every micro-batch
  writes its output to ``batch_id=<n>`` under the sink, replacing that folder,
  so a micro-batch replayed after a stop overwrites its own earlier output
  instead of adding to it.

Labelled values are remembered in a keyed dictionary table next to the sink. A
micro-batch only sends the model the values no earlier micro-batch labelled, so
each distinct value is labelled once for the life of the stream.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumbung.labeling.model import StandInLabeller
from lumbung.labeling.runner import BEST_EFFORT, FAIL_FAST, label_keys
from lumbung.operators.joins import label_records, value_counts
from lumbung.operators.replies import judge_replies
from lumbung.operators.values import distinct_keys
from lumbung.plans.enrich import append_label_text
from lumbung.session import materialize
from lumbung.sinks.files import write_jsonl
from lumbung.sources.keyed import KeyedTable, hashed
from lumbung.sources.tables import source_records

DICTIONARY_SCHEMA = "column_name string, raw_value string, labels array<string>, batch_index int"


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of Parquet as a stream, with the schema of what is there now.

    A file source needs a fixed schema; it is taken from the existing files.
    ``files_per_trigger`` bounds the files a micro-batch takes. New files
    appearing in the folder later are picked up by later micro-batches.
    """
    now = spark.read.parquet(path)
    reader = spark.readStream.schema(now.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = now.inputFiles()
    folder, _, name = path.rstrip("/").rpartition("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")) and folder:
        # A file source watches folders: a single-file table is the only match in its folder.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and re-raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return query


class IncrementalLabels:
    """The labelling step of a ``foreachBatch`` stream: label only values not seen before.

    ``label(keys, batch_id)`` takes the micro-batch's distinct
    ``(column_name, raw_value)`` keys and returns the dictionary entries for
    exactly those keys: the ones stored before and the ones labelled now. The
    dictionary is a keyed table, of which a micro-batch reads and writes only the
    buckets that its keys fall into. One that runs again finds what it stored before.
    """

    def __init__(
        self, spark: SparkSession, folder: str, labeller=None, policy: str = BEST_EFFORT, buckets: int = 64, **label_options
    ):
        self.folder = folder.rstrip("/")
        self.labeller = labeller or StandInLabeller()
        self.policy = policy
        self.label_options = label_options
        self.table = KeyedTable(spark, self.folder, DICTIONARY_SCHEMA, ["column_name", "raw_value"], ["batch_index"], hashed(buckets))

    def label(self, keys: DataFrame, batch_id: int) -> DataFrame:
        keys = keys.select("column_name", "raw_value")
        hits = materialize(self.table.lookup(keys))
        fresh = keys.join(hits.select("column_name", "raw_value"), ["column_name", "raw_value"], "left_anti")
        labelling = label_keys(
            fresh, self.labeller, policy=self.policy, run_id=batch_id, **self.label_options
        )
        # Replies may map values nobody asked for; stored, they would label a value twice later on.
        new_entries = labelling.dictionary.join(fresh, ["column_name", "raw_value"], "left_semi").select(
            "column_name", "raw_value", "labels", "batch_index"
        )
        new_entries = materialize(new_entries)
        self.table.upsert(new_entries)
        labelling.errors.write.mode("overwrite").parquet(f"{self.folder}-errors/batch_id={batch_id}")
        return hits.unionByName(new_entries)


def _stamp() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def start_record_etl(
    events: DataFrame,
    sink: str,
    checkpoint: str,
    dictionary_folder: str,
    id_column: str = "source_event_id",
    value_column: str = "raw_value",
    labeller=None,
    model_name: str | None = None,
    **label_options,
) -> StreamingQuery:
    """Continuous record ETL: extract records, label new values once, append labelled records.

    Every micro-batch extracts stripped (id, value) records, labels the values
    that no earlier micro-batch labelled (best-effort), inner-joins the records
    to the entries and writes them, stamped with the micro-batch time, to
    ``sink/batch_id=<n>`` as Parquet. Late rows are simply new input. When the
    model fails a batch of values, its status goes to ``<dictionary_folder>-errors``
    and the records wait in ``<dictionary_folder>-waiting`` for the next
    micro-batch, which asks for their values again.
    """
    labels = IncrementalLabels(events.sparkSession, dictionary_folder, labeller, BEST_EFFORT, **label_options)
    name = model_name or labels.labeller.model_name
    waiting = f"{labels.folder}-waiting"
    spark = events.sparkSession
    spark.createDataFrame([], "source_event_id string, raw_value string").write.mode("ignore").parquet(f"{waiting}/batch_id=-1")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        held = batch.sparkSession.read.parquet(waiting).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        records = materialize(source_records(batch, id_column, value_column).unionByName(held))
        counts = value_counts(records)
        entries = labels.label(counts, batch_id).select("raw_value", "labels")
        records.join(entries, "raw_value", "left_anti").write.mode("overwrite").parquet(f"{waiting}/batch_id={batch_id}")
        labelled = label_records(records, entries, name, _stamp(), counts)
        labelled.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (
        events.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_enrich(
    rows: DataFrame,
    targets: Sequence[str],
    sink: str,
    checkpoint: str,
    dictionary_folder: str,
    labeller=None,
    **label_options,
) -> StreamingQuery:
    """Continuous row enrichment to JSON Lines: every row plus ``<target>_categorized`` label text.

    Source columns stay untouched; a null or blank value gets ``[]``. Values
    are labelled once for the life of the stream (fail-fast: a batch that
    still fails stops the stream before its micro-batch is written).
    """
    labels = IncrementalLabels(rows.sparkSession, dictionary_folder, labeller, FAIL_FAST, **label_options)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        key_counts = materialize(distinct_keys(batch, targets))
        entries = labels.label(key_counts, batch_id)
        enriched = append_label_text(batch, targets, entries, key_counts)
        write_jsonl(enriched, f"{sink}/batch_id={batch_id}", "overwrite")

    return (
        rows.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_label_records(
    events: DataFrame,
    dictionary: DataFrame,
    sink: str,
    checkpoint: str,
    model_name: str,
    id_column: str = "source_event_id",
    value_column: str = "raw_value",
) -> StreamingQuery:
    """Streamed records inner-joined to a (raw_value, labels) dictionary, as Parquet in ``sink/batch_id=<n>``.

    Each micro-batch joins against the dictionary as it is then, with its own
    hot values spread, and is stamped with its processing time.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        records = source_records(batch, id_column, value_column)
        labelled = label_records(records, dictionary, model_name, _stamp())
        labelled.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (
        events.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_validate_replies(replies: DataFrame, sink: str, checkpoint: str, max_words: int = 5) -> StreamingQuery:
    """One verdict per logged reply: repeats of a reply_id are dropped across micro-batches.

    The seen reply ids are the only state (deduplication without a watermark,
    since a copy may arrive at any time); the rules run as JVM expressions.
    """
    unique = replies.dropDuplicates(["reply_id"])
    verdicts = judge_replies(unique, max_words).select("reply_id", "error_code", "column_description")
    return (
        verdicts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
