"""Streaming jobs over a folder of tables, run until the input present now is processed.

Each job reads its table as a stream, starts the streaming query with an
``availableNow`` trigger into a fresh folder under the shared checkpoint
folder, waits for it, and returns the sink read back as a batch DataFrame.
On a live feed the same ``start_*`` functions run with a processing-time
trigger instead and keep the sink growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumbung.operators.dictionary import column_dictionary
from lumbung.plans.enrich import SUFFIX
from lumbung.plans.records import STORED_MODEL
from lumbung.session import scratch_path
from lumbung.streaming import load_totals as LT
from lumbung.streaming import streams as S
from lumbung.streaming import waiting as W
from lumbung.sources.tables import read_table

FILES_PER_TRIGGER = 64


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _folders(spark: SparkSession, name: str) -> tuple[str, str, str]:
    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint", f"{base}/dictionary"


def stream_record_etl(spark: SparkSession, root: str) -> DataFrame:
    """Record ETL over the staged events as a stream (stand-in labeller), the appended records read back."""
    events = S.table_stream(spark, _table_path(root, "event_staging"), FILES_PER_TRIGGER)
    sink, checkpoint, dictionary = _folders(spark, "stream-record-etl")
    S.run_to_end(S.start_record_etl(events, sink, checkpoint, dictionary))
    return spark.read.parquet(sink).drop("batch_id")


def stream_label_records(spark: SparkSession, root: str) -> DataFrame:
    """Streamed staged-event records joined to the merged stored dictionary of column 'raw_value'."""
    events = S.table_stream(spark, _table_path(root, "event_staging"), FILES_PER_TRIGGER)
    dictionary = column_dictionary(read_table(spark, root, "label_dictionary"), "raw_value")
    sink, checkpoint, _ = _folders(spark, "stream-label-records")
    S.run_to_end(S.start_label_records(events, dictionary, sink, checkpoint, STORED_MODEL))
    return spark.read.parquet(sink).drop("batch_id")


def stream_enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Every streamed staged event with ``raw_value_categorized``, delivered as JSON Lines and read back."""
    path = _table_path(root, "event_staging")
    events = S.table_stream(spark, path, FILES_PER_TRIGGER)
    sink, checkpoint, dictionary = _folders(spark, "stream-enrich-events")
    S.run_to_end(S.start_enrich(events, ["raw_value"], sink, checkpoint, dictionary))
    schema = events.schema.add("raw_value" + SUFFIX, "string")
    return spark.read.schema(schema).json(sink).select(*schema.fieldNames())


def stream_validate_replies(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the logged model replies as a stream, one per reply_id."""
    replies = S.table_stream(spark, _table_path(root, "model_replies"), FILES_PER_TRIGGER)
    sink, checkpoint, _ = _folders(spark, "stream-validate-replies")
    S.run_to_end(S.start_validate_replies(replies, sink, checkpoint))
    return spark.read.parquet(sink)


def stream_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run load totals kept from a stream of load receipts; the current totals of each run."""
    receipts = S.table_stream(spark, _table_path(root, "load_receipts"), FILES_PER_TRIGGER)
    sink, checkpoint, _ = _folders(spark, "stream-load-summary")
    S.run_to_end(LT.start_load_totals(receipts, sink, checkpoint))
    return LT.current_totals(spark.read.parquet(sink))


def stream_waiting_records(spark: SparkSession, root: str) -> DataFrame:
    """Streamed staged records whose values nothing has labelled yet, with the failure that holds them back."""
    events = S.table_stream(spark, _table_path(root, "event_staging"), FILES_PER_TRIGGER)
    replies = S.table_stream(spark, _table_path(root, "model_replies"), FILES_PER_TRIGGER)
    folder, checkpoint, _ = _folders(spark, "stream-waiting-records")
    S.run_to_end(W.start_waiting_list(events, replies, read_table(spark, root, "label_dictionary"), folder, checkpoint))
    return W.waiting_list(spark, folder)
