"""The list of streamed records that wait for labels, kept between runs.

Records and model replies arrive in any order, as one stream. What replies say about a
value is kept per micro-batch under ``folder/answers``; the list after micro-batch n
lies in ``folder/waiting/batch_id=<n>`` and follows from the one before it. So a
micro-batch that runs again after a stop writes the same list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumbung.operators.joins import find_hot_keys, lookup_join
from lumbung.operators.replies import OK, judge_replies
from lumbung.session import materialize
from lumbung.sources.tables import source_records

ANSWERS = "raw_value string, reply_id long, replied_at timestamp_ntz, error_type string, requested boolean, labelled boolean"
WAITING = "source_event_id string, raw_value string, error_type string, attempts long"


def answers_by_value(replies: DataFrame) -> DataFrame:
    """For each reply and value that it was asked for or maps: how the reply ended and whether it labels the value."""
    judged = judge_replies(replies.dropDuplicates(["reply_id"]))
    mapped = F.when(F.col("error_code") == OK, F.transform("mappings", lambda m: m["raw_value"]))
    mapped = F.coalesce(mapped, F.array().cast("array<string>"))
    value = F.explode(F.array_union("requested_values", mapped)).alias("raw_value")
    each = judged.select("reply_id", F.col("replied_at").cast("timestamp_ntz").alias("replied_at"), F.col("error_code").alias("error_type"), "requested_values", mapped.alias("_mapped"), value)
    requested, labelled = (F.array_contains(c, F.col("raw_value")) for c in ("requested_values", "_mapped"))
    return each.select("raw_value", "reply_id", "replied_at", "error_type", requested.alias("requested"), labelled.alias("labelled"))


def _value_states(answers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per value: whether it is labelled, the last failure and the number of replies that were asked for it."""
    once = answers.dropDuplicates(["raw_value", "reply_id"])
    stored = dictionary.where("column_name = 'raw_value'").select("raw_value", F.lit(False).alias("requested"), F.lit(True).alias("labelled"))
    asked = F.when(F.col("requested"), F.struct("replied_at", "reply_id"))
    return once.unionByName(stored, allowMissingColumns=True).groupBy(F.col("raw_value").alias("_value")).agg(
        F.max("labelled").alias("_labelled"), F.max_by("error_type", asked).alias("error_type"), F.count(asked).alias("attempts")
    )


def start_waiting_list(events: DataFrame, replies: DataFrame, dictionary: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Keep the list of records (source_event_id, raw_value) whose value has no labels yet.

    A value is labelled once a ``dictionary`` entry or an accepted reply maps it, asked for or
    not; its records then leave the list with the next micro-batch. Records that arrive
    again or late wait like any other. ``events`` and ``replies`` are streams.
    """
    spark = events.sparkSession
    spark.createDataFrame([], ANSWERS).write.mode("ignore").parquet(f"{folder}/answers/batch_id=-1")
    spark.createDataFrame([], WAITING).write.mode("ignore").parquet(f"{folder}/waiting/batch_id=-1")
    reply = F.struct("reply_id", "requested_values", "reply_text", "replied_at").alias("reply")
    asked = replies.where("column_name = 'raw_value'").select(reply)
    both = source_records(events, "source_event_id", "raw_value").unionByName(asked, allowMissingColumns=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("reply is not null").select("reply.*")
        answers_by_value(new).write.mode("overwrite").parquet(f"{folder}/answers/batch_id={batch_id}")
        answers = spark.read.schema(f"{ANSWERS}, batch_id long").parquet(f"{folder}/answers").where(F.col("batch_id") <= batch_id).drop("batch_id")
        held = spark.read.schema(WAITING).parquet(f"{folder}/waiting/batch_id={batch_id - 1}")
        records = batch.where("reply is null").select("source_event_id", "raw_value")
        records = materialize(records.unionByName(held.select("source_event_id", "raw_value")))
        # Many records may wait for one value, so they are spread over several tasks.
        states = _value_states(answers, dictionary)
        placed = lookup_join(records, "raw_value", states, "_value", hot=find_hot_keys(records, "raw_value"))
        waiting = placed.where("not coalesce(_labelled, false)").select("source_event_id", "raw_value", "error_type", F.coalesce("attempts", F.lit(0)).alias("attempts"))
        waiting.write.mode("overwrite").parquet(f"{folder}/waiting/batch_id={batch_id}")

    return both.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def waiting_list(spark: SparkSession, folder: str) -> DataFrame:
    """The list after the last micro-batch: each waiting record with the failure that holds it back and the number of tries."""
    numbers = spark.read.schema(f"{WAITING}, batch_id long").parquet(f"{folder}/waiting")
    newest = max(int(path.rsplit("batch_id=", 1)[1].split("/")[0]) for path in numbers.inputFiles())
    return spark.read.schema(WAITING).parquet(f"{folder}/waiting/batch_id={newest}")
