"""Labelling distinct values: batches, model calls, validation, retries and the dictionary.

The plan is written as *distinct, call, join*, which Catalyst would never find
on its own: each distinct key of each target column is sent to the model
once, in sorted batches, and the labels are later joined back to the rows.

Model calls run in ``mapInPandas`` tasks, spread over ``concurrency``
partitions. Every round of calls is written to the shared checkpoint folder
before anything reads it, so a second action never repeats a paid call. A task
that is lost midway asks for its own batches again. With a reply log, replies
are also kept beyond the run: a run that stopped starts again with them and asks
only for the batches without an accepted reply. Later rounds only carry the
batches that still need an answer:

* fail-fast: up to ``max_retries + 1`` tries per batch, a try being one
  completion plus one repair re-ask after an over-long label; the run raises
  before any write if a batch is still failing;
* best-effort: one try per batch; failures become status and error rows.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.labeling.requests import build_requests, repair_note
from lumbung.operators.replies import LABEL_TOO_LONG, OK, culprits, error_text, judge_replies
from lumbung.operators.values import assign_batches, batch_requests, check_batch_size, distinct_keys
from lumbung.session import materialize, ship_package

FAIL_FAST = "fail_fast"
BEST_EFFORT = "best_effort"

REPLY_SCHEMA = (
    "column_name string, batch_index int, attempt int, try_number int, is_repair boolean, "
    "requested_values array<string>, reply_text string, call_error string, model_name string, "
    "replied_at timestamp"
)


class LabellingFailed(RuntimeError):
    """A batch still failed after all tries under the fail-fast policy."""

    def __init__(self, column_name: str, batch_index: int, error_code: str, message: str = ""):
        self.column_name = column_name
        self.batch_index = batch_index
        self.error_code = error_code
        super().__init__(
            f"labelling failed for column '{column_name}' batch {batch_index}: {error_code} ({message})"
        )


@dataclass
class Labelling:
    """Results of one labelling run; every member is a DataFrame."""

    batches: DataFrame  # column_name, raw_value, batch_index, position
    replies: DataFrame  # one row per completion, judged
    statuses: DataFrame  # one row per batch: size, status, error_type, error_message, completions, tries
    dictionary: DataFrame  # column_name, raw_value, labels, batch_index

    @property
    def errors(self) -> DataFrame:
        return self.statuses.where(F.col("status") == "error")

    @property
    def mappings(self) -> DataFrame:
        """Every mapping of an accepted reply with its time, ready to upsert into a stored dictionary."""
        accepted = self.replies.where(F.col("error_code") == OK)
        columns = ["column_name", "batch_index", "replied_at", F.lit(0).cast("bigint").alias("reply_id")]
        return accepted.select(*columns, F.explode("mappings").alias("_m")).select("*", "_m.*").drop("_m")


def _call_batches(labeller, max_words: int):
    note = repair_note(max_words)

    def run(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                prompt = row.prompt + (note if row.is_repair else "")
                request = {
                    "column_name": row.column_name,
                    "column_hint": row.column_hint,
                    "raw_values": list(row.raw_values),
                    "prompt": prompt,
                    "repair": bool(row.is_repair),
                }
                text, error = "", None
                try:
                    text = labeller.complete(request)
                except Exception as exc:  # a failed call is a failed completion, retried like one
                    error = f"{type(exc).__name__}: {exc}"
                out.append(
                    {
                        "column_name": row.column_name,
                        "batch_index": int(row.batch_index),
                        "attempt": int(row.attempt),
                        "try_number": int(row.try_number),
                        "is_repair": bool(row.is_repair),
                        "requested_values": list(row.raw_values),
                        "reply_text": text if text is not None else "",
                        "call_error": error,
                        "model_name": labeller.model_name,
                        "replied_at": datetime.datetime.now(datetime.timezone.utc),
                    }
                )
            yield pd.DataFrame(out, columns=[c.split()[0] for c in REPLY_SCHEMA.split(", ")])

    return run


def _stored_replies(spark: SparkSession, log: str) -> DataFrame:
    """All replies kept in the log; an empty first part makes a new log readable."""
    spark.createDataFrame([], REPLY_SCHEMA).write.mode("ignore").parquet(f"{log}/part=new")
    return spark.read.parquet(log).drop("part")


def _ask_and_log(pending: DataFrame, log: str, calls_per_save: int, ask) -> DataFrame:
    """Ask for the pending batches in portions and keep each portion's replies in the log as it ends."""
    spark = pending.sparkSession
    portions = -(-pending.count() // calls_per_save)
    paths = []
    for n in range(portions):
        mine = F.pmod(F.xxhash64("column_name", "batch_index"), F.lit(portions)) == n
        paths.append(f"{log}/part={uuid.uuid4().hex}")
        ask(pending.where(mine)).write.parquet(paths[-1])
    return spark.read.parquet(*paths)


def label_keys(
    keys: DataFrame,
    labeller,
    batch_size: int = 100,
    policy: str = FAIL_FAST,
    hints: dict[str, str | None] | None = None,
    max_retries: int = 3,
    max_words: int = 5,
    language: str = "Indonesian",
    concurrency: int | None = None,
    run_id: int = 0,
    raise_on_failure: bool = True,
    exact_values: bool = False,
    reply_log: str | None = None,
    calls_per_save: int = 10_000,
) -> Labelling:
    """Label distinct ``(column_name, raw_value)`` keys and build the value dictionary.

    The dictionary holds every mapping of every accepted reply, unrequested
    values included; a value mapped by several batches keeps the labels of
    the highest batch. Under ``fail_fast`` a failing batch raises
    ``LabellingFailed`` (after all tries) unless ``raise_on_failure`` is off.
    With ``exact_values`` padding belongs to a value, and replies must repeat it.

    ``reply_log`` names a shared folder that keeps the replies, saved after every
    ``calls_per_save`` calls or so. A batch of the same column and values that has an
    accepted reply there is not sent to the model again.
    """
    check_batch_size(batch_size)
    if policy not in (FAIL_FAST, BEST_EFFORT):
        raise ValueError("policy must be 'fail_fast' or 'best_effort'")
    spark = keys.sparkSession
    ship_package(spark)
    parallel = concurrency or int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_tries = max_retries + 1 if policy == FAIL_FAST else 1

    # Batch numbers follow from the keys alone, so only the requests are written.
    batches = assign_batches(keys.select("column_name", "raw_value"), batch_size)
    requests = build_requests(batch_requests(batches, hints), language, max_words)
    requests = materialize(requests)
    pending = requests.select(
        "column_name", "batch_index", "raw_values", "column_hint", "prompt",
        F.lit(1).alias("attempt"), F.lit(1).alias("try_number"), F.lit(False).alias("is_repair"),
    )
    call = _call_batches(labeller, max_words)
    rounds: list[DataFrame] = []

    def ask(batches: DataFrame) -> DataFrame:
        return batches.repartition(parallel).mapInPandas(call, REPLY_SCHEMA)

    def judge(called: DataFrame) -> DataFrame:
        judged = judge_replies(called.withColumn("run_id", F.lit(run_id).cast("bigint")), max_words, exact_values)
        failed_call = F.when(F.col("call_error").isNotNull(), F.lit("call_error"))
        return judged.withColumn("error_code", F.coalesce(failed_call, F.col("error_code")))

    if reply_log:
        accepted = judge(_stored_replies(spark, reply_log)).where(F.col("error_code") == OK).drop("batch_index")
        same = requests.select("column_name", "batch_index", F.col("raw_values").alias("requested_values"))
        answered = accepted.dropDuplicates(["column_name", "requested_values"]).join(same, ["column_name", "requested_values"])
        rounds.append(materialize(answered))
        pending = pending.join(rounds[0].select("column_name", "batch_index"), ["column_name", "batch_index"], "left_anti")
    for _ in range(2 * max_tries):
        if pending.isEmpty():
            break
        judged = materialize(judge(_ask_and_log(pending, reply_log, calls_per_save, ask) if reply_log else ask(pending)))
        rounds.append(judged)
        failed = judged.where(F.col("error_code") != OK)
        repair = (F.col("error_code") == LABEL_TOO_LONG) & ~F.col("is_repair")
        nxt = failed.where(repair | (F.col("try_number") < max_tries)).select(
            "column_name",
            "batch_index",
            F.col("requested_values").alias("raw_values"),
            (F.col("attempt") + 1).alias("attempt"),
            F.when(repair, F.col("try_number")).otherwise(F.col("try_number") + 1).alias("try_number"),
            repair.alias("is_repair"),
        )
        pending = nxt.join(
            requests.select("column_name", "batch_index", "column_hint", "prompt"), ["column_name", "batch_index"]
        )
    if not rounds:  # no keys at all: no model call
        empty = spark.createDataFrame([], REPLY_SCHEMA).withColumn("run_id", F.lit(run_id).cast("bigint"))
        rounds.append(judge_replies(empty, max_words))
    replies = rounds[0]
    for more in rounds[1:]:
        replies = replies.unionByName(more)

    per_batch = replies.groupBy("column_name", "batch_index").agg(
        F.max((F.col("error_code") == OK).cast("int")).alias("_ok"),
        F.max_by("error_code", "attempt").alias("_last_code"),
        F.max_by(error_text(F.col("error_code"), culprits(max_words), F.col("call_error")), "attempt").alias("_last_error"),
        F.count(F.lit(1)).alias("completions"),
        F.max("try_number").alias("tries"),
        F.min_by(F.array_size("requested_values"), "attempt").alias("size"),
        F.max_by("column_description", F.when(F.col("error_code") == OK, F.col("attempt"))).alias(
            "column_description"
        ),
    )
    statuses = per_batch.select(
        "column_name",
        "batch_index",
        F.col("size").cast("int").alias("size"),
        F.when(F.col("_ok") == 1, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("_ok") == 0, F.col("_last_code")).alias("error_type"),
        F.when(F.col("_ok") == 0, F.col("_last_error")).alias("error_message"),
        F.col("completions").cast("int").alias("completions"),
        F.col("tries").cast("int").alias("tries"),
        "column_description",
    )
    accepted = replies.where(F.col("error_code") == OK).select(
        "column_name", "batch_index", F.explode("mappings").alias("_m")
    )
    dictionary = accepted.groupBy("column_name", F.col("_m.raw_value").alias("raw_value")).agg(
        F.max_by(F.struct(F.col("_m.labels").alias("labels"), "batch_index"), "batch_index").alias("_w")
    ).select("column_name", "raw_value", "_w.labels", "_w.batch_index")

    result = Labelling(batches=batches, replies=replies, statuses=statuses, dictionary=dictionary)
    if policy == FAIL_FAST and raise_on_failure:
        first = result.errors.orderBy("column_name", "batch_index").select(
            "column_name", "batch_index", "error_type", "error_message"
        ).first()
        if first is not None:
            raise LabellingFailed(*first)
    return result


def label_column_values(
    df: DataFrame,
    targets: Sequence[str],
    labeller,
    **options,
) -> Labelling:
    """Label the distinct keys of ``targets`` in ``df`` (see ``label_keys``)."""
    keys = distinct_keys(df, targets).select("column_name", "raw_value")
    return label_keys(keys, labeller, **options)
