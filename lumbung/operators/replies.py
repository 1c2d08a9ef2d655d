"""Validation of model replies and the retry policies built on it.

A reply is the raw completion text for one batch of requested values. The same
validator judges live replies and stored reply logs; it is written with Spark's
Variant functions, so parsing and checking stay in the JVM:

* ``try_parse_json`` of ``[`` + reply + ``,null]`` must give a two-element array,
  which rejects trailing text, fences, single quotes and truncation;
* ``schema_of_variant`` pins the exact shape of the mapping objects;
* higher-order functions walk the mappings in reply order.

The first broken rule wins:

====  ==========================================================  =====================
rule  check                                                       error_code
====  ==========================================================  =====================
0     reply is non-blank text                                     empty_response
1     exactly one JSON value                                      invalid_json
2     the root is an object                                       root_not_object
3     column_description is non-blank text                        missing_description
4     mappings is a non-empty list                                missing_mappings
5-6   each mapping is exactly {raw_value: text, labels: [text]}   invalid_mapping
7     no label has more than ``max_words`` words                  label_too_long
8     no stripped raw_value repeats an earlier one                duplicate_value
9     every requested value is present                            missing_values
====  ==========================================================  =====================

Blank labels, repeated labels and values that were never requested pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.text import has_more_words, strip_ws, word_count
from lumbung.operators.joins import find_hot_keys, lookup_join
from lumbung.session import materialize

OK = "ok"
LABEL_TOO_LONG = "label_too_long"
MAPPING_SHAPE = "OBJECT<labels: ARRAY<STRING>, raw_value: STRING>"
MAPPING_TYPE = "struct<raw_value: string, labels: array<string>>"
BATCH_KEY = ["run_id", "column_name", "batch_index"]


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _read_mappings(array: Column, clean: Callable[[Column], Column]) -> Column:
    """The mappings of a reply in order: value, labels and whether each has exactly the shape that is asked for."""

    def alone(m: Column) -> Column:
        return F.struct(
            clean(F.try_variant_get(m, "$.raw_value", "string")).alias("raw_value"),
            F.try_variant_get(m, "$.labels", "array<string>").alias("labels"),
            F.coalesce(F.schema_of_variant(m) == F.lit(MAPPING_SHAPE), F.lit(False)).alias("shaped"),
        )

    def alike(m: Column) -> Column:
        # The common shape leaves open whether a mapping lacks a part or has an empty list.
        full = m["raw_value"].isNotNull() & (F.size(m["labels"]) > 0)
        return F.struct(clean(m["raw_value"]).alias("raw_value"), m["labels"].alias("labels"), F.coalesce(full, F.lit(False)).alias("shaped"))

    # Nearly all replies hold mappings of one shape: those are read in one go, others mapping by mapping.
    together = F.transform(F.try_variant_get(array, "$", f"array<{MAPPING_TYPE}>"), alike)
    return F.when(F.schema_of_variant(array) == F.lit(f"ARRAY<{MAPPING_SHAPE}>"), together).otherwise(
        F.transform(F.try_variant_get(array, "$", "array<variant>"), alone)
    )


def _read_reply(text: Column, clean: Callable[[Column], Column]) -> Column:
    """A reply's parts: whether it is one JSON value and an object, its description and its mappings with their shape."""

    def item(array: Column, at: int) -> Column:
        return F.try_variant_get(array, f"$[{at}]", "variant")

    def opened(wrapped: Column) -> Column:
        # The null behind a single value comes second and last. Text that closes the array itself can
        # only pass with a null of its own; it fails when read without the one behind.
        followed = F.is_variant_null(item(wrapped, 1)) & item(wrapped, 2).isNull()
        alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
        single = followed & (~F.contains(text, F.lit("null")) | (F.array_size(alone) == 1))
        description = F.try_variant_get(wrapped, "$[0].column_description", "variant")
        return F.struct(
            F.coalesce(single, F.lit(False)).alias("single"),
            text.rlike(r"\A[ \t\r\n]*\{").alias("is_object"),
            F.when(
                F.schema_of_variant(description) == F.lit("STRING"),
                strip_ws(F.try_variant_get(description, "$", "string")),
            ).alias("description"),
            _given(F.try_variant_get(wrapped, "$[0].mappings", "variant"), lambda array: _read_mappings(array, clean)).alias("maps"),
        )

    return _given(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",null]"))), opened)


def _mapping_error(m: Column, i: Column, keys: Column, repeats: Column, max_words: int) -> Column:
    well_formed = m["shaped"] & ~F.exists(m["labels"], lambda label: label.isNull()) & F.coalesce(m["raw_value"] != "", F.lit(False))
    too_long = F.exists(m["labels"], lambda label: has_more_words(label, max_words))
    # Places are searched only in the few replies that hold a value twice.
    repeated = repeats & (F.array_position(keys, m["raw_value"]) < (i + 1))
    return (
        F.when(~well_formed, F.lit("invalid_mapping"))
        .when(too_long, F.lit(LABEL_TOO_LONG))
        .when(repeated, F.lit("duplicate_value"))
    )


def _verdict(text: Column, reply: Column, keys: Column, missing: Column, max_words: int) -> Column:
    """The first broken rule of a reply that was read, or ok."""
    maps = reply["maps"]
    some_repeat = F.array_size(F.array_distinct(keys)) < F.array_size(keys)
    map_errors = _given(some_repeat, lambda repeats: F.transform(maps, lambda m, i: _mapping_error(m, i, keys, repeats, max_words)))
    return F.coalesce(
        F.when(F.coalesce(strip_ws(text), F.lit("")) == "", F.lit("empty_response"))
        .when(~reply["single"], F.lit("invalid_json"))
        .when(~reply["is_object"], F.lit("root_not_object"))
        .when(F.coalesce(reply["description"], F.lit("")) == "", F.lit("missing_description"))
        .when(F.coalesce(F.array_size(maps), F.lit(0)) == 0, F.lit("missing_mappings")),
        F.try_element_at(F.filter(map_errors, lambda e: e.isNotNull()), F.lit(1)),
        F.when(F.array_size(missing) > 0, F.lit("missing_values")),
        F.lit(OK),
    )


def judge_replies(replies: DataFrame, max_words: int = 5, exact_values: bool = False) -> DataFrame:
    """Add ``error_code``, ``column_description`` and the parsed ``mappings`` to each reply.

    Needs ``reply_text`` and ``requested_values``. ``column_description`` is
    the stripped description, kept only when the reply is ok. ``mappings`` is
    an array of (raw_value, labels) structs, stripped, in reply order; it is
    filled whenever the reply has a mappings list. ``missing`` holds the
    requested values absent from the reply, sorted, for replies that pass
    rules 0-8. With ``exact_values`` the values keep their padding.
    """
    text, requested = F.col("reply_text"), F.col("requested_values")

    def judged(reply: Column, keys: Column, missing: Column) -> Column:
        stripped = F.transform(
            reply["maps"],
            lambda m: F.struct(m["raw_value"].alias("raw_value"), F.transform(m["labels"], lambda x: strip_ws(x)).alias("labels")),
        )
        return F.struct(
            _verdict(text, reply, keys, missing, max_words).alias("error_code"),
            reply["description"].alias("_description"),
            stripped.alias("mappings"),
            missing.alias("_missing"),
        )

    def with_keys(reply: Column) -> Column:
        return _given(
            F.transform(reply["maps"], lambda m: m["raw_value"]),
            lambda keys: _given(F.array_sort(F.array_except(requested, keys)), lambda missing: judged(reply, keys, missing)),
        )

    read = _read_reply(text, (lambda value: value) if exact_values else strip_ws)
    # As a generated row, the verdict is computed once per reply: filters and later columns only see its result.
    step = replies.select("*", F.inline(F.array(_given(read, with_keys))))
    return step.select(
        *replies.columns,
        "error_code",
        F.when(F.col("error_code") == OK, F.col("_description")).alias("column_description"),
        "mappings",
        F.when(F.col("error_code").isin(OK, "missing_values"), F.col("_missing")).alias("missing"),
    )


# What each broken rule means, for people who read error lists.
CAUSES = {
    "call_error": "the model call failed",
    "empty_response": "the reply is empty",
    "invalid_json": "the reply is not one JSON value",
    "root_not_object": "the reply is not a JSON object",
    "missing_description": "the column description is missing or blank",
    "missing_mappings": "the reply has no mappings",
    "invalid_mapping": "a mapping is not a value with a list of labels",
    LABEL_TOO_LONG: "a label has too many words",
    "duplicate_value": "a value is mapped twice",
    "missing_values": "requested values are missing",
}


def culprits(max_words: int = 5) -> Column:
    """The texts at fault in a judged reply: the first over-long label, the first repeated value or all missing values."""
    values, labels = F.col("mappings.raw_value"), F.flatten(F.col("mappings.labels"))
    too_long = F.filter(labels, lambda label: word_count(label) > max_words)
    repeated = F.filter(values, lambda value, i: F.array_position(values, value) < i + 1)
    code = F.col("error_code")
    found = F.when(code == LABEL_TOO_LONG, F.slice(too_long, 1, 1)).when(code == "duplicate_value", F.slice(repeated, 1, 1)).when(code == "missing_values", F.col("missing"))
    return F.coalesce(found, F.array().cast("array<string>"))


def error_text(code: Column, at_fault: Column, detail: Column | None = None) -> Column:
    """The cause in words, followed by every text at fault in full and the model's own error, if any; null if ok."""
    causes = F.create_map(*(F.lit(x) for pair in CAUSES.items() for x in pair))
    named = F.when(F.size(at_fault) > 0, F.array_join(at_fault, "; "))
    return F.when(code != OK, F.concat_ws(": ", F.coalesce(causes[code], code), named, *([] if detail is None else [detail])))


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Drop rows logged twice: rows equal in ``reply_id`` are copies.

    Reading a reply costs far more than moving it, so replies go to a fixed number of
    tasks, which Spark does not merge because their texts are small.
    """
    tasks = int(replies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replies.repartition(tasks, "reply_id").dropDuplicates(["reply_id"])


def validate_responses(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """One verdict per stored reply: (reply_id, error_code, column_description)."""
    judged = judge_replies(distinct_replies(replies), max_words)
    return judged.select("reply_id", "error_code", "column_description")


def accepted_mappings(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Mappings of every accepted reply, one row each, stripped, with their 1-based rank."""
    judged = judge_replies(distinct_replies(replies), max_words).where(F.col("error_code") == OK)
    exploded = judged.select(
        "reply_id", "run_id", "column_name", "batch_index", "attempt", "requested_values", "replied_at",
        F.posexplode("mappings").alias("_pos", "_m"),
    )
    return exploded.select(
        "reply_id",
        "run_id",
        "column_name",
        "batch_index",
        "attempt",
        (F.col("_pos") + 1).cast("int").alias("mapping_rank"),
        F.col("_m.raw_value").alias("raw_value"),
        F.col("_m.labels").alias("labels"),
        "requested_values",
        "replied_at",
    )


def missing_values(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Requested values left out by replies that reach the completeness check, in code-point order."""
    judged = judge_replies(distinct_replies(replies), max_words).where(F.col("missing").isNotNull())
    return judged.select("reply_id", F.posexplode("missing").alias("_pos", "raw_value")).select(
        "reply_id", "raw_value", (F.col("_pos") + 1).cast("int").alias("missing_rank")
    )


def unrequested_values(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Mappings of accepted replies whose value was never requested (they still enter the dictionary)."""
    mapped = accepted_mappings(replies, max_words)
    return mapped.where(~F.array_contains(F.col("requested_values"), F.col("raw_value"))).select(
        "reply_id", "raw_value", "labels"
    )


def attempt_codes(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """(batch key, attempt, reply_id, error_code) for every distinct stored reply."""
    judged = judge_replies(distinct_replies(replies), max_words)
    return judged.select(*BATCH_KEY, "attempt", "reply_id", "error_code", "column_description",
                         "requested_values", "model_name", culprits(max_words).alias("culprits"))


def repair_long_labels(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """For each over-long-label failure: is it itself a repair, and does the batch get a re-ask?

    Within a batch, attempts in order, a completion is a repair when the
    previous attempt failed with label_too_long and was not itself a repair.
    Along a run of consecutive label_too_long attempts that alternates, so a
    completion is a repair exactly when its distance from the run's start is odd.
    """
    codes = attempt_codes(replies, max_words)
    in_batch = Window.partitionBy(*BATCH_KEY).orderBy("attempt", "reply_id")
    marked = codes.withColumn("_long", (F.col("error_code") == LABEL_TOO_LONG).cast("int")).withColumn(
        "_run", F.sum(1 - F.col("_long")).over(in_batch.rowsBetween(Window.unboundedPreceding, 0))
    )
    in_run = Window.partitionBy(*BATCH_KEY, "_run").orderBy("attempt", "reply_id")
    marked = marked.withColumn(
        # The run's first long-label attempt follows a non-long one (or starts the batch).
        "_pos", F.sum("_long").over(in_run.rowsBetween(Window.unboundedPreceding, 0))
    )
    long_ones = marked.where(F.col("_long") == 1)
    is_repair = (F.col("_pos") % 2) == 0
    return long_ones.select(
        "reply_id",
        is_repair.alias("is_repair"),
        F.when(is_repair, F.lit("fail_try")).otherwise(F.lit("repair")).alias("action"),
    )


def _first_attempts(codes: DataFrame, limit: int, *more: str) -> DataFrame:
    """The ``limit`` lowest attempts of each batch as an ordered array of codes.

    The row_number filter is planned as a window group limit, applied per task
    before the shuffle, so no batch ever sends more than ``limit`` rows a task.
    """
    in_batch = Window.partitionBy(*BATCH_KEY).orderBy("attempt", "reply_id")
    first = codes.withColumn("_n", F.row_number().over(in_batch)).where(F.col("_n") <= limit)
    return first.groupBy(*BATCH_KEY).agg(
        F.array_sort(F.collect_list(F.struct("_n", "attempt", "error_code", "requested_values", *more))).alias("_tries")
    )


def retry_batches(replies: DataFrame, max_retries: int = 3, max_words: int = 5) -> DataFrame:
    """Fail-fast policy over stored replies.

    Attempts of a batch, in order, form tries: one completion, plus the next
    one as its repair when it failed with label_too_long. A batch is ``ok`` at
    its first accepted completion within ``max_retries + 1`` tries, ``failed``
    when that many tries end without one, and ``incomplete`` when the stored
    attempts end sooner. ``run_aborted`` marks every batch of a run that holds
    a failed batch.
    """
    max_tries = max_retries + 1
    grouped = _first_attempts(attempt_codes(replies, max_words), 2 * max_tries)
    zero = F.struct(
        F.lit(0).alias("tries"),
        F.lit(0).alias("completions"),
        F.lit(False).alias("repairing"),
        F.lit(None).cast("string").alias("status"),
    )

    def step(acc: Column, x: Column) -> Column:
        code = x["error_code"]
        done = acc["status"].isNotNull()
        repairing = acc["repairing"]
        tries = F.when(done | repairing, acc["tries"]).otherwise(acc["tries"] + 1)
        completions = F.when(done, acc["completions"]).otherwise(acc["completions"] + 1)
        next_repairing = ~done & ~repairing & (code == LABEL_TOO_LONG)
        status = (
            F.when(done, acc["status"])
            .when(code == OK, F.lit("ok"))
            .when(next_repairing, F.lit(None).cast("string"))
            .when(tries >= max_tries, F.lit("failed"))
        )
        return F.struct(
            tries.alias("tries"),
            completions.alias("completions"),
            next_repairing.alias("repairing"),
            status.alias("status"),
        )

    folded = grouped.withColumn("_s", F.aggregate("_tries", zero, step))
    result = folded.select(
        *BATCH_KEY,
        F.coalesce(F.col("_s.status"), F.lit("incomplete")).alias("status"),
        F.col("_s.completions").cast("int").alias("completions_used"),
        F.col("_s.tries").cast("int").alias("tries_used"),
    )
    # One small row per batch, written once. A run may hold most batches, so the way back to it is salted.
    result = materialize(result)
    aborted = result.where("status = 'failed'").select(F.col("run_id").alias("_run"), F.lit(True).alias("_aborted")).distinct()
    marked = lookup_join(result, "run_id", aborted, "_run", hot=find_hot_keys(result, "run_id"))
    return marked.withColumn("run_aborted", F.coalesce("_aborted", F.lit(False))).drop("_aborted")


def _only_try(codes: DataFrame, *more: str) -> DataFrame:
    """Per batch its one try: the lowest attempt (``_first``), whether it was repaired, and the reply that decides (``_last``)."""
    grouped = _first_attempts(codes, 2, *more)
    first, second = F.col("_tries")[0], F.try_element_at(F.col("_tries"), F.lit(2))
    repaired = (first["error_code"] == LABEL_TOO_LONG) & second.isNotNull()
    return grouped.select(*BATCH_KEY, first.alias("_first"), repaired.alias("_repaired"), F.when(repaired, second).otherwise(first).alias("_last"))


def collect_batch_errors(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Best-effort policy: one try per batch (lowest attempt plus its repair), one status row each."""
    last_code = F.col("_last.error_code")
    return _only_try(attempt_codes(replies, max_words)).select(
        *BATCH_KEY,
        F.array_size("_first.requested_values").cast("int").alias("size"),
        F.when(last_code == OK, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(last_code != OK, last_code).alias("error_type"),
        F.when(F.col("_repaired"), F.lit(2)).otherwise(F.lit(1)).cast("int").alias("completions"),
    )


def column_report_errors(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Best-effort policy: for each batch whose one try failed, why: error_type, the texts at fault and a full message."""
    failed = _only_try(attempt_codes(replies, max_words), "culprits").where(F.col("_last.error_code") != OK)
    code, at_fault = F.col("_last.error_code"), F.col("_last.culprits")
    return failed.select(*BATCH_KEY, code.alias("error_type"), at_fault.alias("culprits"), error_text(code, at_fault).alias("message"))


def reply_outcomes(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Replies per (run, column, outcome): reply count, batch count and model names."""
    codes = attempt_codes(replies, max_words)
    return codes.groupBy("run_id", "column_name", "error_code").agg(
        F.count("reply_id").alias("replies"),
        F.count_distinct("batch_index").alias("batches"),
        F.array_sort(F.collect_set("model_name")).alias("model_names"),
    )


def resume_labelling_after_stop(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Batches with no accepted attempt yet: how many attempts were made and how the last ended."""
    codes = attempt_codes(replies, max_words)
    per_batch = codes.groupBy(*BATCH_KEY).agg(
        F.max((F.col("error_code") == OK).cast("int")).alias("_accepted"),
        F.count_distinct("attempt").alias("attempts_made"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("error_code", F.struct("attempt", "reply_id")).alias("last_error_code"),
    )
    return per_batch.where(F.col("_accepted") == 0).drop("_accepted")


def column_summary(replies: DataFrame, max_words: int = 5) -> DataFrame:
    """Per (run, column): requested values, batches, failed batches and the kept description."""
    codes = attempt_codes(replies, max_words)
    per_batch = codes.groupBy("run_id", "column_name", "batch_index").agg(
        F.max((F.col("error_code") == OK).cast("int")).alias("_accepted"),
        F.min_by(
            F.col("column_description"),
            F.when(F.col("error_code") == OK, F.struct("attempt", "reply_id")),
        ).alias("_description"),
    )
    per_column = per_batch.groupBy("run_id", "column_name").agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.sum(1 - F.col("_accepted")).alias("failed_batches"),
        F.min_by(
            F.col("_description"), F.when(F.col("_accepted") == 1, F.col("batch_index"))
        ).alias("column_description"),
    )
    values = (
        codes.select("run_id", "column_name", F.explode("requested_values").alias("v"))
        .groupBy("run_id", "column_name")
        .agg(F.count_distinct("v").alias("total_values"))
    )
    joined = per_column.join(values, ["run_id", "column_name"], "left")
    return joined.select(
        "run_id",
        "column_name",
        F.coalesce("total_values", F.lit(0)).alias("total_values"),
        "total_batches",
        F.col("failed_batches").cast("bigint").alias("failed_batches"),
        "column_description",
    )
