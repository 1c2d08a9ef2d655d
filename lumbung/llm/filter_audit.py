"""How quality filters interact: what each removes, and what others had removed before, in every order.

The corpus is read as a stream that ends with the files present now. Whether a
text is a copy depends on all documents, so a verdict may change while files
arrive: keyed state holds the smallest doc_id of every distinct text, and when a
smaller one comes, the counts under the old verdict are retracted and added again
under the new one. The changes add up to counts per part and set of failed filters,
from which all orders of the filters are worked out.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.streaming.streams import table_stream

WORD = r"[^\x20\x09-\x0D]+"
NO_ID = (1 << 63) - 1
FIRSTS = "array<struct<part: string, good: boolean, toxic: boolean, docs: bigint>>"
CHANGES = "array<struct<part: string, good: boolean, toxic: boolean, failed: int, docs: bigint>>"
STATE = f"digest binary, first_id long, firsts {FIRSTS}, changes {CHANGES}"


def text_checks(text: Column) -> dict[str, Column]:
    """The filters on one text, by letter; true where the text fails.

    A: under 200 words; B: distinct words under half of all; C: over 3 % capital
    letters A-Z; D: any of the characters # $ % & * |.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _texts_of_batch(rows: DataFrame) -> DataFrame:
    """One row per distinct text: digest, failed, its smallest id (``least``) and what each kind of document adds (``kinds``).

    ``least_rows`` of a kind are its rows with the kind's smallest id ``doc_id``. The first count
    has the id in its key, so a text that very many documents share is counted in many tasks.
    """
    kind = ["part", "good", "toxic"]
    each = rows.groupBy("digest", "failed", *kind, "doc_id").agg(F.count("*").alias("n"))
    kinds = each.groupBy("digest", "failed", *kind).agg(F.min(F.struct("doc_id", "n")).alias("_least"), F.sum("n").alias("docs"))
    entry = F.struct(*kind, F.col("_least.doc_id").alias("doc_id"), F.col("_least.n").alias("least_rows"), "docs")
    return kinds.groupBy("digest", "failed").agg(F.min("_least.doc_id").alias("least"), F.collect_list(entry).alias("kinds"))


def _update_texts(texts: DataFrame, state: DataFrame, copy_bit: int) -> DataFrame:
    """New state of the texts of a micro-batch, and the counts that change with it.

    State: digest, the smallest id so far (``first_id``) and the documents that have it
    (``firsts``). When a smaller id comes, those documents turn out to be copies:
    their counts are taken back and added again with ``copy_bit``.
    """
    before = state.groupBy(F.col("digest").alias("_digest")).agg(F.max_by(F.struct("first_id", "firsts"), "batch").alias("_old"))
    old_id, old = F.col("_old.first_id"), F.coalesce("_old.firsts", F.array().cast(FIRSTS))
    first_id = F.least("least", old_id)

    def counted(row: Column, n: Column, copied: bool) -> Column:
        verdict = F.col("failed").bitwiseOR(copy_bit if copied else 0)
        return F.struct(row["part"].alias("part"), row["good"].alias("good"), row["toxic"].alias("toxic"), verdict.alias("failed"), n.alias("docs"))

    def firsts_in(kind: Column) -> Column:
        return F.when(kind["doc_id"] == F.col("first_id"), kind["least_rows"]).otherwise(0)

    joined = texts.join(before, F.col("digest") == F.col("_digest"), "left").withColumn("first_id", first_id)
    new = F.transform("kinds", lambda k: F.struct(k["part"].alias("part"), k["good"].alias("good"), k["toxic"].alias("toxic"), firsts_in(k).alias("docs")))
    retracted = F.when(old_id > F.col("first_id"), old).otherwise(F.array().cast(FIRSTS))
    changes = F.concat(
        F.transform("kinds", lambda k: counted(k, firsts_in(k), False)),
        F.transform("kinds", lambda k: counted(k, k["docs"] - firsts_in(k), True)),
        F.transform(retracted, lambda r: counted(r, -r["docs"], False)),
        F.transform(retracted, lambda r: counted(r, r["docs"], True)),
    )
    held = F.when(old_id == F.col("first_id"), old).otherwise(F.array().cast(FIRSTS))
    return joined.select("digest", "first_id", F.concat(held, F.filter(new, lambda r: r["docs"] > 0)).alias("firsts"), changes.alias("changes"))


def count_failures(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bits in filter order, copies last), good, toxic, docs.

    ``docs`` is a stream of doc_id, text and lang; ``folder`` is a new shared folder for its
    progress and for the state of the texts. Each micro-batch adds a part to the state
    with the texts it touched; one that runs again after a stop replaces its own part.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    checks = list(text_checks(text).values())
    failed = sum((F.when(check, 1 << k).otherwise(0) for k, check in enumerate(checks)), F.lit(0))
    judged = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("failed"),
    )
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    spark.createDataFrame([], STATE).write.parquet(f"{folder}/texts/batch=-1")

    def update(batch: DataFrame, number: int) -> None:
        labelled = batch.join(known, F.col("doc_id") == F.col("_labelled"), "left").select(*batch.columns, *flags)
        state = spark.read.schema(f"{STATE}, batch int").parquet(f"{folder}/texts").where(F.col("batch") < number)
        updated = _update_texts(_texts_of_batch(labelled), state, 1 << len(checks))
        updated.write.mode("overwrite").parquet(f"{folder}/texts/batch={number}")

    stream = judged.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()
    changes = spark.read.schema(STATE).parquet(f"{folder}/texts").select(F.explode("changes").alias("_c")).select("_c.*")
    return changes.groupBy("part", "failed", "good", "toxic").agg(F.sum("docs").alias("docs"))


def _steps(filters: str) -> Column:
    """Every step of every order of the filters: filter_order, step, the step's filter and those before it, as bits."""
    bit = {name: 1 << k for k, name in enumerate(filters)}
    return F.array(*(
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(k + 1).alias("step"), F.lit(bit[name]).alias("own"), F.lit(sum(bit[b] for b in order[:k])).alias("before"))
        for order in permutations(filters) for k, name in enumerate(order)
    ))


def audit_filters(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Per part (lang), order of the filters A to E and step: what the step's filter does to the documents.

    A to D are ``text_checks``; E fails documents whose text a smaller doc_id has,
    whatever part that is in. Columns: kept after the step, removed by it, redundant
    (failing it, but removed before), unique_fails (failing this filter only),
    good_lost and toxic_lost (removed here, though labelled good, or toxic) and
    shapley, the documents it removes summed over all orders.

    A null text counts as empty, a null lang as ''. A row without doc_id comes after
    all others. Rows that share a doc_id and a text are no copies of each other.
    Of several labels for a document, one that says good or toxic decides. Only
    the named columns are read. An empty table gives an empty result.
    """
    filters = "ABCDE"
    counts = count_failures(docs, labels, folder)
    step = counts.select("*", F.explode(_steps(filters)).alias("_s")).select("*", "_s.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    passed = F.col("failed").bitwiseAND(F.col("before")) == 0
    removed = fails & passed
    # Of all orders, a filter comes first among the n that a document fails in one of n.
    share = F.lit(factorial(len(filters))) / F.bit_count("failed")

    def total(which: Column, each: Column = F.lit(1)) -> Column:
        return F.sum(F.when(which, F.col("docs") * each.cast("long")).otherwise(0)).cast("long")

    return step.groupBy("part", "filter_order", "step").agg(
        total(passed & ~fails).alias("kept"),
        total(removed).alias("removed"),
        total(fails & ~passed).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def file_stream(spark: SparkSession, path: str, files: int | None = None) -> DataFrame:
    """A table as a stream of its files, by default 16 for each core at a time."""
    return table_stream(spark, path, files or 16 * spark.sparkContext.defaultParallelism)
