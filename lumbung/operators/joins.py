"""Lookup joins of rows to a one-row-per-key dictionary, safe under skew.

The dictionary side is joined with Spark's own strategy choice: with adaptive
execution a small dictionary is broadcast at run time from its measured size,
and a large one is sort-merge joined. What the optimizer cannot see is that a
single value (or the null key) may fill a large share of the rows, which would
send all those rows to one reducer. ``lookup_join`` therefore salts the hot keys:
rows of a hot key are spread over as many buckets as they would fill half
partitions, and only the hot dictionary entries are replicated, once per bucket.

The salt is a hash of the row's own content, not a random number, so a task
that is run again after a lost executor sends every row to the same bucket
as before. Exact copies of one row share a bucket; adaptive execution splits
such a bucket further by map output (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.operators.ranking import row_hash
from lumbung.operators.values import hot_keys
from lumbung.session import materialize


def _half_partitions(df: DataFrame) -> int:
    """Twice the shuffle partitions: a key with a larger share than one in this many is hot."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(keys: DataFrame, key_col: str, min_share: float | None = None) -> DataFrame:
    """Hot keys of a key column (null keys excluded) with the ``buckets`` to spread each over.

    Without ``min_share`` a key is hot when its rows fill half a shuffle
    partition. At most ``1 / min_share`` keys qualify.
    """
    halves = _half_partitions(keys)
    found = hot_keys(keys.where(F.col(key_col).isNotNull()).select(key_col), min_share or 1 / halves, key_col)
    return found.select(key_col, F.ceil(F.col("share") * halves).cast("int").alias("buckets"))


def hot_from_counts(key_counts: DataFrame, column_name: str) -> DataFrame:
    """Hot keys of one column and their ``buckets``, from the materialized (column_name, raw_value, rows).

    The row total is read once as a single number, so the filter is a plain
    comparison with a literal in every plan that uses it.
    """
    col = key_counts.where(F.col("column_name") == column_name)
    total = col.agg(F.sum("rows").alias("total")).first()["total"] or 0
    fill = F.col("rows") * _half_partitions(key_counts) / F.lit(max(total, 1))
    return col.where(fill >= 1).select("raw_value", F.ceil(fill).cast("int").alias("buckets"))


def lookup_join(
    rows: DataFrame,
    row_key: str,
    dictionary: DataFrame,
    dict_key: str,
    how: str = "left",
    hot: DataFrame | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dictionary`` (unique in ``dict_key``) on ``row_key`` = ``dict_key``.

    ``how`` is ``left`` (every row kept) or ``inner``. ``hot`` is a bounded
    frame of hot key values (column ``row_key``) with their ``buckets``, which
    ``salt_buckets`` replaces by one number for all; without it the join is plain.
    Null keys never match; in a left join their rows are spread like hot keys.
    The dictionary's key column is dropped from the output.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    payload = dictionary.withColumnRenamed(dict_key, "_dict_key")
    if hot is None:
        joined = rows.join(payload, F.col(row_key) == F.col("_dict_key"), how)
        return joined.drop("_dict_key")
    # The hot list is bounded by construction, so both broadcasts below are safe.
    buckets = F.lit(salt_buckets) if salt_buckets else F.col("buckets")
    spread = F.broadcast(hot.select(F.col(row_key).alias("_hot_key"), buckets.alias("_buckets")))

    def flagged(df: DataFrame, key: str) -> DataFrame:
        return df.join(spread, F.col(key) == F.col("_hot_key"), "left").drop("_hot_key")

    over_nulls = F.when(F.col(row_key).isNull(), salt_buckets or _half_partitions(rows))
    salt: Column = F.pmod(row_hash(rows), F.coalesce("_buckets", over_nulls, F.lit(1))).cast("int")
    salted_rows = flagged(rows, row_key).withColumn("_salt", salt).drop("_buckets")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1))
    salted_dict = flagged(payload, "_dict_key").withColumn("_dict_salt", copies).drop("_buckets")
    same = (F.col(row_key) == F.col("_dict_key")) & (F.col("_salt") == F.col("_dict_salt"))
    return salted_rows.join(salted_dict, same, how).drop("_dict_key", "_salt", "_dict_salt")


def value_counts(records: DataFrame) -> DataFrame:
    """Rows per distinct value of extracted records, as a written (column_name, raw_value, rows) table."""
    counts = records.groupBy("raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return materialize(counts.select(F.lit("raw_value").alias("column_name"), "raw_value", "rows"))


def label_records(
    records: DataFrame, dictionary: DataFrame, model_name: str, run_time=None, counts: DataFrame | None = None
) -> DataFrame:
    """Inner-join records to the dictionary and stamp them with provenance.

    ``dictionary`` holds (raw_value, labels). Every record gets
    ``confidence_score`` 0.0, ``model_name`` and one ``categorized_at`` for the
    whole run (the run start, fixed on the driver when the plan is built).
    ``counts`` are the ``value_counts`` of the records, when they are known.
    """
    stamp = run_time or datetime.datetime.now(datetime.timezone.utc)
    hot = hot_from_counts(value_counts(records) if counts is None else counts, "raw_value")
    joined = lookup_join(records, "raw_value", dictionary.withColumnRenamed("raw_value", "_v"), "_v", how="inner", hot=hot)
    return joined.select(
        "source_event_id",
        "raw_value",
        "labels",
        F.lit(0.0).alias("confidence_score"),
        F.lit(model_name).alias("model_name"),
        F.lit(stamp).cast("timestamp").alias("categorized_at"),
    )


def failed_ids(receipts: DataFrame) -> DataFrame:
    """(run_id, batch_index, attempt, source_event_id) per rejected id of a deduplicated receipt.

    The literal ``batch`` marks a whole-batch failure and names no record.
    """
    return (
        receipts.dropDuplicates(["receipt_id"])
        .select("run_id", "batch_index", "attempt", F.explode("failed_ids").alias("source_event_id"))
        .where(F.col("source_event_id") != "batch")
    )


def dead_letters(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Records whose id a sink rejected: one row per receipt entry and matching record."""
    fails = failed_ids(receipts)
    joined = fails.join(records, "source_event_id", "inner")
    return joined.select("run_id", "batch_index", "attempt", "source_event_id", "raw_value")


def rejected_records(labelled: DataFrame, receipts: DataFrame) -> DataFrame:
    """Labelled records named in some receipt's failed ids, once per record row (a semi join)."""
    ids = failed_ids(receipts).select("source_event_id").distinct()
    return labelled.join(ids, "source_event_id", "left_semi")
