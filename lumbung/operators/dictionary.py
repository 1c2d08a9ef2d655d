"""Value dictionaries: merging stored mappings, conflicts, coverage and the label inventory.

A dictionary maps (column_name, raw_value) to a label list. Entries are merged
with ``max_by`` over a tie-break struct, a partial aggregate, so a value stored
in many runs never funnels its entries into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.text import WHITESPACE_CLASS, label_text, strip_ws
from lumbung.operators.joins import hot_from_counts, lookup_join
from lumbung.operators.ranking import global_rank
from lumbung.session import materialize
from lumbung.operators.values import check_batch_size
from lumbung.sources.keyed import KeyedTable, hashed

PAIR = ["column_name", "raw_value"]
LATEST = ["labelled_at", "batch_index", "entry_id"]


def merge_mappings(entries: DataFrame) -> DataFrame:
    """One row per (column_name, raw_value), compared exactly: the winning labels and entry.

    The winner has the greatest labelled_at, then batch_index, then entry_id.
    ``versions`` counts the pair's entries.
    """
    return entries.groupBy(*PAIR).agg(
        F.max_by(F.struct("labels", "entry_id"), F.struct(*LATEST)).alias("_win"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*PAIR, "_win.labels", "_win.entry_id", "versions")


def column_dictionary(entries: DataFrame, column_name: str) -> DataFrame:
    """The merged (raw_value, labels) dictionary of one column."""
    merged = merge_mappings(entries.where(F.col("column_name") == column_name))
    return merged.select("raw_value", "labels")


def dictionary_conflicts(entries: DataFrame) -> DataFrame:
    """Pairs with at least two differing label arrays: versions, label sets, winner and runs."""
    grouped = entries.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("labels").alias("label_sets"),
        F.max_by("labels", F.struct(*LATEST)).alias("winning_labels"),
        F.count_distinct("run_id").alias("runs"),
    )
    return grouped.where(F.col("label_sets") >= 2).select(
        *PAIR, "versions", "label_sets", "winning_labels", "runs"
    )


def labels_to_json(entries: DataFrame) -> DataFrame:
    """Each entry's labels in delivery text form."""
    return entries.select("entry_id", label_text("labels").alias("labels_json"))


def entry_versions(entries: DataFrame) -> DataFrame:
    """Stored entries as versions of dictionary rows, see ``dictionary_table``."""
    return _versions(entries, "dictionary", 0, "labelled_at", "entry_id")


def reply_versions(mappings: DataFrame) -> DataFrame:
    """Accepted reply mappings (stripped values and labels, ``replied_at``) as versions of dictionary rows."""
    return _versions(mappings, "reply", 1, "replied_at", "reply_id")


def _versions(rows: DataFrame, source: str, kind: int, time: str, number: str) -> DataFrame:
    return rows.select(
        *PAIR, "labels", F.lit(source).alias("source"), F.col(time).cast("timestamp_ntz").alias("updated_at"),
        F.lit(kind).alias("kind"), "batch_index", F.col(number).cast("long").alias("id"),
    )


def dictionary_table(spark: SparkSession, folder: str, buckets: int = 64) -> KeyedTable:
    """The stored value dictionary: one row per column and exact value, updated in place.

    The latest time wins. On equal times a reply beats a stored entry, then the higher
    batch_index, then the higher reply or entry id.
    """
    schema = "column_name string, raw_value string, labels array<string>, source string, updated_at timestamp_ntz, kind int, batch_index int, id long"
    return KeyedTable(spark, folder, schema, PAIR, ["updated_at", "kind", "batch_index", "id"], hashed(buckets))


def reconcile_labels(dictionary: DataFrame) -> DataFrame:
    """Give each category one name across a merged dictionary (column_name, raw_value, labels).

    Labels are one category if they are equal in lower case and with runs of whitespace as one
    space. Its name is the spelling that most entries hold, the least by code point on a tie.
    Each entry keeps its categories in order, each at its first place; null and blank
    labels are left out. A second run changes nothing.
    """
    spellings = F.filter(F.transform("labels", lambda x: strip_ws(x)), lambda x: x != "")
    category = F.lower(F.regexp_replace("raw_value", f"[{WHITESPACE_CLASS}]+", " "))
    entries = dictionary.select(*PAIR, spellings.alias("_spellings"))
    votes = entries.select(F.explode(F.array_distinct("_spellings")).alias("raw_value")).groupBy("raw_value").agg(F.count("*").alias("rows"))
    votes = materialize(votes.select(F.lit("label").alias("column_name"), "raw_value", "rows", category.alias("_category")))
    names = votes.groupBy("_category").agg(F.min_by("raw_value", F.struct(-F.col("rows"), "raw_value")).alias("_name"))
    named = votes.join(names, "_category").select(F.col("raw_value").alias("_known"), "_name")
    held = entries.select(*PAIR, F.posexplode_outer("_spellings").alias("_at", "_spelling"))
    # One label may stand in a large share of all entries.
    hot = hot_from_counts(votes, "label").withColumnRenamed("raw_value", "_spelling")
    placed = lookup_join(held, "_spelling", named, "_known", hot=hot)
    in_order = F.array_sort(F.collect_list(F.when(F.col("_name").isNotNull(), F.struct("_at", "_name"))))
    grouped = placed.groupBy(*PAIR).agg(in_order.alias("_names"))
    return grouped.select(*PAIR, F.array_distinct(F.transform("_names", lambda n: n["_name"])).alias("labels"))


def label_new_values(keys: DataFrame, entries: DataFrame, column_name: str, batch_size: int = 100) -> DataFrame:
    """Keys with no stored entry of exactly that value, cut into batches for the model.

    ``keys`` holds the distinct non-null keys (``raw_value``) of the column.
    """
    check_batch_size(batch_size)
    known = entries.where(F.col("column_name") == column_name).select("raw_value").distinct()
    new = keys.select("raw_value").distinct().join(known, "raw_value", "left_anti")
    new = materialize(new)
    ranked = global_rank(new, ["raw_value"], rank_col="_r")
    r = F.col("_r") - 1
    return ranked.select(
        "raw_value",
        (F.floor(r / batch_size) + 1).cast("int").alias("batch_index"),
        (r % batch_size + 1).cast("int").alias("position"),
    )


def label_inventory(key_counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each label with the distinct keys and rows that carry it.

    ``key_counts`` holds (raw_value, rows) per distinct key, so the join is
    dictionary-sized, not row-sized. A row counts once per label even if the
    label repeats; labels blank after stripping are skipped.
    """
    joined = lookup_join(key_counts, "raw_value", dictionary, "raw_value", how="inner")
    per_label = joined.select(
        "raw_value", "rows", F.explode(F.array_distinct("labels")).alias("label")
    ).where(strip_ws("label") != "")
    return per_label.groupBy("label").agg(
        F.count(F.lit(1)).alias("values"), F.sum("rows").cast("bigint").alias("rows")
    )


def label_coverage(key_counts: DataFrame, total_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows and distinct keys of one column with and without usable labels.

    ``key_counts`` holds (raw_value, rows) per distinct non-null key;
    ``total_rows`` is a one-row frame with ``rows`` (all rows, null keys included).
    """
    usable = dictionary.where(F.exists("labels", lambda x: strip_ws(x) != "")).select(
        "raw_value", F.lit(1).alias("_labelled")
    )
    joined = lookup_join(key_counts, "raw_value", usable, "raw_value", how="left")
    keyed = joined.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.coalesce(F.sum(F.when(F.col("_labelled") == 1, F.col("rows"))), F.lit(0)).cast("bigint").alias(
            "labelled_rows"
        ),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.col("_labelled")).alias("labelled_keys"),
    )
    return keyed.select(total_rows.select("rows").scalar().alias("rows"), "*")
