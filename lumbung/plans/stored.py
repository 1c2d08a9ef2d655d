"""Jobs over the stored logs of earlier runs: value dictionary, model replies and load receipts.

Each function takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions.text import strip_ws, text_key
from lumbung.labeling.model import StandInLabeller
from lumbung.labeling.runner import BEST_EFFORT, label_keys
from lumbung.operators import dictionary as D
from lumbung.operators import receipts as RC
from lumbung.operators import replies as R
from lumbung.operators.joins import dead_letters, find_hot_keys, lookup_join
from lumbung.operators.prediction import predict_labels
from lumbung.plans.enrich import SUFFIX
from lumbung.plans.export import export_rows
from lumbung.functions.text import label_text
from lumbung.session import materialize, scratch_path, written
from lumbung.sinks.http import AcceptingTransport
from lumbung.sources.keyed import KeyedTable, ranges
from lumbung.sources.tables import read_table, source_records


def _entries(spark, root):
    return read_table(spark, root, "label_dictionary")


def _replies(spark, root):
    return read_table(spark, root, "model_replies")


def _receipts(spark, root):
    return read_table(spark, root, "load_receipts")


# Dictionary -------------------------------------------------------------------------------


def merged_dictionary(spark, root: str) -> DataFrame:
    """One winning entry per (column_name, raw_value) of the stored dictionary."""
    return D.merge_mappings(_entries(spark, root))


def conflicting_entries(spark, root: str) -> DataFrame:
    """Stored values whose label arrays disagree across batches or runs."""
    return D.dictionary_conflicts(_entries(spark, root))


def stored_labels_as_text(spark, root: str) -> DataFrame:
    """Every stored entry's labels in delivery text form."""
    return D.labels_to_json(_entries(spark, root))


def append_stored_labels(spark, root: str) -> DataFrame:
    """Every package row plus the stored labels of its stripped package name, as label text."""
    packages = read_table(spark, root, "tender_packages")
    entries = D.column_dictionary(_entries(spark, root), "package_name").select(
        F.col("raw_value").alias("_lookup"), label_text("labels").alias("_label_text")
    )
    keyed = packages.withColumn("_key", text_key("package_name"))
    hot = find_hot_keys(keyed.select("_key"), "_key")
    joined = lookup_join(keyed, "_key", entries, "_lookup", how="left", hot=hot)
    name = "package_name" + SUFFIX
    return joined.withColumn(name, F.coalesce("_label_text", F.lit("[]"))).drop("_key", "_label_text")


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.select(text_key(column).alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def inventory_of_labels(spark, root: str) -> DataFrame:
    """Each stored label with the distinct staged values and staged rows that carry it."""
    events = read_table(spark, root, "event_staging")
    dictionary = D.column_dictionary(_entries(spark, root), "raw_value")
    return D.label_inventory(_key_counts(events, "raw_value"), dictionary)


def coverage_of_labels(spark, root: str) -> DataFrame:
    """Rows and distinct keys of the two labelled columns with and without stored labels."""
    parts = []
    for table, column in (("event_staging", "raw_value"), ("tender_packages", "package_name")):
        df = read_table(spark, root, table)
        total = df.agg(F.count(F.lit(1)).alias("rows"))
        cover = D.label_coverage(_key_counts(df, column), total, D.column_dictionary(_entries(spark, root), column))
        parts.append(
            cover.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "rows", "keyed_rows", "labelled_rows", "distinct_keys", "labelled_keys",
            )
        )
    return parts[0].unionByName(parts[1])


def new_values_to_label(spark, root: str, batch_size: int = 100, labeller=None, folder: str | None = None) -> DataFrame:
    """Staged keys the stored dictionary lacks, in model batches; their labels go into the dictionary under ``folder``."""
    events = read_table(spark, root, "event_staging")
    new = D.label_new_values(_key_counts(events, "raw_value"), _entries(spark, root), "raw_value", batch_size)
    keys = new.select(F.lit("raw_value").alias("column_name"), "raw_value")
    labelling = label_keys(keys, labeller or StandInLabeller(), batch_size=batch_size, policy=BEST_EFFORT)
    _dictionary(spark, root, folder).upsert(D.reply_versions(labelling.mappings))
    return new


def predicted_labels(spark, root: str) -> DataFrame:
    """Labels for staged keys that the stored dictionary lacks, learned from its entries instead of asked of the model."""
    known = D.column_dictionary(_entries(spark, root), "raw_value")
    staged = read_table(spark, root, "event_staging").select(text_key("raw_value").alias("raw_value")).where("raw_value is not null")
    return predict_labels(staged.distinct().join(known, "raw_value", "left_anti"), known)


def upserted_dictionary(spark, root: str, folder: str | None = None) -> DataFrame:
    """The dictionary table under ``folder`` with the stored entries and the mappings of accepted replies upserted."""
    table = _dictionary(spark, root, folder)
    buckets = table.upsert(D.reply_versions(R.accepted_mappings(_replies(spark, root))))
    print(f"dictionary: {buckets} buckets updated in {table.folder}")
    return table.read().select(*D.PAIR, "labels", "source", "updated_at")


def _dictionary(spark, root: str, folder: str | None) -> KeyedTable:
    """The dictionary table under ``folder``, by default a new one, holding the stored entries."""
    table = D.dictionary_table(spark, folder or scratch_path(spark, "dictionary"))
    table.upsert(D.entry_versions(_entries(spark, root)))
    return table


def reconciled_dictionary(spark, root: str) -> DataFrame:
    """The merged stored dictionary with one spelling for each category, written for later runs."""
    return written(D.reconcile_labels(D.merge_mappings(_entries(spark, root))), "reconciled-dictionary")


# Events ---------------------------------------------------------------------------------------


def event_records(spark, folder: str, events_per_bucket: int = 1_000_000) -> KeyedTable:
    """The current labelled record of each event; of equally late deliveries the greatest value counts."""
    schema = "source_event_id long, raw_value string, received_at timestamp_ntz, labels array<string>"
    return KeyedTable(spark, folder, schema, ["source_event_id"], ["received_at", "raw_value"], ranges(events_per_bucket))


def apply_deliveries(table: KeyedTable, events: DataFrame, dictionary: DataFrame) -> int:
    """Label delivered events by a (raw_value, labels) dictionary and merge them into the table, whatever their order."""
    keyed = events.select("source_event_id", "raw_value", "received_at", text_key("raw_value").alias("_key"))
    entries = dictionary.select(F.col("raw_value").alias("_lookup"), "labels")
    joined = lookup_join(keyed, "_key", entries, "_lookup", hot=find_hot_keys(keyed, "_key"))
    return table.upsert(joined.withColumn("labels", F.coalesce("labels", F.array().cast("array<string>"))))


def current_event_records(spark, root: str, folder: str | None = None) -> DataFrame:
    """One current labelled record per staged event, kept in the table under ``folder`` (by default a new one)."""
    table = event_records(spark, folder or scratch_path(spark, "event-records"))
    dictionary = D.column_dictionary(_entries(spark, root), "raw_value")
    buckets = apply_deliveries(table, read_table(spark, root, "event_staging"), dictionary)
    print(f"event records: {buckets} buckets updated in {table.folder}")
    return table.read()


def relabelled_events(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Events whose labels differ from those known when their newest delivery came in.

    ``entries`` are dictionary entries of one column. A value has an entry for each run that
    labelled it, so its versions fit in one row. Labels that changed and changed back give no row.
    """
    newest = F.max_by(F.struct("raw_value", "received_at"), F.struct("received_at", "raw_value")).alias("_newest")
    current = events.groupBy("source_event_id").agg(newest).select("source_event_id", "_newest.*")
    keyed = materialize(current.withColumn("_key", text_key("raw_value")))
    version = F.struct("labelled_at", "batch_index", "entry_id", "labels")
    versions = entries.groupBy(F.col("raw_value").alias("_lookup")).agg(F.array_sort(F.collect_list(version)).alias("_versions"))
    joined = lookup_join(keyed, "_key", versions, "_lookup", hot=find_hot_keys(keyed, "_key"))

    def latest(found: Column) -> Column:
        return F.coalesce(F.try_element_at(found, F.lit(-1))["labels"], F.array().cast("array<string>"))

    then = F.filter("_versions", lambda v: v["labelled_at"] <= F.col("received_at"))
    both = joined.select("source_event_id", "raw_value", latest(then).alias("delivered_labels"), latest(F.col("_versions")).alias("current_labels"))
    return both.where("delivered_labels <> current_labels")


def resent_relabelled_events(spark, root: str) -> DataFrame:
    """Staged events whose labels changed since they were delivered, posted again with their new labels."""
    entries = _entries(spark, root).where("column_name = 'raw_value'")
    changed = materialize(relabelled_events(read_table(spark, root, "event_staging"), entries))
    columns = ["source_event_id", "raw_value", "current_labels"]
    totals = export_rows(changed, columns, base_url="http://localhost", transport=AcceptingTransport())
    print(f"relabelled events: {totals}")
    return changed


# Replies ------------------------------------------------------------------------------------


def reply_verdicts(spark, root: str) -> DataFrame:
    return R.validate_responses(_replies(spark, root))


def accepted_reply_mappings(spark, root: str) -> DataFrame:
    return R.accepted_mappings(_replies(spark, root)).drop("requested_values", "replied_at")


def values_left_out(spark, root: str) -> DataFrame:
    return R.missing_values(_replies(spark, root))


def values_not_requested(spark, root: str) -> DataFrame:
    return R.unrequested_values(_replies(spark, root))


def long_label_repairs(spark, root: str) -> DataFrame:
    return R.repair_long_labels(_replies(spark, root))


def fail_fast_batches(spark, root: str) -> DataFrame:
    return R.retry_batches(_replies(spark, root))


def best_effort_batches(spark, root: str) -> DataFrame:
    return R.collect_batch_errors(_replies(spark, root))


def failed_batch_reasons(spark, root: str) -> DataFrame:
    return R.column_report_errors(_replies(spark, root))


def outcomes_of_replies(spark, root: str) -> DataFrame:
    return R.reply_outcomes(_replies(spark, root))


def batches_to_request_again(spark, root: str) -> DataFrame:
    return R.resume_labelling_after_stop(_replies(spark, root))


def labelled_column_summary(spark, root: str) -> DataFrame:
    return R.column_summary(_replies(spark, root))


# Receipts -----------------------------------------------------------------------------------


def load_totals_per_run(spark, root: str) -> DataFrame:
    return RC.load_summary(_receipts(spark, root))


def load_outcomes(spark, root: str) -> DataFrame:
    return RC.load_with_retry(_receipts(spark, root))


def batches_to_send_again(spark, root: str) -> DataFrame:
    return RC.resume_load_after_stop(_receipts(spark, root))


def rejected_staged_records(spark, root: str) -> DataFrame:
    records = source_records(read_table(spark, root, "event_staging"), "source_event_id", "raw_value")
    return dead_letters(records, _receipts(spark, root))


def budget_per_label(spark, root: str) -> DataFrame:
    """Packages, budget and agencies per fiscal year and stored label of the package name.

    A package counts in full under each of its labels; those without any form
    one row per year with a null label.
    """
    packages = read_table(spark, root, "tender_packages").select("package_name", "fiscal_year", "budget", "agency_id")
    newest = F.struct("labelled_at", "batch_index", "entry_id")
    entries = read_table(spark, root, "label_dictionary").where("column_name = 'package_name'")
    entries = entries.groupBy(F.col("raw_value").alias("_value")).agg(F.max_by("labels", newest).alias("labels"))
    named = F.array_distinct(F.filter(F.transform("labels", lambda x: strip_ws(x)), lambda x: x != ""))
    # Packages are summed per name first: a name that many packages share meets its labels once.
    keyed = packages.withColumn("_key", strip_ws(F.col("package_name")))
    money = keyed.groupBy("_key", "fiscal_year").agg(F.count("*").alias("n"), F.sum("budget").alias("budget"), F.collect_set("agency_id").alias("ids"))
    labelled = money.join(entries, F.col("_key") == F.col("_value"), "left").select("fiscal_year", "n", "budget", "ids", F.explode_outer(named).alias("label"))
    totals = labelled.groupBy("fiscal_year", "label").agg(F.sum("n").alias("packages"), F.sum("budget").cast("decimal(28,2)").alias("total_budget"))
    agencies = labelled.select("fiscal_year", "label", F.explode("ids").alias("id")).groupBy("fiscal_year", "label").agg(F.count_distinct("id").alias("agencies"))
    same = F.col("t.fiscal_year").eqNullSafe(F.col("a.fiscal_year")) & F.col("t.label").eqNullSafe(F.col("a.label"))
    return totals.alias("t").join(agencies.alias("a"), same, "left").select("t.*", F.coalesce("agencies", F.lit(0)).cast("bigint").alias("agencies"))
