"""Row enrichment: every source row plus the labels of its stripped values.

Plan: one scan of the target columns builds the distinct keys and their row
counts (partial aggregation absorbs hot values); the keys are labelled once
each; the per-column dictionaries are joined back to the full rows with a
skew-safe lookup join whose hot keys come from the same key counts. A batch
that still fails after its tries aborts the job before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.text import label_text, text_key
from lumbung.labeling.model import StandInLabeller
from lumbung.labeling.runner import FAIL_FAST, Labelling, label_keys
from lumbung.operators.columns import resolve_value_column
from lumbung.operators.joins import hot_from_counts, lookup_join
from lumbung.operators.values import distinct_keys
from lumbung.session import materialize, scratch_path, written
from lumbung.sinks.files import write_dry_run, write_jsonl
from lumbung.sinks.http import AcceptingTransport, batch_bodies, load_batches, load_totals, payload, post_batches
from lumbung.sources.tables import quoted, read_table, require_columns

SUFFIX = "_categorized"


@dataclass
class Enriched:
    rows: DataFrame
    labelling: Labelling
    key_counts: DataFrame  # column_name, raw_value, rows


def append_label_text(
    rows: DataFrame,
    targets: Sequence[str],
    dictionary: DataFrame,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``<target>_categorized`` label text per target; '[]' for null or unmapped keys.

    ``dictionary`` holds (column_name, raw_value, labels). The source columns
    stay untouched; a column already named ``<target>_categorized`` is replaced in its place.
    """
    fields = {f.name: f.dataType for f in rows.schema.fields}
    out = rows
    for target in targets:
        name = target + SUFFIX
        order = out.columns if name in out.columns else [*out.columns, name]
        out = out.drop(name)
        entries = dictionary.where(F.col("column_name") == target).select(
            F.col("raw_value").alias("_lookup"), label_text("labels").alias("_label_text")
        )
        keyed = out.withColumn("_key", text_key(quoted(target), fields[target]))
        hot = (
            hot_from_counts(key_counts, target).withColumnRenamed("raw_value", "_key")
            if key_counts is not None
            else None
        )
        joined = lookup_join(keyed, "_key", entries, "_lookup", how="left", hot=hot)
        out = joined.withColumn(name, F.coalesce(F.col("_label_text"), F.lit("[]"))).select(*map(quoted, order))
    return out


def enrich_rows(
    df: DataFrame,
    targets: Sequence[str],
    id_column: str,
    labeller=None,
    batch_size: int = 100,
    policy: str = FAIL_FAST,
    **label_options,
) -> Enriched:
    """Label each distinct key of every target once and append the label text to every row.

    Missing target or id columns fail before any work, naming them.
    """
    require_columns(df, [*targets, id_column])
    key_counts = materialize(distinct_keys(df, targets))
    labelling = label_keys(
        key_counts.select("column_name", "raw_value"),
        labeller or StandInLabeller(),
        batch_size=batch_size,
        policy=policy,
        **label_options,
    )
    rows = append_label_text(df, targets, labelling.dictionary, key_counts)
    return Enriched(rows=rows, labelling=labelling, key_counts=key_counts)


def enrich_rows_to_jsonl(df: DataFrame, targets: Sequence[str], id_column: str, path: str, **options) -> dict:
    """Enrich the rows and write them as JSON Lines, replacing earlier output; return the counts."""
    enriched = enrich_rows(df, targets, id_column, **options)
    source_rows = df.count()
    written = write_jsonl(enriched.rows, path, "overwrite")
    return {"source_rows": source_rows, "output_rows": written, "loaded_rows": written}


def enrich_rows_dry_run(
    df: DataFrame,
    targets: Sequence[str],
    id_column: str,
    path: str,
    flow: str = "categorize_to_api",
    preview_rows: int = 10,
    **options,
) -> DataFrame:
    """Enrich without touching the target: save rows and summary to ``path``, return the summary row.

    The labeller is still called. The summary counts source and output rows,
    the target columns in request order and the distinct keys labelled.
    """
    enriched = enrich_rows(df, targets, id_column, **options)
    spark = df.sparkSession
    counts = enriched.key_counts.agg(F.count(F.lit(1)).alias("labelled_values")).first()
    source_rows = df.count()
    summary = {
        "flow": flow,
        "source_rows": source_rows,
        "categorized_columns": list(targets),
        "labelled_values": int(counts["labelled_values"]),
        "sent_rows": 0,
    }
    saved = write_dry_run(enriched.rows, path, summary, preview_rows)
    return spark.createDataFrame(
        [(flow, source_rows, saved["saved_rows"], list(targets), summary["labelled_values"], 0)],
        "flow string, source_rows bigint, output_rows bigint, categorized_columns array<string>, "
        "labelled_values bigint, sent_rows bigint",
    )


# Jobs over a folder of tables ------------------------------------------------------------


def deliver_enriched(spark, df: DataFrame, targets: Sequence[str], id_column: str, name: str) -> DataFrame:
    """Enrich, write the rows as JSON Lines to a fresh folder and print the counts; returns the rows.

    Labels are final before the first row is written, so a failed batch leaves no output.
    The labels are joined to the rows once; both outputs come from the written result.
    """
    rows = written(enrich_rows(df, targets, id_column).rows, name)
    path = scratch_path(spark, f"{name}-lines")
    loaded = write_jsonl(rows, path, "overwrite")
    print(f"{name}: {df.count()} source rows, {rows.count()} output rows, {loaded} loaded into {path}")
    return rows


def post_enriched_rows(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    base_url: str,
    target: str | None = None,
    batch_size: int = 10,
    labeller=None,
    **post_options,
) -> tuple[DataFrame, dict]:
    """Label one column of ``df`` and post the chosen columns with it to the dataset API, in order of ``id_column``.

    Without ``target``, the value column that ``resolve_value_column`` finds is labelled. It
    joins the output columns, followed by its labels. Missing columns and failing labels stop
    the run before any post; a batch that still fails after its retries stops the load.
    Returns one row per source row (its id, load_batch and the JSON object posted for it) and the counts.
    """
    require_columns(df, [*columns, id_column, *([target] if target else [])])
    target = target or resolve_value_column(df, "rows", id_column)[0]
    sent = list(dict.fromkeys([*columns, target]))
    source = df.select(*map(quoted, dict.fromkeys([id_column, *sent])))
    rows = written(enrich_rows(source, [target], id_column, labeller).rows, "enriched-rows")
    sent = [*(c for c in sent if c != target + SUFFIX), target + SUFFIX]
    batched = load_batches(rows, [quoted(id_column)], batch_size)
    receipts = post_batches(batch_bodies(batched, sent, id_column=id_column), base_url, **post_options)
    counts = {"target": target, "source_rows": df.count(), "output_rows": rows.count(), **load_totals(receipts).first().asDict()}
    posted = batched.select(quoted(id_column), F.col("batch_index").alias("load_batch"), payload(batched, sent).alias("payload"))
    return posted, counts


def post_enriched_packages(spark, root: str) -> DataFrame:
    """Tender packages posted with labels of the text column that is found for them."""
    packages = read_table(spark, root, "tender_packages")
    columns = ["package_id", "package_name", "budget", "announced_at", "location"]
    posted, counts = post_enriched_rows(packages, columns, "package_id", "http://localhost", transport=AcceptingTransport())
    print(f"tender packages: {counts}")
    return posted


def enrich_packages(spark, root: str) -> DataFrame:
    """Every tender package with labels of its package name (stand-in labeller, batch 100)."""
    packages = read_table(spark, root, "tender_packages")
    return deliver_enriched(spark, packages, ["package_name"], "package_id", "enriched-packages")


def enrich_staged_events(spark, root: str) -> DataFrame:
    """Every staged event with labels of its raw value; the hot value is salted in the join."""
    events = read_table(spark, root, "event_staging")
    return deliver_enriched(spark, events, ["raw_value"], "source_event_id", "enriched-events")


def enrich_planned_packages(spark, root: str) -> DataFrame:
    """Every planned package with labels of its name, status and procurement method."""
    plans = read_table(spark, root, "package_plans")
    targets = ["package_name", "status", "procurement_method"]
    return deliver_enriched(spark, plans, targets, "plan_code", "enriched-plans")


def enrich_packages_dry_run(spark, root: str) -> DataFrame:
    """Dry run of the package enrichment: rows and summary saved to a fresh scratch folder."""
    packages = read_table(spark, root, "tender_packages")
    return enrich_rows_dry_run(packages, ["package_name"], "package_id", scratch_path(spark, "enrich-dry-run"))
