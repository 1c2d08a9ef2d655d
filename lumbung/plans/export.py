"""Exports without labelling: rows of a query or table to JSON Lines, CSV or the HTTP API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.json_values import row_json
from lumbung.operators.dictionary import column_dictionary
from lumbung.operators.joins import label_records, rejected_records
from lumbung.session import scratch_path, written
from lumbung.sinks.files import (
    read_csv_records,
    read_jsonl_lines,
    select_existing,
    write_csv_records,
    write_dead_letters,
    write_dry_run,
    write_jsonl,
)
from lumbung.sinks.http import (
    AcceptingTransport,
    batch_bodies,
    load_batches,
    load_totals,
    post_batches,
)
from lumbung.sources.tables import quoted, read_table, register_tables, require_columns, source_query, source_records

# Default columns of the ordered package export, in order.
ORDERED_EXPORT_COLUMNS = ["package_id", "package_name", "status", "budget", "announced_at", "tags", "location"]
STORED_MODEL = "labeler-large-v2"


def export_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    path: str | None = None,
    base_url: str | None = None,
    transport=None,
    order: Sequence[str] | None = None,
    batch_size: int = 10,
    **post_options,
) -> dict:
    """Deliver the chosen columns of every row to JSON Lines (``path``) or the HTTP API (``base_url``).

    A missing column fails before anything is written. Returns the total,
    loaded and failed row counts.
    """
    rows = select_existing(df, columns)
    if path is not None:
        written = write_jsonl(rows, path, "overwrite")
        return {"total_records": written, "loaded_records": written, "failed_records": 0}
    if base_url is None:
        raise ValueError("give a path or a base_url")
    batched = load_batches(rows, list(order or rows.columns[:1]), batch_size)
    receipts = post_batches(batch_bodies(batched, rows.columns), base_url, transport=transport, **post_options)
    return load_totals(receipts).first().asDict()


def export_table_ordered(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    base_url: str | None = None,
    transport=None,
    batch_size: int = 10,
    dry_run: bool = False,
    **post_options,
) -> tuple[DataFrame, dict]:
    """Ordered table scan to the API: payload rows and the run summary (row count, 3-row sample).

    Rows are ranked in ascending ``order_by`` (nulls last) and posted in
    batches of ``batch_size``; a dry run sends nothing.
    """
    require_columns(df, [*columns, order_by])
    scanned = df.select(*dict.fromkeys([*columns, order_by]))
    batched = load_batches(scanned, [quoted(order_by)], batch_size)
    payload = batched.select(
        "load_rank", "batch_index", row_json(batched, list(columns)).alias("payload")
    )
    first = payload.where("load_rank <= 3").orderBy("load_rank").collect()
    summary = {"row_count": df.count(), "sample": [r["payload"] for r in first]}
    if not dry_run and base_url is not None:
        receipts = post_batches(batch_bodies(batched, list(columns)), base_url, transport=transport, **post_options)
        summary.update(load_totals(receipts).first().asDict())
    return payload, summary


# Jobs over a folder of tables ------------------------------------------------------------


def export_packages(spark, root: str) -> DataFrame:
    """All package rows and columns, after writing them as JSON Lines to a scratch folder."""
    packages = read_table(spark, root, "tender_packages")
    export_rows(packages, None, path=scratch_path(spark, "export"))
    return packages


def export_packages_ordered(spark, root: str) -> DataFrame:
    """Package rows in package_id order as API payloads in batches of 10 (accepting transport)."""
    packages = read_table(spark, root, "tender_packages")
    payload, _ = export_table_ordered(
        packages, ORDERED_EXPORT_COLUMNS, "package_id", base_url="http://dataset.invalid",
        transport=AcceptingTransport(), retry_delay=0,
    )
    return payload


def dry_run_packages(spark, root: str, source_row_limit: int | None = None, preview_row_limit: int = 10) -> DataFrame:
    """Dry run of the package export: all rows and a summary saved to a scratch folder."""
    packages = read_table(spark, root, "tender_packages")
    rows = packages if source_row_limit is None else packages.orderBy("package_id").limit(source_row_limit)
    total = rows.count()
    summary = {
        "flow": "raw_to_api",
        "source_row_limit": source_row_limit,
        "preview_row_limit": preview_row_limit,
        "total_rows": total,
        "preview_rows": min(preview_row_limit, total),
        "categorized_columns": [],
        "sent_rows": 0,
    }
    write_dry_run(rows, scratch_path(spark, "dry-run"), summary, preview_row_limit)
    return spark.createDataFrame(
        [tuple(summary.values())],
        "flow string, source_row_limit int, preview_row_limit int, total_rows bigint, preview_rows bigint, "
        "categorized_columns array<string>, sent_rows bigint",
    )


def export_query(spark, query: str, columns: Sequence[str], path: str, preview_rows: int = 10) -> tuple[DataFrame, dict]:
    """Write the chosen columns of a source query as JSON Lines, replacing earlier output.

    A blank query, one without rows to return or a missing column fails before any write.
    Returns the delivered rows and the report: source and projected rows, a preview
    of ``preview_rows`` rows, and the sink's totals. Nothing but the preview is shortened.
    """
    source = source_query(spark, query)
    rows = written(select_existing(source, columns), "query-rows")
    totals = export_rows(rows, path=path)
    preview = [r["line"] for r in read_jsonl_lines(spark, path).limit(preview_rows).collect()]
    return rows, {"source_rows": source.count(), "projected_rows": rows.count(), "preview": preview, "sink_type": "jsonl", **totals}


def export_packages_with_agencies(spark, root: str) -> DataFrame:
    """Chosen columns of every package with the name of its agency, exported from one query over two tables."""
    register_tables(spark, root, ["tender_packages", "agency_export"])
    query = """
        select p.*, a.nama_satker as agency_name
        from tender_packages p left join agency_export a on p.agency_id = a.agency_id
    """
    columns = ["package_id", "package_name", "status", "budget", "agency_name"]
    rows, report = export_query(spark, query, columns, scratch_path(spark, "query-lines"))
    print(f"packages with agencies: {report}")
    return rows


def package_lines_jsonl(spark, root: str) -> DataFrame:
    """Package rows written as JSON Lines (overwrite) and read back as lines."""
    path = scratch_path(spark, "jsonl")
    write_jsonl(read_table(spark, root, "tender_packages"), path, "overwrite")
    return read_jsonl_lines(spark, path)


def stored_labelled_records(spark, root: str) -> DataFrame:
    entries = read_table(spark, root, "label_dictionary")
    records = source_records(read_table(spark, root, "event_staging"), "source_event_id", "raw_value")
    return label_records(records, column_dictionary(entries, "raw_value"), STORED_MODEL)


def records_csv(spark, root: str) -> DataFrame:
    """Stored-dictionary records written as CSV and read back as text fields."""
    path = scratch_path(spark, "csv")
    write_csv_records(stored_labelled_records(spark, root), path)
    return read_csv_records(spark, path)


def agency_http_bodies(spark, root: str) -> DataFrame:
    """Agency rows in agency_id order as request bodies of 10 rows, posted through an accepting transport."""
    agencies = read_table(spark, root, "agency_export")
    batched = load_batches(agencies, ["agency_id"], 10)
    bodies = batch_bodies(batched, agencies.columns)
    post_batches(bodies, "http://dataset.invalid", transport=AcceptingTransport(), retry_delay=0)
    return bodies.select(F.col("batch_index").cast("int").alias("batch_index"), "row_count", "body")


def dead_letter_records(spark, root: str) -> DataFrame:
    """Stored-dictionary records whose ids receipts reject, written to a dead-letter folder when any."""
    receipts = read_table(spark, root, "load_receipts")
    dead = rejected_records(stored_labelled_records(spark, root), receipts).drop("categorized_at")
    write_dead_letters(dead, scratch_path(spark, "dead-letters"))
    return dead
