"""Load receipts: one row per attempt to deliver a batch of rows to a sink.

A batch is (run_id, batch_index). Its outcome is decided by its highest
attempt; an attempt with a 2xx status loaded the batch, whatever ids it
rejected, and rejected ids are never retried. Rows logged twice are copies
and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = ["run_id", "batch_index"]


def is_success(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def batch_outcomes(receipts: DataFrame) -> DataFrame:
    """Per batch: attempts, receipts, the last receipt (``_last``) and whether any attempt loaded it (``_loaded``).

    Every aggregate ignores copies of a receipt, so no separate step drops them,
    and the same aggregation serves a table and a stream. A batch has a few
    receipts, which bounds the sets.
    """
    latest = F.struct("attempt", "receipt_id")
    sink = F.when(F.col("sink_type") == "httpapi", F.lit("http")).otherwise(F.col("sink_type"))
    return receipts.groupBy(*BATCH).agg(
        F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
        F.size(F.collect_set(latest)).cast("bigint").alias("receipts"),
        F.min(sink).alias("sink_type"),
        F.max(is_success(F.col("status_code")).cast("int")).alias("_loaded"),
        F.max_by(F.struct("status_code", "error_message", "rows_sent", "failed_ids"), latest).alias("_last"),
    )


def load_with_retry(receipts: DataFrame, max_retries: int = 3) -> DataFrame:
    """Per batch: attempts, outcome (loaded, failed or incomplete) and the last error when not loaded."""
    per_batch = batch_outcomes(receipts)
    loaded = F.col("_loaded") == 1
    outcome = (
        F.when(loaded, F.lit("loaded"))
        .when(F.col("attempts") >= max_retries + 1, F.lit("failed"))
        .otherwise(F.lit("incomplete"))
    )
    return per_batch.select(
        *BATCH,
        "attempts",
        outcome.alias("outcome"),
        F.when(~loaded, F.col("_last.error_message")).alias("last_error_message"),
    )


def resume_load_after_stop(receipts: DataFrame) -> DataFrame:
    """Batches that no attempt loaded, with the status and error of the highest attempt."""
    per_batch = batch_outcomes(receipts).where(F.col("_loaded") == 0)
    return per_batch.select(
        *BATCH,
        "attempts",
        F.col("_last.status_code").alias("last_status_code"),
        F.col("_last.error_message").alias("last_error_message"),
    )


def counted_rows(outcomes: DataFrame) -> DataFrame:
    """Per batch of ``batch_outcomes``: its rows, its failed rows, its receipts and its sink.

    A 2xx outcome fails all rows when its failed ids hold ``batch``, else its
    distinct failed ids (at most the rows sent); any other outcome fails every row.
    """
    last = F.col("_last")
    named = F.when(F.array_contains(last["failed_ids"], "batch"), last["rows_sent"]).otherwise(
        F.least(F.array_size(F.array_distinct(last["failed_ids"])), last["rows_sent"])
    )
    failed = F.when(is_success(last["status_code"]), named).otherwise(last["rows_sent"])
    return outcomes.select(
        *BATCH, "sink_type", last["rows_sent"].cast("bigint").alias("total"), failed.cast("bigint").alias("failed"), "receipts"
    )


def run_totals(batches: DataFrame) -> DataFrame:
    """Per run: sink type, total, loaded and failed rows, failed batches and attempts, from ``counted_rows``."""
    totals = batches.groupBy("run_id").agg(
        F.min("sink_type").alias("sink_type"),
        F.sum("total").alias("total_records"),
        F.sum("failed").alias("failed_records"),
        F.sum((F.col("failed") > 0).cast("int")).cast("bigint").alias("failed_batches"),
        F.sum("receipts").cast("bigint").alias("attempts"),
    )
    loaded = (F.col("total_records") - F.col("failed_records")).alias("loaded_records")
    return totals.select("run_id", "sink_type", "total_records", loaded, "failed_records", "failed_batches", "attempts")


def load_summary(receipts: DataFrame) -> DataFrame:
    """Load totals per run. Failed rows are counted as rows, so total = loaded + failed."""
    return run_totals(counted_rows(batch_outcomes(receipts)))
