"""Per-run load totals kept up to date from a stream of load receipts.

The totals of a run depend on the *highest* attempt of each of its batches, so
a new receipt may replace the outcome of a batch counted earlier. The stream
keeps one small state per batch, the same aggregate as the job over a whole
table, and stores the batches that changed in each micro-batch. A run with very
many batches is thus spread over all tasks. Its totals are the sum of the latest
outcome of each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumbung.operators.receipts import BATCH, batch_outcomes, counted_rows, run_totals

OUTCOME_SCHEMA = "run_id bigint, batch_index int, sink_type string, total bigint, failed bigint, receipts bigint"


def start_load_totals(receipts: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start the stream; the batches that micro-batch n changed go to ``sink/batch_id=<n>``.

    A micro-batch that runs again after a stop replaces its own folder.
    """
    # An empty part makes the folder readable before the first receipt arrives.
    receipts.sparkSession.createDataFrame([], OUTCOME_SCHEMA).write.mode("ignore").parquet(f"{sink}/batch_id=-1")

    def store(changed: DataFrame, batch_id: int) -> None:
        counted_rows(changed).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (
        batch_outcomes(receipts).writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def current_totals(stored: DataFrame) -> DataFrame:
    """Totals of each run from the stored outcomes: of every batch the latest one counts."""
    values = [c for c in stored.columns if c not in (*BATCH, "batch_id")]
    latest = stored.groupBy(*BATCH).agg(F.max_by(F.struct(*values), "batch_id").alias("_o"))
    return run_totals(latest.select(*BATCH, "_o.*"))
