-- Per run: rows sent, loaded and failed by the highest attempt of each batch, failed batches
-- and receipts; a receipt logged twice counts once.
WITH receipts AS (
    SELECT DISTINCT ON (receipt_id) * FROM load_receipts
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_index ORDER BY attempt DESC, receipt_id DESC) AS rn
    FROM receipts
),
per_batch AS (
    SELECT
        run_id,
        rows_sent AS total,
        CASE
            WHEN status_code BETWEEN 200 AND 299 THEN
                CASE WHEN list_contains(failed_ids, 'batch') THEN rows_sent
                     ELSE least(len(list_distinct(failed_ids)), rows_sent) END
            ELSE rows_sent
        END AS failed
    FROM ranked
    WHERE rn = 1
),
per_run AS (
    SELECT run_id, min(CASE WHEN sink_type = 'httpapi' THEN 'http' ELSE sink_type END) AS sink_type,
           count(*) AS attempts
    FROM receipts
    GROUP BY run_id
)
SELECT
    per_run.run_id,
    per_run.sink_type,
    sum(total)::BIGINT AS total_records,
    (sum(total) - sum(failed))::BIGINT AS loaded_records,
    sum(failed)::BIGINT AS failed_records,
    count(*) FILTER (WHERE failed > 0) AS failed_batches,
    per_run.attempts
FROM per_batch JOIN per_run ON per_run.run_id = per_batch.run_id
GROUP BY per_run.run_id, per_run.sink_type, per_run.attempts
