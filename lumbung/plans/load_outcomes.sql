-- Per load batch: distinct attempts, outcome under four tries, and the last error when not loaded.
WITH receipts AS (
    SELECT DISTINCT ON (receipt_id) * FROM load_receipts
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_id, batch_index ORDER BY attempt DESC, receipt_id DESC) AS rn,
           bool_or(coalesce(status_code BETWEEN 200 AND 299, false)) OVER (PARTITION BY run_id, batch_index) AS loaded,
           count(DISTINCT attempt) OVER (PARTITION BY run_id, batch_index) AS attempts
    FROM receipts
)
SELECT
    run_id,
    batch_index,
    attempts,
    CASE WHEN loaded THEN 'loaded' WHEN attempts >= 4 THEN 'failed' ELSE 'incomplete' END AS outcome,
    CASE WHEN NOT loaded THEN error_message END AS last_error_message
FROM ranked
WHERE rn = 1
