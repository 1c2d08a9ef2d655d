-- Load batches that no attempt loaded, with the status and error of their highest attempt.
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
SELECT run_id, batch_index, attempts, status_code AS last_status_code, error_message AS last_error_message
FROM ranked
WHERE rn = 1 AND NOT loaded
