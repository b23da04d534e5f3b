-- One row per production job with its start, completion and latest status (DuckDB).
WITH jobs AS (
    SELECT lower(json_extract_string(payload, '$.job_id')) AS job_id,
           json_extract_string(payload, '$.product_id') AS product_id,
           json_extract_string(payload, '$.status') AS status,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_per_job') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_per_job,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.production_duration_hours') AS DECIMAL(38, 18)), 0) AS INTEGER) AS production_duration_hours
    FROM event_log
    WHERE event_type = 'ProductionJobCreated'
), starts AS (
    SELECT lower(json_extract_string(payload, '$.job_id')) AS job_id,
           json_extract_string(payload, '$.status') AS status,
           (timestamp AT TIME ZONE 'UTC') AS start_timestamp
    FROM event_log
    WHERE event_type = 'ProductionStarted'
), done AS (
    SELECT lower(json_extract_string(payload, '$.job_id')) AS job_id,
           json_extract_string(payload, '$.status') AS status,
           (timestamp AT TIME ZONE 'UTC') AS completion_timestamp,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_produced') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_produced,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.new_qty_on_hand') AS DECIMAL(38, 18)), 0) AS INTEGER) AS new_qty_on_hand
    FROM event_log
    WHERE event_type = 'ProductionCompleted'
)
SELECT j.job_id, j.product_id, p.name AS product_name,
       coalesce(d.status, s.status, j.status) AS status,
       j.qty_per_job, d.qty_produced, s.start_timestamp, d.completion_timestamp,
       j.production_duration_hours, d.new_qty_on_hand
FROM jobs j
LEFT JOIN product_master p ON p.product_id = j.product_id
LEFT JOIN starts s ON s.job_id = j.job_id
LEFT JOIN done d ON d.job_id = j.job_id
