-- Every ProductionJobCreated event as a typed production job row (DuckDB).
SELECT lower(json_extract_string(payload, '$.job_id')) AS job_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       json_extract_string(payload, '$.status') AS status,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.production_duration_hours') AS DECIMAL(38, 18)), 0) AS INTEGER) AS production_duration_hours,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_per_job') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_per_job,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'ProductionJobCreated'
