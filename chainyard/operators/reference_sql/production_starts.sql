-- Every ProductionStarted event as a typed row; job ids may repeat (DuckDB).
SELECT lower(json_extract_string(payload, '$.job_id')) AS job_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       json_extract_string(payload, '$.status') AS status,
       (CAST(json_extract_string(payload, '$.expected_completion') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS expected_completion,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'ProductionStarted'
