-- Every ProductionCompleted event as a typed row; job ids may repeat (DuckDB).
SELECT lower(json_extract_string(payload, '$.job_id')) AS job_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       json_extract_string(payload, '$.status') AS status,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_produced') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_produced,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.new_qty_on_hand') AS DECIMAL(38, 18)), 0) AS INTEGER) AS new_qty_on_hand,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'ProductionCompleted'
