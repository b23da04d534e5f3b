-- Every ReorderTriggered event as a typed reorder row (DuckDB).
SELECT json_extract_string(payload, '$.part_id') AS part_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_on_hand') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_on_hand,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.reorder_point') AS DECIMAL(38, 18)), 0) AS INTEGER) AS reorder_point,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.net_position') AS DECIMAL(38, 18)), 0) AS INTEGER) AS net_position,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.order_qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS order_qty,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'ReorderTriggered'
