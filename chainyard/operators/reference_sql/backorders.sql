-- Every BackorderCreated event as a typed backorder row (DuckDB).
SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       (timestamp AT TIME ZONE 'UTC') AS backorder_timestamp,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_backordered') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_backordered,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.original_order_qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS original_order_qty,
       json_extract_string(payload, '$.reason') AS reason,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'BackorderCreated'
