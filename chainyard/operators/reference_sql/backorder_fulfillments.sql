-- Every BackorderFulfilled event as a typed fulfillment row (DuckDB).
SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_shipped') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_shipped,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_still_pending') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_still_pending,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.original_order_qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS original_order_qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.remaining_stock') AS DECIMAL(38, 18)), 0) AS INTEGER) AS remaining_stock,
       json_extract_string(payload, '$.allocation_source') AS allocation_source,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.unit_price') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS unit_price,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS amount,
       lower(json_extract_string(payload, '$.allocated_from_production_job_id')) AS allocated_from_production_job_id,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'BackorderFulfilled'
