-- Every PurchaseOrderCreated event as a typed purchase order row (DuckDB).
SELECT lower(json_extract_string(payload, '$.purchase_order_id')) AS purchase_order_id,
       json_extract_string(payload, '$.part_id') AS part_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
       json_extract_string(payload, '$.supplier_id') AS supplier_id,
       json_extract_string(payload, '$.supplier_country') AS supplier_country,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.lead_time_hours') AS DECIMAL(38, 18)), 0) AS INTEGER) AS lead_time_hours,
       (CAST(json_extract_string(payload, '$.eta') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS eta,
       CAST(json_extract_string(payload, '$.is_reorder') AS BOOLEAN) AS is_reorder,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.unit_cost') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS unit_cost,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.total_cost') AS DECIMAL(38, 18)), 2) AS DECIMAL(14, 2)) AS total_cost,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.base_cost') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS base_cost,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'PurchaseOrderCreated'
