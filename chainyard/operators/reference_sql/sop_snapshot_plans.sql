-- SOPSnapshotCreated events as plan rows, without the plans for parts
-- (product ids starting with 'P-'); a missing product id is kept (DuckDB).
SELECT CAST(json_extract_string(payload, '$.plan_date') AS DATE) AS plan_date,
       json_extract_string(payload, '$.scenario') AS scenario,
       json_extract_string(payload, '$.product_id') AS product_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.demand_forecast_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS demand_forecast_qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.supply_plan_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS supply_plan_qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.inventory_plan_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS inventory_plan_qty,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'SOPSnapshotCreated'
  AND (json_extract_string(payload, '$.product_id') IS NULL OR NOT starts_with(json_extract_string(payload, '$.product_id'), 'P-'))
