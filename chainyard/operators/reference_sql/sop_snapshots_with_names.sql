-- Sales and operations plan rows with product names, plans for parts left out (DuckDB).
WITH s AS (
    SELECT event_id AS source_event_id,
           CAST(json_extract_string(payload, '$.plan_date') AS DATE) AS plan_date,
           json_extract_string(payload, '$.scenario') AS scenario,
           json_extract_string(payload, '$.product_id') AS product_id,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.demand_forecast_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS demand_forecast_qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.supply_plan_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS supply_plan_qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.inventory_plan_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS inventory_plan_qty,
           (timestamp AT TIME ZONE 'UTC') AS event_timestamp
    FROM event_log
    WHERE event_type = 'SOPSnapshotCreated'
)
SELECT s.source_event_id, s.plan_date, s.scenario, s.product_id, p.name AS product_name,
       s.demand_forecast_qty, s.supply_plan_qty, s.inventory_plan_qty, s.event_timestamp
FROM s
LEFT JOIN product_master p ON p.product_id = s.product_id
WHERE s.product_id IS NULL OR NOT starts_with(s.product_id, 'P-')
