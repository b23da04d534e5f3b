-- Every demand forecast snapshot with its product name (DuckDB).
WITH f AS (
    SELECT event_id AS source_event_id,
           json_extract_string(payload, '$.product_id') AS product_id,
           CAST(json_extract_string(payload, '$.snapshot_date') AS DATE) AS snapshot_date,
           CAST(json_extract_string(payload, '$.forecast_date') AS DATE) AS forecast_date,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.horizon_days') AS DECIMAL(38, 18)), 0) AS INTEGER) AS horizon_days,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.forecast_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS forecast_qty,
           (timestamp AT TIME ZONE 'UTC') AS event_timestamp
    FROM event_log
    WHERE event_type = 'DemandForecastCreated'
)
SELECT f.source_event_id, f.product_id, p.name AS product_name, f.snapshot_date, f.forecast_date,
       f.horizon_days, f.forecast_qty, f.event_timestamp
FROM f
LEFT JOIN product_master p ON p.product_id = f.product_id
