-- Every DemandForecastCreated event as a forecast snapshot row (DuckDB).
SELECT CAST(json_extract_string(payload, '$.snapshot_date') AS DATE) AS snapshot_date,
       json_extract_string(payload, '$.product_id') AS product_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.forecast_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS forecast_qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.horizon_days') AS DECIMAL(38, 18)), 0) AS INTEGER) AS horizon_days,
       CAST(json_extract_string(payload, '$.forecast_date') AS DATE) AS forecast_date,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'DemandForecastCreated'
