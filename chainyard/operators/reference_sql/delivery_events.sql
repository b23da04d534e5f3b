-- Every DeliveryEvent as a typed stop row; the payload's own event id and
-- kind are kept, the kind coded 'P' for Pickup and 'D' for Delivery (DuckDB).
SELECT lower(json_extract_string(payload, '$.event_id')) AS event_id,
       lower(json_extract_string(payload, '$.load_id')) AS load_id,
       CASE json_extract_string(payload, '$.event_type') WHEN 'Pickup' THEN 'P' WHEN 'Delivery' THEN 'D' END AS event_type,
       json_extract_string(payload, '$.facility_id') AS facility_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp,
       (CAST(json_extract_string(payload, '$.scheduled_datetime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS scheduled_datetime,
       (CAST(json_extract_string(payload, '$.actual_datetime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS actual_datetime,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.detention_minutes') AS DECIMAL(38, 18)), 0) AS INTEGER) AS detention_minutes,
       CAST(json_extract_string(payload, '$.on_time_flag') AS BOOLEAN) AS on_time_flag,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'DeliveryEvent'
