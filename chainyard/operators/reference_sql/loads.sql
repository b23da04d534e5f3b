-- Every LoadCreated event as a typed load row; order_ids keeps the payload's
-- list in order, lower-cased, and is empty when the list is missing (DuckDB).
SELECT lower(json_extract_string(payload, '$.load_id')) AS load_id,
       lower(json_extract_string(payload, '$.order_id')) AS order_id,
       COALESCE(list_transform(CAST(json_extract(payload, '$.order_ids') AS VARCHAR[]), lambda x: lower(x)), []) AS order_ids,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.route_id') AS route_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.weight_lbs') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS weight_lbs,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.pieces') AS DECIMAL(38, 18)), 0) AS INTEGER) AS pieces,
       json_extract_string(payload, '$.load_status') AS load_status,
       (CAST(json_extract_string(payload, '$.scheduled_pickup') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS scheduled_pickup,
       (CAST(json_extract_string(payload, '$.scheduled_delivery') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS scheduled_delivery,
       (CAST(json_extract_string(payload, '$.actual_delivery') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS actual_delivery,
       (CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.distance_miles') AS DECIMAL(38, 18)), 0) AS INTEGER) AS distance_miles,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'LoadCreated'
