-- One row per load with route end facilities, product name and the on-time flag of
-- the load's delivery event with the lowest log id (DuckDB).
WITH loads AS (
    SELECT lower(json_extract_string(payload, '$.load_id')) AS load_id,
           lower(json_extract_string(payload, '$.order_id')) AS order_id,
           json_extract_string(payload, '$.route_id') AS route_id,
           json_extract_string(payload, '$.customer_id') AS customer_id,
           json_extract_string(payload, '$.product_id') AS product_id,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.distance_miles') AS DECIMAL(38, 18)), 0) AS INTEGER) AS distance_miles,
           json_extract_string(payload, '$.load_status') AS load_status,
           TRY_CAST(json_extract_string(payload, '$.scheduled_pickup') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS scheduled_pickup,
           TRY_CAST(json_extract_string(payload, '$.scheduled_delivery') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS scheduled_delivery,
           TRY_CAST(json_extract_string(payload, '$.actual_delivery') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS actual_delivery,
           TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
    FROM event_log
    WHERE event_type = 'LoadCreated'
), deliveries AS (
    SELECT lower(json_extract_string(payload, '$.load_id')) AS load_id,
           TRY_CAST(json_extract_string(payload, '$.on_time_flag') AS BOOLEAN) AS on_time_flag,
           row_number() OVER (PARTITION BY lower(json_extract_string(payload, '$.load_id')) ORDER BY event_id) AS rn
    FROM event_log
    WHERE event_type = 'DeliveryEvent' AND json_extract_string(payload, '$.event_type') = 'Delivery'
), routes AS (
    SELECT route_id, origin_facility_id, destination_facility_id
    FROM route_master
    WHERE list_name IN ('inbound', 'outbound')
)
SELECT l.load_id, l.order_id, l.route_id, r.origin_facility_id, r.destination_facility_id,
       l.customer_id, l.product_id, p.name AS product_name, l.qty, l.distance_miles, l.load_status,
       l.scheduled_pickup, l.scheduled_delivery, l.actual_delivery,
       d.on_time_flag AS delivery_on_time, l.created_at
FROM loads l
LEFT JOIN routes r ON r.route_id = l.route_id
LEFT JOIN product_master p ON p.product_id = l.product_id
LEFT JOIN deliveries d ON d.load_id = l.load_id AND d.rn = 1
