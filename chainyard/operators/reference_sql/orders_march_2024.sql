-- Sales orders whose UTC order date lies in March 2024 (DuckDB).
SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       (timestamp AT TIME ZONE 'UTC') AS order_date,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.unit_price') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS unit_price,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.line_total') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS line_total,
       lower(json_extract_string(payload, '$.promo_id')) AS promo_id,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'SalesOrderCreated'
  AND CAST(timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
