-- One row per sales order with its backorder and summed shipments (DuckDB).
WITH ord AS (
    SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
           json_extract_string(payload, '$.customer_id') AS customer_id,
           json_extract_string(payload, '$.product_id') AS product_id,
           (timestamp AT TIME ZONE 'UTC') AS order_date,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS order_qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.unit_price') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS unit_price,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.line_total') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS line_total
    FROM event_log
    WHERE event_type = 'SalesOrderCreated'
), back AS (
    SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_backordered') AS DECIMAL(38, 18)), 0) AS INTEGER) AS backorder_qty,
           (timestamp AT TIME ZONE 'UTC') AS backorder_timestamp
    FROM event_log
    WHERE event_type = 'BackorderCreated'
), ship AS (
    SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
           sum(CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER)) AS shipped_qty,
           min(timestamp AT TIME ZONE 'UTC') AS ship_date,
           sum(CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2))) AS fulfillment_amount
    FROM event_log
    WHERE event_type = 'ShipmentCreated'
    GROUP BY 1
)
SELECT o.order_id, o.customer_id, c.company_name AS customer_name, c.region AS customer_region,
       o.product_id, p.name AS product_name, o.order_date, o.order_qty, o.unit_price, o.line_total,
       b.backorder_qty, b.backorder_timestamp,
       CAST(coalesce(s.shipped_qty, 0) AS INTEGER) AS shipped_qty,
       s.ship_date,
       CAST(coalesce(s.fulfillment_amount, 0) AS DECIMAL(12, 2)) AS fulfillment_amount
FROM ord o
LEFT JOIN customer_master c ON c.customer_id = o.customer_id
LEFT JOIN product_master p ON p.product_id = o.product_id
LEFT JOIN back b ON b.order_id = o.order_id
LEFT JOIN ship s ON s.order_id = o.order_id
