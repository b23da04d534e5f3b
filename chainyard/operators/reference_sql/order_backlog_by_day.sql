-- Open orders, units and amount per product at the end of every day, from the span of days that
-- each order was open with the same quantity (DuckDB).
WITH orders AS (
    SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id, json_extract_string(payload, '$.product_id') AS product_id,
           CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS placed,
           coalesce(round(CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 9))), 0) AS qty,
           coalesce(round(CAST(json_extract_string(payload, '$.unit_price') AS DECIMAL(38, 9)), 2), 0) AS price
    FROM event_log WHERE event_type = 'SalesOrderCreated'
), shipped AS (
    SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
           round(CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 9))) AS qty
    FROM event_log WHERE event_type = 'ShipmentCreated'
), steps AS (
    SELECT order_id, greatest(day, placed) AS day, sum(coalesce(shipped.qty, 0)) AS sent FROM shipped JOIN orders USING (order_id) GROUP BY ALL
    UNION ALL SELECT order_id, placed, 0 FROM orders
), spans AS (
    SELECT order_id, day, sum(sum(sent)) OVER w AS sent, lead(day) OVER w AS until
    FROM steps GROUP BY order_id, day WINDOW w AS (PARTITION BY order_id ORDER BY day)
), days AS (
    SELECT product_id, CAST(unnest(range(min(placed), (SELECT max(timestamp) AT TIME ZONE 'UTC' FROM event_log), INTERVAL 1 DAY)) AS DATE) AS day
    FROM orders GROUP BY product_id
), held AS (
    SELECT coalesce(product_id, '') AS product, s.day, s.until, price, greatest(0, qty - sent) AS qty FROM spans s JOIN orders USING (order_id)
)
SELECT product_id, d.day, count(*) FILTER (h.qty > 0) AS open_orders, CAST(coalesce(sum(h.qty), 0) AS BIGINT) AS open_qty,
       CAST(coalesce(sum(h.qty * price), 0) AS DECIMAL(14, 2)) AS open_amount
FROM days d
LEFT JOIN held h ON h.product = coalesce(d.product_id, '') AND h.day <= d.day AND (h.until IS NULL OR d.day < h.until)
GROUP BY ALL
