-- The customer-month rows of June 2024 (DuckDB).
WITH orders AS (
    SELECT json_extract_string(payload, '$.customer_id') AS customer_id,
           (timestamp AT TIME ZONE 'UTC') AS order_date,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.line_total') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS line_total
    FROM event_log
    WHERE event_type = 'SalesOrderCreated'
), monthly AS (
    SELECT customer_id,
           CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           CAST(count(*) AS INTEGER) AS order_count,
           CAST(coalesce(sum(qty), 0) AS INTEGER) AS total_qty,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(14, 2)) AS total_amount
    FROM orders
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.customer_id, c.company_name AS customer_name, c.region AS customer_region,
       CAST(year(m.month_start) AS INTEGER) AS year, CAST(month(m.month_start) AS INTEGER) AS month,
       m.month_start, m.order_count, m.total_qty, m.total_amount
FROM monthly m
LEFT JOIN customer_master c ON c.customer_id = m.customer_id
WHERE year(m.month_start) = 2024 AND month(m.month_start) = 6
