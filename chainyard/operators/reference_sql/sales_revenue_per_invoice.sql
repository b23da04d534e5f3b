-- One row per invoice whose order exists, with customer, product and payment summary (DuckDB).
WITH inv AS (
    SELECT lower(json_extract_string(payload, '$.invoice_id')) AS invoice_id,
           lower(json_extract_string(payload, '$.order_id')) AS order_id,
           json_extract_string(payload, '$.customer_id') AS customer_id,
           json_extract_string(payload, '$.product_id') AS product_id,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS amount,
           json_extract_string(payload, '$.currency') AS currency,
           TRY_CAST(json_extract_string(payload, '$.due_date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS due_date,
           (timestamp AT TIME ZONE 'UTC') AS invoice_date,
           event_id AS source_event_id
    FROM event_log
    WHERE event_type = 'InvoiceCreated'
), ord AS (
    SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
           (timestamp AT TIME ZONE 'UTC') AS order_date,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.unit_price') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS unit_price
    FROM event_log
    WHERE event_type = 'SalesOrderCreated'
), pay AS (
    SELECT lower(json_extract_string(payload, '$.invoice_id')) AS invoice_id,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS amount,
           TRY_CAST(json_extract_string(payload, '$.paid_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS paid_at,
           TRY_CAST(json_extract_string(payload, '$.on_time') AS BOOLEAN) AS on_time
    FROM event_log
    WHERE event_type = 'PaymentReceived'
), paid AS (
    SELECT invoice_id, sum(amount) AS amount_paid, max(paid_at) AS paid_at, bool_and(on_time) AS on_time_payment
    FROM pay
    WHERE invoice_id IN (SELECT invoice_id FROM inv)
    GROUP BY invoice_id
)
SELECT i.invoice_id, i.order_id, i.customer_id,
       c.company_name AS customer_name, c.segment AS customer_segment, c.region AS customer_region,
       i.product_id, p.name AS product_name, p.type AS product_type,
       o.order_date, i.invoice_date, i.due_date, pd.paid_at, i.qty, o.unit_price, i.amount,
       CAST(coalesce(pd.amount_paid, 0) AS DECIMAL(12, 2)) AS amount_paid,
       i.currency, pd.on_time_payment, i.source_event_id
FROM inv i
JOIN ord o ON o.order_id = i.order_id
LEFT JOIN customer_master c ON c.customer_id = i.customer_id
LEFT JOIN product_master p ON p.product_id = i.product_id
LEFT JOIN paid pd ON pd.invoice_id = i.invoice_id
