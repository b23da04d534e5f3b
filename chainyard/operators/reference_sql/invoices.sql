-- Every InvoiceCreated event as a typed invoice row (DuckDB); the payload's own timestamp is dropped.
SELECT lower(json_extract_string(payload, '$.invoice_id')) AS invoice_id,
       lower(json_extract_string(payload, '$.order_id')) AS order_id,
       json_extract_string(payload, '$.customer_id') AS customer_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS amount,
       json_extract_string(payload, '$.currency') AS currency,
       (CAST(json_extract_string(payload, '$.due_date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS due_date,
       (timestamp AT TIME ZONE 'UTC') AS invoice_timestamp,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'InvoiceCreated'
