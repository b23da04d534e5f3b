-- PaymentReceived events as typed payment rows, kept only when their
-- lower-cased invoice id is the id of an InvoiceCreated event of the log (DuckDB).
WITH invoices AS (
    SELECT DISTINCT lower(json_extract_string(payload, '$.invoice_id')) AS invoice_id
    FROM event_log
    WHERE event_type = 'InvoiceCreated'
)
SELECT lower(json_extract_string(payload, '$.invoice_id')) AS invoice_id,
       lower(json_extract_string(payload, '$.order_id')) AS order_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS amount,
       (CAST(json_extract_string(payload, '$.paid_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS paid_at,
       CAST(json_extract_string(payload, '$.on_time') AS BOOLEAN) AS on_time,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'PaymentReceived'
  AND lower(json_extract_string(payload, '$.invoice_id')) IN (SELECT invoice_id FROM invoices)
