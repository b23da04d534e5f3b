-- When each sales order was backordered, shipped, delivered, invoiced and paid (DuckDB).
WITH e AS (
    SELECT event_type, timestamp AT TIME ZONE 'UTC' AS t, payload, lower(json_extract_string(payload, '$.order_id')) AS order_id,
           lower(json_extract_string(payload, '$.invoice_id')) AS invoice_id, lower(json_extract_string(payload, '$.load_id')) AS load_id
    FROM event_log
)
SELECT o.order_id, json_extract_string(o.payload, '$.customer_id') AS customer_id,
       json_extract_string(o.payload, '$.product_id') AS product_id, o.t AS order_date,
       (SELECT min(t) FROM e WHERE event_type = 'BackorderCreated' AND e.order_id = o.order_id) AS backordered_at,
       (SELECT min(t) FROM e WHERE event_type IN ('ShipmentCreated', 'BackorderFulfilled') AND e.order_id = o.order_id) AS first_shipped_at,
       (SELECT max(CAST(json_extract_string(d.payload, '$.actual_datetime') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
        FROM e d JOIN (
            SELECT load_id, order_id AS named FROM e WHERE event_type = 'LoadCreated'
            UNION ALL
            SELECT load_id, lower(unnest(CAST(json_extract(payload, '$.order_ids') AS VARCHAR[]))) FROM e WHERE event_type = 'LoadCreated'
        ) l ON l.load_id = d.load_id
        WHERE d.event_type = 'DeliveryEvent' AND json_extract_string(d.payload, '$.event_type') = 'Delivery' AND l.named = o.order_id) AS delivered_at,
       (SELECT min(t) FROM e WHERE event_type = 'InvoiceCreated' AND e.order_id = o.order_id) AS invoiced_at,
       (SELECT max(CAST(json_extract_string(p.payload, '$.paid_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
        FROM e p JOIN e i ON i.invoice_id = p.invoice_id
        WHERE p.event_type = 'PaymentReceived' AND i.event_type = 'InvoiceCreated' AND i.order_id = o.order_id) AS last_paid_at
FROM e o WHERE o.event_type = 'SalesOrderCreated'
