-- One row per purchase order with part and supplier names and summed receipts; the
-- receipt time is the latest receipt event time (DuckDB).
WITH po AS (
    SELECT lower(json_extract_string(payload, '$.purchase_order_id')) AS purchase_order_id,
           json_extract_string(payload, '$.part_id') AS part_id,
           json_extract_string(payload, '$.supplier_id') AS supplier_id,
           json_extract_string(payload, '$.supplier_country') AS supplier_country,
           (timestamp AT TIME ZONE 'UTC') AS order_date,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.unit_cost') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS unit_cost,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.total_cost') AS DECIMAL(38, 18)), 2) AS DECIMAL(14, 2)) AS total_cost,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.lead_time_hours') AS DECIMAL(38, 18)), 0) AS INTEGER) AS lead_time_hours,
           TRY_CAST(json_extract_string(payload, '$.eta') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS eta,
           TRY_CAST(json_extract_string(payload, '$.is_reorder') AS BOOLEAN) AS is_reorder
    FROM event_log
    WHERE event_type = 'PurchaseOrderCreated'
), rec AS (
    SELECT lower(json_extract_string(payload, '$.purchase_order_id')) AS purchase_order_id,
           sum(CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_received') AS DECIMAL(38, 18)), 0) AS INTEGER)) AS qty_received,
           sum(coalesce(CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_rejected') AS DECIMAL(38, 18)), 0) AS INTEGER), 0)) AS qty_rejected,
           max(timestamp AT TIME ZONE 'UTC') AS actual_receipt_time
    FROM event_log
    WHERE event_type = 'PurchaseOrderReceived'
    GROUP BY 1
)
SELECT po.purchase_order_id, po.part_id, pm.name AS part_name, po.supplier_id, s.name AS supplier_name,
       coalesce(po.supplier_country, s.country) AS supplier_country,
       po.order_date, po.qty, po.unit_cost, po.total_cost, po.lead_time_hours, po.eta, po.is_reorder,
       CAST(coalesce(r.qty_received, 0) AS INTEGER) AS qty_received,
       CAST(coalesce(r.qty_rejected, 0) AS INTEGER) AS qty_rejected,
       r.actual_receipt_time
FROM po
LEFT JOIN part_master pm ON pm.part_id = po.part_id
LEFT JOIN supplier_master s ON s.id = po.supplier_id
LEFT JOIN rec r ON r.purchase_order_id = po.purchase_order_id
