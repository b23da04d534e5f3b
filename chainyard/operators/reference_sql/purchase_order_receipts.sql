-- Every PurchaseOrderReceived event as a receipt row; a missing rejected
-- quantity counts as 0 and a missing partial-shipment flag as false (DuckDB).
SELECT lower(json_extract_string(payload, '$.purchase_order_id')) AS purchase_order_id,
       json_extract_string(payload, '$.part_id') AS part_id,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_ordered') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_ordered,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_received') AS DECIMAL(38, 18)), 0) AS INTEGER) AS qty_received,
       COALESCE(CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty_rejected') AS DECIMAL(38, 18)), 0) AS INTEGER), 0) AS qty_rejected,
       json_extract_string(payload, '$.supplier_id') AS supplier_id,
       COALESCE(CAST(json_extract_string(payload, '$.was_partial_shipment') AS BOOLEAN), false) AS was_partial_shipment,
       CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.new_qty_on_hand') AS DECIMAL(38, 18)), 0) AS INTEGER) AS new_qty_on_hand,
       (CAST(json_extract_string(payload, '$.projected_eta') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS projected_eta,
       (CAST(json_extract_string(payload, '$.actual_receipt_time') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS actual_receipt_time,
       (timestamp AT TIME ZONE 'UTC') AS received_timestamp,
       event_id AS source_event_id
FROM event_log
WHERE event_type = 'PurchaseOrderReceived'
