-- Stock, open purchase quantity and shortfall of every part (DuckDB).
WITH readings AS (
    SELECT json_extract_string(payload, '$.part_id') AS part_id, timestamp AS t, event_id,
           CAST(json_extract_string(payload, CASE event_type WHEN 'ReorderTriggered' THEN '$.qty_on_hand' ELSE '$.new_qty_on_hand' END) AS DECIMAL(38, 9)) AS qty
    FROM event_log WHERE event_type IN ('ReorderTriggered', 'PurchaseOrderReceived')
), latest AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY t DESC, event_id DESC) = 1
), open_orders AS (
    SELECT json_extract_string(o.payload, '$.part_id') AS part_id,
           greatest(0, round(coalesce(CAST(json_extract_string(o.payload, '$.qty') AS DECIMAL(38, 9)), 0)) - coalesce((
               SELECT sum(round(CAST(json_extract_string(r.payload, '$.qty_received') AS DECIMAL(38, 9))))
               FROM event_log r
               WHERE r.event_type = 'PurchaseOrderReceived'
                 AND lower(json_extract_string(r.payload, '$.purchase_order_id')) = lower(json_extract_string(o.payload, '$.purchase_order_id'))
           ), 0)) AS qty
    FROM event_log o WHERE o.event_type = 'PurchaseOrderCreated'
), position AS (
    SELECT p.part_id, p.name, CAST(coalesce(i.reorder_point, 0) AS INTEGER) AS reorder_point,
           CAST(coalesce(i.safety_stock, 0) AS INTEGER) AS safety_stock,
           CAST(CASE WHEN l.part_id IS NULL THEN i.qty_on_hand ELSE round(l.qty) END AS INTEGER) AS qty_on_hand,
           l.t AT TIME ZONE 'UTC' AS reading_time,
           CAST(coalesce((SELECT sum(qty) FROM open_orders o WHERE o.part_id = p.part_id), 0) AS BIGINT) AS on_order_qty
    FROM part_master p LEFT JOIN inventory_master i ON i.item_id = p.part_id LEFT JOIN latest l ON l.part_id = p.part_id
)
SELECT *, CASE WHEN qty_on_hand IS NOT NULL THEN greatest(0, reorder_point - qty_on_hand - on_order_qty) END AS shortfall_qty
FROM position
