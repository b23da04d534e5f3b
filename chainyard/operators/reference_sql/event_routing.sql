-- Staging table fed by each logged event's exact type, NULL for other types (DuckDB).
SELECT event_id, event_type,
       CASE event_type
           WHEN 'SalesOrderCreated' THEN 'stg_orders'
           WHEN 'BackorderCreated' THEN 'stg_backorders'
           WHEN 'LoadCreated' THEN 'stg_loads'
           WHEN 'DeliveryEvent' THEN 'stg_delivery_events'
           WHEN 'InvoiceCreated' THEN 'stg_invoices'
           WHEN 'DemandForecastCreated' THEN 'stg_demand_forecasts'
           WHEN 'ProductionJobCreated' THEN 'stg_production_jobs'
           WHEN 'PurchaseOrderCreated' THEN 'stg_purchase_orders'
           WHEN 'PurchaseOrderReceived' THEN 'stg_po_receipts'
           WHEN 'BackorderFulfilled' THEN 'stg_backorder_fulfillments'
           WHEN 'ShipmentCreated' THEN 'stg_shipments'
           WHEN 'MaterialRequirementsCreated' THEN 'stg_material_requirements'
           WHEN 'ProductionStarted' THEN 'stg_production_starts'
           WHEN 'ProductionCompleted' THEN 'stg_production_completions'
           WHEN 'SOPSnapshotCreated' THEN 'stg_sop_snapshots'
           WHEN 'PaymentReceived' THEN 'stg_payments'
           WHEN 'ReorderTriggered' THEN 'stg_reorders'
       END AS target_table
FROM event_log
