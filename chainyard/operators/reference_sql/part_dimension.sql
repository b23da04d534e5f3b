-- Part dimension with reorder point and safety stock from inventory, 0 when missing (DuckDB).
SELECT p.part_id, p.name, p.category,
       CAST(CAST(p.standard_cost AS VARCHAR) AS DECIMAL(10, 2)) AS standard_cost,
       p.unit_of_measure,
       CAST(coalesce(i.reorder_point, 0) AS INTEGER) AS reorder_point,
       CAST(coalesce(i.safety_stock, 0) AS INTEGER) AS safety_stock
FROM part_master p
LEFT JOIN inventory_master i ON i.item_id = p.part_id
