-- Supplier dimension: raw id as supplier_id, scores as two-place decimals (DuckDB).
SELECT id AS supplier_id, name, country,
       CAST(CAST(reliability_score AS VARCHAR) AS DECIMAL(3, 2)) AS reliability_score,
       risk_factor,
       CAST(CAST(price_multiplier AS VARCHAR) AS DECIMAL(4, 2)) AS price_multiplier
FROM supplier_master
