-- Product dimension, key features kept whole (DuckDB).
SELECT product_id, name, type, key_features FROM product_master
