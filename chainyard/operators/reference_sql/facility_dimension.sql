-- Facility dimension: the eight text columns unchanged (DuckDB).
SELECT facility_id, facility_name, city, state, country, facility_type, region, location_code
FROM facility_master
