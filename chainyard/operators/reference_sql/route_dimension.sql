-- Inbound and outbound routes stacked, direction taken from the list name (DuckDB).
SELECT route_id, origin_facility_id, origin_location_code, destination_country,
       CAST(typical_distance_miles AS INTEGER) AS typical_distance_miles,
       CAST(typical_transit_days AS INTEGER) AS typical_transit_days,
       CAST(CAST(base_rate_per_mile AS VARCHAR) AS DECIMAL(10, 2)) AS base_rate_per_mile,
       list_name AS direction,
       destination_facility_id, destination_location_code
FROM route_master
WHERE list_name IN ('inbound', 'outbound')
