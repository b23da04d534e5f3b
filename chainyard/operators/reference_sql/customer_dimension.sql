-- Customer dimension: the twelve text columns unchanged (DuckDB).
SELECT customer_id, company_name, segment, region, country, street, city, state, postal_code,
       destination_facility_id, delivery_location_code, contract_priority
FROM customer_master
