-- Every MaterialRequirementsCreated event as a row; the requirements value is
-- kept whole as JSON text, not exploded (DuckDB).
SELECT lower(json_extract_string(payload, '$.order_id')) AS order_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       json_extract_string(payload, '$.source') AS source,
       CAST(json_extract_string(payload, '$.required_by_date') AS DATE) AS required_by_date,
       CAST(NULLIF(json_extract(payload, '$.requirements'), 'null'::JSON) AS VARCHAR) AS requirements,
       event_id AS source_event_id,
       (timestamp AT TIME ZONE 'UTC') AS event_timestamp
FROM event_log
WHERE event_type = 'MaterialRequirementsCreated'
