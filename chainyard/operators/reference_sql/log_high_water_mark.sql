-- Latest event time of the log and its UTC date (DuckDB).
SELECT max(timestamp AT TIME ZONE 'UTC') AS mark,
       CAST(max(timestamp AT TIME ZONE 'UTC') AS DATE) AS mark_date
FROM event_log
