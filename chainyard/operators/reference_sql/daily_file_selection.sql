-- Well-named daily files with a real date on or after the log mark's UTC date (DuckDB).
WITH files AS (
    SELECT DISTINCT file_name FROM feed_lines
), dated AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}\.jsonl')
                THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS file_date
    FROM files
), mark AS (
    SELECT CAST(max(timestamp AT TIME ZONE 'UTC') AS DATE) AS mark_date FROM event_log
)
SELECT d.file_name, d.file_date
FROM dated d, mark m
WHERE d.file_date IS NOT NULL AND (m.mark_date IS NULL OR d.file_date >= m.mark_date)
