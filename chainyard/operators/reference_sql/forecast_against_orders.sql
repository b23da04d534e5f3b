-- Forecast against ordered quantity and amount per product, Monday week and month (DuckDB).
-- DuckDB divides decimals as doubles, so the percentage is computed exactly in
-- integer hundredths: sign(a - f) * ((2 * |a - f| * 10000 + f) // (2 * f)).
WITH fc AS (
    SELECT json_extract_string(payload, '$.product_id') AS product_id,
           CAST(json_extract_string(payload, '$.forecast_date') AS DATE) AS d,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.forecast_qty') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS q
    FROM event_log
    WHERE event_type = 'DemandForecastCreated'
), act AS (
    SELECT json_extract_string(payload, '$.product_id') AS product_id,
           CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS d,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.qty') AS DECIMAL(38, 18)), 0) AS INTEGER) AS q,
           CAST(ROUND(TRY_CAST(json_extract_string(payload, '$.line_total') AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS amount
    FROM event_log
    WHERE event_type = 'SalesOrderCreated'
), fc_p AS (
    SELECT product_id, 'week' AS period_type, CAST(date_trunc('week', d) AS DATE) AS period_start, sum(q) AS fq
    FROM fc WHERE d IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT product_id, 'month', CAST(date_trunc('month', d) AS DATE), sum(q)
    FROM fc WHERE d IS NOT NULL GROUP BY 1, 2, 3
), act_p AS (
    SELECT product_id, 'week' AS period_type, CAST(date_trunc('week', d) AS DATE) AS period_start,
           sum(q) AS aq, sum(amount) AS aa
    FROM act WHERE d IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT product_id, 'month', CAST(date_trunc('month', d) AS DATE), sum(q), sum(amount)
    FROM act WHERE d IS NOT NULL GROUP BY 1, 2, 3
), joined AS (
    SELECT coalesce(f.product_id, a.product_id) AS product_id,
           coalesce(f.period_type, a.period_type) AS period_type,
           coalesce(f.period_start, a.period_start) AS period_start,
           CAST(round(coalesce(f.fq, 0) * 100) AS HUGEINT) AS f100,
           CAST(round(coalesce(a.aq, 0) * 100) AS HUGEINT) AS a100,
           CAST(coalesce(a.aa, 0) AS DECIMAL(14, 2)) AS actual_amount
    FROM fc_p f
    FULL OUTER JOIN act_p a
      ON f.product_id = a.product_id AND f.period_type = a.period_type AND f.period_start = a.period_start
)
SELECT j.product_id, p.name AS product_name, j.period_type, j.period_start,
       CAST(j.f100 / 100 AS DECIMAL(14, 2)) AS forecast_qty,
       CAST(j.a100 / 100 AS DECIMAL(14, 2)) AS actual_qty,
       CAST((j.a100 - j.f100) / 100 AS DECIMAL(14, 2)) AS variance_qty,
       CASE WHEN j.f100 <> 0 THEN
           CAST(CAST(sign(j.a100 - j.f100) * ((2 * abs(j.a100 - j.f100) * 10000 + abs(j.f100)) // (2 * abs(j.f100))) * sign(j.f100) AS DECIMAL(18, 0)) / 100 AS DECIMAL(8, 2))
       END AS variance_pct,
       j.actual_amount
FROM joined j
LEFT JOIN product_master p ON p.product_id = j.product_id
