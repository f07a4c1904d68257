-- Dates between the first and last log date with no log row.
WITH b AS (SELECT min(CAST(datetime AS DATE)) AS lo, max(CAST(datetime AS DATE)) AS hi FROM etl_logs),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS tanggal FROM b)
SELECT tanggal FROM cal WHERE tanggal NOT IN (SELECT CAST(datetime AS DATE) FROM etl_logs)
