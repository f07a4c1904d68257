-- Per month: days in range, days logged, days ending in success, and the ratio.
WITH b AS (SELECT min(CAST(datetime AS DATE)) AS lo, max(CAST(datetime AS DATE)) AS hi FROM etl_logs),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS tanggal FROM b),
d AS (SELECT CAST(datetime AS DATE) AS tanggal, arg_max(status, id_result) AS hasil FROM etl_logs GROUP BY 1)
SELECT CAST(date_trunc('month', cal.tanggal) AS DATE) AS bulan, count(*) AS hari,
       count(d.tanggal) AS hari_tercatat, count(*) FILTER (WHERE d.hasil = 'SUCCESS') AS hari_sukses,
       count(*) FILTER (WHERE d.hasil = 'SUCCESS') / count(*) AS rasio
FROM cal LEFT JOIN d USING (tanggal)
GROUP BY 1
