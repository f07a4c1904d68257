-- Maximal runs of consecutive FAILED log rows in id order.
WITH t AS (
    SELECT *, row_number() OVER (ORDER BY id_result) - row_number() OVER (PARTITION BY status ORDER BY id_result) AS island
    FROM etl_logs
)
SELECT min(id_result) AS id_awal, arg_min(datetime, id_result) AS mulai, arg_max(datetime, id_result) AS selesai,
       count(*) AS jumlah
FROM t WHERE status = 'FAILED' GROUP BY island
