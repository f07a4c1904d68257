-- Per log date: successes, failures and the status of the day's last row.
SELECT CAST(datetime AS DATE) AS tanggal,
       count(*) FILTER (WHERE status = 'SUCCESS') AS sukses,
       count(*) FILTER (WHERE status = 'FAILED') AS gagal,
       arg_max(status, id_result) AS hasil_akhir
FROM etl_logs GROUP BY 1
