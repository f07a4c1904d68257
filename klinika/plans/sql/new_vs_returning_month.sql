-- Per month: patients in their first month and returning patients.
WITH v AS (
    SELECT DISTINCT id_pasien, CAST(date_trunc('month', tanggal_pendaftaran) AS DATE) AS bulan
    FROM data_pendaftaran WHERE id_pasien IS NOT NULL AND tanggal_pendaftaran IS NOT NULL
), f AS (SELECT id_pasien, min(bulan) AS first_bulan FROM v GROUP BY 1)
SELECT bulan, count(*) FILTER (WHERE bulan = first_bulan) AS pasien_baru,
       count(*) FILTER (WHERE bulan > first_bulan) AS pasien_lama
FROM v JOIN f USING (id_pasien)
GROUP BY 1
