-- Daily registrations per clinic and the clinic's running total.
WITH d AS (
    SELECT poli_tujuan, tanggal_pendaftaran, count(DISTINCT id_pendaftaran) AS kunjungan
    FROM data_pendaftaran WHERE poli_tujuan IS NOT NULL AND tanggal_pendaftaran IS NOT NULL
    GROUP BY 1, 2
)
SELECT poli_tujuan, tanggal_pendaftaran, kunjungan,
       CAST(sum(kunjungan) OVER (PARTITION BY poli_tujuan ORDER BY tanggal_pendaftaran) AS BIGINT) AS kumulatif
FROM d
