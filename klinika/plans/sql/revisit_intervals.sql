-- Days since the same patient's previous visit day.
WITH d AS (
    SELECT DISTINCT id_pasien, tanggal_pendaftaran FROM data_pendaftaran
    WHERE id_pasien IS NOT NULL AND tanggal_pendaftaran IS NOT NULL
)
SELECT id_pasien, tanggal_pendaftaran,
       CAST(tanggal_pendaftaran - lag(tanggal_pendaftaran) OVER (PARTITION BY id_pasien ORDER BY tanggal_pendaftaran) AS INTEGER) AS hari_sejak
FROM d
