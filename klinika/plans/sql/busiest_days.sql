-- The ten visit days with the most registrations.
WITH d AS (
    SELECT tanggal_pendaftaran, count(DISTINCT id_pendaftaran) AS kunjungan
    FROM data_pendaftaran WHERE tanggal_pendaftaran IS NOT NULL GROUP BY 1
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY kunjungan DESC, tanggal_pendaftaran) AS INTEGER) AS peringkat, *
    FROM d
)
SELECT peringkat, tanggal_pendaftaran, kunjungan FROM r WHERE peringkat <= 10
