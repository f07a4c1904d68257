-- Distinct registrations per visit day and clinic.
SELECT tanggal_pendaftaran, poli_tujuan, count(DISTINCT id_pendaftaran) AS kunjungan
FROM data_pendaftaran
WHERE tanggal_pendaftaran IS NOT NULL AND poli_tujuan IS NOT NULL
GROUP BY 1, 2
